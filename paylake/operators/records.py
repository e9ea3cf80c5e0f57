"""Questions answered from the stored disclosures (salary_records).

Every function takes the records DataFrame and returns a DataFrame; nothing
is collected.  Yearly results have at most 10,000 rows (a year is 0..9999),
so windows over them are cheap; row-level rankings use per-year windows with
a rank limit (Spark plans a partial top-k before the shuffle) or
``orderBy().limit()`` (a single top-k pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.identity import content_key
from ..functions.money import average_cents, exact_sum, format_cents
from ..functions.text import contains_literal, fold_name
from .guards import check_limit, check_text, check_year, clamp
from .ordering import bounded_rank
from .sql_text import cents_text_sql, fold_sql


def count_records(records: DataFrame) -> DataFrame:
    """One row: the number of stored disclosures."""
    return records.agg(F.count(F.lit(1)).alias("records"))


def yearly_totals(records: DataFrame) -> DataFrame:
    """(year, people, total) with an exact decimal(38,0) salary total."""
    return records.groupBy("year").agg(
        F.count(F.lit(1)).alias("people"), exact_sum("salary_cents").alias("total"))


def yearly_summary(records: DataFrame) -> DataFrame:
    """Headcount and exact half-up average salary per year, oldest first."""
    avg = average_cents("total", "people")
    return (yearly_totals(records)
            .select(F.col("year").cast("int").alias("year"), "people",
                    avg.cast("bigint").alias("average_cents"))
            .withColumn("average", format_cents("average_cents"))
            .withColumn("average_dollars", F.col("average_cents").cast("double") / 100)
            .orderBy("year"))


def listed_years(records: DataFrame) -> DataFrame:
    """Years with at least one disclosure, ascending; newest marks the latest."""
    years = records.select("year").distinct()
    latest = F.max("year").over(Window.partitionBy(F.lit(1)))
    return years.select(F.col("year").cast("int").alias("year"),
                        (F.col("year") == latest).alias("newest")).orderBy("year")


def employer_year_summary(records: DataFrame) -> DataFrame:
    """Headcount, exact average and top salary per exact employer and year."""
    agg = records.groupBy("employer", "year").agg(
        F.count(F.lit(1)).alias("people"), exact_sum("salary_cents").alias("total"),
        F.max("salary_cents").alias("max_cents"))
    return agg.select("employer", F.col("year").cast("int").alias("year"), "people",
                      average_cents("total", "people").cast("bigint").alias("average_cents"),
                      "max_cents")


def summary_lines(records: DataFrame) -> DataFrame:
    """'YYYY: Average: D.CC Number of people: N' per listed year, newest first."""
    ys = yearly_summary(records).where(F.col("people") > 0)
    line = F.format_string("%d: Average: %s Number of people: %d",
                           F.col("year"), F.col("average"), F.col("people"))
    return ys.select("year", line.alias("line")).orderBy(F.col("year").desc())


def chart_years(records: DataFrame) -> DataFrame:
    """Yearly chart data: year label, headcount and average dollars, oldest first."""
    ys = yearly_summary(records)
    return ys.select(F.col("year").cast("string").alias("label"), "people",
                     F.coalesce(F.col("average_dollars"), F.lit(0.0)).alias("average_dollars")
                     ).orderBy(F.col("label"))


def overview(records: DataFrame) -> DataFrame:
    """Front-page figures: first and latest year with headcount and average."""
    ys = yearly_summary(records)
    first = F.min_by(F.struct("year", "people"), F.col("year"))
    latest = F.max_by(F.struct("year", "people", "average_cents", "average"), F.col("year"))
    agg = ys.agg(first.alias("f"), latest.alias("l"), F.count(F.lit(1)).alias("years"))
    span = F.when(F.col("f.year") == F.col("l.year"), F.col("f.year").cast("string")).otherwise(
        F.concat(F.col("f.year").cast("string"), F.lit("–"), F.col("l.year").cast("string")))
    return agg.where(F.col("years") > 0).select(
        F.col("f.year").alias("first_year"), F.col("f.people").alias("first_people"),
        F.col("l.year").alias("latest_year"), F.col("l.people").alias("latest_people"),
        F.col("l.average_cents").alias("latest_average_cents"),
        F.col("l.average").alias("latest_average"), "years", span.alias("span"))


def _salary_order() -> list:
    return [F.col("salary_cents").desc(), F.col("record_id").asc()]


def top_salaries(records: DataFrame, year: int, limit: int = 10) -> DataFrame:
    """Highest salaries of one year: salary descending, record id ascending."""
    check_year(year)
    check_limit(limit)
    top = records.where(F.col("year") == year).orderBy(*_salary_order()).limit(limit)
    ranked = bounded_rank(top, _salary_order())
    return ranked.select("rank", "record_id", "first_name", "last_name", "job_title", "employer",
                         "salary_cents", format_cents("salary_cents").alias("salary")
                         ).orderBy("rank")


def top_salaries_by_year(records: DataFrame, k: int = 100) -> DataFrame:
    """Ranks 1..k of every year in one pass (partial top-k before the shuffle)."""
    check_limit(k, high=None)
    w = Window.partitionBy("year").orderBy(*_salary_order())
    ranked = records.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"),
                         "record_id", "first_name", "last_name", "job_title", "employer",
                         "salary_cents", format_cents("salary_cents").alias("salary"))


def top_earners(records: DataFrame, year: int, employer: str | None = None, n: int = 5) -> DataFrame:
    """Top n (clamped to 1..25) salaries of a year, optionally at matching employers."""
    check_year(year)
    n = clamp(n, 1, 25)
    rows = records.where(F.col("year") == year)
    if employer is not None:
        check_text(employer, "employer")
        rows = rows.where(contains_literal("employer", employer))
    top = rows.orderBy(*_salary_order()).limit(n)
    ranked = bounded_rank(top, _salary_order())
    return ranked.select("rank", "first_name", "last_name", "job_title", "employer", "salary_cents",
                         format_cents("salary_cents").alias("salary")).orderBy("rank")


def find_employers(records: DataFrame, text: str, year: int | None = None) -> DataFrame:
    """Employers containing text (literal, any case): counts and year span, top 20."""
    check_text(text, max_length=200)
    rows = records.where(contains_literal("employer", text))
    if year is not None:
        rows = rows.where(F.col("year") == check_year(year))
    agg = rows.groupBy("employer").agg(
        F.count(F.lit(1)).alias("disclosures"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))
    return agg.orderBy(F.col("disclosures").desc(), F.col("employer").asc()).limit(20)


def approx_people_by_year(records: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct folded full names per year, by theta sketches in one pass.

    A sketch keeps up to 2**log_entries hashes: smaller years are counted
    exactly, larger ones within about one percent.
    """
    name = F.concat_ws("\n", fold_name("first_name"), fold_name("last_name"))
    sketches = records.groupBy("year").agg(F.theta_sketch_agg(name, log_entries).alias("sketch"))
    return sketches.select(F.col("year").cast("int").alias("year"),
                           F.theta_sketch_estimate("sketch").cast("bigint").alias("approx_people"))


def salary_quantiles_by_year(records: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate salary percentiles per year; rank error at most n/accuracy."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = records.groupBy("year").agg(
        F.percentile_approx("salary_cents", qs, accuracy).alias("values"))
    z = agg.select("year", F.arrays_zip(qs.alias("q"), F.col("values").alias("cents")).alias("z"))
    return z.select(F.col("year").cast("int").alias("year"), F.inline("z")).select(
        "year", F.col("q").cast("double").alias("q"), F.col("cents").cast("bigint").alias("cents"))


def content_key_recheck(records: DataFrame) -> DataFrame:
    """Records whose stored content key differs from the key of their fields."""
    computed = content_key("first_name", "last_name", "job_title", "employer", "year", "salary_cents")
    return (records.select("record_id", F.col("content_key").alias("stored_key"),
                           computed.alias("computed_key"))
            .where(~F.col("stored_key").eqNullSafe(F.col("computed_key"))))


def salary_bands_by_year(records: DataFrame, band_cents: int = 1_000_000) -> DataFrame:
    """Headcount per year in salary bands of band_cents (default $10,000), for histograms."""
    if band_cents <= 0:
        raise ValueError("band width must be positive")
    low = (F.floor(F.col("salary_cents") / F.lit(band_cents)) * band_cents).cast("bigint")
    agg = records.groupBy("year", low.alias("band_low_cents")).agg(F.count(F.lit(1)).alias("people"))
    return agg.select(F.col("year").cast("int").alias("year"), "band_low_cents",
                      (F.col("band_low_cents") + band_cents - 1).alias("band_high_cents"), "people")


# Reference SQL (DuckDB) stating what the queries above return.
COUNT_RECORDS_SQL = "select count(*) as records from salary_records"

YEARLY_SUMMARY_SQL = f"""
with y as (
  select year, count(*) as people, (2 * sum(salary_cents) + count(*)) // (2 * count(*)) as average_cents
  from salary_records group by year)
select year, people, average_cents::bigint as average_cents, {cents_text_sql('average_cents')} as average,
       average_cents / 100.0 as average_dollars
from y order by year
"""

LISTED_YEARS_SQL = """
select year, year = max(year) over () as newest
from (select distinct year from salary_records) order by year
"""

EMPLOYER_YEAR_SUMMARY_SQL = """
select employer, year, count(*) as people,
       ((2 * sum(salary_cents) + count(*)) // (2 * count(*)))::bigint as average_cents,
       max(salary_cents) as max_cents
from salary_records group by employer, year
"""

SUMMARY_LINES_SQL = f"""
with y as (
  select year, count(*) as people, (2 * sum(salary_cents) + count(*)) // (2 * count(*)) as ac
  from salary_records group by year)
select year, year::varchar || ': Average: ' || {cents_text_sql('ac')} || ' Number of people: ' || people::varchar
       as line
from y where people > 0 order by year desc
"""

CHART_YEARS_SQL = """
select year::varchar as label, count(*) as people,
       ((2 * sum(salary_cents) + count(*)) // (2 * count(*))) / 100.0 as average_dollars
from salary_records group by year order by year
"""

OVERVIEW_SQL = f"""
with y as (
  select year, count(*) as people, (2 * sum(salary_cents) + count(*)) // (2 * count(*)) as ac
  from salary_records group by year),
f as (select * from y order by year limit 1),
l as (select * from y order by year desc limit 1)
select f.year as first_year, f.people as first_people, l.year as latest_year, l.people as latest_people,
       l.ac::bigint as latest_average_cents, {cents_text_sql('l.ac')} as latest_average,
       (select count(*) from y) as years,
       case when f.year = l.year then f.year::varchar else f.year::varchar || '–' || l.year::varchar end as span
from f, l
"""

TOP_SALARIES_SQL = f"""
select row_number() over (order by salary_cents desc, record_id) as rank, record_id, first_name, last_name,
       job_title, employer, salary_cents, {cents_text_sql('salary_cents')} as salary
from salary_records where year = (select max(year) from salary_records)
order by salary_cents desc, record_id limit 10
"""

TOP_SALARIES_BY_YEAR_SQL = f"""
select * from (
  select year, row_number() over (partition by year order by salary_cents desc, record_id) as rank,
         record_id, first_name, last_name, job_title, employer, salary_cents,
         {cents_text_sql('salary_cents')} as salary
  from salary_records) where rank <= 100
"""

TOP_EARNERS_SQL = f"""
select row_number() over (order by salary_cents desc, record_id) as rank, first_name, last_name, job_title,
       employer, salary_cents, {cents_text_sql('salary_cents')} as salary
from salary_records where year = (select max(year) from salary_records)
order by salary_cents desc, record_id limit 5
"""

FIND_EMPLOYERS_SQL = """
select employer, count(*) as disclosures, min(year) as first_year, max(year) as last_year
from salary_records where contains(lower(employer), 'city')
group by employer order by disclosures desc, employer limit 20
"""

APPROX_PEOPLE_BY_YEAR_SQL = f"""
select year, count(distinct ({fold_sql('first_name')}, {fold_sql('last_name')})) as approx_people
from salary_records group by year
"""

SALARY_BANDS_BY_YEAR_SQL = """
select year, (salary_cents // 1000000) * 1000000 as band_low_cents,
       (salary_cents // 1000000) * 1000000 + 999999 as band_high_cents, count(*) as people
from salary_records group by all
"""
