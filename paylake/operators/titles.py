"""Job title groups.

Titles are grouped by ``title_key`` (folded, filler words dropped, plurals
cut, words sorted).  Every query first counts rows per exact spelling: that
partial aggregation shrinks millions of rows to the few thousand distinct
spellings, so the word-array work runs once per spelling, and a popular
title cannot skew a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import average_cents, exact_sum
from ..functions.text import title_key
from ..session import checkpoint_dir
from .guards import check_limit
from .ordering import with_ordinal


def title_key_map(records: DataFrame) -> DataFrame:
    """Every distinct job_title spelling with its group key and row count."""
    counts = records.groupBy("job_title").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("job_title", title_key("job_title").alias("title_key"), "rows")


def title_groups(records: DataFrame) -> DataFrame:
    """(title_key, label, appearances) for every non-blank group.

    label is the most frequent exact spelling, ties to the smallest string.
    """
    spellings = title_key_map(records).where(F.col("title_key") != "")
    return spellings.groupBy("title_key").agg(
        F.min_by("job_title", F.struct((-F.col("rows")).alias("n"), F.col("job_title"))).alias("label"),
        F.sum("rows").cast("bigint").alias("appearances"))


def top_job_titles(records: DataFrame, limit: int = 10) -> DataFrame:
    """The limit (1-100) largest title groups: appearances desc, label asc."""
    check_limit(limit)
    return (title_groups(records)
            .orderBy(F.col("appearances").desc(), F.col("label").asc(), F.col("title_key").asc())
            .limit(limit).select("label", "title_key", "appearances"))


def chart_titles(records: DataFrame, limit: int = 10) -> DataFrame:
    """Top title groups reversed (largest last) with the number shown."""
    top = top_job_titles(records, limit)
    order = [F.col("appearances").asc(), F.col("label").desc(), F.col("title_key").desc()]
    w = Window.orderBy(*order)  # at most 100 rows
    return top.select(F.row_number().over(w).cast("int").alias("position"), "label", "appearances",
                      F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).cast("int").alias("shown")
                      ).orderBy("position")


def title_groups_by_year(records: DataFrame) -> DataFrame:
    """Appearances of each non-blank title group per year, with its overall label.

    One aggregation per (spelling, year) feeds everything: the spelling
    totals, the group keys, the labels and the per-year sums.  It is small
    (spellings x years) and checkpointed, so the records are scanned once.
    """
    checkpoint_dir(records.sparkSession)
    per_year = records.groupBy("job_title", "year").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    spellings = per_year.groupBy("job_title").agg(F.sum("n").alias("rows"))
    keyed = spellings.select("job_title", title_key("job_title").alias("title_key"), "rows").where(
        F.col("title_key") != "")
    labels = keyed.groupBy("title_key").agg(
        F.min_by("job_title", F.struct((-F.col("rows")).alias("n"), F.col("job_title"))).alias("label"))
    joined = per_year.join(keyed.select("job_title", "title_key"), "job_title")
    agg = joined.groupBy("title_key", "year").agg(F.sum("n").cast("bigint").alias("appearances"))
    return agg.join(labels, "title_key").select(
        "title_key", F.col("year").cast("int").alias("year"), "label", "appearances")


def heavy_title_groups(records: DataFrame, k: int = 100) -> DataFrame:
    """The k heaviest title groups by appearances over all years.

    Counting per spelling first makes the exact answer as cheap as a
    sketch: the counts are exact, so every accuracy bound holds.
    """
    check_limit(k, high=None)
    return (title_groups(records)
            .orderBy(F.col("appearances").desc(), F.col("title_key").asc())
            .limit(k).select("title_key", "appearances"))


def employer_title_mix(records: DataFrame) -> DataFrame:
    """Per exact employer and year, each non-blank title group's records and share.

    Rows are counted per (employer, year, spelling) first, so the title key
    is computed once per group of rows rather than per record.
    """
    per = records.groupBy("employer", "year", "job_title").agg(F.count(F.lit(1)).alias("n"))
    keyed = per.select("employer", "year", title_key("job_title").alias("title_key"), "n")
    groups = keyed.where(F.col("title_key") != "").groupBy("employer", "year", "title_key").agg(
        F.sum("n").cast("bigint").alias("records"))
    totals = keyed.groupBy("employer", "year").agg(F.sum("n").alias("total"))
    return groups.join(totals, ["employer", "year"]).select(
        "employer", F.col("year").cast("int").alias("year"), "title_key", "records",
        (F.col("records") / F.col("total")).cast("double").alias("share"))


def pay_gap_by_title(records: DataFrame) -> DataFrame:
    """Per title group and year, the lowest and highest employer average for the same work.

    An employer's average is exact and rounded half-up to a cent; of equal
    averages the employer with the smallest name is named.
    """
    per = records.groupBy("employer", "year", "job_title").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("salary_cents").alias("cents"))
    keyed = per.withColumn("title_key", title_key("job_title")).where(F.col("title_key") != "")
    employers = keyed.groupBy("title_key", "year", "employer").agg(
        F.sum("n").alias("people"), F.sum("cents").cast("decimal(38,0)").alias("total"))
    employers = employers.withColumn("average", average_cents("total", "people").cast("bigint"))
    groups = employers.groupBy("title_key", "year").agg(
        F.sum("people").alias("people"), F.count(F.lit(1)).alias("employers"),
        F.min(F.struct("average", "employer")).alias("low"),
        F.min(F.struct((-F.col("average")).alias("minus"), "employer")).alias("high"))
    return groups.select(
        "title_key", F.col("year").cast("int").alias("year"), "people", "employers",
        F.col("low.average").alias("lowest_cents"), F.col("low.employer").alias("lowest_employer"),
        (-F.col("high.minus")).alias("highest_cents"), F.col("high.employer").alias("highest_employer"),
        (-F.col("high.minus") - F.col("low.average")).alias("gap_cents"))


def threshold_creep(records: DataFrame, step_cents: int = 300_000) -> DataFrame:
    """Per title group and year, how many people would be listed had the $100,000 threshold of 1996 risen by step_cents a year.

    The others are on the list only because it stood still.
    """
    check_limit(step_cents, low=0, high=None)
    year = F.col("year").cast("int")
    threshold = F.lit(10_000_000) + F.lit(step_cents).cast("bigint") * F.greatest(year - 1996, F.lit(0))
    per = records.where(F.col("year").isNotNull()).groupBy("job_title", year.alias("year")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("salary_cents") > threshold).alias("still_listed"))
    return per.groupBy(title_key("job_title").alias("title_key"), "year").agg(
        F.sum("people").alias("people"), threshold.alias("threshold_cents"), F.sum("still_listed").alias("still_listed"))


def _with_middle(rows: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Add group_rows and the value in the middle of each group, the lower one of two.

    The middle row is found by its place in one global order, so a large
    group is never gathered in one task.
    """
    placed = with_ordinal(rows, [*map(F.col, group), F.col(value)], "place")
    groups = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("group_rows"), F.min("place").alias("start"))
    middle = groups.withColumn("place", F.expr("start + (group_rows + 1) div 2 - 1")).join(
        placed.select("place", F.col(value).alias(name)), "place")
    return placed.drop("place").join(middle.select(*group, "group_rows", name), group)


def unusual_salaries(records: DataFrame, k: int = 5) -> DataFrame:
    """Disclosures whose salary is far from what others with the same job earned that year.

    Far is more than k times the group's median distance from its median
    salary.  Groups in which that distance is 0 give no rows.
    """
    check_limit(k, low=0, high=None)
    group = ["title_key", "year"]
    spellings = title_key_map(records).where(F.col("title_key") != "").select("job_title", "title_key")
    rows = records.where(F.col("year").isNotNull() & F.col("salary_cents").isNotNull()).select(
        "record_id", "job_title", F.col("year").cast("int").alias("year"), "salary_cents").join(spellings, "job_title")
    rows = _with_middle(rows.drop("job_title"), group, "salary_cents", "median_cents").drop("group_rows")
    rows = rows.withColumn("distance", F.abs(F.col("salary_cents") - F.col("median_cents")))
    rows = _with_middle(rows, group, "distance", "spread_cents")
    far = (F.col("spread_cents") > 0) & (
        F.col("distance").cast("decimal(38,0)") > F.col("spread_cents").cast("decimal(19,0)") * F.lit(k))
    return rows.where(far).select("record_id", *group, "salary_cents", "median_cents", "spread_cents",
                                  F.col("group_rows").alias("records"))


# Reference SQL (DuckDB) over title_keys (job_title, title_key) beside the tables.
PAY_GAP_BY_TITLE_SQL = """
with e as (
  select title_key, year, employer, count(*) as n, (2 * sum(salary_cents) + count(*)) // (2 * count(*)) as a
  from salary_records join title_keys using (job_title) where title_key <> '' group by all)
select title_key, year, sum(n) as people, count(*) as employers, min(a) as lowest_cents,
       arg_min(employer, (a, employer)) as lowest_employer, max(a) as highest_cents,
       arg_min(employer, (-a, employer)) as highest_employer, max(a) - min(a) as gap_cents
from e group by all
"""

THRESHOLD_CREEP_SQL = """
select title_key, year, count(*) as people, 10000000 + 300000 * greatest(year - 1996, 0) as threshold_cents,
       count(*) filter (where salary_cents > 10000000 + 300000 * greatest(year - 1996, 0)) as still_listed
from salary_records join title_keys using (job_title) group by all
"""

UNUSUAL_SALARIES_SQL = """
with k as (select record_id, title_key, year, salary_cents
           from salary_records join title_keys using (job_title) where title_key <> ''),
m as (select *, quantile_disc(salary_cents, 0.5) over (partition by title_key, year) as median_cents from k),
s as (select *, quantile_disc(abs(salary_cents - median_cents), 0.5) over (partition by title_key, year) as spread_cents,
             count(*) over (partition by title_key, year) as records from m)
select record_id, title_key, year, salary_cents, median_cents, spread_cents, records
from s where spread_cents > 0 and abs(salary_cents - median_cents) > 5 * spread_cents
"""
