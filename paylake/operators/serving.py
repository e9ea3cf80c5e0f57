"""Serving datasets: people shards with string dictionaries, JSON documents.

People are served in shards keyed by the first two letters of the folded
surname.  Each shard stores its distinct employers and titles once (in
first-seen order) and every history row refers to them by index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.identity import json_strings, lower_hex_escapes
from ..functions.text import fold_name, shard_key
from ..session import checkpoint_dir
from .ordering import with_ordinal
from .people import name_candidates
from .records import top_salaries_by_year, yearly_summary
from .sql_text import fold_sql
from .titles import top_job_titles

# Size limits of the people shards, in bytes.
MAX_SHARD_BYTES = 20 * 1024 * 1024
MAX_TOTAL_BYTES = 500 * 1024 * 1024
# History rows, employers and titles in one rendered document.
PART_ROWS = 50_000

def _people_order() -> list:
    return [F.col("shard").asc(), F.col("last_key").asc(), F.col("first_key").asc(),
                 F.col("year").desc(), F.col("salary_cents").desc(), F.col("record_id").asc()]


def keyed_people(records: DataFrame) -> DataFrame:
    """Every record with folded keys and its shard."""
    keyed = records.select("record_id", "first_name", "last_name", "job_title", "employer", "year",
                           "salary_cents", fold_name("last_name").alias("last_key"),
                           fold_name("first_name").alias("first_key"))
    return keyed.withColumn("shard", shard_key("last_key"))


def ordered_people(records: DataFrame) -> DataFrame:
    """keyed_people with each record's 1-based ordinal in shard order."""
    return with_ordinal(keyed_people(records), _people_order(), "ordinal")


def people_ordered(records: DataFrame) -> DataFrame:
    """Ordinal, record id, shard and folded keys in people-shard order."""
    return ordered_people(records).select("ordinal", "record_id", "shard", "last_key", "first_key",
                                          "year", "salary_cents")


def people_strings(people: DataFrame) -> DataFrame:
    """Per shard dictionaries: distinct employers and titles, indexed by first sighting.

    people comes from keyed_people or ordered_people.  Only the distinct
    strings are sorted, not the records.
    """
    # Sorts like _people_order within a shard.
    place = F.struct("last_key", "first_key", F.isnull("year").alias("no_year"), (-F.col("year")).alias("year"),
                     F.isnull("salary_cents").alias("no_salary"), (-F.col("salary_cents")).alias("salary"), "record_id")
    values = people.select("shard", place.alias("place"), F.explode(F.array(
        F.struct(F.lit("employer").alias("kind"), F.col("employer").alias("value")),
        F.struct(F.lit("title").alias("kind"), F.col("job_title").alias("value")))).alias("v"))
    first = values.groupBy("shard", F.col("v.kind").alias("kind"), F.col("v.value").alias("value")).agg(
        F.min("place").alias("place"))
    ranked = with_ordinal(first, [F.col("shard"), F.col("kind"), F.col("place")], "rank")
    starts = ranked.groupBy(F.col("shard").alias("of_shard"), F.col("kind").alias("of_kind")).agg(
        F.min("rank").alias("start"))
    here = F.col("shard").eqNullSafe(F.col("of_shard")) & (F.col("kind") == F.col("of_kind"))
    return ranked.join(starts, here).select(
        "shard", "kind", (F.col("rank") - F.col("start")).cast("int").alias("ix"), "value")


def people_index(people: DataFrame, strings: DataFrame) -> DataFrame:
    """Compact history rows per record with dictionary indexes, and the ordinal if people has it."""
    emp = strings.where(F.col("kind") == "employer").select(
        "shard", F.col("value").alias("employer"), F.col("ix").alias("employer_ix"))
    tit = strings.where(F.col("kind") == "title").select(
        "shard", F.col("value").alias("job_title"), F.col("ix").alias("title_ix"))
    joined = people.join(emp, ["shard", "employer"]).join(tit, ["shard", "job_title"])
    return joined.select("record_id", "shard",
                         F.concat_ws("|", "last_key", "first_key").alias("person_key"),
                         "first_name", "last_name", "year", "salary_cents", "title_ix", "employer_ix",
                         *[c for c in people.columns if c == "ordinal"])


def shard_lookup(index: DataFrame, strings: DataFrame, queries: DataFrame) -> DataFrame:
    """Answer typed name searches from the shard tables alone, decoding indexes."""
    cands = name_candidates(queries).select(
        "query_id", fold_name("first").alias("fk"), fold_name("last").alias("lk"))
    cands = cands.select("query_id", shard_key("lk").alias("shard"),
                         F.concat_ws("|", "lk", "fk").alias("person_key")).distinct()
    rows = index.join(cands, ["shard", "person_key"])
    emp = strings.where(F.col("kind") == "employer").select(
        "shard", F.col("ix").alias("employer_ix"), F.col("value").alias("employer"))
    tit = strings.where(F.col("kind") == "title").select(
        "shard", F.col("ix").alias("title_ix"), F.col("value").alias("job_title"))
    decoded = rows.join(emp, ["shard", "employer_ix"], "left").join(tit, ["shard", "title_ix"], "left")
    return decoded.select("query_id", "first_name", "last_name", "job_title", "employer", "year",
                          "salary_cents")


def _json(c):
    return lower_hex_escapes(F.to_json(c, {"ignoreNullFields": "false"}))


def serving_documents(records: DataFrame, titles_limit: int = 100, salaries_limit: int = 100) -> DataFrame:
    """(path, document): 'years', 'titles' and 'salaries/YYYY' as compact JSON.

    Each document holds at most one row per year or the top 100 rows, so
    gathering a document into one row is bounded.
    """
    checkpoint_dir(records.sparkSession)
    ys = yearly_summary(records).select(
        "year", "people", F.col("average_cents").alias("average_salary_cents"),
        F.col("average").alias("average_salary")).checkpoint()
    if ys.isEmpty():
        raise ValueError("no year is listed; nothing is served")
    years = ys.agg(F.array_sort(F.collect_list(F.struct("year", "people", "average_salary_cents",
                                                        "average_salary"))).alias("a"))
    years = years.select(F.lit("years").alias("path"), _json("a").alias("document"))

    top = top_job_titles(records, titles_limit)
    w = Window.orderBy(F.col("appearances").desc(), F.col("label").asc(), F.col("title_key").asc())
    top = top.select(F.row_number().over(w).alias("rank"), F.col("label").alias("job_title"), "appearances")
    titles = top.agg(F.array_sort(F.collect_list(F.struct("rank", "job_title", "appearances"))).alias("a"))
    titles = titles.select(F.lit("titles").alias("path"), _json(F.transform(
        "a", lambda s: F.struct(s["job_title"].alias("job_title"), s["appearances"].alias("appearances"))
    )).alias("document"))

    sal = top_salaries_by_year(records, salaries_limit)
    per_year = sal.groupBy("year").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.concat_ws(" ", "first_name", "last_name").alias("name"), "first_name", "last_name",
        "employer", "salary_cents", "salary"))).alias("a"))
    fields = ["name", "first_name", "last_name", "employer", "salary_cents", "salary"]
    salaries = per_year.select(
        F.concat(F.lit("salaries/"), F.col("year").cast("string")).alias("path"),
        _json(F.transform("a", lambda s: F.struct(*[s[f].alias(f) for f in fields]))).alias("document"))
    return years.unionByName(titles).unionByName(salaries)


def shard_rows(index: DataFrame) -> DataFrame:
    """Each history row rendered as its compact JSON array text."""
    row = F.concat(F.lit("["), json_strings("first_name", "last_name"), F.lit(","),
                   F.col("year").cast("string"), F.lit(","), F.col("salary_cents").cast("string"),
                   F.lit(","), F.col("title_ix").cast("string"), F.lit(","),
                   F.col("employer_ix").cast("string"), F.lit("]"))
    return index.select("shard", "person_key", "ordinal", row.alias("row_json"))


def shard_sizes(index: DataFrame, strings: DataFrame) -> DataFrame:
    """Rendered size of every people shard, computed from its parts.

    A shard document is {"employers":[...],"titles":[...],"people":{"key":[rows],...}};
    the byte count is summed without assembling it, so an oversized shard is
    refused before anything is gathered into one row.
    """
    rows = shard_rows(index)
    persons = rows.groupBy("shard", "person_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("row_json")).alias("row_bytes"))
    persons = persons.withColumn(
        "bytes", F.octet_length(json_strings("person_key")) + 3 + F.col("row_bytes") + F.col("n") - 1)
    people = persons.groupBy("shard").agg(
        F.count(F.lit(1)).alias("people"), F.sum("n").alias("records"),
        (F.sum("bytes") + F.count(F.lit(1)) - 1).alias("people_bytes"))
    dicts = strings.groupBy("shard").agg(
        F.sum(F.when(F.col("kind") == "employer", F.octet_length(json_strings("value")) + 1)).alias("eb"),
        F.sum(F.when(F.col("kind") == "title", F.octet_length(json_strings("value")) + 1)).alias("tb"))
    # {"employers":[],"titles":[],"people":{}} has 40 fixed bytes
    total = people.join(dicts, "shard").select(
        "shard", "people", "records",
        (F.lit(40) + F.coalesce(F.col("eb") - 1, F.lit(0)) + F.coalesce(F.col("tb") - 1, F.lit(0))
         + F.col("people_bytes")).cast("bigint").alias("bytes"))
    return total.withColumn("within_budget", F.col("bytes") <= MAX_SHARD_BYTES)


def render_shards(index: DataFrame, strings: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """(shard, part, document): each people shard as JSON documents of bounded size.

    A part holds at most part_rows history rows, employers and titles.  Its
    lists continue those of the part before, also within a person, so a shard
    of any size is the concatenation of its parts.
    """
    starts = index.groupBy("shard").agg(F.min("ordinal").alias("start"))
    rows = shard_rows(index).join(starts, "shard").withColumn("part", F.expr(f"(ordinal - start) div {part_rows}"))
    persons = rows.groupBy("shard", "part", "person_key").agg(
        F.min("ordinal").alias("first"),
        F.array_sort(F.collect_list(F.struct("ordinal", "row_json"))).alias("rows"))
    persons = persons.select("shard", "part", "first", F.concat(
        json_strings("person_key"), F.lit(":["),
        F.array_join(F.transform("rows", lambda r: r["row_json"]), ","), F.lit("]")).alias("entry"))
    people = persons.groupBy("shard", "part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "entry"))),
                                 lambda p: p["entry"]), ",").alias("people"))
    dicts = strings.withColumn("part", F.expr(f"bigint(ix) div {part_rows}")).groupBy("shard", "part").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "employer", F.struct("ix", "value")))).alias("e"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "title", F.struct("ix", "value")))).alias("t"))
    dicts = dicts.select("shard", "part",
                         _json(F.transform("e", lambda x: x["value"])).alias("employers"),
                         _json(F.transform("t", lambda x: x["value"])).alias("titles"))
    doc = F.concat(F.lit('{"employers":'), F.coalesce("employers", F.lit("[]")), F.lit(',"titles":'),
                   F.coalesce("titles", F.lit("[]")), F.lit(',"people":{'), F.coalesce("people", F.lit("")), F.lit("}}"))
    return people.join(dicts, ["shard", "part"], "full_outer").select("shard", "part", doc.alias("document"))


# Reference SQL (DuckDB) stating what the queries above return.
_ORDERED_SQL = f"""
with keyed as (
  select *, {fold_sql('last_name')} as last_key, {fold_sql('first_name')} as first_key from salary_records),
sharded as (
  select *, coalesce(nullif(left(regexp_replace(last_key, '[^a-z]', '', 'g'), 2), ''), '_') as shard from keyed),
ordered as (
  select *, row_number() over (order by shard, last_key, first_key, year desc, salary_cents desc, record_id)
         as ordinal
  from sharded)
"""

PEOPLE_ORDERED_SQL = _ORDERED_SQL + """
select ordinal, record_id, shard, last_key, first_key, year, salary_cents from ordered
"""

_STRINGS_SQL = _ORDERED_SQL + """
, firsts as (
  select shard, 'employer' as kind, employer as value, min(ordinal) as f from ordered group by shard, employer
  union all
  select shard, 'title', job_title, min(ordinal) from ordered group by shard, job_title),
strings as (
  select shard, kind, (row_number() over (partition by shard, kind order by f) - 1)::int as ix, value
  from firsts)
"""

PEOPLE_STRINGS_SQL = _STRINGS_SQL + "select * from strings"

PEOPLE_INDEX_SQL = _STRINGS_SQL + """
select o.record_id, o.shard, o.last_key || '|' || o.first_key as person_key, o.first_name, o.last_name, o.year,
       o.salary_cents, t.ix as title_ix, e.ix as employer_ix
from ordered o
join strings e on e.shard = o.shard and e.kind = 'employer' and e.value = o.employer
join strings t on t.shard = o.shard and t.kind = 'title' and t.value = o.job_title
"""
