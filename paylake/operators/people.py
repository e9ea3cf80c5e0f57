"""People: name search, person history, yearly peaks, careers.

A "person" is a folded full name (first_key, last_key): lower case without
accents.  It is not an identity; namesakes share it, which the career
summary flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sum, format_cents, format_change
from ..functions.text import WHITESPACE_CLASS, WHITESPACE_RUN, fold_name, shard_key, title_key
from ..session import checkpoint_dir
from .guards import check_limit, check_text
from .ordering import with_ordinal
from .sql_text import fold_sql

def _history_order() -> list:
    return [F.col("year").desc(), F.col("salary_cents").desc(), F.col("record_id").asc()]
_EDGE_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def with_name_keys(records: DataFrame) -> DataFrame:
    """Add first_key and last_key (folded first and last name) unless they are stored."""
    if {"first_key", "last_key"} <= set(records.columns):
        return records
    return records.withColumns({"first_key": fold_name("first_name"), "last_key": fold_name("last_name")})


def _strip(c):
    return F.regexp_replace(c, _EDGE_WS, "")


def with_search_keys(records: DataFrame) -> DataFrame:
    """Add what name searches look for: folded names, title group and the surname's first letters (shard).

    Stored by shard and in order of name, a search reads only the files and row
    groups that can hold the name.
    """
    return with_name_keys(records).withColumns({"title_key": title_key("job_title"), "shard": shard_key("last_key")})


def _named(records: DataFrame, last_key: Column) -> DataFrame:
    """The records of one folded last name."""
    rows = with_name_keys(records).where(F.col("last_key") == last_key)
    return rows.where(F.col("shard") == shard_key(last_key)) if "shard" in rows.columns else rows


def person_history(records: DataFrame, first: str, last: str) -> DataFrame:
    """Every disclosure of one folded full name, newest first, 1-based position."""
    check_text(first, "first")
    check_text(last, "last")
    rows = _named(records, fold_name(F.lit(last))).where(F.col("first_key") == fold_name(F.lit(first)))
    rows = with_ordinal(rows, _history_order(), "position")
    return rows.select(F.col("position").cast("int").alias("position"), "record_id", "first_name",
                       "last_name", "job_title", "employer", "year", "salary_cents",
                       format_cents("salary_cents").alias("salary")).orderBy("position")


def search_by_name(records: DataFrame, last: str, first: str | None = None) -> DataFrame:
    """People with this folded last (and first) name, one row per name and employer."""
    check_text(last, "last")
    rows = _named(records, fold_name(_strip(F.lit(last))))
    if first is not None and first.strip():
        rows = rows.where(F.col("first_key") == fold_name(_strip(F.lit(first))))
    agg = rows.groupBy("last_key", "first_key", "employer").agg(
        F.min("first_name").alias("first_name"), F.min("last_name").alias("last_name"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("disclosures"))
    return (agg.orderBy(F.col("last_year").desc(), F.col("first_name").asc(), F.col("employer").asc())
            .limit(20).select("first_name", "last_name", "employer", "first_year", "last_year",
                              "disclosures"))


def name_candidates(queries: DataFrame) -> DataFrame:
    """Every (first, last) pair a typed search may mean.

    'Last, First' gives one exact pair; otherwise the first four words are
    cut at every gap ('Mary Anne Smith' -> Mary | Anne Smith, Mary Anne | Smith).
    """
    text = _strip(F.col("typed"))
    parts = F.split(text, ",")
    comma_last = _strip(F.get(parts, 0))
    comma_first = _strip(F.get(parts, 1))
    words = F.slice(F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != ""), 1, 4)
    cuts = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.struct(i.alias("cut"), F.array_join(F.slice(words, 1, i), " ").alias("first"),
                           F.array_join(F.slice(words, i + 1, 4), " ").alias("last")))
    comma = F.when((F.coalesce(comma_first, F.lit("")) != "") & (comma_last != ""),
                   F.array(F.struct(F.lit(1).alias("cut"), comma_first.alias("first"),
                                    comma_last.alias("last"))))
    spaced = F.when(F.size(words) >= 2, cuts)
    candidates = F.when(text.contains(","), comma).otherwise(spaced)
    out = queries.select("query_id", F.explode(candidates).alias("c"))
    return out.select("query_id", F.col("c.cut").cast("int").alias("cut"),
                      F.col("c.first").alias("first"), F.col("c.last").alias("last"))


def _searched_names(queries: DataFrame) -> DataFrame:
    """(query_id, first_key, last_key) for every name that a search may mean, once each."""
    return name_candidates(queries).select(
        "query_id", fold_name("first").alias("first_key"), fold_name("last").alias("last_key")).distinct()


def _matches(records: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, record row) for every record of any candidate.

    A record has one name and a search names each person once, so no pair repeats.
    """
    cands = _searched_names(queries)
    rows, keys = with_name_keys(records), ["first_key", "last_key"]
    if "shard" in rows.columns:
        # Every name passes, but Spark prunes partitions only by a side that has a filter.
        cands = cands.withColumn("shard", shard_key("last_key")).where("length(last_key) >= 0")
        keys = ["shard", *keys]
    return rows.join(cands, keys)


def search_people(records: DataFrame, queries: DataFrame) -> DataFrame:
    """All disclosures matching each typed search, with the change of the year's peak."""
    m = _matches(records, queries)
    peaks = m.groupBy("query_id", "year").agg(F.max("salary_cents").alias("peak"))
    w = Window.partitionBy("query_id").orderBy("year")  # one row per year: bounded
    peaks = peaks.withColumn("change_cents", F.col("peak") - F.lag("peak").over(w))
    return m.join(peaks.select("query_id", "year", "change_cents"), ["query_id", "year"]).select(
        "query_id", "record_id", "first_name", "last_name", "job_title", "employer", "year",
        "salary_cents", "change_cents")


def _found(records: DataFrame, queries: DataFrame) -> DataFrame:
    """The query_id of every search that matches any record."""
    cands = name_candidates(queries).select(
        "query_id", fold_name("first").alias("first_key"), fold_name("last").alias("last_key"))
    names = with_name_keys(records).select("first_key", "last_key").distinct()
    return cands.join(names, ["first_key", "last_key"], "left_semi").select("query_id").distinct()


def search_hit_rate(records: DataFrame, queries: DataFrame) -> DataFrame:
    """Per UTC day: searches, unusable (no candidates), hits and misses."""
    usable = name_candidates(queries).select("query_id").distinct().withColumn("usable", F.lit(True))
    hits = _found(records, queries).withColumn("hit", F.lit(True))
    # the UTC calendar day, whatever the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("asked_at") / 86_400_000_000).cast("int"))
    q = queries.select("query_id", utc_day.alias("day")) \
        .join(usable, "query_id", "left").join(hits, "query_id", "left")
    agg = q.groupBy("day").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("usable").isNull()).alias("unusable"),
        F.count_if(F.col("hit").isNotNull()).alias("hits"))
    return agg.withColumn("misses", F.col("searches") - F.col("unusable") - F.col("hits")).orderBy("day")


def yearly_peak(records: DataFrame) -> DataFrame:
    """Per person and year the top-salary record (ties to the smallest id)."""
    keyed = with_name_keys(records)
    best = F.min_by(F.struct("record_id", "salary_cents"),
                    F.struct((-F.col("salary_cents")).alias("c"), F.col("record_id")))
    agg = keyed.groupBy("first_key", "last_key", "year").agg(
        best.alias("b"), F.count(F.lit(1)).alias("rows_in_year"))
    return agg.select("first_key", "last_key", F.col("year").cast("int").alias("year"),
                      F.col("b.record_id").alias("record_id"), F.col("b.salary_cents").alias("salary_cents"),
                      "rows_in_year")


def salary_changes(records: DataFrame) -> DataFrame:
    """Each person's yearly peak against the previous listed year's peak."""
    peaks = yearly_peak(records)
    w = Window.partitionBy("first_key", "last_key").orderBy("year")  # one row per year
    out = peaks.select("first_key", "last_key", "year", F.col("salary_cents").alias("peak_cents"),
                       F.lag("year").over(w).alias("previous_year"),
                       (F.col("salary_cents") - F.lag("salary_cents").over(w)).alias("change_cents"))
    return out.withColumn("change", format_change("change_cents"))


def career_summary(records: DataFrame) -> DataFrame:
    """One line per person: first and latest peak, percent change, namesake warning."""
    peaks = yearly_peak(records)
    agg = peaks.groupBy("first_key", "last_key").agg(
        F.min("year").alias("first_year"), F.min_by("salary_cents", "year").alias("first_cents"),
        F.max("year").alias("last_year"), F.max_by("salary_cents", "year").alias("last_cents"),
        F.count(F.lit(1)).alias("years"), F.sum("rows_in_year").alias("rows"))
    pct = F.when((F.col("first_cents") != 0) & (F.col("years") > 1),
                 (F.col("last_cents") - F.col("first_cents")).cast("double")
                 / F.col("first_cents").cast("double") * 100)
    agg = agg.withColumn("percent_change", pct).withColumn("ambiguous", F.col("rows") > F.col("years"))
    sign = F.when(F.col("percent_change") < 0, F.lit("−")).otherwise(F.lit("+"))
    percent = F.when(F.col("percent_change").isNotNull(), F.concat(
        F.lit(" ("), sign, F.format_string("%.1f", F.abs("percent_change")), F.lit("%)"))).otherwise(F.lit(""))
    once = F.format_string("Listed once, in %d, at %s.", F.col("first_year"), format_cents("first_cents"))
    several = F.concat(
        F.format_string("First listed in %d at %s; latest in %d at %s", F.col("first_year"),
                        format_cents("first_cents"), F.col("last_year"), format_cents("last_cents")),
        percent, F.lit("."))
    warn = F.when(F.col("ambiguous"), F.lit(
        " Some years have several entries; they may be different people with the same name.")
    ).otherwise(F.lit(""))
    summary = F.concat(F.when(F.col("years") == 1, once).otherwise(several), warn)
    return agg.select("first_key", "last_key", F.col("first_year").cast("int").alias("first_year"),
                      "first_cents", F.col("last_year").cast("int").alias("last_year"), "last_cents",
                      "years", "ambiguous", "percent_change", summary.alias("summary"))


def career_links(records: DataFrame) -> DataFrame:
    """Connected careers: same folded name and same employer or title group.

    The graph is reduced to its distinct (person, employer, title group)
    triples; each triple starts labelled with its smallest record id and
    labels spread to the minimum over every shared employer node and title
    node until nothing changes.  Each round is two aggregations and joins
    over the triples of the persons that changed in the round before,
    checkpointed so lineage stays short.  The result is a
    function of the graph only.
    """
    checkpoint_dir(records.sparkSession)
    keyed = with_name_keys(records).withColumn("tk", title_key("job_title"))
    person = ["first_key", "last_key"]
    node = person + ["employer", "tk"]
    moving = keyed.groupBy(*node).agg(F.min("record_id").alias("label")).checkpoint()
    settled = []
    while not moving.isEmpty():
        by_emp = moving.groupBy(*person, "employer").agg(F.min("label").alias("le"))
        by_title = (moving.where(F.col("tk") != "").groupBy(*person, "tk")
                    .agg(F.min("label").alias("lt")))
        new = F.least("label", "le", F.coalesce("lt", "label"))
        spread = (moving.join(by_emp, person + ["employer"]).join(by_title, person + ["tk"], "left")
                  .select(*node, new.alias("label"), (new != F.col("label")).alias("changed")))
        spread = spread.withColumn("changed", F.max("changed").over(Window.partitionBy(*person))).checkpoint()
        settled.append(spread.where("not changed").drop("changed"))
        moving = spread.where("changed").drop("changed")
    triples = reduce(DataFrame.union, settled, moving)
    labelled = keyed.join(triples, node).select("record_id", "year", F.col("label").alias("career_id"))
    size = labelled.groupBy("career_id").agg(
        F.count(F.lit(1)).alias("career_size"),
        (F.max("year") - F.min("year")).cast("int").alias("span_years"))
    return labelled.join(size, "career_id").select("record_id", "career_id", "career_size", "span_years")


def correction_suspects(records: DataFrame, max_cents: int = 1) -> DataFrame:
    """Records that look like republished corrections of each other, grouped.

    The records of one folded full name, employer (any case) and year are put
    in order of salary and parted wherever two neighbours differ by more than
    max_cents.  Every part of two or more records is a group, named by its
    smallest record id.
    """
    same = ["first_key", "last_key", "employer_key", "year"]
    by_salary = Window.partitionBy(*same).orderBy("salary_cents", "record_id")
    step = F.col("salary_cents") - F.lag("salary_cents").over(by_salary)
    keyed = with_name_keys(records).withColumn("employer_key", F.lower("employer"))
    parted = keyed.withColumn("parts", (step > max_cents).cast("int")).withColumn("part", F.coalesce(
        F.sum("parts").over(by_salary), F.lit(0)))
    part = Window.partitionBy(*same, "part")
    return parted.withColumns({"group_id": F.min("record_id").over(part), "records": F.count(F.lit(1)).over(part)}).where(
        F.col("records") > 1).select("record_id", "group_id", "records", F.col("year").cast("int").alias("year"),
                                     "salary_cents")


def employer_turnover(records: DataFrame) -> DataFrame:
    """Per employer and year, the people who stayed, moved in or out, or joined or left the list.

    Every person at an employer counts in that year (here) and in the next
    (before); the person's other employers of the two years tell a move from
    an entry or exit.
    """
    person = ["first_key", "last_key"]
    at = with_name_keys(records).where(F.col("year").isNotNull()).select(
        *person, "employer", F.col("year").cast("int").alias("year")).distinct()
    both = at.select("*", F.lit(True).alias("here"), F.lit(False).alias("before")).unionByName(
        at.select(*person, "employer", (F.col("year") + 1).alias("year"), F.lit(False).alias("here"),
                  F.lit(True).alias("before")))
    both = both.groupBy(*person, "employer", "year").agg(F.max("here").alias("here"), F.max("before").alias("before"))
    anywhere = Window.partitionBy(*person, "year")  # one row per employer of a person
    both = both.withColumns({"listed": F.max("here").over(anywhere), "was_listed": F.max("before").over(anywhere)})
    here, before, listed, was_listed = map(F.col, ("here", "before", "listed", "was_listed"))
    return both.groupBy("employer", "year").agg(
        F.count_if(here).alias("people"), F.count_if(here & before).alias("stayed"),
        F.count_if(here & ~before & was_listed).alias("moved_in"), F.count_if(here & ~was_listed).alias("newly_listed"),
        F.count_if(before & ~here & listed).alias("moved_out"), F.count_if(before & ~listed).alias("dropped"),
    ).where(F.col("people") > 0)


def payroll_growth(records: DataFrame) -> DataFrame:
    """What changed each year's total: raises of people who stayed, newcomers, and people who left the list.

    A year is compared with the latest earlier year that has records.  Each
    person's pay counts in its own year (now) and in the next one (before).
    """
    person = ["first_key", "last_key"]
    rows = with_name_keys(records).where(F.col("year").isNotNull()).withColumn("year", F.col("year").cast("int"))
    in_order = Window.orderBy("year")  # at most 10,000 years
    years = rows.select("year").distinct().select(
        "year", F.lag("year").over(in_order).alias("previous_year"), F.lead("year").over(in_order).alias("next_year"))
    pay = rows.groupBy(*person, "year").agg(F.coalesce(exact_sum("salary_cents"), F.lit(0)).cast("decimal(38,0)").alias("pay"))
    none = F.lit(None).cast("decimal(38,0)")
    both = pay.join(F.broadcast(years), "year").select(*person, F.inline(F.array(
        F.struct(F.col("year").alias("year"), F.col("pay").alias("now"), none.alias("before")),
        F.struct(F.col("next_year").alias("year"), none.alias("now"), F.col("pay").alias("before")))))
    both = both.where(F.col("year").isNotNull()).groupBy(*person, "year").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    stayed, joined, departed = now.isNotNull() & before.isNotNull(), before.isNull(), now.isNull()

    def total(cents: Column, of: Column) -> Column:
        return F.sum(F.when(of, cents).otherwise(0)).cast("decimal(38,0)")

    growth = both.groupBy("year").agg(
        total(now, now.isNotNull()).alias("total_cents"),
        F.count_if(stayed).alias("stayed"), (total(now, stayed) - total(before, stayed)).cast("decimal(38,0)").alias("raises_cents"),
        F.count_if(joined).alias("joined"), total(now, joined).alias("joined_cents"),
        F.count_if(departed).alias("departed"), total(before, departed).alias("departed_cents"))
    return growth.join(F.broadcast(years.drop("next_year")), "year").select(
        "year", "previous_year", *growth.columns[1:])


def employer_successions(records: DataFrame, min_people: int = 3) -> DataFrame:
    """For every employer that is no longer listed, the employer that took most of its people over, if any did.

    Those are the people of its last year who are listed in the year after.  A
    successor has at least min_people of them and more than half.
    """
    check_limit(min_people, low=1, high=None)
    person = ["first_key", "last_key"]
    at = with_name_keys(records).where(F.col("year").isNotNull() & F.col("employer").isNotNull()).select(
        *person, "employer", F.col("year").cast("int").alias("year")).distinct()
    last_years = at.groupBy("employer").agg(F.max("year").alias("last_year"))
    ended = last_years.join(F.broadcast(at.agg(F.max("year").alias("latest"))), F.col("last_year") < F.col("latest"))
    leavers = at.withColumnRenamed("year", "last_year").join(ended.drop("latest"), ["employer", "last_year"])
    # A person may go on at several employers; the first of them stands for the person.
    employers = Window.partitionBy(*person, "year")  # one row per employer of a person
    after = at.select(*person, (F.col("year") - 1).alias("last_year"), F.col("employer").alias("successor"),
                      (F.col("employer") == F.min("employer").over(employers)).alias("first"))
    moves = leavers.join(after, [*person, "last_year"], "left").groupBy("employer", "last_year", "successor").agg(
        F.count(F.lit(1)).alias("moved"), F.count_if("first").alias("listed"))
    stays_on = F.col("successor").isNotNull()
    best = F.min(F.when(stays_on, F.struct((-F.col("moved")).alias("minus"), F.col("successor"))))
    totals = moves.groupBy("employer", "last_year").agg(
        F.sum(F.when(stays_on, F.col("listed")).otherwise(F.col("moved"))).alias("people"),
        F.sum("listed").alias("listed_next"), best.alias("best"))
    moved = -F.col("best.minus")
    found = totals.withColumn("followed", F.coalesce((moved >= min_people) & (moved * 2 > F.col("listed_next")), F.lit(False)))
    found = found.withColumns({"successor": F.when(F.col("followed"), F.col("best.successor")),
                               "moved": F.when(F.col("followed"), moved).otherwise(0)})
    earlier = at.select(F.col("employer").alias("successor"), F.col("year").alias("last_year"), F.lit(True).alias("existed")).distinct()
    return found.join(earlier, ["successor", "last_year"], "left").select(
        "employer", "last_year", "people", "listed_next", "successor", F.col("moved").cast("bigint").alias("moved"),
        F.when(F.col("followed"), F.coalesce("existed", F.lit(False))).alias("existed"))


def search_suggestions(records: DataFrame, queries: DataFrame, max_distance: int = 2) -> DataFrame:
    """For searches that find nobody, the stored names spelled most like the typed one.

    A stored name is cut into max_distance + 1 pieces.  At most max_distance
    edits leave one piece whole and move it by no more than that many places,
    so only names that share such a piece are compared.
    """
    check_limit(max_distance, low=0, high=None)
    d, pieces = max_distance, max_distance + 1
    missed = name_candidates(queries).join(_found(records, queries), "query_id", "left_anti")
    missed = missed.select("query_id", fold_name(F.concat_ws(" ", "first", "last")).alias("typed")).distinct()
    people = with_name_keys(records).groupBy("first_key", "last_key").agg(
        F.count(F.lit(1)).alias("disclosures"), F.max("year").cast("int").alias("latest_year"))
    people = people.withColumn("stored", F.concat_ws(" ", "first_key", "last_key")).withColumn(
        "size", F.length("stored"))

    def piece(text: str, shift: str) -> str:
        start, end = f"size * i div {pieces}", f"size * (i + 1) div {pieces}"
        return f"substring({text}, cast({start} + {shift} + 1 as int), cast({end} - {start} as int))"

    filed = people.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(d)))).withColumn(
        "piece", F.expr(piece("stored", "0")))
    looked = (missed.select("typed").distinct()
              .withColumn("size", F.explode(F.sequence(F.greatest(F.length("typed") - d, F.lit(0)), F.length("typed") + d)))
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(d))))
              .withColumn("shift", F.explode(F.sequence(F.lit(-d), F.lit(d))))
              .where(F.expr(f"size * i div {pieces} + shift >= 0"))
              .withColumn("piece", F.expr(piece("typed", "shift"))).drop("shift").distinct())
    near = (looked.join(filed, ["size", "i", "piece"])
            .withColumn("distance", F.levenshtein("typed", "stored", d)).where(F.col("distance") >= 0)
            .select("typed", "first_key", "last_key", "distance", "disclosures", "latest_year").distinct())
    best = near.groupBy("typed").agg(F.min("distance").alias("distance"))
    return missed.join(near.join(best, ["typed", "distance"]), "typed").select(
        "query_id", "first_key", "last_key", "distance", "disclosures", "latest_year")


def search_alerts(before: DataFrame, after: DataFrame, queries: DataFrame) -> DataFrame:
    """For every name search, the disclosures of that name that a load added to the records.

    before and after are the records without and with the load, which gives new
    records ids above all earlier ones.  earlier is the number of records that
    the search found before.  The earlier records are counted by name where they
    lie, so only the new ones are moved.
    """
    last_id = before.agg(F.coalesce(F.max("record_id"), F.lit(0)).alias("m")).first()["m"]
    names = _searched_names(queries)
    keys = ["first_key", "last_key"]
    known = with_name_keys(before.groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("n")))
    earlier = names.join(known.select(*keys, "n"), keys).groupBy("query_id").agg(F.sum("n").alias("earlier"))
    new = with_name_keys(after.where(F.col("record_id") > last_id))
    return new.join(names.join(earlier, "query_id", "left"), keys).select(
        "query_id", "content_key", "first_name", "last_name", "job_title", "employer", "year", "salary_cents",
        F.coalesce("earlier", F.lit(0)).cast("bigint").alias("earlier"))


# Reference SQL (DuckDB) stating what the queries above return.
_PEAKS_SQL = f"""
with keyed as (
  select *, {fold_sql('first_name')} as first_key, {fold_sql('last_name')} as last_key from salary_records),
peaks as (
  select first_key, last_key, year, arg_min(record_id, (-salary_cents, record_id)) as record_id,
         max(salary_cents) as salary_cents, count(*) as rows_in_year
  from keyed group by first_key, last_key, year)
"""

YEARLY_PEAK_SQL = _PEAKS_SQL + "select * from peaks"

SALARY_CHANGES_SQL = _PEAKS_SQL + """
, ch as (
  select first_key, last_key, year, salary_cents as peak_cents,
         lag(year) over w as previous_year, salary_cents - lag(salary_cents) over w as change_cents
  from peaks window w as (partition by first_key, last_key order by year))
select *, case when change_cents is null then '—'
               when change_cents = 0 then '$0.00'
               when change_cents > 0 then '+$' || format('{:,}', change_cents // 100) || '.'
                    || lpad((change_cents % 100)::varchar, 2, '0')
               else '−$' || format('{:,}', (-change_cents) // 100) || '.'
                    || lpad(((-change_cents) % 100)::varchar, 2, '0') end as change
from ch
"""

PERSON_HISTORY_SQL = f"""
with first as (select first_name, last_name from salary_records order by record_id limit 1)
select (row_number() over (order by year desc, salary_cents desc, record_id))::int as position, record_id,
       s.first_name, s.last_name, job_title, employer, year, salary_cents,
       (salary_cents // 100)::varchar || '.' || lpad((salary_cents % 100)::varchar, 2, '0') as salary
from salary_records s, first f
where {fold_sql('s.first_name')} = {fold_sql('f.first_name')} and {fold_sql('s.last_name')} = {fold_sql('f.last_name')}
"""

SEARCH_BY_NAME_SQL = f"""
with first as (select last_name from salary_records order by record_id limit 1)
select min(s.first_name) as first_name, min(s.last_name) as last_name, employer,
       min(year) as first_year, max(year) as last_year, count(*) as disclosures
from salary_records s, first f
where {fold_sql('s.last_name')} = {fold_sql('f.last_name')}
group by {fold_sql('s.last_name')}, {fold_sql('s.first_name')}, employer
order by last_year desc, first_name, employer limit 20
"""

CORRECTION_SUSPECTS_SQL = f"""
with k as (
  select record_id, year, salary_cents,
         concat_ws('|', {fold_sql('first_name')}, {fold_sql('last_name')}, lower(employer), year) as same
  from salary_records),
s as (select *, salary_cents - lag(salary_cents) over (partition by same order by salary_cents, record_id) as step from k),
p as (select *, count(*) filter (step > 1) over (partition by same order by salary_cents, record_id) as part from s),
g as (select same, part, min(record_id) as group_id, count(*) as records from p group by same, part having count(*) > 1)
select record_id, group_id, records, year, salary_cents from p join g using (same, part)
"""

# Unicode white space as an RE2 class (DuckDB's \s is ASCII-only).
_WS_RE2 = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

NAME_CANDIDATES_SQL = f"""
with q as (select query_id, regexp_replace(typed, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') as t from name_queries),
comma as (
  select query_id, 1 as cut,
         regexp_replace(parts[2], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') as first,
         regexp_replace(parts[1], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') as last
  from (select query_id, string_split(t, ',') as parts from q where contains(t, ','))),
words as (
  select query_id,
         list_slice(list_filter(regexp_split_to_array(t, '{_WS_RE2}+'), lambda w: w <> ''), 1, 4) as w
  from q where not contains(t, ',')),
cuts as (select query_id, unnest(range(1, len(w))) as i, w from words where len(w) >= 2)
select query_id, i::int as cut, array_to_string(list_slice(w, 1, i), ' ') as first,
       array_to_string(list_slice(w, i + 1, 4), ' ') as last from cuts
union all
select query_id, cut, first, last from comma where coalesce(first, '') <> '' and coalesce(last, '') <> ''
"""

_MATCHES_SQL = f"""
with cands as ({NAME_CANDIDATES_SQL}),
keys as (select distinct query_id, {fold_sql('first')} as fk, {fold_sql('last')} as lk from cands),
m as (
  select distinct k.query_id, r.record_id, r.first_name, r.last_name, r.job_title, r.employer, r.year,
         r.salary_cents
  from keys k join salary_records r
    on {fold_sql('r.first_name')} = k.fk and {fold_sql('r.last_name')} = k.lk)
"""

SEARCH_PEOPLE_SQL = _MATCHES_SQL + """
, peaks as (select query_id, year, max(salary_cents) as peak from m group by query_id, year),
ch as (select query_id, year, peak - lag(peak) over (partition by query_id order by year) as change_cents
       from peaks)
select m.query_id, m.record_id, m.first_name, m.last_name, m.job_title, m.employer, m.year, m.salary_cents,
       ch.change_cents
from m join ch using (query_id, year)
"""

SEARCH_HIT_RATE_SQL = _MATCHES_SQL + """
, usable as (select distinct query_id from cands),
hits as (select distinct query_id from m),
q as (
  select cast(timezone('UTC', asked_at) as date) as day, u.query_id is not null as usable,
         h.query_id is not null as hit
  from name_queries n left join usable u using (query_id) left join hits h using (query_id))
select day, count(*) as searches, count(*) filter (where not usable) as unusable,
       count(*) filter (where hit) as hits,
       count(*) - count(*) filter (where not usable) - count(*) filter (where hit) as misses
from q group by day
"""

EMPLOYER_TURNOVER_SQL = f"""
with a as (
  select distinct {fold_sql('first_name')} as f, {fold_sql('last_name')} as l, employer, year from salary_records),
now as (
  select employer, year, count(*) as people,
         count(*) filter (where exists (
           from a b where b.f = a.f and b.l = a.l and b.year = a.year - 1 and b.employer = a.employer)) as stayed,
         count(*) filter (where not exists (from a b where b.f = a.f and b.l = a.l and b.year = a.year - 1)) as new
  from a group by employer, year),
gone as (
  select employer, year + 1 as year,
         count(*) filter (where exists (from a b where b.f = a.f and b.l = a.l and b.year = a.year + 1)) as moved_out,
         count(*) filter (where not exists (from a b where b.f = a.f and b.l = a.l and b.year = a.year + 1)) as dropped
  from a where not exists (
    from a b where b.f = a.f and b.l = a.l and b.year = a.year + 1 and b.employer = a.employer)
  group by employer, year)
select employer, year, people, stayed, people - stayed - new as moved_in, new as newly_listed,
       coalesce(moved_out, 0) as moved_out, coalesce(dropped, 0) as dropped
from now left join gone using (employer, year)
"""

PAYROLL_GROWTH_SQL = f"""
with pay as (
  select {fold_sql('first_name')} as f, {fold_sql('last_name')} as l, year, sum(salary_cents) as pay
  from salary_records group by all),
years as (select year, lag(year) over (order by year) as previous_year from (select distinct year from pay)),
now as (
  select y.year, sum(n.pay) as total_cents, count(b.pay) as stayed,
         coalesce(sum(n.pay - b.pay), 0) as raises_cents, count(*) - count(b.pay) as joined,
         coalesce(sum(n.pay) filter (where b.pay is null), 0) as joined_cents
  from years y join pay n using (year) left join pay b on b.year = y.previous_year and b.f = n.f and b.l = n.l
  group by y.year),
gone as (
  select y.year, count(*) as departed, sum(b.pay) as departed_cents
  from years y join pay b on b.year = y.previous_year
  where not exists (from pay n where n.year = y.year and n.f = b.f and n.l = b.l) group by y.year)
select year, previous_year, total_cents, stayed, raises_cents, joined, joined_cents,
       coalesce(departed, 0) as departed, coalesce(departed_cents, 0) as departed_cents
from years join now using (year) left join gone using (year)
"""

EMPLOYER_SUCCESSIONS_SQL = f"""
with a as (
  select distinct {fold_sql('first_name')} as f, {fold_sql('last_name')} as l, employer, year from salary_records),
ended as (
  select employer, max(year) as last_year from a group by employer having max(year) < (select max(year) from a)),
people as (select a.* from a join ended e on e.employer = a.employer and e.last_year = a.year),
listed as (
  select p.employer, count(*) as people,
         count(*) filter (where exists (from a where a.f = p.f and a.l = p.l and a.year = p.year + 1)) as listed_next
  from people p group by p.employer),
moves as (
  select p.employer, a.employer as successor, count(*) as moved
  from people p join a on a.f = p.f and a.l = p.l and a.year = p.year + 1 group by p.employer, a.employer
  qualify row_number() over (partition by p.employer order by moved desc, successor) = 1)
select e.employer, e.last_year, people, listed_next, successor, coalesce(moved, 0) as moved,
       case when successor is not null
            then exists (from a where a.employer = m.successor and a.year = e.last_year) end as existed
from ended e join listed l using (employer)
     left join moves m on m.employer = e.employer and m.moved >= 3 and 2 * m.moved > l.listed_next
"""

SEARCH_SUGGESTIONS_SQL = _MATCHES_SQL + """
, missed as (select distinct query_id, fk || ' ' || lk as typed from keys where query_id not in (select query_id from m)),
people as (
  select """ + f"{fold_sql('first_name')} as first_key, {fold_sql('last_name')} as last_key" + """,
         count(*) as disclosures, max(year) as latest_year
  from salary_records group by all),
near as (
  select query_id, first_key, last_key, levenshtein(typed, first_key || ' ' || last_key) as distance, disclosures,
         latest_year
  from missed cross join people where abs(len(typed) - len(first_key) - len(last_key) - 1) <= 2)
select * from near where distance <= 2
qualify distance = min(distance) over (partition by query_id)
"""
