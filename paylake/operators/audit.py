"""Health checks of the stored tables: constraints, provenance, run ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_text, short_error

HEX64 = "^[0-9a-f]{64}$"
RUN_STATUSES = ("running", "succeeded", "partial", "failed")
RESOURCE_STATUSES = ("loaded", "unchanged", "failed")
SOURCE_KINDS = ("csv", "ckan")


def _flag(holds):
    """Count rows where a rule does not hold; an unknown (null) check counts as broken."""
    return F.count_if(F.coalesce(~holds, F.lit(True)))


def _rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    counts = df.agg(*[_flag(c).alias(name) for name, c in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))


def _duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose key occurs more than once (one-row frame)."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("v"))


def constraint_audit(records: DataFrame, sources: DataFrame, runs: DataFrame,
                     resources: DataFrame, state: DataFrame) -> DataFrame:
    """One row per (table, rule) with the number of rows breaking it (0 included)."""
    def blank(c):
        return normalize_text(c) == ""

    rec = _rules(records, "salary_records", {
        "blank_first_name": ~blank("first_name"),
        "blank_last_name": ~blank("last_name"),
        "blank_employer": ~blank("employer"),
        "year_range": F.col("year").between(0, 9999),
        "negative_salary": F.col("salary_cents") >= 0,
        "bad_content_key": F.col("content_key").rlike(HEX64),
        "last_seen_before_created": F.col("last_seen_at") >= F.col("created_at"),
    })
    dup_keys = _duplicate_rows(records, ["content_key"]).select(
        F.lit("salary_records").alias("table_name"), F.lit("duplicate_content_key").alias("rule"),
        F.col("v").alias("violations"))

    rec_ids = records.select("record_id").distinct()
    orphans = sources.join(rec_ids, "record_id", "left_anti").agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("record_sources").alias("table_name"), F.lit("orphan_record").alias("rule"),
        F.col("v").cast("bigint").alias("violations"))
    dup_links = _duplicate_rows(sources, ["record_id", "resource_id"]).select(
        F.lit("record_sources").alias("table_name"), F.lit("duplicate_link").alias("rule"),
        F.col("v").alias("violations"))
    src = _rules(sources, "record_sources", {"last_before_first": F.col("last_seen_at") >= F.col("first_seen_at")})

    run_counts = ["resources_total", "resources_loaded", "resources_unchanged", "resources_failed"]
    run = _rules(runs, "sync_runs", {
        "bad_status": F.col("status").isin(*RUN_STATUSES),
        "running_mismatch": (F.col("status") == "running") == F.col("finished_at").isNull(),
        "finished_before_started": F.col("finished_at").isNull() | (F.col("finished_at") >= F.col("started_at")),
        "negative_count": ~F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in run_counts]),
    })
    res_counts = ["rows_fetched", "rows_valid", "rows_rejected", "rows_inserted", "rows_refreshed"]
    run_ids = runs.select("run_id").distinct()
    orphan_runs = resources.join(run_ids, "run_id", "left_anti").agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("run_resources").alias("table_name"), F.lit("orphan_run").alias("rule"),
        F.col("v").cast("bigint").alias("violations"))
    res = _rules(resources, "run_resources", {
        "bad_status": F.col("status").isin(*RESOURCE_STATUSES),
        "failed_error_mismatch": (F.col("status") == "failed") == F.col("error_message").isNotNull(),
        "finished_before_started": F.col("finished_at") >= F.col("started_at"),
        "negative_count": ~F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in res_counts]),
    })
    st = _rules(state, "source_state", {
        "bad_kind": F.col("source_kind").isin(*SOURCE_KINDS),
        "bad_hash": F.col("content_sha256").isNull() | F.col("content_sha256").rlike(HEX64),
        "negative_row_count": F.col("last_row_count").isNull() | (F.col("last_row_count") >= 0),
    })
    parts = [rec, dup_keys, orphans, dup_links, src, run, orphan_runs, res, st]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_overlap(sources: DataFrame, records: DataFrame) -> DataFrame:
    """Per resource: linked records, those shared with other resources, orphan links."""
    links = sources.select("record_id", "resource_id").distinct()
    per_record = links.groupBy("record_id").agg(F.count(F.lit(1)).alias("resources"))
    known = records.select("record_id").distinct().withColumn("known", F.lit(True))
    tagged = links.join(per_record, "record_id").join(known, "record_id", "left")
    agg = tagged.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("resources") > 1).alias("shared"),
        F.count_if(F.col("known").isNull()).alias("orphan_links"))
    return agg.select("resource_id", "records", "shared",
                      (F.col("records") - F.col("shared")).alias("only_here"), "orphan_links")


def withdrawn_disclosures(links: DataFrame, records: DataFrame, judged: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored disclosures that their source no longer publishes.

    judged names the sources that could be read and have rows (resource_id);
    valid has their typed rows.  replacements counts the source's new rows of
    the same person, employer and year: above 0 the disclosure was corrected,
    at 0 withdrawn.  elsewhere tells whether another source still has it.
    """
    same = {"p_first": F.lower("first_name"), "p_last": F.lower("last_name"), "p_employer": F.lower("employer")}
    known = records.select("record_id", "content_key", "year", *(c.alias(n) for n, c in same.items()))
    linked = links.select("record_id", "resource_id").distinct().join(judged, "resource_id", "left_semi")
    published = valid.select("resource_id", "content_key").distinct()
    gone = linked.join(known, "record_id").join(published, ["resource_id", "content_key"], "left_anti")
    group = ["resource_id", "year", *same]
    new = (valid.select("resource_id", "content_key", "year", *(c.alias(n) for n, c in same.items())).distinct()
           .join(records.select("content_key"), "content_key", "left_anti")
           .groupBy(*group).agg(F.count(F.lit(1)).alias("replacements")))
    still = published.select("content_key").distinct().withColumn("elsewhere", F.lit(True))
    return gone.join(new, group, "left").join(still, "content_key", "left").select(
        "record_id", "resource_id", F.coalesce("replacements", F.lit(0)).cast("bigint").alias("replacements"),
        F.coalesce("elsewhere", F.lit(False)).alias("elsewhere"))


def first_source(sources: DataFrame) -> DataFrame:
    """The first resource of each linked record by (first_seen_at, resource_id)."""
    first = F.min_by(F.struct("resource_id", "first_seen_at"), F.struct("first_seen_at", "resource_id"))
    agg = sources.groupBy("record_id").agg(first.alias("f"))
    return agg.select("record_id", F.col("f.resource_id").alias("resource_id"),
                      F.col("f.first_seen_at").alias("first_seen_at"))


def sync_ledger_report(runs: DataFrame, resources: DataFrame) -> DataFrame:
    """Per run: ledger counts by status, the derived status, and whether the run row agrees."""
    ledger = resources.dropDuplicates(["run_id", "resource_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "unchanged").alias("unchanged"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    joined = runs.join(ledger, "run_id", "left").fillna(0, ["total", "loaded", "unchanged", "failed"])
    derived = (F.when(F.col("finished_at").isNull(), F.lit("running"))
               .when(F.col("failed") == 0, F.lit("succeeded"))
               .when(F.col("loaded") + F.col("unchanged") > 0, F.lit("partial"))
               .otherwise(F.lit("failed")))
    joined = joined.withColumn("derived_status", derived)
    agree = ((F.col("derived_status") != "running")
             & F.col("status").eqNullSafe(F.col("derived_status"))
             & F.col("resources_total").eqNullSafe(F.col("total").cast("int"))
             & F.col("resources_loaded").eqNullSafe(F.col("loaded").cast("int"))
             & F.col("resources_unchanged").eqNullSafe(F.col("unchanged").cast("int"))
             & F.col("resources_failed").eqNullSafe(F.col("failed").cast("int")))
    return joined.select("run_id", F.col("total").cast("bigint").alias("total"),
                         F.col("loaded").cast("bigint").alias("loaded"),
                         F.col("unchanged").cast("bigint").alias("unchanged"),
                         F.col("failed").cast("bigint").alias("failed"), "derived_status",
                         F.coalesce(agree, F.lit(False)).alias("consistent"))


def failing_sources(resources: DataFrame, runs: DataFrame) -> DataFrame:
    """Resources with failed loads: count, current failure streak, latest error."""
    rows = resources.join(runs.select("run_id").distinct(), "run_id", "left_semi")
    order = F.struct("started_at", "run_id")
    last_ok = rows.where(F.col("status") != "failed").groupBy("resource_id").agg(
        F.max(order).alias("last_ok"))
    failed = rows.where(F.col("status") == "failed").join(last_ok, "resource_id", "left")
    agg = failed.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("last_ok").isNull() | (order > F.col("last_ok"))).alias("streak"),
        F.max_by(F.struct("error_message", "started_at"), order).alias("latest"))
    return agg.select("resource_id", "failures", F.col("streak").cast("bigint").alias("streak"),
                      short_error(F.col("latest.error_message")).alias("last_error"),
                      F.col("latest.started_at").alias("last_failed_at"))


def stale_sources(state: DataFrame, csv_files: DataFrame, api_versions: DataFrame,
                  as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Stored sources no longer landed, or not synced within the last days."""
    landed = csv_files.select("resource_id").unionByName(api_versions.select("resource_id")).distinct()
    landed = landed.withColumn("landed", F.lit(True))
    cutoff = F.lit(as_of) - F.make_dt_interval(F.lit(days))
    joined = state.join(landed, "resource_id", "left")
    reason = (F.when(F.col("landed").isNull(), F.lit("not_landed"))
              .when(F.col("last_successful_sync").isNull() | (F.col("last_successful_sync") < cutoff),
                    F.lit("stale")))
    return joined.select("resource_id", reason.alias("reason"), "last_successful_sync").where(
        F.col("reason").isNotNull())


# Reference SQL (DuckDB) stating what the queries above return.
FIRST_SOURCE_SQL = """
select record_id, arg_min(resource_id, (first_seen_at, resource_id)) as resource_id,
       min(first_seen_at) as first_seen_at
from record_sources group by record_id
"""

SOURCE_OVERLAP_SQL = """
with links as (select distinct record_id, resource_id from record_sources),
per as (select record_id, count(*) as n from links group by record_id)
select l.resource_id, count(*) as records, count(*) filter (where per.n > 1) as shared,
       count(*) filter (where per.n = 1) as only_here,
       count(*) filter (where not exists (select 1 from salary_records r where r.record_id = l.record_id))
         as orphan_links
from links l join per using (record_id) group by l.resource_id
"""

SYNC_LEDGER_REPORT_SQL = """
with l as (
  select run_id, count(*) as total, count(*) filter (where status = 'loaded') as loaded,
         count(*) filter (where status = 'unchanged') as unchanged,
         count(*) filter (where status = 'failed') as failed
  from (select distinct run_id, resource_id, status from run_resources) group by run_id),
j as (
  select r.*, coalesce(l.total, 0) as total, coalesce(l.loaded, 0) as loaded,
         coalesce(l.unchanged, 0) as unchanged, coalesce(l.failed, 0) as failed
  from sync_runs r left join l using (run_id)),
d as (
  select *, case when finished_at is null then 'running' when failed = 0 then 'succeeded'
                 when loaded + unchanged > 0 then 'partial' else 'failed' end as derived_status from j)
select run_id, total, loaded, unchanged, failed, derived_status,
       coalesce(derived_status <> 'running' and status is not distinct from derived_status
                and resources_total is not distinct from total
                and resources_loaded is not distinct from loaded
                and resources_unchanged is not distinct from unchanged
                and resources_failed is not distinct from failed, false) as consistent
from d
"""

FAILING_SOURCES_SQL = """
with rows as (select * from run_resources where run_id in (select run_id from sync_runs)),
ok as (select resource_id, max((started_at, run_id)) as last_ok from rows where status <> 'failed'
       group by resource_id),
f as (select rows.*, ok.last_ok from rows left join ok using (resource_id) where status = 'failed')
select resource_id, count(*) as failures,
       count(*) filter (where last_ok is null or (started_at, run_id) > last_ok) as streak,
       left(trim(regexp_replace(arg_max(error_message, (started_at, run_id)), '\\s+', ' ', 'g')), 500)
         as last_error,
       arg_max(started_at, (started_at, run_id)) as last_failed_at
from f group by resource_id
"""

STALE_SOURCES_SQL = """
with landed as (select resource_id from csv_files union select resource_id from api_versions),
now as (select max(fetched_at) as as_of from (select fetched_at from csv_files union all
                                               select fetched_at from api_versions))
select s.resource_id,
       case when l.resource_id is null then 'not_landed' else 'stale' end as reason,
       s.last_successful_sync
from source_state s left join landed l using (resource_id), now
where l.resource_id is null or s.last_successful_sync is null
      or s.last_successful_sync < now.as_of - interval 30 days
"""

_WS_RE2 = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _blank_sql(c: str) -> str:
    return f"coalesce(trim(regexp_replace({c}, '{_WS_RE2}+', ' ', 'g')), '') = ''"


def _broken(table: str, source: str, rules: dict) -> str:
    """One SELECT per rule: rows where the rule does not hold (unknown counts as broken)."""
    return "\nunion all\n".join(
        f"select '{table}' as table_name, '{rule}' as rule, "
        f"count(*) filter (where coalesce(not ({holds}), true)) as violations from {source}"
        for rule, holds in rules.items())


CONSTRAINT_AUDIT_SQL = "\nunion all\n".join([
    _broken("salary_records", "salary_records", {
        "blank_first_name": f"not ({_blank_sql('first_name')})",
        "blank_last_name": f"not ({_blank_sql('last_name')})",
        "blank_employer": f"not ({_blank_sql('employer')})",
        "year_range": "year between 0 and 9999",
        "negative_salary": "salary_cents >= 0",
        "bad_content_key": "regexp_full_match(content_key, '[0-9a-f]{64}')",
        "last_seen_before_created": "last_seen_at >= created_at"}),
    """select 'salary_records', 'duplicate_content_key', coalesce(sum(n) filter (where n > 1), 0)
       from (select count(*) as n from salary_records group by content_key)""",
    """select 'record_sources', 'orphan_record', count(*) from record_sources s
       where not exists (select 1 from salary_records r where r.record_id = s.record_id)""",
    """select 'record_sources', 'duplicate_link', coalesce(sum(n) filter (where n > 1), 0)
       from (select count(*) as n from record_sources group by record_id, resource_id)""",
    _broken("record_sources", "record_sources", {"last_before_first": "last_seen_at >= first_seen_at"}),
    _broken("sync_runs", "sync_runs", {
        "bad_status": "status in ('running', 'succeeded', 'partial', 'failed')",
        "running_mismatch": "(status = 'running') = (finished_at is null)",
        "finished_before_started": "finished_at is null or finished_at >= started_at",
        "negative_count": "not (coalesce(resources_total < 0, false) or coalesce(resources_loaded < 0, false) "
                          "or coalesce(resources_unchanged < 0, false) or coalesce(resources_failed < 0, false))"}),
    """select 'run_resources', 'orphan_run', count(*) from run_resources r
       where not exists (select 1 from sync_runs s where s.run_id = r.run_id)""",
    _broken("run_resources", "run_resources", {
        "bad_status": "status in ('loaded', 'unchanged', 'failed')",
        "failed_error_mismatch": "(status = 'failed') = (error_message is not null)",
        "finished_before_started": "finished_at >= started_at",
        "negative_count": "not (coalesce(rows_fetched < 0, false) or coalesce(rows_valid < 0, false) "
                          "or coalesce(rows_rejected < 0, false) or coalesce(rows_inserted < 0, false) "
                          "or coalesce(rows_refreshed < 0, false))"}),
    _broken("source_state", "source_state", {
        "bad_kind": "source_kind in ('csv', 'ckan')",
        "bad_hash": "content_sha256 is null or regexp_full_match(content_sha256, '[0-9a-f]{64}')",
        "negative_row_count": "last_row_count is null or last_row_count >= 0"}),
])
