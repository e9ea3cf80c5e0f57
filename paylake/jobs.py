"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

tables_dir is a folder holding one Parquet dataset per table, or a lake, which
is read as its last commit left it.  Jobs with
parameters use the documented defaults, and take data-dependent parameters
(a year, a name) from the tables themselves, so every job's work grows with
the data it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .lake import SEARCH_TABLE, Lake, open_tables
from .operators import audit, catalog, merge, people, ratelimit, records, serving, titles, validate
from .plans import daily, export, publish, refresh, sync
from .session import checkpoint_dir, fresh_dir
from .sources import csv_landing, datastore, links
from .streaming import rate_audit_stream as ras
from .streaming import sync_stream as ss
from .tables import Tables


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_tables(spark, tables_dir).salary_records


def _searchable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records for a name search: a lake's search table unless a later load has outdated it."""
    lake = Lake(spark, tables_dir)
    return lake.read(SEARCH_TABLE) if lake.is_current(SEARCH_TABLE, "salary_records") else _records(spark, tables_dir)


def latest_year(recs: DataFrame) -> int:
    """The newest year present (one small aggregate)."""
    row = recs.agg(F.max("year").alias("y")).first()
    if row is None or row["y"] is None:
        raise ValueError("no records")
    return int(row["y"])


def sample_person(recs: DataFrame) -> tuple[str, str]:
    """(first, last) of the earliest stored record, used as a search example."""
    row = recs.orderBy("record_id").select("first_name", "last_name").first()
    if row is None:
        raise ValueError("no records")
    return row["first_name"], row["last_name"]


def landing_time(t: Tables) -> dt.datetime:
    """The latest landing timestamp, the natural 'now' of a load."""
    a = t.csv_files.select("fetched_at").unionByName(t.api_versions.select("fetched_at"))
    row = a.agg(F.max("fetched_at").alias("m")).first()
    return row["m"]


# --- stored records ---------------------------------------------------------

def count_records(spark, tables_dir):
    return records.count_records(_records(spark, tables_dir))


def yearly_summary(spark, tables_dir):
    return records.yearly_summary(_records(spark, tables_dir))


def listed_years(spark, tables_dir):
    return records.listed_years(_records(spark, tables_dir))


def employer_year_summary(spark, tables_dir):
    return records.employer_year_summary(_records(spark, tables_dir))


def summary_lines(spark, tables_dir):
    return records.summary_lines(_records(spark, tables_dir))


def chart_years(spark, tables_dir):
    return records.chart_years(_records(spark, tables_dir))


def overview(spark, tables_dir):
    return records.overview(_records(spark, tables_dir))


def top_salaries(spark, tables_dir):
    recs = _records(spark, tables_dir)
    return records.top_salaries(recs, latest_year(recs), 10)


def top_salaries_by_year(spark, tables_dir):
    return records.top_salaries_by_year(_records(spark, tables_dir), 100)


def top_earners(spark, tables_dir):
    recs = _records(spark, tables_dir)
    return records.top_earners(recs, latest_year(recs), None, 5)


def find_employers(spark, tables_dir):
    return records.find_employers(_records(spark, tables_dir), "City")


def approx_people_by_year(spark, tables_dir):
    return records.approx_people_by_year(_records(spark, tables_dir))


def salary_quantiles_by_year(spark, tables_dir):
    return records.salary_quantiles_by_year(_records(spark, tables_dir))


def salary_bands_by_year(spark, tables_dir):
    return records.salary_bands_by_year(_records(spark, tables_dir))


def content_key_recheck(spark, tables_dir):
    return records.content_key_recheck(_records(spark, tables_dir))


# --- titles -----------------------------------------------------------------

def title_key_map(spark, tables_dir):
    return titles.title_key_map(_records(spark, tables_dir))


def top_job_titles(spark, tables_dir):
    return titles.top_job_titles(_records(spark, tables_dir), 10)


def chart_titles(spark, tables_dir):
    return titles.chart_titles(_records(spark, tables_dir), 10)


def title_groups_by_year(spark, tables_dir):
    return titles.title_groups_by_year(_records(spark, tables_dir))


def employer_title_mix(spark, tables_dir):
    return titles.employer_title_mix(_records(spark, tables_dir))


def heavy_title_groups(spark, tables_dir):
    return titles.heavy_title_groups(_records(spark, tables_dir), 100)


def pay_gap_by_title(spark, tables_dir):
    return titles.pay_gap_by_title(_records(spark, tables_dir))


def threshold_creep(spark, tables_dir):
    return titles.threshold_creep(_records(spark, tables_dir))


def unusual_salaries(spark, tables_dir):
    return titles.unusual_salaries(_records(spark, tables_dir))


# --- people -----------------------------------------------------------------

def person_history(spark, tables_dir):
    recs = _records(spark, tables_dir)
    first, last = sample_person(recs)
    return people.person_history(_searchable(spark, tables_dir), first, last)


def search_by_name(spark, tables_dir):
    recs = _records(spark, tables_dir)
    _, last = sample_person(recs)
    return people.search_by_name(_searchable(spark, tables_dir), last)


def name_candidates(spark, tables_dir):
    return people.name_candidates(open_tables(spark, tables_dir).name_queries)


def search_people(spark, tables_dir):
    return people.search_people(_searchable(spark, tables_dir), open_tables(spark, tables_dir).name_queries)


def search_hit_rate(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return people.search_hit_rate(t.salary_records, t.name_queries)


def yearly_peak(spark, tables_dir):
    return people.yearly_peak(_records(spark, tables_dir))


def salary_changes(spark, tables_dir):
    return people.salary_changes(_records(spark, tables_dir))


def career_summary(spark, tables_dir):
    return people.career_summary(_records(spark, tables_dir))


def correction_suspects(spark, tables_dir):
    return people.correction_suspects(_records(spark, tables_dir))


def employer_turnover(spark, tables_dir):
    return people.employer_turnover(_records(spark, tables_dir))


def payroll_growth(spark, tables_dir):
    return people.payroll_growth(_records(spark, tables_dir))


def search_suggestions(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return people.search_suggestions(t.salary_records, t.name_queries)


def search_alerts(spark, tables_dir):
    lake = _lake(spark, tables_dir, "alerts")
    t = open_tables(spark, tables_dir)
    before = lake.read("salary_records")
    sync.run_sync(t, lake, landing_time(t), sync.next_run_id(lake))
    return people.search_alerts(before, lake.read("salary_records"), t.name_queries)


def career_links(spark, tables_dir):
    return people.career_links(_records(spark, tables_dir))


# --- serving tables ---------------------------------------------------------

def people_ordered(spark, tables_dir):
    return serving.people_ordered(_records(spark, tables_dir))


def people_strings(spark, tables_dir):
    return serving.people_strings(serving.keyed_people(_records(spark, tables_dir)))


def people_index(spark, tables_dir):
    keyed = serving.keyed_people(_records(spark, tables_dir))
    index = serving.people_index(keyed, serving.people_strings(keyed))
    return _stored(spark, tables_dir, "people_index", index, partition_by=["shard"])


def shard_lookup(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    keyed = serving.keyed_people(t.salary_records)
    strings = serving.people_strings(keyed)
    return serving.shard_lookup(serving.people_index(keyed, strings), strings, t.name_queries)


def serving_json(spark, tables_dir):
    return publish.write_documents(_records(spark, tables_dir), fresh_dir(spark, "documents"),
                                   dt.datetime.now(dt.timezone.utc))


def shard_budget(spark, tables_dir):
    ordered = serving.ordered_people(_records(spark, tables_dir))
    strings = serving.people_strings(ordered)
    checkpoint_dir(spark)
    sizes = serving.shard_sizes(serving.people_index(ordered, strings), strings).checkpoint()
    publish.check_budget(sizes)
    return sizes


# --- audits -----------------------------------------------------------------

def constraint_audit(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return audit.constraint_audit(t.salary_records, t.record_sources, t.sync_runs, t.run_resources,
                                  t.source_state)


def withdrawn_disclosures(spark, tables_dir):
    t, csv_checks, page_checks, judged = _landing(spark, tables_dir)
    sources = csv_checks.where("ok and data_rows > 0").select("resource_id").unionByName(
        page_checks.where("ok and records > 0").select("resource_id"))
    return audit.withdrawn_disclosures(t.record_sources, t.salary_records, sources, validate.valid_rows(judged))


def source_overlap(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return audit.source_overlap(t.record_sources, t.salary_records)


def first_source(spark, tables_dir):
    return audit.first_source(open_tables(spark, tables_dir).record_sources)


def sync_ledger_report(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return audit.sync_ledger_report(t.sync_runs, t.run_resources)


def failing_sources(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return audit.failing_sources(t.run_resources, t.sync_runs)


def stale_sources(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return audit.stale_sources(t.source_state, t.csv_files, t.api_versions, landing_time(t), 30)


# --- request log ------------------------------------------------------------

def rate_audit(spark, tables_dir):
    return ratelimit.rate_audit(open_tables(spark, tables_dir).api_requests)


def rate_limit_report(spark, tables_dir):
    return ratelimit.rate_limit_report(open_tables(spark, tables_dir).api_requests)


# --- landed sources and validation ------------------------------------------

def _landing(spark, tables_dir, stage=True):
    t = open_tables(spark, tables_dir)
    csv_checks = csv_landing.csv_file_checks(t.csv_files, t.csv_rows)
    page_checks = datastore.api_page_checks(t.api_pages)
    raw = validate.raw_rows(t.csv_files, t.csv_rows, t.api_pages, csv_checks, page_checks)
    return t, csv_checks, page_checks, validate.judge(raw, stage)


def csv_file_checks(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return csv_landing.csv_file_checks(t.csv_files, t.csv_rows)


def csv_header_map(spark, tables_dir):
    return csv_landing.csv_header_map(open_tables(spark, tables_dir).csv_files)


def api_page_checks(spark, tables_dir):
    return datastore.api_page_checks(open_tables(spark, tables_dir).api_pages).drop("last_offset")


def api_records(spark, tables_dir):
    pages = open_tables(spark, tables_dir).api_pages
    return datastore.api_records(pages, datastore.api_page_checks(pages))


def content_fingerprints(spark, tables_dir):
    pages = open_tables(spark, tables_dir).api_pages
    return datastore.content_fingerprints(pages, datastore.api_page_checks(pages))


def resource_versions(spark, tables_dir):
    return datastore.resource_versions(open_tables(spark, tables_dir).api_versions)


def _judged(spark, tables_dir):
    """The landed rows with their verdicts, written once: the valid ones await the merge, the others are in quarantine."""
    judged = _landing(spark, tables_dir, stage=False)[3]
    return _stored(spark, tables_dir, "judged_rows", judged)


def validate_rows(spark, tables_dir):
    return validate.valid_rows(_judged(spark, tables_dir))


def rejected_rows(spark, tables_dir):
    return validate.rejected_rows(_judged(spark, tables_dir))


def rejection_summary(spark, tables_dir):
    _, csv_checks, page_checks, judged = _landing(spark, tables_dir)
    return validate.rejection_summary(judged, validate.resources_read(csv_checks, page_checks))


# --- loads ------------------------------------------------------------------

def _lake(spark, tables_dir, purpose):
    return Lake(spark, fresh_dir(spark, purpose), seed=tables_dir)


def _stored(spark, tables_dir, table, df, partition_by=None):
    """Write df as a new version of a table, publish it and read it back."""
    lake = _lake(spark, tables_dir, table)
    lake.commit({table: lake.write(table, df, partition_by)}, table)
    return lake.read(table).select(*df.columns)


def sync_batch(spark, tables_dir):
    lake = _lake(spark, tables_dir, "sync")
    t = open_tables(spark, tables_dir)
    return sync.run_sync(t, lake, landing_time(t), sync.next_run_id(lake))


def full_refresh(spark, tables_dir):
    lake = _lake(spark, tables_dir, "refresh")
    t = open_tables(spark, tables_dir)
    out = sync.run_sync(t, lake, landing_time(t), sync.next_run_id(lake), full_refresh=True)
    return out.select("resource_id", "status", "rows_fetched", "rows_valid", "rows_rejected",
                      "rows_inserted", "rows_refreshed")


def _staged(spark, tables_dir):
    t, _, _, judged = _landing(spark, tables_dir)
    return t, validate.valid_rows(judged)


def dedupe_staged(spark, tables_dir):
    _, valid = _staged(spark, tables_dir)
    return merge.dedupe_staged(valid)


def load_counts(spark, tables_dir):
    t, valid = _staged(spark, tables_dir)
    return merge.load_counts(t.salary_records, valid)


def merge_records(spark, tables_dir):
    t, valid = _staged(spark, tables_dir)
    return _stored(spark, tables_dir, "salary_records", merge.merge_records(t.salary_records, valid, landing_time(t)))


def merge_sources(spark, tables_dir):
    t, valid = _staged(spark, tables_dir)
    as_of = landing_time(t)
    merged, _ = merge.merge_touched_years(t.salary_records, valid, as_of)
    return _stored(spark, tables_dir, "record_sources", merge.merge_sources(t.record_sources, valid, merged, as_of))


def _catalog_inputs(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    checks = datastore.api_page_checks(t.api_pages)
    versions = datastore.resource_versions(t.api_versions)
    prints = datastore.content_fingerprints(t.api_pages, checks)
    return t, versions, prints


def detect_changes(spark, tables_dir):
    t, versions, prints = _catalog_inputs(spark, tables_dir)
    return catalog.detect_changes(t.csv_files, t.api_versions, t.source_state, versions, prints)


def register_sources(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return catalog.register_sources(t.source_state, t.csv_files, t.api_versions)


def daily_update(spark, tables_dir):
    lake = _lake(spark, tables_dir, "daily")
    t = open_tables(spark, tables_dir)
    return daily.daily_update(t, lake, fresh_dir(spark, "daily-outputs"), landing_time(t), sync.next_run_id(lake))


def update_source_state(spark, tables_dir):
    lake = _lake(spark, tables_dir, "state")
    t = open_tables(spark, tables_dir)
    sync.run_sync(t, lake, landing_time(t), sync.next_run_id(lake))
    state = lake.read("source_state")
    return state.select("resource_id", "etag", "last_modified", "content_sha256", "last_row_count",
                        "last_successful_sync")


# --- links, reports, publishing, streams -------------------------------------

# Pages in the shared sample are plain relative links ('/word'); the job keeps
# one-segment paths as its marker.
SAMPLE_LINK_MARKER = r"^/[^/]+$"


def resource_ids_from_urls(spark, tables_dir):
    return links.resource_ids_from_urls(open_tables(spark, tables_dir).csv_files)


def discover_resources(spark, tables_dir):
    return links.discover_resources(open_tables(spark, tables_dir).pages, SAMPLE_LINK_MARKER)


def resolve_manifest(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return links.resolve_manifest(links.advertised_resources(t.landing_pages, t.download_manifests))


def resource_catalogue(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    checkpoint_dir(spark)
    advertised = links.advertised_resources(t.landing_pages, t.download_manifests).checkpoint()
    landed = t.csv_files.select("resource_id").unionByName(t.api_versions.select("resource_id"))
    lake = _lake(spark, tables_dir, "catalogue")
    lake.commit({"resource_catalogue": lake.write("resource_catalogue", links.resource_catalogue(advertised, landed)),
                 "failed_sites": lake.write("failed_sites", links.failed_sites(advertised))}, "catalogue")
    found = lake.read("resource_catalogue")
    if found.isEmpty():
        raise ValueError("no publisher advertises a disclosure resource")
    return found


def refresh_report(spark, tables_dir):
    return refresh.refresh_report(_records(spark, tables_dir), fresh_dir(spark, "report"))


def publish_site(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return publish.publish_site(t.salary_records, fresh_dir(spark, "site"), landing_time(t))


def publish_site_swap(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    site = fresh_dir(spark, "site")
    publish.publish_site(t.salary_records, site, landing_time(t))
    publish.publish_site(t.salary_records, site, landing_time(t))
    return publish.site_builds(spark, site)


def rate_audit_stream(spark, tables_dir):
    out = fresh_dir(spark, "rate-audit")
    ras.start_rate_audit_stream(spark, tables_dir, f"{out}/rows", f"{out}/checkpoint",
                                glob="api_requests*.parquet")
    return ras.read_audit(spark, f"{out}/rows")


def sync_stream(spark, tables_dir):
    lake = _lake(spark, tables_dir, "sync-stream")
    progress = f"{lake.root}/_stream_checkpoint"
    ss.run_sync_stream(spark, tables_dir, lake, progress, last=True)
    return ss.stream_outcomes(lake, progress)


# --- export -----------------------------------------------------------------

def export_records(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    return export.export_records(t.salary_records, t.record_sources)


def export_tsv(spark, tables_dir):
    t = open_tables(spark, tables_dir)
    out = fresh_dir(spark, "export")
    export.write_tsv(export.export_records(t.salary_records, t.record_sources), out)
    return export.read_tsv(spark, out)
