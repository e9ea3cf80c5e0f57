"""The daily job: load what has landed, then export, summarize and publish the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..lake import SEARCH_TABLE, Lake
from ..operators import people, records
from ..tables import Tables
from . import export, publish, refresh, sync


def daily_update(landing: Tables, lake: Lake, out_dir: str, as_of: dt.datetime, run_id: int) -> DataFrame:
    """Run the whole day's work and return what each year gained.

    All outputs (export, report, site, search table) are made from the records as
    this load left them.  The site is only published if no resource failed.
    Raises ValueError, and leaves earlier outputs as they were, when no record
    is stored.
    """
    newest = lake.read("salary_records").agg(F.coalesce(F.max("record_id"), F.lit(0)).alias("id")).first()["id"]
    outcomes = sync.run_sync(landing, lake, as_of, run_id)
    snapshot = lake.snapshot()
    after = lake.read("salary_records", snapshot)
    if after.isEmpty():
        raise ValueError("no record is stored; nothing to export or publish")
    searchable = lake.write(SEARCH_TABLE, people.with_search_keys(after), ["shard"], ["last_key", "first_key"])
    lake.commit({SEARCH_TABLE: searchable}, f"run {run_id}")
    export.write_tsv(export.export_records(after, lake.read("record_sources", snapshot)), f"{out_dir}/export-{run_id}")
    lines = refresh.refresh_report(after, f"{out_dir}/report-{run_id}")
    if outcomes.where(F.col("status") == "failed").isEmpty():
        publish.publish_site(after, f"{out_dir}/site", as_of)
    # a load gives new records ids above every stored one
    added = after.where(F.col("record_id") > F.lit(newest)).groupBy("year").agg(F.count(F.lit(1)).alias("added"))
    return records.yearly_summary(after).join(added, "year", "left").join(lines, "year").select(
        "year", "people", F.coalesce("added", F.lit(0)).cast("bigint").alias("added"), "average_cents", "line")
