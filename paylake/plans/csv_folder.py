"""Load a folder of downloaded CSV files in one go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..lake import Lake
from ..session import checkpoint_dir
from ..sources.csv_reader import read_csv_landing
from ..streaming.sync_stream import SCHEMAS, Landing
from .sync import next_run_id, run_sync


def load_csv_folder(lake: Lake, folder: str, glob: str = "*.csv", as_of: dt.datetime | None = None,
                    run_id: int | None = None) -> DataFrame:
    """Read, check, validate and merge every CSV file of a folder; returns each file's outcome and SHA-256.

    A file is named after its resource (see read_csv_landing).  One that can't be
    read fails alone, with the reason in the run ledger, and one whose content is
    stored already is unchanged.  A known resource keeps its stored URL.  as_of
    is by default when the last file was changed, run_id the next free one.
    Raises ValueError if the folder has no such files.
    """
    spark = lake.spark
    checkpoint_dir(spark)
    files, rows = read_csv_landing(spark, folder, glob)
    known = lake.read("source_state").select("resource_id", F.col("source_url").alias("known_url"))
    files = files.join(known, "resource_id", "left").withColumn(
        "source_url", F.coalesce("known_url", "source_url")).drop("known_url").checkpoint()
    latest = files.agg(F.max("fetched_at").alias("at")).first()["at"]
    if latest is None:
        raise ValueError(f"{folder} has no files named {glob}")
    landing = Landing(files, rows, *(spark.createDataFrame([], SCHEMAS[t]) for t in ("api_pages", "api_versions")))
    outcomes = run_sync(landing, lake, as_of or latest, next_run_id(lake) if run_id is None else run_id)
    return outcomes.join(files.select("resource_id", "content_sha256"), "resource_id").select(
        "resource_id", "status", "rows_fetched", "rows_valid", "rows_rejected", "rows_inserted", "rows_refreshed",
        "content_sha256")
