"""Publish the serving datasets together, replacing the served build atomically.

A build folder holds every serving dataset: the JSON documents (years,
titles, per-year top salaries), the people shard tables and rendered shard
documents, and a metadata document.  A ``BUILD_COMPLETE`` marker is
written last; only then is the build appended to the site log, which is
what readers follow to find the served build.  Nothing is ever deleted: a
folder without the marker is an unfinished build and stays untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..operators import serving

MARKER = "BUILD_COMPLETE"
_LOG_SCHEMA = "seq long, build string, generated_at timestamp"


class BudgetExceeded(ValueError):
    """The people shards are larger than the serving limits allow."""


def check_budget(sizes: DataFrame) -> None:
    """Refuse shards above 20 MiB each or 500 MiB together (one tiny aggregate)."""
    row = sizes.agg(F.max("bytes").alias("largest"), F.sum("bytes").alias("total"),
                    F.max_by("shard", "bytes").alias("shard")).first()
    if row["largest"] is not None and row["largest"] > serving.MAX_SHARD_BYTES:
        raise BudgetExceeded(f"shard {row['shard']} has {row['largest']} bytes")
    if row["total"] is not None and row["total"] > serving.MAX_TOTAL_BYTES:
        raise BudgetExceeded(f"people shards have {row['total']} bytes in total")


def _site_log(spark: SparkSession, site_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{site_root}/_site_log")
    except AnalysisException:
        return None


def served_build(spark: SparkSession, site_root: str) -> str | None:
    """The build folder readers are served (the last complete one logged)."""
    log = _site_log(spark, site_root)
    if log is None:
        return None
    row = log.agg(F.max_by("build", "seq").alias("b")).first()
    return row["b"]


def _stamp(at: dt.datetime) -> str:
    return at.astimezone(dt.timezone.utc).replace(microsecond=0).isoformat().replace("+00:00", "Z")


def write_documents(records: DataFrame, out_dir: str, generated_at: dt.datetime) -> DataFrame:
    """Write the JSON documents and, once they are complete, when they were generated.

    Returns the written (path, document) rows.  Nothing is written when no
    year is listed (ValueError).
    """
    spark = records.sparkSession
    docs = serving.serving_documents(records)
    docs.write.partitionBy("path").text(f"{out_dir}/documents")
    meta = spark.createDataFrame([(f'{{"generated_at":"{_stamp(generated_at)}"}}',)], "value string")
    meta.coalesce(1).write.text(f"{out_dir}/meta")
    return spark.read.schema("document string, path string").text(f"{out_dir}/documents").select("path", "document")


def publish_site(records: DataFrame, site_root: str, generated_at: dt.datetime) -> DataFrame:
    """Build every serving dataset into a new folder and make it the served build.

    Returns one row per dataset written.  Refuses (ValueError) when no year
    is listed; the served build then stays as it was.
    """
    spark = records.sparkSession
    if records.limit(1).count() == 0:
        raise ValueError("no listed years: refusing to publish an empty site")
    build = f"{site_root.rstrip('/')}/build-{uuid.uuid4().hex}"
    ordered = serving.ordered_people(records)
    strings = serving.people_strings(ordered)
    index = serving.people_index(ordered, strings)

    write_documents(records, build, generated_at)
    # rebalancing gives each shard a few files, whatever the number of tasks
    index.drop("ordinal").hint("rebalance", "shard").write.partitionBy("shard").parquet(f"{build}/people_index")
    strings.hint("rebalance", "shard").write.partitionBy("shard").parquet(f"{build}/people_strings")
    serving.render_shards(index, strings).hint("rebalance", "shard").write.partitionBy("shard", "part").text(f"{build}/people")
    stamp = _stamp(generated_at)
    spark.createDataFrame([(stamp,)], "value string").coalesce(1).write.text(f"{build}/{MARKER}")

    log = _site_log(spark, site_root)
    seq = 0 if log is None else (log.agg(F.max("seq")).first()[0] or 0) + 1
    spark.createDataFrame([(seq, build, generated_at)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{site_root.rstrip('/')}/_site_log")

    counts = [("documents", f"{build}/documents"), ("people_index", f"{build}/people_index"),
              ("people_strings", f"{build}/people_strings"), ("people", f"{build}/people"),
              ("meta", f"{build}/meta")]
    return spark.createDataFrame(counts, "dataset string, path string")


def site_builds(spark: SparkSession, site_root: str) -> DataFrame:
    """Every build folder under the site root: complete (has the marker) and served."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(site_root).select("path")
    build = F.regexp_extract("path", r"/(build-[0-9a-f]+)/", 1)
    folders = files.where(build != "").groupBy(build.alias("build")).agg(
        F.max(F.col("path").contains(f"/{MARKER}/")).alias("complete"))
    current = served_build(spark, site_root)
    served = current.rstrip("/").split("/")[-1] if current else ""
    return folders.select("build", "complete", (F.col("build") == served).alias("served"))
