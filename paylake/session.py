"""Spark session settings and the shared folders a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every paylake job expects: adaptive execution (runtime re-planning,
# partition coalescing, skew splitting and size-checked broadcast joins),
# UTC timestamps and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

LAKE_CONF = "spark.paylake.lake.dir"


def build_session(app_name: str = "paylake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings paylake relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session, where every task runs on this machine, may
    fall back to a fresh temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        found = tempfile.mkdtemp(prefix="paylake-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return sc.getCheckpointDir() or found


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the versioned tables paylake writes.

    ``spark.paylake.lake.dir`` when set, else a folder under the checkpoint
    folder.
    """
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/paylake-lake"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the lake root for one run's outputs."""
    return f"{lake_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """df, computed once into a new folder and read from there.

    Unlike a checkpoint it is compressed, read by column, and of a size that
    Spark knows when it plans a join.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
