"""Versioned tables: every write is a new folder, published by one commit row.

Parquet folders cannot be updated in place, so a load writes new versions
of the tables it changes and then appends one small file to the commit log
naming them.  Readers resolve the log once (a snapshot) and read only the
named folders, so they see a whole load or none of it; a failed load leaves
only unreferenced folders behind.  Tables never written to the lake are read
from the seed folder (the tables as they were handed over).  The seed may be
another lake; a new one then starts from its last commit.

open_tables() gives the tables of a plain folder or of a lake alike, so every
query can run on what a load has just stored.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from .tables import Tables, table_path

# A table spread over this many folders is written as one again.
MAX_FOLDERS = 16
# The commit log's entry for the folder of the tables that no load has written.
SEED = "(seed)"
# The records once more, laid out for name searches.
SEARCH_TABLE = "searchable_records"
_LOG_SCHEMA = "seq long, table_name string, path string, committed_at timestamp, note string"


class Lake:
    """Tables under ``root``: ``root/<table>/<version>`` plus ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def snapshot(self, until: int | None = None) -> dict[str, str]:
        """Latest committed folder of every lake table, and the seed (the log is a few rows per load).

        until is the number of a commit: later ones don't count, and before the
        first the tables are those of the seed.
        """
        log = self._log()
        if log is not None:
            known = log if until is None else log.where(F.col("seq") <= until)
            latest = known.groupBy("table_name").agg(F.max_by("path", "seq").alias("path")).collect()
            if latest or until is None:
                return {r["table_name"]: r["path"] for r in latest}
        if self.seed is None:
            return {}
        return Lake(self.spark, self.seed).snapshot() or {SEED: self.seed}

    def commits(self) -> dict[int, str]:
        """The note of every commit, by number from 0 (one entry per load)."""
        log = self._log()
        return {} if log is None else {r["seq"]: r["note"] for r in log.select("seq", "note").distinct().collect()}

    def is_current(self, table: str, source: str) -> bool:
        """Whether a table was last committed with or after the one that it is made from."""
        log = self._log()
        if log is None:
            return False
        latest = {r["table_name"]: r["seq"] for r in log.where(F.col("table_name").isin(table, source)).groupBy(
            "table_name").agg(F.max("seq").alias("seq")).collect()}
        return table in latest and latest[table] >= latest.get(source, -1)

    def _seed_path(self, table: str, snapshot: dict[str, str]) -> str:
        if SEED not in snapshot:
            raise FileNotFoundError(f"table {table} has no committed version")
        return table_path(snapshot[SEED], table)

    def read(self, table: str, snapshot: dict[str, str] | None = None) -> DataFrame:
        snap = self.snapshot() if snapshot is None else snapshot
        entry = snap.get(table)
        if entry is None:
            return self.spark.read.parquet(self._seed_path(table, snap))
        if not entry.startswith("{"):
            return self.spark.read.parquet(entry)
        manifest = json.loads(entry)
        col, parts = manifest["column"], manifest["parts"]
        key = F.expr(col).cast("string")
        by_dir: dict[str, list[str]] = {}
        for value, folder in parts.items():
            by_dir.setdefault(folder, []).append(value)
        if manifest["base"] is not None:
            out = self.spark.read.parquet(manifest["base"])
            out = out.where(~F.coalesce(key.isin(list(parts)), F.lit(False))) if parts else out
        else:
            out = None
        for folder, values in sorted(by_dir.items()):
            # an existing schema fixes the partition column's type
            reader = self.spark.read if out is None else self.spark.read.schema(out.schema)
            piece = reader.parquet(folder).where(key.isin(values))
            out = piece if out is None else out.unionByName(piece.select(*out.columns))
        return out

    def write_parts(self, table: str, df: DataFrame, column: str, values: list,
                    snapshot: dict[str, str] | None = None, new_table: bool = False) -> str:
        """Write only the given partitions of a table; returns its new manifest.

        column is a column or an SQL expression with few values; df holds all
        rows of the partitions given.
        The table's other partitions keep their current files: the manifest
        names, per partition value, the folder holding it, on top of a base
        version for the values never rewritten (none for a table that starts
        in the lake, new_table=True).  Once the parts lie in MAX_FOLDERS
        folders, the whole table is written as a new base version instead, so
        readers never combine more than that.
        """
        snap = self.snapshot() if snapshot is None else snapshot
        entry = snap.get(table)
        if entry is not None and entry.startswith("{"):
            manifest = json.loads(entry)
        elif entry is None and new_table:
            manifest = {"column": column, "base": None, "parts": {}}
        else:
            manifest = {"column": column, "base": entry or self._seed_path(table, snap), "parts": {}}
        if values:
            keys = [str(v) for v in values]
            key = F.expr(column).cast("string")
            changed = df.where(key.isin(keys))
            if len({f for v, f in manifest["parts"].items() if v not in keys}) >= MAX_FOLDERS:
                kept = self.read(table, snap).where(~F.coalesce(key.isin(keys), F.lit(False)))
                return self.write(table, kept.unionByName(changed.select(*kept.columns)))
            folder = self.write(table, changed, partition_by=[column] if column in df.columns else None)
            for v in keys:
                manifest["parts"][v] = folder
        return json.dumps(manifest, sort_keys=True)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_by: list[str] | None = None) -> str:
        """Write a new, not yet visible version of a table, each partition's files in the given order; returns its folder."""
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            # few files per partition, with large partitions split over several tasks
            placed = df.hint("rebalance", *partition_by)
            if sort_by:
                placed = placed.sortWithinPartitions(*partition_by, *sort_by)
            writer = placed.write.mode("errorifexists").partitionBy(*partition_by)
        writer.option("compression", "zstd").parquet(path)
        return path

    def commit(self, paths: dict[str, str], note: str = "") -> None:
        """Publish written versions together: one appended log file names them all."""
        log = self._log()
        seq = 0
        if log is not None:
            row = log.agg(F.max("seq").alias("m")).first()
            seq = (row["m"] or 0) + 1
        else:
            paths = self.snapshot() | paths
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(seq, t, p, now, note) for t, p in paths.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)


class StoredTables(Tables):
    """The tables of a lake as one commit left them."""

    def __init__(self, lake: Lake, snapshot: dict[str, str]):
        super().__init__(lake.spark, lake.root)
        self.lake, self.snapshot = lake, snapshot

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.lake.read(name, self.snapshot)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables of a folder, or of a lake as its last commit left them."""
    lake = Lake(spark, folder)
    snapshot = lake.snapshot()
    return StoredTables(lake, snapshot) if snapshot else Tables(spark, folder)
