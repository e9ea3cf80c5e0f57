"""The incremental load as a restartable stream over newly landed resources.

Every file that lands in csv_files, csv_rows, api_pages or api_versions wakes
the stream.  It then loads the resources that are complete and that it has not
loaded yet, with the batch load, against the lake as earlier batches left it.
The load order is thus the arrival order (ties by resource_id).

A datastore resource is complete when no page is missing; until then it waits.
Nothing says how many lines a CSV file has, so it is loaded with those that are
there.  If more of them land later, the stream takes its loads since then back
and repeats them from the lake's earlier version, with the file's load, now
whole, last.  So the records, sources, state and counts are always those of
loading whole files, and readers see the old result until the new one is
complete.

The table stream_arrivals in the lake says what each stream has loaded, in
which run, and with how many lines.  It changes in the same commit as the
loaded tables.  A batch that is repeated after a restart, even after its
commit, therefore finds nothing left to load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import Lake
from ..operators.joins import MAX_BROADCAST_IDS, broadcast_if_small
from ..plans.sync import load, next_run_id
from ..session import checkpoint_dir
from ..sources.datastore import api_page_checks

SCHEMAS = {
    "csv_files": "resource_id string, source_url string, year_label string, http_status int, etag string, "
                 "last_modified string, content_sha256 string, byte_count bigint, header array<string>, "
                 "fetched_at timestamp",
    "csv_rows": "resource_id string, line_no bigint, cells array<string>",
    "api_pages": "resource_id string, page_offset bigint, page_limit int, payload string, fetched_at timestamp",
    "api_versions": "resource_id string, payload string, fetched_at timestamp",
}


@dataclass
class Landing:
    """Landing tables, whole or restricted to some resources."""

    csv_files: DataFrame
    csv_rows: DataFrame
    api_pages: DataFrame
    api_versions: DataFrame

    def only(self, ids: DataFrame) -> Landing:
        ids = broadcast_if_small(ids.select("resource_id"), MAX_BROADCAST_IDS)
        return Landing(*(getattr(self, table).join(ids, "resource_id", "left_semi") for table in SCHEMAS))

    def catalogue(self) -> DataFrame:
        """(resource_id, fetched_at) of every resource that a catalogue table names."""
        return self.csv_files.select("resource_id", "fetched_at").unionByName(
            self.api_versions.select("resource_id", "fetched_at"))


def _pattern(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}*.parquet"


def read_landing(spark: SparkSession, landing_dir: str) -> Landing:
    """Everything that has landed so far, in whichever files; a table without any is empty."""
    def landed(table: str) -> DataFrame:
        try:
            return spark.read.schema(SCHEMAS[table]).parquet(_pattern(landing_dir, table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], SCHEMAS[table])

    return Landing(*map(landed, SCHEMAS))


def complete(landing: Landing) -> DataFrame:
    """Ids of the resources that have all their lines or pages."""
    files = landing.csv_files
    no_lines = files.where("http_status is distinct from 200").select("resource_id")
    with_lines = files.join(landing.csv_rows, "resource_id", "left_semi").select("resource_id")
    paged = api_page_checks(landing.api_pages).where("reason is distinct from 'missing_page'").select("resource_id")
    return no_lines.union(with_lines).union(
        landing.api_versions.select("resource_id").join(paged, "resource_id", "left_semi")).distinct()


ARRIVALS = "stream_arrivals"
# base: the last commit before the one that published the run
ARRIVALS_SCHEMA = "checkpoint string, resource_id string, lines long, run_id long, base long"


def _arrivals(lake: Lake, snapshot: dict[str, str]) -> DataFrame:
    if ARRIVALS in snapshot:
        return lake.read(ARRIVALS, snapshot)
    return lake.spark.createDataFrame([], ARRIVALS_SCHEMA)


def load_waiting(landing: Landing, lake: Lake, checkpoint: str, incomplete: bool = False) -> None:
    """Load what has landed since the stream's last load; incomplete datastore resources only if told so.

    If another job has changed the lake since the first load of a file that has
    grown, that load can't be taken back.  The whole file is then loaded on top:
    its records, sources and state are right, but its counts are those of the
    second load alone.
    """
    checkpoint_dir(lake.spark)
    snapshot, commits, note = lake.snapshot(), lake.commits(), f"stream {checkpoint}"
    arrivals = _arrivals(lake, snapshot)
    seen = arrivals.where(F.col("checkpoint") == checkpoint).select(
        "resource_id", F.col("lines").alias("seen_lines"), "run_id", "base")
    lines = landing.csv_rows.groupBy("resource_id").agg(F.count(F.lit(1)).alias("lines"))
    landed = landing.catalogue().join(lines, "resource_id", "left").fillna(0, ["lines"]).join(
        seen, "resource_id", "left").checkpoint()
    waiting = landed.where("run_id is null")
    if not incomplete:
        waiting = waiting.join(complete(landing.only(waiting)), "resource_id", "left_semi")
    grown = landed.where("lines > seen_lines")
    due = waiting.union(grown).checkpoint()
    if due.isEmpty():
        return

    # Runs in order: (resources, run id, whether to ignore what is stored about them).
    last = max(commits, default=-1)
    base = due.agg(F.min("base").alias("base")).first()["base"]
    if base is None:
        runs = [(due, next_run_id(lake, snapshot), False)]
    elif all(text == note for number, text in commits.items() if number > base):
        again = landed.where(F.col("base") >= base).join(due, "resource_id", "left_anti").checkpoint()
        ids = sorted(r["run_id"] for r in again.select("run_id").distinct().collect())  # a few runs
        runs = [(again.where(F.col("run_id") == i), i, False) for i in ids] + [(due, next_run_id(lake, snapshot), False)]
        snapshot, last = lake.snapshot(until=base), base
    else:
        new = next_run_id(lake, snapshot)
        parts = due.where("run_id is null"), due.where("run_id is not null")
        runs = [(part, new + i, i == 1) for i, part in enumerate(parts) if not part.isEmpty()]

    changed = {}
    for resources, run_id, reload in runs:
        as_of = resources.agg(F.max("fetched_at").alias("at")).first()["at"]
        changed |= load(landing.only(resources), lake, snapshot | changed, as_of, run_id, reload)
    loaded = [resources.select(F.lit(checkpoint).alias("checkpoint"), "resource_id", "lines",
                               F.lit(run_id).cast("long").alias("run_id"), F.lit(last).cast("long").alias("base"))
              for resources, run_id, _ in runs]
    loaded = reduce(DataFrame.union, loaded)
    kept = arrivals.join(loaded, ["checkpoint", "resource_id"], "left_anti").select(*loaded.columns)
    lake.commit(changed | {ARRIVALS: lake.write(ARRIVALS, kept.union(loaded))}, note)


def run_sync_stream(spark: SparkSession, landing_dir: str, lake: Lake, checkpoint: str, last: bool = False) -> None:
    """Load everything that has landed since the stream with this checkpoint folder last ran, then stop.

    last says that nothing more will land: resources that are still incomplete
    are then judged as they are, as a batch load would.
    """
    arrivals = None
    for table in SCHEMAS:
        ids = spark.readStream.schema("resource_id string").parquet(_pattern(landing_dir, table))
        arrivals = ids if arrivals is None else arrivals.union(ids)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_waiting(read_landing(spark, landing_dir), lake, checkpoint)

    query = (arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if last:
        load_waiting(read_landing(spark, landing_dir), lake, checkpoint, incomplete=True)


def stream_outcomes(lake: Lake, checkpoint: str) -> DataFrame:
    """The outcome of every resource that the stream has loaded."""
    snapshot = lake.snapshot()
    own = _arrivals(lake, snapshot).where(F.col("checkpoint") == checkpoint)
    return lake.read("run_resources", snapshot).join(own, ["run_id", "resource_id"], "left_semi").select(
        "resource_id", "status", "rows_fetched", "rows_valid", "rows_rejected", "rows_inserted", "rows_refreshed")
