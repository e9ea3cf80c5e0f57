"""Names and readers of the landed and stored tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landing tables: what arrived from the publisher.
CSV_FILES = "csv_files"
CSV_ROWS = "csv_rows"
API_PAGES = "api_pages"
API_VERSIONS = "api_versions"
PAGES = "pages"
# Stored tables: the lake's state from earlier loads.
SOURCE_STATE = "source_state"
SALARY_RECORDS = "salary_records"
RECORD_SOURCES = "record_sources"
SYNC_RUNS = "sync_runs"
RUN_RESOURCES = "run_resources"
# Usage logs.
API_REQUESTS = "api_requests"
NAME_QUERIES = "name_queries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to every table of one folder: ``Tables(spark, folder).salary_records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
