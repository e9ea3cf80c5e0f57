"""The public TSV export of every stored disclosure.

Rows are Name, Salary, Job Title, Employer, Year and UUID (the resource a
disclosure was first seen in, blank if none), highest salary first.  The
export is written as a folder: ``header.tsv`` with the column line and
``rows/part-*`` with the data in global order (range-partitioned, so many
tasks write it); reading the header and then the part files in name order
gives the whole file.  Tabs, quotes and line breaks inside values are
quoted with doubled quotes; nothing else is quoted.  A ``COMPLETE`` marker
is written last, and an empty table is refused so an earlier export is
never replaced by an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import format_cents
from ..operators.audit import first_source

EXPORT_COLUMNS = ("Name", "Salary", "Job Title", "Employer", "Year", "UUID")
TSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
               "encoding": "UTF-8"}
MARKER = "COMPLETE"


def export_records(records: DataFrame, sources: DataFrame) -> DataFrame:
    """The export rows, ordered by salary descending then record id."""
    first = first_source(sources).select("record_id", F.col("resource_id").alias("uuid"))
    joined = records.join(first, "record_id", "left")
    rows = joined.select(
        F.concat_ws(" ", "first_name", "last_name").alias("Name"),
        format_cents("salary_cents").alias("Salary"),
        F.col("job_title").alias("Job Title"), F.col("employer").alias("Employer"),
        F.col("year").cast("string").alias("Year"), F.coalesce("uuid", F.lit("")).alias("UUID"),
        "salary_cents", "record_id")
    return rows.orderBy(F.col("salary_cents").desc(), F.col("record_id").asc()).drop("salary_cents", "record_id")


def write_tsv(rows: DataFrame, out_dir: str) -> None:
    """Write the ordered export rows as a TSV folder; refuse an empty export."""
    if rows.limit(1).count() == 0:
        raise ValueError("refusing to publish an empty export")
    spark = rows.sparkSession
    header = "\t".join(EXPORT_COLUMNS)
    spark.createDataFrame([(header,)], "value string").coalesce(1).write.text(f"{out_dir}/header.tsv")
    rows.write.options(**TSV_OPTIONS).option("header", "false").csv(f"{out_dir}/rows")
    spark.createDataFrame([("ok",)], "value string").coalesce(1).write.text(f"{out_dir}/{MARKER}")


def read_tsv(spark, out_dir: str) -> DataFrame:
    """Read an export folder back (after its marker exists); empty fields read as ''."""
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS)
    rows = spark.read.options(**TSV_OPTIONS).option("multiLine", "true").schema(schema).csv(f"{out_dir}/rows")
    return rows.na.fill("")
