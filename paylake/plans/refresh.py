"""After a load: the text summary and both chart data sets from one read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import records as rec
from ..operators import titles


def refresh_report(records: DataFrame, out_dir: str, titles_limit: int = 10) -> DataFrame:
    """Write summary lines, yearly chart data and title chart data; return the lines.

    records must be one fixed snapshot (an immutable table version), so all
    three outputs describe the same rows.  The summary is a text file of
    'YYYY: Average: ... Number of people: N' lines, newest first; the charts
    are CSV files with a header.
    """
    lines = rec.summary_lines(records)
    lines.select("line").coalesce(1).write.mode("errorifexists").text(f"{out_dir}/summary")
    rec.chart_years(records).coalesce(1).write.mode("errorifexists").option("header", True).csv(
        f"{out_dir}/chart_years")
    titles.chart_titles(records, titles_limit).coalesce(1).write.mode("errorifexists").option(
        "header", True).csv(f"{out_dir}/chart_titles")
    return records.sparkSession.read.text(f"{out_dir}/summary").selectExpr(
        "cast(left(value, 4) as int) as year", "value as line")
