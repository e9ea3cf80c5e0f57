"""Row validation: raw fields to typed disclosures, or a rejection reason.

CSV lines and datastore records are first brought to one shape: per field a
kind (string, int, float, bool, container) and a text, both null when
absent.  One set of projections then judges every row and reports the first
failing check in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqlexpr as sql
from ..functions.identity import content_key_sql
from ..functions.money import with_parsed_cents
from ..session import stored_once
from ..sources.csv_landing import csv_file_checks, csv_raw_fields, header_positions
from ..sources.datastore import api_page_checks, api_raw_fields, tagged_records
from .joins import MAX_BROADCAST_IDS, broadcast_if_small

# Rejection reasons, in the order they are checked.
REASONS = ("not_object", "bad_year", "bad_text", "float_salary", "bad_salary", "salary_too_large",
           "missing_first_name", "missing_last_name", "missing_employer")

VALID_COLUMNS = ["resource_id", "position", "first_name", "last_name", "job_title", "employer", "year",
                 "salary_cents", "content_key"]


def _text(f: str) -> str:
    """Normalized text of a scalar field; '' when absent."""
    return f"case when k_{f} in ('string', 'int', 'float') then {sql.normalize_text('t_' + f)} else '' end"


def _not_scalar(f: str) -> str:
    return f"coalesce(k_{f} in ('bool', 'container', 'other'), false)"


def raw_rows(csv_files: DataFrame, csv_rows: DataFrame, api_pages: DataFrame,
             csv_checks: DataFrame | None = None, page_checks: DataFrame | None = None) -> DataFrame:
    """Raw fields of every line of passing CSV files and every record of passing datastore resources."""
    csv_checks = csv_checks if csv_checks is not None else csv_file_checks(csv_files, csv_rows)
    page_checks = page_checks if page_checks is not None else api_page_checks(api_pages)
    ok_files = header_positions(csv_files).join(
        csv_checks.where(F.col("ok")).select("resource_id"), "resource_id")
    csv = csv_raw_fields(broadcast_if_small(ok_files, MAX_BROADCAST_IDS, csv_files), csv_rows)
    api = api_raw_fields(tagged_records(api_pages, page_checks))
    return csv.unionByName(api)


def judge(raw: DataFrame, stage: bool = True) -> DataFrame:
    """Typed values plus ``reason`` (null for valid rows) for every raw row.

    The judged rows are the staging table of a load: valid rows feed the
    merge and rejected rows the quarantine.  They are stored in the shared
    folder (stage=True), which keeps the long validation projection out of
    every later plan and lets both consumers read one copy.
    """
    names = ("first_name", "last_name", "job_title", "employer")
    bad_text = " or ".join(f"{_not_scalar(f)} or coalesce(k_{f} = 'float' and abs(double(t_{f})) = double('Infinity'), false)"
                           for f in names)
    df = raw.selectExpr(
        "resource_id", "position", "not_object", *[f"{_text(f)} as {f}" for f in names],
        f"{_text('year')} as __year", "case when k_salary in ('string', 'int') then t_salary end as __salary",
        "k_salary as __salary_kind", f"{_not_scalar('year')} as __year_not_scalar", f"({bad_text}) as __bad_text")
    df = with_parsed_cents(df, "__salary", "__money")
    reason = """case when not_object then 'not_object'
        when __year_not_scalar or not __year rlike '^[0-9]{4}$' then 'bad_year'
        when __bad_text then 'bad_text'
        when coalesce(__salary_kind = 'float', false) then 'float_salary'
        when __salary_kind is null or __salary_kind in ('bool', 'container', 'other') then 'bad_salary'
        when __money.status != 'ok' then __money.status
        when first_name = '' then 'missing_first_name'
        when last_name = '' then 'missing_last_name'
        when employer = '' then 'missing_employer' end"""
    df = df.selectExpr("*", f"{reason} as reason",
                       "case when __year rlike '^[0-9]{4}$' then cast(__year as int) end as year",
                       "__money.cents as salary_cents")
    key = content_key_sql("first_name", "last_name", "job_title", "employer", "year", "salary_cents")
    df = df.selectExpr("*", f"case when reason is null then {key} end as content_key")
    out = df.select("resource_id", "position", "first_name", "last_name", "job_title", "employer", "year",
                    "salary_cents", "content_key", "reason")
    return stored_once(out, "judged") if stage else out


def valid_rows(judged: DataFrame) -> DataFrame:
    """Rows that passed every check, typed, with their content key."""
    return judged.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def rejected_rows(judged: DataFrame) -> DataFrame:
    """Rows that failed, with the first failing reason."""
    return judged.where(F.col("reason").isNotNull()).select("resource_id", "position", "reason")


def rejection_summary(judged: DataFrame, resources_read: DataFrame) -> DataFrame:
    """Per resource read: fetched, valid, rejected, reasons map, untitled rows, status."""
    counts = judged.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("rows_fetched"),
        F.count_if(F.col("reason").isNull()).alias("rows_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
        F.count_if(F.col("reason").isNull() & (F.col("job_title") == "")).alias("untitled"))
    per_reason = judged.where(F.col("reason").isNotNull()).groupBy("resource_id", "reason").agg(
        F.count(F.lit(1)).alias("n"))
    reasons = per_reason.groupBy("resource_id").agg(
        F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("reasons"))
    out = resources_read.select("resource_id").distinct().join(counts, "resource_id", "left") \
        .join(reasons, "resource_id", "left")
    out = out.fillna(0, ["rows_fetched", "rows_valid", "rows_rejected", "untitled"])
    out = out.withColumn("reasons", F.coalesce("reasons", F.create_map().cast("map<string,bigint>")))
    status = (F.when(F.col("rows_fetched") == 0, F.lit("failed"))
              .when(F.col("rows_valid") == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return out.select("resource_id", F.col("rows_fetched").cast("bigint"), F.col("rows_valid").cast("bigint"),
                      F.col("rows_rejected").cast("bigint"), "reasons",
                      F.col("untitled").cast("bigint"), status.alias("status"))


def resources_read(csv_checks: DataFrame, page_checks: DataFrame) -> DataFrame:
    """Resources whose rows are read: passing CSV files and passing datastore resources."""
    return csv_checks.where(F.col("ok")).select("resource_id").unionByName(
        page_checks.where(F.col("ok")).select("resource_id"))
