"""The TSV export: order, first source, and byte-exact quoting."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest

from paylake import jobs
from paylake.plans import export

from .conftest import duck_rows


def test_export_rows_match_sql(spark, sf001):
    got = [tuple(r) for r in jobs.export_records(spark, sf001).collect()]
    _, expected = duck_rows("""
        with f as (select record_id, arg_min(resource_id, (first_seen_at, resource_id)) as uuid
                   from record_sources group by record_id)
        select first_name || ' ' || last_name, (salary_cents // 100)::varchar || '.'
               || lpad((salary_cents % 100)::varchar, 2, '0'), job_title, employer, year::varchar,
               coalesce(uuid, ''), salary_cents, r.record_id
        from salary_records r left join f using (record_id)""", sf001)
    expected.sort(key=lambda r: (-r[6], r[7]))
    assert got == [r[:6] for r in expected]


def test_tsv_bytes_equal_python_csv_writer(spark, tmp_path):
    # made-up rows with tabs, quotes, line breaks and edge spaces in the text
    rows = [("Ana Roe", "100.00", 'Chief "Data" Officer', "Town\tHall", "2024", ""),
            (" Bo Poe ", "5.00", "Line\nbreak", "", "2023", "r1"),
            ("Cy Doe", "0.05", "", "Plain", "2022", "r2")]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in export.EXPORT_COLUMNS)).coalesce(1)
    out = str(tmp_path / "export")
    export.write_tsv(df, out)
    assert os.path.isdir(os.path.join(out, export.MARKER))
    header = open(glob.glob(os.path.join(out, "header.tsv", "part-*"))[0], encoding="utf-8").read()
    body = "".join(open(p, encoding="utf-8", newline="").read()
                   for p in sorted(glob.glob(os.path.join(out, "rows", "part-*"))))
    buf = io.StringIO()
    writer = csv.writer(buf, delimiter="\t", lineterminator="\n")
    writer.writerow(export.EXPORT_COLUMNS)
    writer.writerows(rows)
    assert header + body == buf.getvalue()
    assert [tuple(r) for r in export.read_tsv(spark, out).collect()] == rows


def test_empty_export_is_refused(spark, tmp_path):
    df = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in export.EXPORT_COLUMNS))
    with pytest.raises(ValueError):
        export.write_tsv(df, str(tmp_path / "export"))
    assert not os.path.exists(str(tmp_path / "export"))
