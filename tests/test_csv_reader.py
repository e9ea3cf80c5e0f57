"""Raw CSV files read into the landing shape, round-tripped against Python's csv module."""

from __future__ import annotations

import csv
import hashlib
import os
import random

from paylake.lake import Lake
from paylake.plans.csv_folder import load_csv_folder
from paylake.sources import csv_landing, csv_reader


def test_csv_files_round_trip(spark, tmp_path):
    # made-up salary lists: drifting labels, a BOM, quoted commas and line breaks, a short row
    lists = {
        "r1": [["﻿First Name", "Last Name", "Salary Paid", "Employer", "Calendar Year"],
               ["Ana", "Roe, Jr.", "$1,000.00", "Town of \"X\"", "2024"],
               ["Bo", "Poe", "2.5", "Line\nbreak", "2023"]],
        "r2": [["Employer", "Surname", "First Name", "Salary", "Year"], ["City", "Doe", "Cy", "7", "2020"],
               ["City", "Short"]],
    }
    for rid, rows in lists.items():
        os.makedirs(tmp_path / rid)
        with open(tmp_path / rid / "list.csv", "w", encoding="utf-8", newline="") as fh:
            csv.writer(fh).writerows(rows)
    os.makedirs(tmp_path / "bad")
    with open(tmp_path / "bad" / "list.csv", "wb") as fh:
        fh.write(b"First Name,Last Name\n\xff\xfe,x\n")
    files, rows = csv_reader.read_csv_landing(spark, str(tmp_path))
    got_files = {r.resource_id: r for r in files.collect()}
    assert set(got_files) == {"r1", "r2", "bad"}
    for rid, rows_in in lists.items():
        data = open(tmp_path / rid / "list.csv", "rb").read()
        assert got_files[rid].header == [label.lstrip("\ufeff") for label in rows_in[0]]
        assert got_files[rid].content_sha256 == hashlib.sha256(data).hexdigest()
        assert got_files[rid].byte_count == len(data) and got_files[rid].read_error is None
    assert got_files["bad"].read_error is not None and got_files["bad"].header is None
    # lines find their file's name without being shuffled
    assert "strategy=broadcast" in rows._jdf.queryExecution().optimizedPlan().toString()
    got_rows = {(r.resource_id, r.line_no): r.cells for r in rows.collect()}
    assert got_rows == {(rid, i + 1): cells for rid, rs in lists.items() for i, cells in enumerate(rs[1:])}
    landed = files.selectExpr("resource_id", "source_url", "'2024' as year_label", "200 as http_status",
                              "cast(null as string) as etag", "cast(null as string) as last_modified",
                              "content_sha256", "byte_count", "header", "current_timestamp() as fetched_at")
    checks = {r.resource_id: (r.ok, r.reason) for r in csv_landing.csv_file_checks(landed, rows).collect()}
    assert checks == {"r1": (True, None), "r2": (False, "ragged_row"), "bad": (False, "missing_column")}


def test_records_do_not_depend_on_splits(spark, tmp_path):
    """Made-up cells with quotes, commas and line breaks, in files cut every few hundred bytes."""
    rng = random.Random(5)
    texts = ["", "a", 'say "x"', "1,5", "two\nlines", "\n\n", '"', "é", "end\r\nstart", " "]
    expected = {}
    for name in ("one", "two"):
        rows = [["x", *rng.choices(texts, k=2)] for _ in range(300)]
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as fh:
            csv.writer(fh).writerows(rows)
            fh.write("\r\n\n")  # blank lines are no records
        expected |= {(name, i): row for i, row in enumerate(rows)}
    (tmp_path / "f").mkdir()
    for name, text in {"open": 'a,b\n1,"2\n', "after": 'a,b\n"1"2,3\n', "none": "", "blank": "\n1,2\n"}.items():
        (tmp_path / "f" / f"{name}.csv").write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        files, rows = csv_reader.read_csv_landing(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {r.resource_id: r for r in files.collect()}
    assert {k: r.read_error for k, r in found.items()} == {
        "one": None, "two": None, "f/blank": None, "f/open": "a quote is never closed", "f/after": "text follows a closing quote"}
    got = {(r.resource_id, r.line_no): r.cells for r in rows.collect()}
    got |= {(k, 0): r.header for k, r in found.items() if r.header}
    assert found["f/blank"].header is None and got.pop(("f/blank", 1)) == ["1", "2"]
    assert got == expected


def test_long_files_are_hashed_by_line(spark, tmp_path):
    """Made-up files with and without a mark at the start, a line break at the end, and valid text."""
    contents = {"plain": b"a,b\n1,2\n", "open": b"a,b\r\n1,2", "marked": b"\xef\xbb\xbfa\n\n", "marked-open": b"\xef\xbb\xbfa\nb",
                "bytes": b"a\n\xff\xfe\n", "break": b"\n"}
    for name, data in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(data)
    files, _ = csv_reader.read_csv_landing(spark, str(tmp_path), whole_bytes=0)
    assert {r.resource_id: r.content_sha256 for r in files.collect()} == {
        name: hashlib.sha256(data).hexdigest() for name, data in contents.items()}


def test_folder_loads_and_a_broken_file_fails_alone(spark, sf0001, tmp_path):
    """Made-up salary lists, loaded twice on top of the stored records."""
    header = "First Name,Last Name,Job Title,Employer,Calendar Year,Salary Paid\n"
    folder = tmp_path / "lists"
    folder.mkdir()
    good = header + '"Zoë","Quux","Clerk, ""senior""","Town of\nNowhere",2031,"$101,000.50"\n\nAl,Quux,,Town,20x1,7\n'
    (folder / "good.csv").write_text(good, encoding="utf-8")
    (folder / "broken.csv").write_text(header + '"A,B,C,D,2031,1\n' + "A,B,C,D,2031,1\n" * 50)
    lake = Lake(spark, str(tmp_path / "lake"), seed=sf0001)
    before = lake.read("salary_records").count()
    outcomes = {r.resource_id: r for r in load_csv_folder(lake, str(folder)).collect()}
    assert tuple(outcomes["good"]) == ("good", "loaded", 2, 1, 1, 1, 0, hashlib.sha256(good.encode()).hexdigest())
    assert outcomes["broken"].status == "failed"
    records = lake.read("salary_records")
    assert records.count() == before + 1
    added = records.where("year = 2031").first()
    assert (added.first_name, added.job_title, added.employer, added.salary_cents) == (
        "Zoë", 'Clerk, "senior"', "Town of Nowhere", 10100050)
    errors = lake.read("run_resources").where("resource_id = 'broken'").collect()
    assert [e.error_message for e in errors] == ["a quote is never closed"]
    again = {r.resource_id: r.status for r in load_csv_folder(lake, str(folder)).collect()}
    assert again == {"good": "unchanged", "broken": "failed"}
    assert lake.read("salary_records").count() == before + 1
