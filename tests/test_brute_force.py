"""Queries recomputed in plain Python (or DuckDB plus Python) on the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from collections import defaultdict

from paylake import jobs
from paylake.operators import audit, people, records, titles
from paylake.tables import Tables

from .conftest import duck_rows

_SPECIAL = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l"}


def fold(x: str) -> str:
    x = x.lower()
    for a, b in _SPECIAL.items():
        x = x.replace(a, b)
    return "".join(c for c in unicodedata.normalize("NFD", x) if not unicodedata.combining(c))


def python_candidates(typed: str):
    text = typed.strip()
    if "," in text:
        parts = text.split(",")
        last, first = parts[0].strip(), parts[1].strip()
        return [(first, last)] if first and last else []
    words = text.split()[:4]
    return [(" ".join(words[:i]), " ".join(words[i:])) for i in range(1, len(words))]


def test_search_people_and_hit_rate(spark, sf001):
    t = Tables(spark, sf001)
    recs = t.salary_records.collect()
    queries = t.name_queries.collect()
    by_name = defaultdict(list)
    for r in recs:
        by_name[(fold(r.first_name), fold(r.last_name))].append(r)
    expected, hits = set(), set()
    for q in queries:
        found = {}
        for first, last in python_candidates(q.typed):
            for r in by_name.get((fold(first), fold(last)), []):
                found[r.record_id] = r
        peaks = {}
        for r in found.values():
            peaks[r.year] = max(peaks.get(r.year, r.salary_cents), r.salary_cents)
        years = sorted(peaks)
        change = {y: (None if i == 0 else peaks[y] - peaks[years[i - 1]]) for i, y in enumerate(years)}
        for r in found.values():
            expected.add((q.query_id, r.record_id, r.year, r.salary_cents, change[r.year]))
        if found:
            hits.add(q.query_id)
    got = {(r.query_id, r.record_id, r.year, r.salary_cents, r.change_cents)
           for r in people.search_people(t.salary_records, t.name_queries).collect()}
    assert got == expected and got
    days = defaultdict(lambda: [0, 0, 0])
    for q in queries:
        day = q.asked_at.astimezone(dt.timezone.utc).date() if q.asked_at.tzinfo else q.asked_at.date()
        days[day][0] += 1
        days[day][1] += not python_candidates(q.typed)
        days[day][2] += q.query_id in hits
    got_days = {r.day: (r.searches, r.unusable, r.hits, r.misses)
                for r in people.search_hit_rate(t.salary_records, t.name_queries).collect()}
    assert got_days == {d: (s, u, h, s - u - h) for d, (s, u, h) in days.items()}


def test_constraint_audit_counts_built_violations(spark):
    # made-up rows, each breaking the rules named in the expected counts
    t0, t1 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1)
    key = "a" * 64
    recs = spark.createDataFrame([
        (1, key, "Ana", "Roe", "", "Town", 2020, 5, t0, t0, None),
        (2, key, " ", "Roe", "", "Town", 2020, 5, t0, t1, None),
        (3, "ABC", "Bo", "", "", "  ", 12020, -1, t0, t0, None)],
        "record_id long, content_key string, first_name string, last_name string, job_title string, "
        "employer string, year int, salary_cents long, created_at timestamp, last_seen_at timestamp, "
        "updated_at timestamp")
    links = spark.createDataFrame([(1, "r", t1, t0), (1, "r", t1, t0), (9, "r", t0, t1)],
                                  "record_id long, resource_id string, first_seen_at timestamp, last_seen_at timestamp")
    runs = spark.createDataFrame([(1, t0, None, "succeeded", 1, 1, 0, 0), (2, t0, t1, "odd", -1, 0, 0, 0)],
                                 "run_id long, started_at timestamp, finished_at timestamp, status string, "
                                 "resources_total int, resources_loaded int, resources_unchanged int, "
                                 "resources_failed int")
    ledger = spark.createDataFrame([(1, "r", "failed", None, None, None, None, None, None, t0, t0),
                                    (7, "s", "loaded", 1, 1, 0, -1, 0, "x", t0, t1)],
                                   "run_id long, resource_id string, status string, rows_fetched int, "
                                   "rows_valid int, rows_rejected int, rows_inserted int, rows_refreshed int, "
                                   "error_message string, started_at timestamp, finished_at timestamp")
    state = spark.createDataFrame([("r", "u", "web", None, None, "XYZ", -3, t0), ("s", "u", "csv", None, None, None, 1, t0)],
                                  "resource_id string, source_url string, source_kind string, etag string, "
                                  "last_modified string, content_sha256 string, last_row_count int, "
                                  "last_successful_sync timestamp")
    got = {(r.table_name, r.rule): r.violations for r in audit.constraint_audit(recs, links, runs, ledger, state).collect()}
    assert got == {
        ("salary_records", "blank_first_name"): 1, ("salary_records", "blank_last_name"): 1,
        ("salary_records", "blank_employer"): 1, ("salary_records", "year_range"): 1,
        ("salary_records", "negative_salary"): 1, ("salary_records", "bad_content_key"): 1,
        ("salary_records", "duplicate_content_key"): 2, ("salary_records", "last_seen_before_created"): 1,
        ("record_sources", "orphan_record"): 1, ("record_sources", "duplicate_link"): 2,
        ("record_sources", "last_before_first"): 1,
        ("sync_runs", "bad_status"): 1, ("sync_runs", "running_mismatch"): 1,
        ("sync_runs", "finished_before_started"): 1, ("sync_runs", "negative_count"): 1,
        ("run_resources", "bad_status"): 0, ("run_resources", "orphan_run"): 1,
        ("run_resources", "failed_error_mismatch"): 2, ("run_resources", "finished_before_started"): 1,
        ("run_resources", "negative_count"): 1,
        ("source_state", "bad_kind"): 1, ("source_state", "bad_hash"): 1, ("source_state", "negative_row_count"): 1}


def test_stale_sources(spark, sf001):
    t = Tables(spark, sf001)
    as_of = jobs.landing_time(t)
    landed = {r.resource_id for r in t.csv_files.select("resource_id").union(
        t.api_versions.select("resource_id")).collect()}
    cutoff = as_of - dt.timedelta(days=30)
    expected = {}
    for r in t.source_state.collect():
        if r.resource_id not in landed:
            expected[r.resource_id] = "not_landed"
        elif r.last_successful_sync is None or r.last_successful_sync < cutoff:
            expected[r.resource_id] = "stale"
    got = {r.resource_id: r.reason for r in audit.stale_sources(t.source_state, t.csv_files, t.api_versions,
                                                                as_of).collect()}
    assert got == expected and got


def test_serving_json_equals_python_rendering(spark, sf001):
    recs = Tables(spark, sf001).salary_records
    docs = {r.path: r.document for r in jobs.serving_json(spark, sf001).collect()}
    _, ys = duck_rows(records.YEARLY_SUMMARY_SQL, sf001)
    years = [{"year": y, "people": p, "average_salary_cents": a, "average_salary": t} for y, p, a, t, _ in sorted(ys)]
    assert docs["years"] == json.dumps(years, ensure_ascii=False, separators=(",", ":"))
    top = titles.top_job_titles(recs, 100).collect()
    assert docs["titles"] == json.dumps([{"job_title": r.label, "appearances": r.appearances} for r in top],
                                        ensure_ascii=False, separators=(",", ":"))
    by_year = defaultdict(list)
    for r in records.top_salaries_by_year(recs, 100).collect():
        by_year[r.year].append(r)
    for year, rows in by_year.items():
        rows.sort(key=lambda r: r.rank)
        body = [{"name": f"{r.first_name} {r.last_name}", "first_name": r.first_name, "last_name": r.last_name,
                 "employer": r.employer, "salary_cents": r.salary_cents, "salary": r.salary} for r in rows]
        assert docs[f"salaries/{year}"] == json.dumps(body, ensure_ascii=False, separators=(",", ":"))
    assert len(docs) == 2 + len(by_year)
