"""Cross-checks between queries, brute-force recomputations and reload idempotence."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.lake import Lake
from paylake.operators import people, records, serving
from paylake.tables import Tables

from .conftest import duck_rows


def test_shard_lookup_answers_like_search(spark, sf001):
    t = Tables(spark, sf001)
    searched = Counter(tuple(r) for r in people.search_people(t.salary_records, t.name_queries).select(
        "query_id", "first_name", "last_name", "job_title", "employer", "year", "salary_cents").collect())
    looked_up = Counter(tuple(r) for r in jobs.shard_lookup(spark, sf001).collect())
    assert searched == looked_up and sum(searched.values()) > 0


def test_name_candidates(spark):
    # made-up search texts
    typed = [(1, "  Roe,  Ana Maria "), (2, "Mary Anne Smith"), (3, "Cher"), (4, ",Ana"), (5, "a b c d e f"),
             (6, "Ana  Roe")]
    q = spark.createDataFrame(typed, "query_id long, typed string")
    got = sorted(tuple(r) for r in people.name_candidates(q).collect())
    assert got == [(1, 1, "Ana Maria", "Roe"), (2, 1, "Mary", "Anne Smith"), (2, 2, "Mary Anne", "Smith"),
                   (5, 1, "a", "b c d"), (5, 2, "a b", "c d"), (5, 3, "a b c", "d"), (6, 1, "Ana", "Roe")]


def test_search_alerts_move_only_new_records(spark):
    columns = ("record_id long, content_key string, first_name string, last_name string, job_title string, "
               "employer string, year int, salary_cents long")
    old = [(1, "a", "Zoé", "Roe", "Nurse", "City", 2020, 1), (2, "b", "zoe", "ROE", "Nurse", "City", 2021, 2),
           (3, "c", "Mary Anne", "Smith", "Nurse", "City", 2021, 3), (4, "d", "Mary", "Anne Smith", "Nurse", "City", 2021, 4)]
    new = [(5, "e", "Zoe", "Roe", "Nurse", "City", 2022, 5), (6, "f", "Mary", "Anne Smith", "Nurse", "City", 2022, 6),
           (7, "g", "Ann", "New", "Nurse", "City", 2022, 7), (8, "h", "Not", "Asked", "Nurse", "City", 2022, 8)]
    queries = spark.createDataFrame([(1, "zoe roe"), (2, "Roe, Zoé"), (3, "Mary Anne Smith"), (4, "ann new"), (5, "No One"), (6, " ")],
                                    "query_id long, typed string")
    alerts = people.search_alerts(spark.createDataFrame(old, columns), spark.createDataFrame(old + new, columns), queries)
    assert sorted((r.query_id, r.content_key, r.earlier) for r in alerts.collect()) == [
        (1, "e", 2), (2, "e", 2), (3, "f", 2), (4, "g", 0)]
    # comparing all keys would move every stored record
    assert not [j for j in alerts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in j and "content_key" in j]


def test_career_links_equal_union_find(spark, sf001):
    recs = Tables(spark, sf001).salary_records
    keyed = people.with_name_keys(recs).select("record_id", "first_key", "last_key", "employer", "year",
                                               F.expr("'x'").alias("pad"), "job_title")
    from paylake.functions.text import title_key
    rows = keyed.withColumn("tk", title_key("job_title")).collect()
    parent = {r.record_id: r.record_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        groups[("e", r.first_key, r.last_key, r.employer)].append(r.record_id)
        if r.tk:
            groups[("t", r.first_key, r.last_key, r.tk)].append(r.record_id)
    for ids in groups.values():
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    year = {r.record_id: r.year for r in rows}
    for r in rows:
        comp[find(r.record_id)].append(r.record_id)
    expected = {}
    for ids in comp.values():
        for i in ids:
            expected[i] = (min(ids), len(ids), max(year[j] for j in ids) - min(year[j] for j in ids))
    got = {r.record_id: (r.career_id, r.career_size, r.span_years) for r in people.career_links(recs).collect()}
    assert got == expected


def test_approximate_counts_within_bounds(spark, sf001):
    recs = Tables(spark, sf001).salary_records
    _, exact = duck_rows(records.APPROX_PEOPLE_BY_YEAR_SQL, sf001)
    got = {r.year: r.approx_people for r in records.approx_people_by_year(recs).collect()}
    for year, n in exact:
        assert abs(got[year] - n) <= (0 if n < 1000 else 0.05 * n)
    cents = defaultdict(list)
    for r in recs.select("year", "salary_cents").collect():
        cents[r.year].append(r.salary_cents)
    for r in records.salary_quantiles_by_year(recs).collect():
        values = sorted(cents[r.year])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.cents]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_career_summary_lines(spark):
    # made-up people, salaries and employers
    rows = [(1, "Ana", "Roe", "Clerk", "Town", 2020, 100000), (2, "ana", "ROE", "Clerk", "Town", 2022, 90000),
            (3, "Ana", "Roe", "Aide", "City", 2022, 80000), (4, "Bo", "Poe", "Clerk", "Town", 2021, 5),
            (5, "Cy", "Doe", "Clerk", "Town", 2020, 0), (6, "Cy", "Doe", "Clerk", "Town", 2021, 100)]
    df = spark.createDataFrame(rows, "record_id long, first_name string, last_name string, job_title string, "
                                     "employer string, year int, salary_cents long")
    got = {(r.first_key, r.last_key): r.summary for r in people.career_summary(df).collect()}
    assert got == {
        ("ana", "roe"): "First listed in 2020 at 1000.00; latest in 2022 at 900.00 (−10.0%). Some years have "
                        "several entries; they may be different people with the same name.",
        ("bo", "poe"): "Listed once, in 2021, at 0.05.",
        ("cy", "doe"): "First listed in 2020 at 0.00; latest in 2021 at 1.00."}


def test_validation_counts_add_up(spark, sf001):
    summary = jobs.rejection_summary(spark, sf001).collect()
    assert all(r.rows_valid + r.rows_rejected == r.rows_fetched for r in summary)
    assert all(sum(r.reasons.values()) == r.rows_rejected for r in summary)


def test_stream_waits_for_whole_resources_and_resumes(spark, sf0001, tmp_path):
    """Three arrivals, catalogue rows before, with and after their data, and a batch repeated after its commit."""
    from paylake.streaming import sync_stream as ss
    landing = tmp_path / "landing"
    landing.mkdir()
    t = Tables(spark, sf0001)
    lake, progress = Lake(spark, str(tmp_path / "lake"), seed=sf0001), str(tmp_path / "ckpt")
    part = F.abs(F.hash("resource_id")) % 3
    arrival = {"csv_files": part, "api_versions": part, "csv_rows": (part + 1) % 3,
               "api_pages": F.abs(F.hash("resource_id", "page_offset")) % 3}
    for step in range(3):
        for name, when in arrival.items():
            pq.write_table(getattr(t, name).where(when == step).toArrow(), str(landing / f"{name}_{step}.parquet"))
        ss.run_sync_stream(spark, str(landing), lake, progress, last=step == 2)
        ss.load_waiting(ss.read_landing(spark, str(landing)), lake, progress)
    got = {r.resource_id: r for r in ss.stream_outcomes(lake, progress).collect()}
    assert ss.stream_outcomes(lake, progress).count() == len(got)
    assert lake.read("stream_arrivals").select("run_id").distinct().count() > 1
    batch = {r.resource_id: r for r in jobs.sync_batch(spark, sf0001).collect()}
    same = ["status", "rows_fetched", "rows_valid", "rows_rejected"]
    assert {k: [r[c] for c in same] for k, r in got.items()} == {k: [r[c] for c in same] for k, r in batch.items()}


def test_shard_sizes_cover_every_record(spark, sf001):
    recs = Tables(spark, sf001).salary_records
    ordered = serving.ordered_people(recs)
    strings = serving.people_strings(ordered)
    index = serving.people_index(ordered, strings)
    sizes = serving.shard_sizes(index, strings)
    rendered = {r.shard: len(r.document.encode()) for r in serving.render_shards(index, strings).collect()}
    measured = {r.shard: r.bytes for r in sizes.collect()}
    assert rendered == measured
    assert sum(r.records for r in sizes.collect()) == recs.count()


def test_correction_suspects_are_whole_groups(spark):
    # made-up disclosures: id, employer and salary of one person in one year
    rows = [(1, "City", 100), (2, "CITY", 100), (3, "City", 101), (4, "City", 103), (5, "Town", 100), (6, "City", 500),
            (7, "City", 501)]
    recs = spark.createDataFrame([(i, "Ana", "Roe", e, 2020, c) for i, e, c in rows],
                                 "record_id long, first_name string, last_name string, employer string, year int, "
                                 "salary_cents long")
    got = {r.record_id: (r.group_id, r.records) for r in people.correction_suspects(recs).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 6: (6, 2), 7: (6, 2)}
