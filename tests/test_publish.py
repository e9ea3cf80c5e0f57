"""Site publishing and the refresh report write what the queries return."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from paylake.operators import records as rec
from paylake.operators import serving, titles
from paylake.plans import publish, refresh
from paylake.tables import Tables


def test_publish_site_writes_documents_shards_and_swaps(spark, sf0001, tmp_path):
    records = Tables(spark, sf0001).salary_records
    site = str(tmp_path / "site")
    stamp = dt.datetime(2025, 12, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    publish.publish_site(records, site, stamp)
    first = publish.served_build(spark, site)
    publish.publish_site(records, site, stamp)
    second = publish.served_build(spark, site)
    assert first != second
    written = {(r.path, r.value) for r in spark.read.text(f"{second}/documents").selectExpr(
        "path", "value").collect()}
    expected = {(r.path, r.document) for r in serving.serving_documents(records).collect()}
    assert written == expected
    years = json.loads(next(v for p, v in written if p == "years"))
    assert years[0]["year"] == min(r.year for r in rec.listed_years(records).collect())
    meta = spark.read.text(f"{second}/meta").first().value
    assert json.loads(meta) == {"generated_at": "2025-12-01T10:00:00Z"}
    shards = {r.shard: json.loads(r.value) for r in spark.read.text(f"{second}/people").collect()}
    index = spark.read.parquet(f"{second}/people_index")
    assert sum(len(rows) for doc in shards.values() for rows in doc["people"].values()) == index.count() \
        == records.count()
    builds = {r.build: (r.complete, r.served) for r in publish.site_builds(spark, site).collect()}
    assert sorted(builds.values()) == [(True, False), (True, True)]
    # an unfinished build folder (no marker) is listed, never served, never removed
    os.makedirs(os.path.join(site, "build-0000aaaa", "documents"))
    with open(os.path.join(site, "build-0000aaaa", "documents", "part-0.txt"), "w") as fh:
        fh.write("x")
    builds = {r.build: (r.complete, r.served) for r in publish.site_builds(spark, site).collect()}
    assert builds["build-0000aaaa"] == (False, False)
    assert os.path.isdir(os.path.join(site, "build-0000aaaa"))


def test_publish_refuses_empty_records(spark, tmp_path):
    empty = spark.createDataFrame([], "record_id long, first_name string, last_name string, job_title string, "
                                      "employer string, year int, salary_cents long, content_key string")
    with pytest.raises(ValueError):
        publish.publish_site(empty, str(tmp_path / "site"), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert publish.served_build(spark, str(tmp_path / "site")) is None


def test_refresh_report_outputs(spark, sf0001, tmp_path):
    records = Tables(spark, sf0001).salary_records
    out = str(tmp_path / "report")
    lines = refresh.refresh_report(records, out)
    assert [tuple(r) for r in lines.orderBy("year").collect()] == [
        tuple(r) for r in rec.summary_lines(records).orderBy("year").collect()]
    chart = spark.read.option("header", True).csv(f"{out}/chart_titles")
    assert chart.count() == titles.chart_titles(records, 10).count()
    years = spark.read.option("header", True).csv(f"{out}/chart_years")
    assert years.count() == rec.chart_years(records).count()
