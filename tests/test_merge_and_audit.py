"""Merge, provenance and token-bucket behaviour on small built inputs.

Names and employers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paylake.functions.identity import content_key
from paylake.operators import  validate
from paylake.session import checkpoint_dir
from paylake.tables import Tables

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2025, 1, 1)
RECORD_SCHEMA = ("record_id long, content_key string, first_name string, last_name string, job_title string, "
                 "employer string, year int, salary_cents long, created_at timestamp, last_seen_at timestamp, "
                 "updated_at timestamp")


def staged(spark, rows):
    df = spark.createDataFrame(rows, "resource_id string, position long, first_name string, last_name string, "
                                     "job_title string, employer string, year int, salary_cents long")
    return df.withColumn("content_key", content_key("first_name", "last_name", "job_title", "employer", "year",
                                                    "salary_cents"))


def stored(spark, valid):
    rows = [(i + 1, r.content_key, r.first_name, r.last_name, r.job_title, r.employer, r.year, r.salary_cents,
             T0, T0, None) for i, r in enumerate(valid.orderBy("position").collect())]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def python_bucket(rows, capacity, refill):
    """Plain loop over (request_id, client, seconds) in request order."""
    state, out = {}, {}
    for rid, client, now in sorted(rows):
        if client not in state:
            tokens = capacity
        else:
            tokens, updated = state[client]
            tokens = min(capacity, tokens + max(0.0, now - updated) * refill)
        if tokens >= 1:
            state[client] = (tokens - 1, now)
            out[rid] = (True, None)
        else:
            state[client] = (tokens, now)
            out[rid] = (False, round((1 - tokens) / refill, 6))
    return out


def requests_of(spark, folder):
    reqs = Tables(spark, folder).api_requests
    rows = [(r.request_id, r.client_key, r.s) for r in
            reqs.select("request_id", "client_key", (F.unix_micros("ts") / 1_000_000).alias("s")).collect()]
    return reqs, rows


def test_file_lines_stay_where_they_are(spark):
    """Each line meets its file's header by a broadcast, also when Spark doesn't know how small the checks are."""
    checkpoint_dir(spark)
    files = spark.createDataFrame([("a", ["Year"])], "resource_id string, header array<string>").checkpoint()
    lines = spark.createDataFrame([("a", 1, ["2024"])], "resource_id string, line_no long, cells array<string>").checkpoint()
    pages = spark.createDataFrame([], "resource_id string, page_offset long, page_limit int, payload string")
    checks = spark.createDataFrame([("a", True)], "resource_id string, ok boolean").checkpoint()
    raw = validate.raw_rows(files, lines, pages, checks)
    assert "strategy=broadcast" in raw._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.resource_id, r.position, r.t_year) for r in raw.collect()] == [("a", 1, "2024")]
