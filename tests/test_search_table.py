"""Name searches on a lake's search table: same answers, and only the files that can hold the name are read."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from paylake import jobs
from paylake.lake import SEARCH_TABLE, Lake
from paylake.operators import people
from paylake.plans import daily
from paylake.tables import Tables

from .conftest import rows_of


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_searches_read_the_stored_names(spark, sf0001, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), seed=sf0001)
    records = lake.read("salary_records")
    table = lake.write(SEARCH_TABLE, people.with_search_keys(records), ["shard"], ["last_key", "first_key"])
    lake.commit({SEARCH_TABLE: table})
    for search in (jobs.person_history, jobs.search_by_name, jobs.search_people):
        on_lake = search(spark, lake.root)
        assert rows_of(on_lake) == rows_of(search(spark, sf0001)) != []
    by_name, typed = plan_of(jobs.search_by_name(spark, lake.root)), plan_of(jobs.search_people(spark, lake.root))
    assert "EqualTo(last_key," in by_name and "PartitionFilters: [isnotnull(shard" in by_name
    assert "dynamicpruning" in typed

    # A later load outdates the table: searches see its records at once.
    first, last = jobs.sample_person(records)
    lake.commit({"salary_records": lake.write("salary_records", records.union(
        records.where(F.col("record_id") == records.agg(F.min("record_id")).first()[0]).withColumn("record_id", F.lit(-1))))})
    assert jobs.person_history(spark, lake.root).where("record_id = -1").count() == 1


def test_the_daily_job_stores_the_search_table(spark, sf0001, tmp_path):
    lake, landed = Lake(spark, str(tmp_path / "lake"), seed=sf0001), Tables(spark, sf0001)
    gains = daily.daily_update(landed, lake, str(tmp_path / "out"), jobs.landing_time(landed), 900)
    records = lake.read("salary_records")
    assert gains.count() == records.select("year").distinct().count()
    assert lake.is_current(SEARCH_TABLE, "salary_records")
    assert rows_of(lake.read(SEARCH_TABLE).select(*records.columns)) == rows_of(records)
