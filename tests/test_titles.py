"""Title groups on written-out titles; employers and titles are made up."""

from __future__ import annotations

import pytest

from paylake import jobs
from paylake.operators import titles
from paylake.tables import Tables

from .conftest import duck_rows, rows_of


@pytest.fixture(scope="module")
def records(spark):
    rows = [("Finance Director", "City", 2020), ("Director of Finance", "City", 2020), ("Director of Finance", "Town", 2021),
            ("Nurses", "Town", 2020), ("Nurse", "Town", 2020), ("Nurse", "City", 2020), ("Nurse", "City", 2021), ("", "City", 2020)]
    return spark.createDataFrame(rows, "job_title string, employer string, year int")


def test_top_titles_take_the_most_common_spelling(records):
    got = [(r.label, r.title_key, r.appearances) for r in titles.top_job_titles(records, 10).collect()]
    assert got == [("Nurse", "nurse", 4), ("Director of Finance", "director finance", 3)]
    heavy = [(r.title_key, r.appearances) for r in titles.heavy_title_groups(records, 1).collect()]
    assert heavy == [("nurse", 4)]


def test_shares_count_blank_titles_in_the_total(records):
    got = {(r.employer, r.year, r.title_key): (r.records, r.share) for r in titles.employer_title_mix(records).collect()}
    assert got == {("City", 2020, "director finance"): (2, 0.5), ("City", 2020, "nurse"): (1, 0.25),
                   ("City", 2021, "nurse"): (1, 1.0), ("Town", 2020, "nurse"): (2, 1.0),
                   ("Town", 2021, "director finance"): (1, 1.0)}


@pytest.mark.parametrize("name, sql", [("pay_gap_by_title", titles.PAY_GAP_BY_TITLE_SQL),
                                       ("threshold_creep", titles.THRESHOLD_CREEP_SQL),
                                       ("unusual_salaries", titles.UNUSUAL_SALARIES_SQL)])
def test_title_figures_match_reference_sql(spark, sf001, tmp_path, name, sql):
    keys = titles.title_key_map(Tables(spark, sf001).salary_records)
    keys.select("job_title", "title_key").toPandas().to_parquet(tmp_path / "title_keys.parquet")
    (tmp_path / "salary_records.parquet").symlink_to(f"{sf001}/salary_records.parquet")
    got = getattr(jobs, name)(spark, sf001)
    cols, expected = duck_rows(sql, str(tmp_path))
    assert got.columns == cols and rows_of(got) == expected and expected
