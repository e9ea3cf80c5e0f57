"""Every query with reference SQL returns exactly what DuckDB returns."""

from __future__ import annotations

import pytest

from paylake import jobs
from paylake.oracles import ORACLE_SQL

from .conftest import duck_rows, rows_of


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duck_rows(ORACLE_SQL[name], sf001)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert rows_of(df) == expected
