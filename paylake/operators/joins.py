"""Joins that depend on how large a side really is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Ids of landed resources that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_IDS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether df has no more rows than that; a larger df is not counted to its end."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int, counted: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after counting that df has at most max_rows rows.

    A larger df is returned as it is and joined by a shuffle.  counted is a
    table with at least as many rows that is cheaper to count.
    """
    return F.broadcast(df) if has_at_most(df if counted is None else counted, max_rows) else df
