"""Global ordinals without funnelling all rows through one task.

A window with no partition moves every row to a single partition.  Instead
the rows are range-partitioned by the sort key, each row gets its index
inside its partition, and a tiny table of per-partition counts (one row per
partition, so a size known in advance) gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_ordinal(df: DataFrame, order_by: list[Column], name: str = "ordinal") -> DataFrame:
    """Add a 1-based bigint position of each row in the given total order.

    The sorted, id-tagged rows are checkpointed to the shared checkpoint
    folder first, so the ids stay fixed if a task is re-run after an
    executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_by).withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _INDEX_BITS)
    index = F.col("__mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    tagged = tagged.withColumn("__pid", part).withColumn("__ix", index)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = tagged.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__off") + F.col("__ix") + 1).cast("bigint")).drop(
        "__mid", "__pid", "__ix", "__off")


def bounded_rank(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """1-based int rank for a result already cut to a small, known limit."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
