"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, but never more than a
few times what it holds.  Within a source every document expects the same
number of copies.  The documents are laid on a line, longest first, each as
long as its expected copies; a grid of whole numbers with one random offset is
laid over the line, and a document is emitted once for each grid point that it
covers.  So no document is emitted more often than its expectation rounded up,
and the words taken stay within one document of the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_ordinal
from ..session import checkpoint_dir
from .common import ROW_KEY, WORD, text_key, with_row_key

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source, from rows of (source, size, ordinal).

    Sources take the weights in turn, by code point with null last.  Targets
    add up to all words; one that would exceed max_repeats times its source
    stops there and the rest is shared again by weight.  That is one common
    level of words per weight, found from running sums over the table of
    sources, which has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("ordinal").alias("first_ordinal"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    sources = sources.withColumns({"limit": limit, "full_at": limit / F.col("weight")})
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = rest / F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    return sources.select("source", "source_size", "first_ordinal",
                          F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
            seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of docs (doc_id, text, source).

    Returns doc_id, size (words), source_size, target, taken (words, repeats
    counted), copies, source and text_hash.  A null text has size 0, a null
    source is a source of its own, repeated rows are drawn one by one, and a
    run on the same rows gives the same result.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        text_key("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    placed = with_ordinal(sizes, [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("doc_id"),
                                  F.col("text_hash")])
    targets = source_targets(placed, weights, max_repeats).withColumnRenamed("source", "of_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rank = F.col("ordinal") - F.col("first_ordinal")
    offset = F.lit(random.Random(seed).random())
    copies = F.floor(offset + expected * (rank + 1)) - F.floor(offset + expected * rank)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "copies", "source", "text_hash"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
        seed: int = SEED) -> DataFrame:
    """The mixed documents: each row of docs as often as the mix takes it, with the columns of docs."""
    drawn = mixture(docs, weights, max_repeats, seed)
    # Rows with the same id and text are told apart by a number within their key.
    number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(F.col("source").cast("string")))
    drawn = with_row_key(drawn, F.col("text_hash")).withColumn("__number", number)
    drawn = drawn.where("copies > 0").select(*ROW_KEY, "__number", F.col("copies").alias("__copies"))
    rows = with_row_key(docs, text_key("text")).withColumn("__number", number)
    return (rows.join(drawn, [*ROW_KEY, "__number"])
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
            .select(*(rows[c] for c in docs.columns)))
