"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of edges (a, b); component is its smallest node.

    Each round, every node takes the smallest label among itself and its
    neighbours and then the label of that label, so long chains shrink fast.
    Minima are combined before the shuffle, so a node with very many
    neighbours is no burden.  Labels are checkpointed each round.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        seen = (both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
                .union(labels).groupBy("node").agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        new = (seen.join(jump, "near").join(labels, "node")
               .select("node", F.col("label").alias("old"), F.least("near", "far").alias("label")).checkpoint())
        labels = new.drop("old")
        if new.where("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component")
