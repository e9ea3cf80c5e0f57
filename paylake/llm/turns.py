"""What the operators on conversations share: the order of turns, and moving texts once.

A conversation table has conv_id, turn, role and text.  Turns come in order of
turn, null first; rows with the same turn are ordered by role and then by the
hash of their text, so that every run gives the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import text_key

# What identifies a turn within its conversation; rows that agree in all of it are copies.
TURN_KEY = ["turn", "role", "text_hash"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def with_turn_key(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and text_hash; a null role or text becomes empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role, text).withColumn("text_hash", text_key("text"))


def turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_hash")]


def with_texts(small: DataFrame, texts: DataFrame, group: str, key: list[str], text: str) -> DataFrame:
    """The rows of small, each with the column text of the row of texts that has the same group and key.

    Both tables are dealt out by group, and every text moves once.  Afterwards
    the rows of a group lie in one partition, so that the caller can sort them
    there.  Rows without such a text get null, and of several texts the greatest
    counts.  Nulls in the key match each
    other.
    """
    both = small.withColumn("__asks", F.lit(True)).unionByName(
        texts.select(group, *key, text).withColumn("__asks", F.lit(False)), allowMissingColumns=True)
    same = Window.partitionBy(group, *key).orderBy("__asks", text).rowsBetween(Window.unboundedPreceding, 0)
    found = both.repartition(group).withColumn(text, F.last(text, ignorenulls=True).over(same))
    return found.where("__asks").drop("__asks")
