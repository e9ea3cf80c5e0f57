"""Placing documents in training shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
length is prime.  The shards take turns, each claiming the free slot it likes
best, until the table is full.  All shards then hold equally many slots, and
when a shard is added or removed few slots change hands.  A document's slot is
the hash of its id, so placement is one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_key

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(64))


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{name}".encode(), digest_size=8).digest(), "big")


def lookup_table(shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if slots < len(shards) or slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number, at least the number of shards")
    at = [_number(name, "start") % slots for name in shards]
    step = [_number(name, "step") % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    claimed = 0
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """docs with the column shard (replaced if it exists).

    The table has as many rows as slots, so it is broadcast.  Rows with equal
    ids meet in one shard; a row without an id is placed by its text.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))],
        "__slot long, __shard string")
    key = F.when(F.col("doc_id").isNull(), text_key("text")).otherwise(F.xxhash64("doc_id"))
    placed = docs.withColumn("__slot", F.pmod(key, F.lit(slots).cast("long"))).join(F.broadcast(table), "__slot")
    return placed.withColumn("shard", F.col("__shard")).drop("__slot", "__shard")
