"""Near-duplicates by SimHash: fingerprints within a few bits of each other.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles.  Two fingerprints that differ in at most two bits agree in at least
two of their four 16-bit blocks, so each is compared only with those that
share two blocks.  The comparison itself is exact and tiled: exclusive-or and
bit counts between a tile of fingerprints and those not yet linked, skipping
whatever the population counts already put out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import ROW_KEY, id_and_bytes, rows_of, text_key
from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
TILE = 256
ACROSS = 16_384
_BLOCK = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as a signed integer; no words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = words[start:start + (1 << 16) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint long) of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), codes],
                                             names=["doc_id", "text_hash", "fingerprint"])

    texts = id_and_bytes(docs).withColumn("text_hash", text_key("text"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def nearest_roots(codes: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each code, the smallest code reachable by steps of at most max_bits bits."""
    bits = np.bitwise_count(codes.view(np.uint64)).astype(np.int64)
    order = np.argsort(bits, kind="stable")
    codes, bits = codes[order], bits[order]
    raw = codes.view(np.uint64)
    roots = np.empty_like(codes)
    left = np.arange(len(codes))  # not linked yet, by population count
    while len(left):
        group, queue, left = [left[:1]], left[:1], left[1:]
        while len(queue):
            tile, queue = queue[:TILE], queue[TILE:]
            low, high = np.searchsorted(bits[left], [bits[tile].min() - max_bits, bits[tile].max() + max_bits + 1])
            near = np.zeros(len(left), bool)
            for at in range(low, high, ACROSS):
                other = raw[left[at:min(at + ACROSS, high)]]
                near[at:at + len(other)] = (np.bitwise_count(raw[tile][:, None] ^ other) <= max_bits).any(0)
            found, left = left[near], left[~near]
            group.append(found)
            queue = np.concatenate([queue, found])
        members = np.concatenate(group)
        roots[members] = codes[members].min()
    out = np.empty_like(roots)
    out[order] = roots
    return out


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within max_bits bits.

    Every code is filed under each choice of 4 - max_bits of its four blocks
    and compared within those files; each file returns one link per code, not
    all pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    blocks = [F.shiftrightunsigned("fingerprint", _BLOCK * k).bitwiseAND(F.lit((1 << _BLOCK) - 1)) for k in range(4)]
    files = [F.struct(F.lit(i).alias("choice"), *(blocks[k].alias(f"b{j}") for j, k in enumerate(chosen)))
             for i, chosen in enumerate(combinations(range(4), 4 - max_bits))]
    filed = (codes.select("fingerprint", F.explode(F.array(*files)).alias("file"))
             .groupBy("file").agg(F.collect_list("fingerprint").alias("codes")).where(F.size("codes") > 1)
             .select("codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                own = row.values.to_numpy(zero_copy_only=False)
                roots = nearest_roots(own, max_bits)
                other = own != roots
                yield pa.RecordBatch.from_arrays([pa.array(own[other]), pa.array(roots[other])], names=["a", "b"])

    return filed.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's fingerprint (16 hex digits), component_id, text_hash and is_first.

    component_id is the smallest doc_id that can be reached by steps of at
    most max_bits differing bits; texts without words have fingerprint zero
    and are linked like any other.  is_first marks the one text that stands
    for its group.  Repeated rows stay, null ids come after all others, and
    an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    codes = rows.groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    linked = connected_components(near_links(codes, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = linked.join(codes, "fingerprint")
    groups = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = linked.join(groups, "component").select("fingerprint", "group_first")
    first = codes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("first"))
    return rows.join(first, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
        .alias("is_first"))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row left of each group of near-duplicates."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    return rows_of(docs, groups.where("is_first")).dropDuplicates(ROW_KEY).drop(*ROW_KEY)
