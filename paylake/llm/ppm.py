"""Scoring text by prediction by partial matching (PPM).

The model is a trie of byte contexts: how often each byte followed each run of
up to four bytes in the training documents.  A byte is predicted from the
longest known context; if the context never saw it, the model escapes to the
next shorter one, where the bytes that the longer context offered are excluded.
Escapes weigh as much as the context has distinct followers.

The trie holds every context of the training documents and is never in one
place: contexts that end in the same bytes lie together, and each such part
gives the probability of all its grams (a byte with the bytes before it).  Only
the shortest contexts, as many as the alphabet allows, are shared by all parts.

Beside it stands a plain baseline, smoothed single-word frequencies.  Words are
counted by a 64-bit hash.  Frequent words and grams are looked up in broadcast
tables of bounded size, all others by a join with the full tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import id_and_bytes, text_key

ORDER = 5
BEGIN, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
SHARED_ORDER = 2  # contexts up to this length are known to every part of the trie
MAX_GRAMS = 1_000_000
MAX_HEAD_WORDS = 500_000
PIECE = 1 << 18  # small enough that arrays over a piece reuse memory
FLUSH = 1 << 23
PART_GRAMS = 1 << 18  # fewest grams of a part of the trie, unless there are no more
HELD_OUT_FOLD, FOLDS = 2, 7

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache
def _power_table(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    return _power_table(base, 1 << n.bit_length())[:n]


class Piece:
    """Lower-cased text of several documents in one byte array.

    Each part begins with ORDER bytes that are only context.  owner has the
    part's place in the batch.
    """

    def __init__(self, parts: list[bytes], owner: list[int]):
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.owner = np.array(owner, np.int64)
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]]).astype(np.int64)
        self.scored = np.ones(len(self.data), bool)
        for k in range(ORDER):
            self.scored[self.starts + k] = False

    def grams(self) -> np.ndarray:
        """Each scored byte with the ORDER bytes before it, packed."""
        packed = self.data.astype(np.uint64)
        out = packed[ORDER:].copy()
        for k in range(1, ORDER + 1):
            out |= packed[ORDER - k:len(packed) - k] << np.uint64(8 * k)
        return out[self.scored[ORDER:]]

    def owner_at(self, places: np.ndarray) -> np.ndarray:
        """The owner of each place in data."""
        return self.owner[np.searchsorted(self.starts, places, "right") - 1]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and owner of every token: the words, and the end of each text."""
        kind = np.where(self.scored & ~_WHITE[self.data], 1, 0).astype(np.int8)
        kind[self.data == END] = 2
        change = np.flatnonzero(np.diff(kind, prepend=0, append=0))
        first = change[:-1][kind[change[:-1]] > 0] if len(change) else change
        last = change[np.searchsorted(change, first, "right")]
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.zeros(1, np.uint64),
                                   np.cumsum(_RANDOM[self.data] * _powers(_BASE, len(self.data)), dtype=np.uint64)])
            codes = (sums[last] - sums[first]) * _powers(_INVERSE, len(self.data) + 1)[first]
            codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(_BASE)
        return codes, self.owner_at(first)


def pieces(texts: Iterable[bytes], size: int = PIECE) -> Iterator[Piece]:
    """The texts in pieces of about size bytes; long texts are cut between words."""
    parts, owner, held = [], [], 0
    for i, text in enumerate(texts):
        text = bytes([BEGIN]) * ORDER + text.lower() + bytes([END])
        at = ORDER
        while at < len(text):
            stop = min(at + size, len(text))
            while stop < len(text) and not _WHITE[text[stop - 1]]:
                stop += 1
            parts.append(text[at - ORDER:stop])
            owner.append(i)
            held += stop - at
            at = stop
            if held >= size:
                yield Piece(parts, owner)
                parts, owner, held = [], [], 0
    if parts:
        yield Piece(parts, owner)


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Counter:
    """Counts keys; they wait in one buffer, which is sorted in place when it is full."""

    def __init__(self, size: int = FLUSH):
        self.keys, self.held = np.empty(size, np.uint64), 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take keys in; gives (distinct keys, counts) each time the buffer fills up."""
        while len(keys):
            part, keys = np.split(keys, [len(self.keys) - self.held])
            self.keys[self.held:self.held + len(part)] = part
            self.held += len(part)
            if self.held == len(self.keys):
                yield from self.flush()

    def flush(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.held:
            keys = self.keys[:self.held]
            keys.sort()
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            yield keys[first], np.diff(first, append=self.held)
            self.held = 0


def count_texts(docs: DataFrame) -> DataFrame:
    """(is_word, code, n, uses) of each word and each packed gram of docs (doc_id, text as bytes, held_out).

    n counts the training documents and uses all documents.  Words that only
    held-out documents have are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, others = Counter(), Counter(), Counter(FLUSH // 4)

        def rows(is_word: bool, trained: bool, counted: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for keys, n in counted:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), is_word)), pa.array(keys.view(np.int64)), pa.array(n * trained), pa.array(n)],
                    names=["is_word", "code", "n", "uses"])

        for batch in batches:
            held_out = batch.column(2)
            for piece in pieces(t.as_py() for t in batch.column(1).filter(pc.invert(held_out))):
                yield from rows(True, True, words.add(piece.words()[0]))
                yield from rows(False, True, grams.add(piece.grams()))
            for piece in pieces(t.as_py() for t in batch.column(1).filter(held_out)):
                yield from rows(False, False, others.add(piece.grams()))
        yield from rows(True, True, words.flush())
        yield from rows(False, True, grams.flush())
        yield from rows(False, False, others.flush())

    return (docs.mapInArrow(run, "is_word boolean, code long, n long, uses long")
            .groupBy("is_word", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def least_frequency(counts: DataFrame, limit: int) -> int:
    """The smallest power of two such that at most limit rows have n at or above it."""
    by_power = {r["power"]: r["rows"] for r in
                counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    power, rows = 64, 0
    while power > 0 and rows + by_power.get(power - 1, 0) <= limit:
        power -= 1
        rows += by_power.get(power, 0)
    return 2 ** power


def _collect(table: DataFrame, column: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """Codes and another column of a table whose size is bounded, by code."""
    found = table.select("code", column).toArrow()
    codes = found["code"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], found[column].to_numpy()[order]


class Lookup:
    """Values by 64-bit key: one probe of a table, a binary search where two keys share a place."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.shift = np.uint64(64 - max(4, int(len(keys)).bit_length() + 2))
        self.place = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.place[self._hash(keys)] = np.arange(len(keys), dtype=np.int32)

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(_BASE)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.place[self._hash(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        again = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        at[missed] = np.where(self.keys[again] == keys[missed], again, -1)
        return at


class ContextTrie:
    """Followers of all contexts of up to order bytes, from packed grams and their counts.

    shared has the levels of the shortest contexts, if they are known already.
    Then the grams need only be all those of some longer contexts.
    """

    SYMBOLS = 255  # every byte value but BEGIN

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shared: Iterable[tuple] = (), order: int = ORDER):
        self.levels = list(shared)
        shorter = self.levels[-1][:2] if self.levels else None
        for length in range(len(self.levels), order + 1):
            keys, n = _tally(grams & np.uint64(256 ** (length + 1) - 1), counts)
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            sums = (lambda x: np.add.reduceat(x, first) if len(first) else x)
            # What the next shorter context gave to the followers seen here.
            given = sums(shorter[1][np.searchsorted(shorter[0], keys & np.uint64(256 ** length - 1))]) if length else None
            self.levels.append((keys, n, contexts, sums(n), np.diff(np.append(first, len(keys))), given))
            shorter = keys, n

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))  # not predicted yet
        gone, gone_kinds = np.zeros(len(grams)), np.zeros(len(grams))  # excluded: occurrences, distinct bytes
        for length in range(len(self.levels) - 1, -1, -1):
            keys, n, contexts, total, kinds, given = self.levels[length]
            if not len(keys) or not len(open_):
                continue
            key = grams[open_] & np.uint64(256 ** (length + 1) - 1)
            at = np.minimum(np.searchsorted(contexts, key >> np.uint64(8)), len(contexts) - 1)
            present = contexts[at] == key >> np.uint64(8)
            left, left_kinds = total[at] - gone[open_], kinds[at] - gone_kinds[open_]
            known = present & (left_kinds > 0)  # else all followers are excluded
            own = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = known & (keys[own] == key)
            escaped = known & ~hit
            both = np.where(known, left + left_kinds, 1)
            out[open_] += np.log10(np.where(hit, n[own], np.where(escaped, left_kinds, 1)) / both)
            passed = present & ~hit
            gone[open_[passed]] = given[at[passed]] if length else 0
            gone_kinds[open_[passed]] = kinds[at[passed]]
            open_ = open_[~hit]
        out[open_] -= np.log10(self.SYMBOLS - gone_kinds[open_])
        return out


def gram_values(grams: DataFrame) -> DataFrame:
    """(code, n, value): uses and log10 probability of every gram of grams (code, n, uses).

    The probability follows from the counts n of all grams.
    """
    short = grams.where("n > 0").groupBy(F.col("code").bitwiseAND(256 ** (SHARED_ORDER + 1) - 1).alias("code"))
    shared = grams.sparkSession.sparkContext.broadcast(
        ContextTrie(*_collect(short.agg(F.sum("n").alias("n"))), order=SHARED_ORDER).levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            code, n, uses = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
            code, known = code.view(np.uint64), n > 0
            value = ContextTrie(code[known], n[known], shared.value).score(code)
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(uses), pa.array(value)],
                                              names=["code", "n", "value"])

        held, size = [], 0
        for batch in batches:
            if size >= PART_GRAMS and batch.num_rows:
                # A part ends where the next context begins.
                ends = np.flatnonzero(batch.column(3).to_numpy() != held[-1].column(3)[-1].as_py())
                if len(ends):
                    yield part([*held, batch.slice(0, ends[0])])
                    batch, held, size = batch.slice(ends[0]), [], 0
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
        if held:
            yield part(held)

    context = F.shiftright("code", 8).bitwiseAND(256 ** (SHARED_ORDER + 1) - 1)
    return (grams.select("code", "n", "uses", context.alias("context")).repartition("context")
            .sortWithinPartitions("context").mapInArrow(run, "code long, n long, value double"))


def score_texts(docs: DataFrame, max_grams: int = MAX_GRAMS, max_head_words: int = MAX_HEAD_WORDS) -> DataFrame:
    """Score every row of docs (doc_id, text) by a model of the rows that are not held out.

    A row is held out if crc32 of its id, written as text, leaves 2 when
    divided by 7.  score is the log10 probability that PPM gives the
    lower-cased text and its end, base_score that of the word baseline.  A
    null or empty text is just an end, a null id counts as an empty one, and
    repeated rows are scored alike.  An empty table gives an empty result.
    max_grams and max_head_words bound the broadcast tables of frequent grams
    and words; the scores do not depend on them.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD
    counts = count_texts(id_and_bytes(docs).withColumn("held_out", held_out)).checkpoint()
    words, grams = counts.where("is_word").select("code", "n"), counts.where("not is_word").select("code", "n", "uses")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    grams = gram_values(grams).checkpoint()
    grams_from = least_frequency(grams, max_grams)
    frequent = Lookup(*_collect(grams.where(F.col("n") >= grams_from), "value"))
    head_from = least_frequency(words, max_head_words)
    codes, n = _collect(words.where(F.col("n") >= head_from))
    shared = spark.sparkContext.broadcast((frequent, Lookup(codes, np.log10(n + 1.0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, head = shared.value
        names = ["doc_id", "text_hash", "is_word", "code", "rows", "tokens", "known", "base", "score"]

        def rare(batch: pa.RecordBatch, is_word: bool, codes: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
            """Words or grams that are not in the tables, to be joined with the full ones."""
            owner, none, zero = pa.array(owner), pa.array(np.zeros(len(codes), np.int64)), pa.array(np.zeros(len(codes)))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(2).take(owner), pa.array(np.full(len(codes), is_word)),
                 pa.array(codes.view(np.int64)), none, none, none, zero, zero], names=names)

        for batch in batches:
            size_ = batch.num_rows
            tokens, known, base, score = np.zeros(size_, np.int64), np.zeros(size_, np.int64), np.zeros(size_), np.zeros(size_)
            for piece in pieces(t.as_py() for t in batch.column(1)):
                values, codes = np.zeros(len(piece.data)), piece.grams()
                at = frequent.find(codes)
                hit = at >= 0
                if hit.any():
                    values[piece.scored] = np.where(hit, frequent.values[at], 0.0)
                    np.add.at(score, piece.owner, np.add.reduceat(values, piece.starts))
                if not hit.all():
                    yield rare(batch, False, codes[~hit], piece.owner_at(np.flatnonzero(piece.scored)[~hit]))
                codes, owner = piece.words()
                at = head.find(codes)
                hit = at >= 0
                tokens += np.bincount(owner, minlength=size_)
                known += np.bincount(owner[hit], minlength=size_)
                if hit.any():
                    base += np.bincount(owner[hit], head.values[at[hit]], size_)
                yield rare(batch, True, codes[~hit], owner[~hit])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.full(size_, True)), batch.column(2),
                 pa.array(np.ones(size_, np.int64)), pa.array(tokens), pa.array(known), pa.array(base), pa.array(score)],
                names=names)

    rows = id_and_bytes(docs).withColumn("text_hash", text_key("text")).mapInArrow(
        run, "doc_id long, text_hash long, is_word boolean, code long, rows long, tokens long, known long, base double, "
             "score double")
    full = (words.where(F.col("n") < head_from)
            .select(F.lit(True).alias("is_word"), "code", F.log10(F.col("n") + 1).alias("value"))
            .union(grams.where(F.col("n") < grams_from).select(F.lit(False), "code", "value")))
    is_rare = (F.col("rows") == 0) & F.col("value").isNotNull()
    per_text = (rows.join(full, ["is_word", "code"], "left").groupBy("doc_id", "text_hash").agg(
        F.sum("rows").alias("rows"), F.sum("tokens").alias("tokens"),
        F.sum(F.col("known") + (is_rare & F.col("is_word")).cast("long")).alias("known"),
        F.sum(F.col("base") + F.when(is_rare & F.col("is_word"), F.col("value")).otherwise(0.0)).alias("base"),
        F.sum(F.col("score") + F.when(is_rare & ~F.col("is_word"), F.col("value")).otherwise(0.0)).alias("score")))
    one = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))  # repeated rows were summed up
    total = float(np.log10(size["n"] + size["distinct"] + 1.0))
    each = per_text.withColumn("row", one).select(
        "doc_id", (F.col("tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("rows")).cast("long").alias("n_known"), F.lit(size["n"]).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base"), (F.col("score") / F.col("rows")).alias("score"))
    return each.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                       (F.col("base") - F.col("n_tokens") * total).alias("base_score"), "score")
