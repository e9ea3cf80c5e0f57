"""Quality rules: compression bands over whole documents and fixed chunks.

Repetitive text compresses far better than prose of the same length, and
random or encoded text far worse.  Longer prose compresses better than short
prose, so the accepted band depends on the length.  fit_limits() learns it from
documents that are known to be good; without those, wide general bands hold.
Plain counts (words,
symbols, repeated lines, repeated five-word windows) come along and reject
very short and self-repeating documents outright.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import each_text, id_and_bytes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CHUNK_BYTES = 8192
MAX_BAD_CHUNK_SHARE = 0.2
ZSTD_LEVEL = 3

# Limits are fitted where there are this many good documents per doubling of the length.
MIN_PER_OCTAVE = 20
# How many times the usual spread a ratio may lie below and above that of good documents.  Numbers,
# names and links in prose lower the ratio, so the lower limit is loose.
BELOW, ABOVE = 8.0, 3.2

# (bytes below, least ratio, greatest ratio) of raw to compressed size, for any prose.  The
# compressor's frame weighs on short texts, so they have a wide band.
BANDS = (
    (256, 0.0, 3.0),
    (1_024, 0.9, 3.2),
    (8_192, 1.3, 3.5),
    (65_536, 1.5, 4.0),
    (float("inf"), 1.5, 5.0),
)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long")


def general_limits(n_bytes: int) -> tuple[float, float]:
    """The least and greatest ratio of prose of this length."""
    return next((low, high) for below, low, high in BANDS if n_bytes < below)


Limits = Callable[[int], tuple[float, float]]


@dataclass(frozen=True)
class FittedLimits:
    """Limits around the usual ratio of good documents, which follows the logarithm of the length.

    Shorter and longer texts than those fitted have the general limits.
    """

    curve: tuple[float, ...]
    octaves: tuple[float, ...]
    spreads: tuple[float, ...]
    shortest: int
    longest: int

    def __call__(self, n_bytes: int) -> tuple[float, float]:
        if not self.shortest <= n_bytes <= self.longest:
            return general_limits(n_bytes)
        length = math.log2(n_bytes)
        usual = float(np.polyval(self.curve, length))
        spread = float(np.interp(length, self.octaves, self.spreads))
        return usual - BELOW * spread, usual + ABOVE * spread


def fit_limits(docs: DataFrame, labels: DataFrame) -> Limits:
    """Limits from all rows of docs that labels (doc_id, quality) calls good (quality 1).

    With too few of them the general limits are returned.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for ids, texts in each_text(batches):
            sizes = [(len(t), len(compressor.compress(t))) for t in texts]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))],
                                             names=["doc_id", "n_bytes", "compressed"])

    # Texts are compressed where they lie, so that only their sizes move to the labels.
    sizes = id_and_bytes(docs).mapInArrow(run, "doc_id long, n_bytes long, compressed long").where("n_bytes > 0")
    checkpoint_dir(docs.sparkSession)
    sizes = sizes.join(good, "doc_id", "left_semi").select(
        "n_bytes", F.log2("n_bytes").alias("length"), (F.col("n_bytes") / F.col("compressed")).alias("ratio")).withColumn(
        "octave", F.floor("length")).checkpoint()
    found = sizes.groupBy("octave").agg(F.count(F.lit(1)).alias("n"), F.min("n_bytes").alias("shortest"),
                                        F.max("n_bytes").alias("longest")).collect()
    octaves = sorted(r.octave for r in found if r.n >= MIN_PER_OCTAVE)
    if len(octaves) < 2:
        return general_limits
    fitted = sizes.where(F.col("octave").between(octaves[0], octaves[-1]))
    curve = fit_curve(fitted, min(3, len(octaves) - 1), (octaves[0] + octaves[-1] + 1) / 2)
    usual = reduce(lambda value, factor: value * F.col("length") + F.lit(factor), curve, F.lit(0.0))
    # Half the width of the middle two thirds: a few odd documents don't widen it.  Rounding bounds the distinct values.
    middle = fitted.groupBy("octave").agg(F.percentile(F.round(F.col("ratio") - usual, 5), [1 / 6, 5 / 6]).alias("ends")).collect()
    ends = {r.octave: r.ends for r in middle}
    spreads = tuple(max((ends[o][1] - ends[o][0]) / 2, 0.01) for o in octaves)
    within = [r for r in found if octaves[0] <= r.octave <= octaves[-1]]
    return FittedLimits(curve, tuple(o + 0.5 for o in octaves), spreads,
                        min(r.shortest for r in within), max(r.longest for r in within))


def fit_curve(points: DataFrame, degree: int, centre: float) -> tuple[float, ...]:
    """The least-squares polynomial of ratio over length, highest power first, from sums over all points.

    Lengths are taken from a centre, which keeps the sums' powers small.
    """
    x = F.col("length") - F.lit(centre)
    sums = points.agg(*[F.sum(F.pow(x, F.lit(k))) for k in range(2 * degree + 1)],
                      *[F.sum(F.pow(x, F.lit(k)) * F.col("ratio")) for k in range(degree + 1)]).first()
    powers = [[sums[i + j] for j in range(degree + 1)] for i in range(degree + 1)]
    factors = np.linalg.solve(powers, sums[2 * degree + 1:])
    return tuple(float(c) for c in np.poly1d(factors[::-1])(np.poly1d([1.0, -centre])).coef)


def in_limits(n_bytes: int, ratio: float, limits: Limits) -> bool:
    """Whether a compression ratio is normal for a text of this length."""
    low, high = limits(n_bytes)
    return low <= ratio <= high


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of `size` words found at least twice.

    Windows are numbered exactly, one word more at a time, in flat arrays.
    """
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    window = ids[:n]
    counts = None
    for k in range(1, size):
        distinct, window, counts = np.unique(window * len(codes) + ids[k:n + k],
                                             return_inverse=True, return_counts=True)
        if len(distinct) == n:
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[window] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(text: bytes, compressor: zstandard.ZstdCompressor, limits: Limits = general_limits) -> tuple:
    """All counts and both verdicts of one document, in the order of SCHEMA."""
    words = text.split()
    n = len(words)
    continuation = len(text) - len(text.decode("utf-8", "replace"))
    word_chars = len(text) - continuation - sum(text.count(c) for c in WHITE_SPACE)
    repeats = repeated_window_words(words)
    base_failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    ratio = len(text) / len(compressor.compress(text)) if text else 0.0
    # A last piece of less than a chunk belongs to the chunk before it.
    starts = range(0, max(1, len(text) - CHUNK_BYTES + 1), CHUNK_BYTES) if text else ()
    chunks = [text[i:i + CHUNK_BYTES] if i != starts[-1] else text[i:] for i in starts]
    bad = sum(not in_limits(len(c), len(c) / len(compressor.compress(c)), limits) for c in chunks)
    kept = not base_failed and in_limits(len(text), ratio, limits) and bad <= MAX_BAD_CHUNK_SHARE * len(chunks)
    return (n, word_chars, sum(text.count(c) for c in SYMBOLS), repeated_lines(text), repeats,
            base_failed, kept, ratio, len(chunks), bad)


def judge_quality(docs: DataFrame, limits: Limits = general_limits) -> DataFrame:
    """One row per document (doc_id, text) with its counts, ratio and verdict.

    A null or empty text has no words and fails; a null id stays null and
    repeated rows each get their own equal result.  An empty table gives an
    empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for ids, texts in each_text(batches):
            columns = list(zip(*(measure(t, compressor, limits) for t in texts)))
            if columns:
                kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] + [pa.int64()] * 2
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=[f.split()[0] for f in SCHEMA.split(", ")])

    return id_and_bytes(docs).mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame, limits: Limits = general_limits) -> DataFrame:
    """The rows of docs that pass, with all their columns and in one pass over the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            kept = [measure((t.as_py() or "").encode(), compressor, limits)[6] for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
