"""Scanning text for credentials, with a random forest against false alarms.

A pattern proposes every string that could be a key, token or password: long runs
of mixed characters, single words between tags, and whatever is assigned by an
equals sign, an arrow or a colon, with or without spaces and quotes.
Most such strings in ordinary text are harmless (numbers, checksums, shouted
words).  A random forest tells them apart by length, character transitions, how
much of the string dictionary words cover, the path of the document and the
neighbouring words.  It is trained from findings that people have labelled.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# A pattern for both Java and Python; possessive parts keep long runs cheap.
_RUN = r"[A-Za-z0-9+/_-]"
PATTERN = (rf"(?<==)[^\s\"'<>&=]{{8,}}+"
           rf"|(?<!{_RUN})(?={_RUN}{{16}})(?=[A-Za-z+/_-]*+[0-9]|[a-z+/_-]*+[A-Z][a-z+/_-]*+[A-Z]){_RUN}++={{0,2}}+")
# A quoted value ends with its quote.  What follows the colon of a URL is no value.
ASSIGNED = r"""(?:=>|[=:])[ \t]*+(?:"([^\s"]{8,}+)|'([^\s']{8,}+)|(?!//)([^\s"'<>&;,]{8,}+))|<[\w:-]++>([^\s<>]{8,}+)</"""
DICTIONARY = frozenset(
    "access account address admin album author build cache change check class client cloud color commit config content "
    "count create data date default delete demo design device document domain download dummy email error event example "
    "false field file filter folder format group guide hello hidden home house image index info input install label "
    "language letter level library license light limit list local login machine manager message method model module "
    "money month name network news number object office option order output owner package page paper parent party "
    "people photo picture place placeholder point power price print process product profile program project public "
    "query question random report request response result return sample school screen script search secure server "
    "service session simple size source sport start state string style summer system table test text thing time title "
    "travel update upload user value version video water website welcome window winter world write your".split())
CONTEXT_CHARS = 64
WORD_BUCKETS = 24
PATH_BUCKETS = 8
MAX_LABELLED = 20_000
TREES, DEPTH = 40, 8
_PATTERN, _ASSIGNED = re.compile(PATTERN), re.compile(ASSIGNED)
_CLASSES = (str.isdigit, str.isupper, str.islower)


def _coverage(value: str, dictionary: frozenset[str]) -> float:
    """Share of a string's characters that dictionary words cover, longest first."""
    value, at, covered = value.lower(), 0, 0
    longest = max(map(len, dictionary), default=0)
    while at < len(value):
        size = next((n for n in range(min(longest, len(value) - at), 3, -1) if value[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / max(len(value), 1)


def features(value: str, before: str, after: str, path: str, dictionary: frozenset[str] = DICTIONARY) -> list[float]:
    """The forest's view of one finding."""
    n = max(len(value), 1)
    kinds = [next((i for i, test in enumerate(_CLASSES) if test(c)), 3) for c in value]
    moves = Counter(zip(kinds, kinds[1:]))
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
    vowels = sum(c in "aeiouAEIOU" for c in value) / n
    out = [float(len(value)), entropy, vowels, _coverage(value, dictionary)]
    out += [moves[a, b] / n for a in range(4) for b in range(4)]
    words, parts = [0.0] * WORD_BUCKETS, [0.0] * PATH_BUCKETS
    for side, near in (("<", re.findall(r"\w+", before)[-2:]), (">", re.findall(r"\w+", after)[:1])):
        for word in near:
            words[zlib.crc32((side + word.lower()).encode()) % WORD_BUCKETS] = 1.0
    for part in re.findall(r"[a-z]+", path.lower()):
        parts[zlib.crc32(part.encode()) % PATH_BUCKETS] = 1.0
    return out + [float(before.rstrip()[-1:] in tuple("=:\"'"))] + words + parts


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every string that could be a secret; a long run may lie within an assigned value."""
    spans = {m.span() for m in _PATTERN.finditer(text)}
    for m in _ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # without quotes, the sentence may go on
            end = start + len(m[3].rstrip(".:)]}"))
        if end - start >= 8:
            spans.add((start, end))
    return sorted(spans)


def propose(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Every string of docs (doc_id, text) that could be a secret.

    Returns doc_id, start and end (code points, end exclusive), path, before,
    value and after.  Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, path, text in zip(*(c.to_pylist() for c in batch.columns[:2]), map(lambda t: t.as_py(), batch.column(2))):
                for start, end in candidates(text):
                    rows.append((doc_id, start, end, path, text[max(0, start - CONTEXT_CHARS):start], text[start:end],
                                 text[end:end + CONTEXT_CHARS]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 4)],
                    names=["doc_id", "start", "end", "path", "before", "value", "after"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.col("text").cast("string").alias("text"))
    return rows.where(F.col("text").rlike(f"{PATTERN}|{ASSIGNED}")).mapInArrow(
        run, "doc_id long, start long, end long, path string, before string, value string, after string")


def _with_features(findings: DataFrame) -> DataFrame:
    """Add the column features; null texts around a finding count as empty."""
    @F.udf("array<double>", useArrow=True)
    def view(value, before, after, path):
        return features(value or "", before or "", after or "", path or "")

    return findings.withColumn("features", array_to_vector(view("value", "before", "after", "path")))


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = TREES,
          depth: int = DEPTH) -> RandomForestClassificationModel | float:
    """Fit the forest on labelled findings (value, before, after, path, is_secret 0/1).

    At most max_labelled distinct findings are used, chosen by their hash.  If
    all have the same label there is nothing to learn: that label is returned,
    as every finding's score.  Without any, findings count as secrets (1.0).
    """
    columns = ["value", "before", "after", "path"]
    rows = labelled.select(*columns, F.col("is_secret").cast("double").alias("is_secret")).dropna(subset=["value", "is_secret"])
    rows = rows.distinct().orderBy(F.xxhash64(*columns), *columns, "is_secret").limit(max_labelled)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird")
    checkpoint_dir(labelled.sparkSession)
    rows = _with_features(rows).select("features", "is_secret").checkpoint()
    labels = [r["is_secret"] for r in rows.select("is_secret").distinct().collect()]
    return forest.fit(rows) if len(labels) > 1 else max(labels, default=1.0)


def scan(docs: DataFrame, model: RandomForestClassificationModel | float, path_col: str = "source") -> DataFrame:
    """All findings in docs with the forest's verdict.

    Returns doc_id, start, end, value_sha256 (the secret itself is not
    copied), score and is_secret.  Repeated rows give repeated findings; an
    empty table gives an empty result.
    """
    judged = propose(docs, path_col)
    if isinstance(model, float):
        score = F.lit(model)
    else:
        judged, score = model.transform(_with_features(judged)), vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), score.alias("score"),
                         (score >= 0.5).alias("is_secret"))
