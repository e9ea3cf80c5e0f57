"""Judging web addresses: listed rules first, then a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, so it recognises parts of names (``casino`` in ``best-casino24``) without a
list of hosts.  Everything is built from Spark's own functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import ascii_lower

# (verdict, host and path): the path begins at the first slash.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 15
MAX_LABELLED = 20_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What follows the first ://, up to / ? # or the end, with A-Z in lower case."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ? # or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits host and path, as (verdict, rule); null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = (((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                & F.startswith("path", F.lit(slash + path)))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(column: str) -> str:
    """n-grams of a text with its ends marked; the column's name keeps host and path apart."""
    marked = f"concat('^', {column}, '$')"
    return ", ".join(f"transform(sequence(0, greatest(length({marked}) - {n}, 0)), "
                     f"i -> concat('{column}:', substring({marked}, i + 1, {n})))" for n in GRAM_SIZES)


def _with_features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", F.expr(f"concat({_grams('host')}, {_grams('path')})"))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams)


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LogisticRegressionModel | float:
    """Fit the classifier on rows of (url, blocked 0/1).

    At most max_labelled distinct rows are used, chosen by the hash of their
    url.  Rows without a url or label are passed over.  If all have the same label
    there is nothing to learn: that label is returned, as every address's
    probability.  Without any, no address is blocked (0.0).
    """
    rows = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna().distinct()
    rows = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_labelled)
    checkpoint_dir(labelled.sparkSession)
    rows = _with_features(rows.select(host_of("url").alias("host"), path_of("url").alias("path"), "blocked").checkpoint())
    labels = [r["blocked"] for r in rows.select("blocked").distinct().collect()]
    if len(labels) < 2:
        return max(labels, default=0.0)
    return LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=50).fit(rows)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel | float, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict on every row of pages (page_id, url): the longest fitting rule's, else the model's.

    A null url, or one without ://, has an empty host and path.  Repeated
    rows stay; an empty table gives an empty result.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    rows = rows.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = rows.withColumn("found", matching_rule(rules))
    if isinstance(model, float):
        blocked = F.lit(model)
    else:
        judged, blocked = model.transform(_with_features(judged)), vector_to_array("probability")[1]
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(blocked >= 0.5, "block").otherwise("allow")).alias("verdict"),
                         blocked.alias("block_probability"))
