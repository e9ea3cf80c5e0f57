"""The corpus pipeline: from raw documents to sharded training text.

STAGES lists the steps in order.  Each takes (spark, docs, tables_dir) and
returns the documents that it keeps; run() writes every step's result as
Parquet in the shared checkpoint folder and hands it to the next, so a lost
executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.llm import decontaminate, mixing, quality, sharding, simhash
from paylake.session import fresh_dir
from paylake.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose."""
    return quality.keep_good(docs, quality.fit_limits(docs, read_table(spark, tables_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other numbers or names."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of words."""
    return mixing.mix(docs)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name each document's training shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the sharded result."""
    docs = read_table(spark, tables_dir, "documents")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
