"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..tables import read_table
from . import decontaminate, html_text, mixing, pii, ppm, quality, sharding, simhash


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mixture(read_table(spark, tables_dir, "documents"))


def place_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return sharding.assign_shards(docs).select("doc_id", "source", "shard")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.fit_limits(docs, read_table(spark, tables_dir, "labels")))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the training documents."""
    return ppm.score_texts(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by kind and position."""
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers or names."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))
