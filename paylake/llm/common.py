"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def id_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the whole text as UTF-8 bytes (null text: no bytes)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def each_text(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Iterator[bytes]]]:
    """(ids, texts) of each Arrow batch; texts are read one at a time."""
    for batch in batches:
        yield batch.column(0), (value.as_py() for value in batch.column(1))


def text_key(text: str) -> Column:
    """64-bit hash of a text column; with the id it names a row of a text table."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("").cast("binary")).cast("binary"))


ROW_KEY = ["__row_id", "__row_text"]


def with_row_key(df: DataFrame, text_hash: Column) -> DataFrame:
    """Add ROW_KEY, never null, from doc_id and the given hash of the text."""
    return df.withColumns({ROW_KEY[0]: F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)), ROW_KEY[1]: text_hash})


def rows_of(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents, with ROW_KEY, that chosen names by doc_id and text_hash; left_anti: all others."""
    keys = with_row_key(chosen.select("doc_id", "text_hash"), F.col("text_hash")).select(*ROW_KEY)
    return with_row_key(docs, text_key("text")).join(keys, ROW_KEY, how)
