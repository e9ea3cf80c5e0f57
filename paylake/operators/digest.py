"""SHA-256 over many ordered rows, without holding them together in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest_runs(rows: DataFrame, keys: list[str], pieces: list[str], separator: str = "",
                start: str = "", end: str = "", sums: list[str] | None = None) -> DataFrame:
    """One row per run of rows with equal keys: the keys, a hex SHA-256 per text column in pieces, and sums.

    The digest is that of start, the column's texts (or bytes) with the separator between
    them, and end; null texts are left out.  sums names integer columns to add
    up.  All rows of a key must lie
    together in one partition, in order.  Rows are hashed as they pass, so a
    run may have any length.
    """
    sums = sums or []
    sep, first, last = separator.encode(), start.encode(), end.encode()
    schema = ", ".join([*(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys),
                        *(f"`{p}` string" for p in pieces), *(f"`{s}` long" for s in sums)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, hashes, begun, totals = None, [], [], []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            done, at = [], 0
            for key, group in groupby(zip(*columns[:len(keys)])):
                size = sum(1 for _ in group)
                if key != open_key:
                    if open_key is not None:
                        done.append((open_key, hashes, totals))
                    open_key, hashes, begun = key, [hashlib.sha256(first) for _ in pieces], [False] * len(pieces)
                    totals = [0] * len(sums)
                for i, numbers in enumerate(columns[len(keys) + len(pieces):]):
                    totals[i] += sum(n for n in numbers[at:at + size] if n is not None)
                for i, texts in enumerate(columns[len(keys):len(keys) + len(pieces)]):
                    present = [t if isinstance(t, bytes) else t.encode() for t in texts[at:at + size] if t is not None]
                    if present:
                        hashes[i].update((sep if begun[i] else b"") + sep.join(present))
                        begun[i] = True
                at += size
            yield finished(done, batch.schema)
        if open_key is not None:
            yield finished([(open_key, hashes, totals)], batch.schema)

    def finished(runs: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
        digests = []
        for _, hashes, _ in runs:
            for h in hashes:
                h.update(last)
            digests.append([h.hexdigest() for h in hashes])
        arrays = [pa.array([key[i] for key, *_ in runs], fields.field(i).type) for i in range(len(keys))]
        arrays += [pa.array([d[i] for d in digests], pa.string()) for i in range(len(pieces))]
        arrays += [pa.array([t[i] for *_, t in runs], pa.int64()) for i in range(len(sums))]
        return pa.RecordBatch.from_arrays(arrays, names=[*keys, *pieces, *sums])

    return rows.select(*keys, *pieces, *sums).mapInArrow(run, schema)


def ordered_sha256(rows: DataFrame, keys: list[str], order: list[Column], piece: str, separator: str = "",
                   start: str = "", end: str = "") -> DataFrame:
    """The keys and the digest (column piece) of each key's texts in the given order; see digest_runs."""
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return digest_runs(placed, keys, [piece], separator, start, end)
