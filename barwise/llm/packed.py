"""Shuffling of very many small records as packed arrays.

Tasks that find millions of hashed keys (words, shingles, places in texts) send them to buckets by key: one
row per bucket and slice of texts, with the keys and what belongs to them as binary columns. Spark
partitions and sorts these rows; each bucket is then read as a stream of arrays. A bucket's ``phase`` 0 rows,
which sum up keys, all come before its ``phase`` 1 rows, so that a key found everywhere needs no memory
beyond its sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20
SCHEMA = "bucket int, phase int, keys binary, owners binary, values binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("phase", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("values", pa.binary())])
EMPTY = np.zeros(0, np.uint8)


def bucket_count(docs: DataFrame, text: str = "text", size: int = BUCKET_BYTES) -> int:
    """Buckets for keys taken from all texts: one for about ``size`` bytes of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(max(total // size, 1))


def split(buckets: int, keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """An order of ``keys`` by bucket that keeps their order within it, and where each bucket ends in it."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()


def rows(columns: Sequence[list]) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` from its columns."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def deal(buckets: int, phase: int, keys: np.ndarray, owners: np.ndarray = EMPTY, values: np.ndarray = EMPTY) -> pa.RecordBatch:
    """One row per bucket with its keys, in their order. ``owners`` (ascending, one per key) are packed as runs."""
    order, ends = split(buckets, keys)
    keys = keys[order]
    owners = owners[order] if len(owners) else owners
    values = values[order] if len(values) else values
    out: tuple[list, ...] = ([], [], [], [], [])
    start = 0
    for b, end in enumerate(ends):
        if end > start:
            own = b""
            if len(owners):
                part = owners[start:end]
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                own = np.stack([part[first].astype("<i8"), np.diff(np.append(first, end - start))], 1).astype("<i8").tobytes()
            for column, value in zip(out, (b, phase, keys[start:end].tobytes(), own, values[start:end].tobytes() if len(values) else b"")):
                column.append(value)
        start = end
    return rows(out)


def unpack(row: dict, value_type: str = "u1") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row's keys, their owners (one per key) and values."""
    runs = np.frombuffer(row["owners"], "<i8").reshape(-1, 2)
    return np.frombuffer(row["keys"], np.uint64), np.repeat(runs[:, 0], runs[:, 1]), np.frombuffer(row["values"], value_type)


def limit_batches(spark: SparkSession, size: int) -> None:
    """From now on Spark hands rows to tasks in batches of about ``size`` bytes (at least one row)."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def per_bucket(dealt: DataFrame, reduce: Callable[[int, Iterable[dict]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``reduce`` to each bucket's rows, ordered by phase."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield {name: batch.column(i)[k].as_py() for i, name in enumerate(batch.schema.names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, own in groupby(each(batches), key=lambda r: r["bucket"]):
            yield from reduce(bucket, own)

    limit_batches(dealt.sparkSession, 32 << 20)
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "phase").mapInArrow(run, schema)
