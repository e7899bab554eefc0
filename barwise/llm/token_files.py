"""Token-id files: whole texts as Simple-8b coded ids, in ascending document order.

The files are Parquet. A row is a run of whole documents (about ``RUN_IDS`` ids) with their ids coded by
``simple8b``; ``shard`` numbers the files in document order, ``first_id`` counts the ids before the run in
its shard. A null text is empty and has its end id alone; rows of equal ``doc_id`` are ordered by text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import simple8b
from barwise.llm.texts import slices
from barwise.llm.tokens import Encoder

RUN_SCHEMA = "shard int, first_id long, n_ids long, doc_ids array<bigint>, doc_tokens array<bigint>, words binary, block_words binary, escapes binary"
_RUN_ARROW = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("words", pa.binary()), ("block_words", pa.binary()), ("escapes", pa.binary())])


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode ``text`` of every row of ``docs`` and write the files to the new folder ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = Encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, raw, starts in slices(batch):
                ids, first = encoder.encode(raw, starts)
                coded = simple8b.encode(ids)
                row = {"shard": shard, "first_id": before, "n_ids": len(ids), "doc_ids": rows.column(0).to_pylist(), "doc_tokens": np.diff(first).tolist(), **coded}
                before += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=_RUN_ARROW)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(runs, RUN_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit numbers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(row["words"], row["block_words"], row["escapes"], row["n_ids"]).astype("<u4")
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["first_id"] + ends - counts), pa.array(counts), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    # one row per file, so the running sum over all of them stays small
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return files.join(F.broadcast(before), "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
