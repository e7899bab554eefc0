"""Running streaming queries to completion over the data available now, with checkpoints.

Each stream job writes to a table and keeps its progress and state under a checkpoint folder, so a
stopped job resumes where it left off: file sources skip files already committed, file sinks and the
``foreachBatch`` writers here are idempotent per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_PARTITIONS = 8
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which typed state needs; the session's own choice comes back."""
    own = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER) if own is None else spark.conf.set(STATE_PROVIDER, own)


@contextmanager
def batch_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside shuffle into no more partitions than the cluster has cores.

    A micro-batch is small however long the stream is, while every partition of a stateful step opens and commits its
    own state in each batch. A resumed stream keeps the number that it began with; the session's own choice comes back.
    """
    own = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(own), max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, own)


def run_until_idle(writer: DataStreamWriter, checkpoint: str, timeout_seconds: float | None = None) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has processed everything."""
    with batch_partitions(SparkSession.active()):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_seconds)
        if query.exception() is not None:
            raise query.exception()
    finally:
        if query.isActive:
            query.stop()


def file_stream(df_reader, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of ``path`` as a stream, oldest first, ``files_per_batch`` files per micro-batch."""
    return (df_reader.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))
