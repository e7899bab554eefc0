"""Shared inputs of the jobs: merged signal and execution tables read from a folder of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwise.session import use_utc, work_path
from barwise.sources import merge, tables


def write_and_read(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and return the table read back.

    Reading back cuts the lineage, so later stages reuse the stored result instead of recomputing it,
    and a lost executor cannot take a cached block of it along.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def merged_signals(spark: SparkSession, root: str, keep_lineage: bool = False,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The merged signals table, stored once for jobs that read it several times.

    A job that reads it once names the ``columns`` it needs: only those are merged, and nothing is stored.
    """
    use_utc(spark)
    merged = merge.merge_signal_loads(tables.signal_rows(spark, root), keep_lineage=keep_lineage, columns=columns)
    return merged if columns else write_and_read(merged, "merged-signals")


def merged_executions(spark: SparkSession, root: str, keep_lineage: bool = True,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The merged executions table (with load-order lineage by default), stored unless ``columns`` are named."""
    use_utc(spark)
    merged = merge.merge_execution_loads(tables.exec_rows(spark, root), keep_lineage=keep_lineage, columns=columns)
    return merged if columns else write_and_read(merged, "merged-executions")
