"""Readers for the stored tables of the trading data model.

Every table is a Parquet dataset named after the table inside one root folder. Readers stay lazy, so
Catalyst prunes columns and pushes filters into the scan of whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def signal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed signal-log rows of many loads, with lineage columns."""
    return read_table(spark, root, "signal_rows")


def exec_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed execution-log rows of many loads, with lineage columns."""
    return read_table(spark, root, "exec_rows")


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments").select(*schemas.INSTRUMENT_COLUMNS)
