"""Idempotent merging of repeated log loads into keyed tables.

Log loads are replayed: the same row can arrive in several loads, and re-runs can carry slightly
different values for the same key. The stored table keeps, per key, the first eligible row in load
order ``(load_id, source_file, source_pos)``. The pick is a ``min_by`` aggregate on the key, which
Spark computes partially on the map side before the shuffle, so a key that repeats many times costs
one buffered struct per task, never a group held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import schemas


def first_by_key(df: DataFrame, key: str | list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the values of ``columns`` from the row that sorts first by ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def _all_not_null(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def eligible_signal_rows(signal_rows: DataFrame) -> DataFrame:
    """Rows that may be stored: schema version 1 and no NULL among the 22 signal columns."""
    return signal_rows.where((F.col("schema_version") == 1) & _all_not_null(schemas.SIGNAL_COLUMNS))


def merge_signal_loads(signal_rows: DataFrame, keep_lineage: bool = False,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """One row per signal_id: the first eligible row in load order, whatever later copies say.

    Running it again over its own output (which keeps the lineage when ``keep_lineage``) or over the same
    batches returns the same table. ``columns`` limits what is carried through the shuffle and returned.
    """
    schemas.require_columns(signal_rows, schemas.SIGNAL_COLUMNS + schemas.LOAD_ORDER, "signal rows")
    lineage = list(schemas.LOAD_ORDER)
    wanted = list(columns or schemas.SIGNAL_OUTPUT_COLUMNS)
    cols = [c for c in wanted if c != "signal_id"] + (lineage if keep_lineage else [])
    merged = first_by_key(eligible_signal_rows(signal_rows), "signal_id", lineage, cols)
    out = wanted + (lineage if keep_lineage else [])
    return merged.select(*out)


def eligible_execution_rows(exec_rows: DataFrame) -> DataFrame:
    return exec_rows.where((F.col("schema_version") == 1) & F.col("deal_ticket").isNotNull())


def merge_execution_loads(exec_rows: DataFrame, keep_lineage: bool = False, key: str = "deal_ticket",
                          columns: Sequence[str] | None = None) -> DataFrame:
    """One row per deal_ticket (or another key): its first eligible row in load order.

    Several tickets for one signal are all kept, and so are orders whose signal is unknown. The older
    file format leaves ``entry_price`` NULL, and it stays NULL.
    """
    schemas.require_columns(exec_rows, [c for c in schemas.EXECUTION_COLUMNS_V1] + list(schemas.LOAD_ORDER), "execution rows")
    if "entry_price" not in exec_rows.columns:
        exec_rows = exec_rows.withColumn("entry_price", F.lit(None).cast("double"))
    lineage = list(schemas.LOAD_ORDER)
    wanted = list(columns or schemas.EXECUTION_OUTPUT_COLUMNS)
    cols = [c for c in wanted if c != key] + (lineage if keep_lineage else [])
    merged = first_by_key(eligible_execution_rows(exec_rows), key, lineage, cols)
    out = wanted + (lineage if keep_lineage else [])
    return merged.select(*out)


def load_report(rows: DataFrame, merged_with_lineage: DataFrame, key: str) -> DataFrame:
    """Per load_id: rows read and rows that became the stored row of their key (inserted)."""
    read = rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_read"))
    won = merged_with_lineage.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return (read.join(won, "load_id", "left")
            .select("load_id", "rows_read", F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"))
            .orderBy("load_id"))


def signal_id_day(signal_id: Column) -> Column:
    """Day number of the bar time that ends a signal id (``SYMBOL_PERIOD_TF_<epoch seconds>``), -1 when the
    id carries none. A pure function of the id, so equal ids always share it."""
    t = F.substring_index(signal_id, "_", -1).try_cast("long")
    return F.coalesce(F.floor(t / F.lit(86400)), F.lit(-1)).cast("long")


def append_new(batch: DataFrame, table_path: str, key: str, order: list[str], columns: list[str],
               partition_by: list[str] | None = None, prune: str | None = None) -> tuple[int, int]:
    """Append the rows of ``batch`` whose key is not stored yet; first row in ``order`` wins within the batch.

    Plain Parquet has no unique constraint, so this assumes one writer per table. The anti-join result
    is materialised by the write itself, and a replay of the same batch inserts nothing.

    ``prune`` names a stored column that is a function of the key (or the key itself): stored rows are
    read only within the batch's minimum and maximum of it, which keeps every possible match and lets
    Parquet statistics skip the files of other ranges, so a batch does not read every stored key.
    Returns (rows read, rows inserted).
    """
    spark = batch.sparkSession
    candidates = first_by_key(batch, key, order, [c for c in columns if c != key] + [c for c in order if c not in columns])
    ends = F.lit(None) if prune is None else F.col(prune)
    read, lo, hi = batch.agg(F.count(F.lit(1)), F.min(ends), F.max(ends)).first()
    try:
        stored = spark.read.parquet(table_path)
        if prune is not None:
            stored = stored.where(F.col(prune).between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False))
        new_rows = candidates.join(stored.select(key), key, "left_anti")
    except Exception as exc:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        new_rows = candidates
    new_rows = new_rows.select(*columns).persist()
    try:
        inserted = new_rows.count()
        if inserted and partition_by:  # a partition's rows meet first, so that not every task adds a file to it
            new_rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(table_path)
        elif inserted:
            new_rows.write.mode("append").parquet(table_path)
    finally:
        new_rows.unpersist()
    return read, inserted
