"""Time-ordered train/validation splits without a single-partition window.

The split needs each row's position in the global order ``(ts_gmt, signal_id)``. Positions are built in
three partitioned steps: row counts per distinct ``ts_gmt``; offsets of each timestamp, as a running sum
inside its UTC day plus the running total of earlier days (one row per day); and a ``row_number`` among
rows sharing one timestamp. No step sorts all rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_index(df: DataFrame, ts: str = "ts_gmt", tie: str = "signal_id", out: str = "row_idx") -> DataFrame:
    """Adds the 1-based position of each row in the order (ts, tie)."""
    per_ts = (df.groupBy(ts).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_day", F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("long")))
    per_day = per_ts.groupBy("_day").agg(F.sum("_c").alias("_day_total"))
    # One row per day: a tiny ordered running sum.
    day_offsets = per_day.withColumn(
        "_day_offset",
        F.coalesce(F.sum("_day_total").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ts_offsets = (per_ts.withColumn(
        "_ts_offset",
        F.coalesce(F.sum("_c").over(Window.partitionBy("_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(day_offsets.select("_day", "_day_offset"), "_day")
        .select(ts, (F.col("_day_offset") + F.col("_ts_offset")).alias("_base")))
    within = F.row_number().over(Window.partitionBy(ts).orderBy(tie))
    return (df.withColumn("_within", within)
            .join(ts_offsets, ts)
            .withColumn(out, (F.col("_base") + F.col("_within")).cast("long"))
            .drop("_within", "_base"))


def clamp_train_rows(train_rows: int, n: int) -> int:
    """First max(1, min(train_rows, n-1)) rows are train; a single row is train."""
    return max(1, min(int(train_rows), n - 1))


def split_by_index(dataset: DataFrame, train_rows: int) -> DataFrame:
    """Adds ``row_idx`` and ``split`` ('train' or 'validation') at a given row count."""
    n = dataset.count()
    k = clamp_train_rows(train_rows, n)
    return (with_row_index(dataset)
            .withColumn("split", F.when(F.col("row_idx") <= k, "train").otherwise("validation"))
            .withColumn("train_rows", F.lit(k).cast("long")))


def split_by_fraction(dataset: DataFrame, frac: float = 0.7) -> DataFrame:
    """Split at floor(n * frac) rows (0 < frac < 1); ``train_rows`` holds the boundary actually used."""
    if not 0.0 < frac < 1.0:
        raise ValueError("frac must be strictly between 0 and 1")
    n = dataset.count()
    return split_by_index(dataset, int(math.floor(n * frac)))


def purge(split_df: DataFrame, hours: float = 0) -> tuple[DataFrame, DataFrame]:
    """Drop validation rows not strictly after the last train time plus ``hours``.

    Returns the purged rows (with their split) and a one-row summary. The cut-off is a one-row
    aggregate, broadcast and joined to every row on a constant key.
    """
    last = (split_df.where(F.col("split") == "train").agg(F.max("ts_gmt").alias("last_train_ts"))
            .withColumn("_one", F.lit(1)))
    marked = split_df.withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one").drop("_one")
    if hours and hours > 0:
        cutoff = F.col("last_train_ts") + F.make_dt_interval(secs=F.lit(float(hours) * 3600.0))
        keep = (F.col("split") == "train") | (F.col("ts_gmt") > cutoff)
    else:
        keep = F.lit(True)
    marked = marked.withColumn("_keep", keep)
    summary = marked.agg(
        F.count_if(F.col("split") == "train").cast("long").alias("train_rows"),
        F.count_if(F.col("split") == "validation").cast("long").alias("val_rows_before"),
        F.count_if((F.col("split") == "validation") & F.col("_keep")).cast("long").alias("val_rows_after"),
        F.max("last_train_ts").alias("last_train_ts"),
        F.min(F.when((F.col("split") == "validation") & F.col("_keep"), F.col("ts_gmt"))).alias("first_kept_ts"))
    kept = marked.where("_keep").drop("_keep", "last_train_ts")
    return kept, summary
