"""Bars that the robot should have logged but did not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators.bars import valid_bid

BROKER_OFFSET = 7200
MINUTE = 60


def signal_log_gaps(ticks: DataFrame, signal_rows: DataFrame, offset: int = BROKER_OFFSET) -> DataFrame:
    """Per series and day of the broker's clock: bars that had ticks, how many of them were not logged, and the first.

    Expected are the bars from a series' first to its last logged one in which its symbol had a valid bid. Ticks are first
    reduced to the minutes that have any, which all series of a symbol share.
    """
    periods = F.create_map(*[F.lit(x) for item in schemas.TIMEFRAME_SECONDS.items() for x in item])
    logged = signal_rows.where((F.col("bar_time") > 0) & F.col("tf").isin(*schemas.TIMEFRAME_SECONDS)).select("symbol", "tf", "bar_time").distinct()
    series = logged.groupBy("symbol", "tf").agg(F.min("bar_time").alias("first"), F.max("bar_time").alias("last"))
    minutes = ticks.where(valid_bid("bid")).select("symbol", F.floor((F.unix_seconds("ts") + offset) / MINUTE).alias("minute")).distinct()
    start = (F.floor(F.col("minute") * MINUTE / periods[F.col("tf")]) * periods[F.col("tf")]).cast("long")
    expected = (minutes.join(series, "symbol").withColumn("bar_time", start)
                .where(F.col("bar_time").between(F.col("first"), F.col("last"))).select("symbol", "tf", "bar_time").distinct())
    missing = F.when(F.col("seen").isNull(), F.col("bar_time"))
    return (expected.join(logged.withColumn("seen", F.lit(True)), ["symbol", "tf", "bar_time"], "left")
            .groupBy("symbol", "tf", F.date_from_unix_date(F.floor(F.col("bar_time") / 86400).cast("int")).alias("day"))
            .agg(F.count("*").alias("expected"), F.count(missing).alias("missing"), F.min(missing).alias("first_missing")))
