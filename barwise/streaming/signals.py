"""Streaming signal rows: per-series indicator state over a stream of closed bars.

State per (symbol, tf), kept without expiry across market closures: the four EMAs, the last MACD mains
and true ranges of the moving windows, the previous close and snapshot, the bar ordinal, and one bar
waiting for its decision tick (the first tick of the next bar). When a bar arrives, the waiting bar is
completed and emitted; the entry rules then run as the same Column expressions as the batch job, so a
streamed row equals its batch twin. The state is typed, one value per purpose, and lives in RocksDB.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from barwise import schemas
from barwise.operators.signals import SignalParams, entry_rules, signal_id
from barwise.streaming.runner import rocksdb_state, run_until_idle

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("tf", T.StringType()),
    T.StructField("bar_time", T.LongType()), T.StructField("bar_no", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "open1", "high1", "low1", "close1", "ema_fast_1", "ema_slow_1", "macd_main1", "macd_sig1", "atr1",
        "ema_fast_2", "ema_slow_2", "macd_main2", "macd_sig2")],
    T.StructField("decision_micros", T.LongType()), T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
])
PENDING_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields[:-3])
AVERAGES_SCHEMA = "bars long, fast double, slow double, macd_fast double, macd_slow double, close double"
WINDOWS_SCHEMA = "mains array<double>, ranges array<double>"
PREVIOUS_SCHEMA = "ema_fast double, ema_slow double, macd_main double, macd_signal double"


class SeriesIndicators(StatefulProcessor):
    """One series' indicators from bar to bar; each finished bar is given out when the next one arrives."""

    def __init__(self, params: SignalParams):
        self.params = params
        self.alphas = [2.0 / (period + 1.0) for period in (params.fast, params.slow, params.macd_fast, params.macd_slow)]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.averages = handle.getValueState("averages", AVERAGES_SCHEMA)
        self.windows = handle.getValueState("windows", WINDOWS_SCHEMA)
        self.previous = handle.getValueState("previous", PREVIOUS_SCHEMA)
        self.pending = handle.getValueState("pending", PENDING_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        n, *emas, last_close = tuple(self.averages.get()) if self.averages.exists() else (0, None, None, None, None, None)
        mains, ranges = (list(w or ()) for w in (self.windows.get() if self.windows.exists() else ((), ())))
        before = tuple(self.previous.get()) if self.previous.exists() else (None,) * 4
        waiting = tuple(self.pending.get()) if self.pending.exists() else None
        out = []
        for bar in pd.concat(list(rows), ignore_index=True).sort_values("bar_time", kind="mergesort").itertuples(index=False):
            if waiting is not None and n > self.params.warmup_bars:
                out.append((*waiting, int(bar.first_micros), bar.first_bid, None if pd.isna(bar.first_ask) else float(bar.first_ask)))
            close = float(bar.close)
            n += 1
            emas = [close if e is None else a * close + (1.0 - a) * e for a, e in zip(self.alphas, emas)]
            mains = [*mains, emas[2] - emas[3]][-self.params.macd_signal:]
            if last_close is not None:
                ranges = [*ranges, max(float(bar.high), last_close) - min(float(bar.low), last_close)][-self.params.atr_period:]
            signal = sum(mains) / len(mains) if len(mains) == self.params.macd_signal else None
            atr = sum(ranges) / len(ranges) if len(ranges) == self.params.atr_period else None
            now = (emas[0], emas[1], mains[-1], signal)
            waiting = (key[0], key[1], int(bar.bar_time), n, float(bar.open), float(bar.high), float(bar.low), close, *now, atr, *before)
            before, last_close = now, close
        self.averages.update((n, *emas, last_close))
        self.windows.update((mains, ranges))
        self.previous.update(before)
        self.pending.update(waiting)
        yield pd.DataFrame(out, columns=SNAPSHOT_SCHEMA.names)

    def close(self) -> None:
        pass


def signal_stream(bars: DataFrame, instruments: DataFrame, params: SignalParams | None = None) -> DataFrame:
    """Signal rows (22 columns, bar_no and UTC day) from a stream of bars with their own first tick."""
    params = params or SignalParams()
    src = bars.select("symbol", "tf", "bar_time", "open", "high", "low", "close",
                      F.unix_micros("first_ts").alias("first_micros"), "first_bid", "first_ask")
    snap = src.groupBy("symbol", "tf").transformWithStateInPandas(SeriesIndicators(params), SNAPSHOT_SCHEMA, "append", "none")
    snap = snap.withColumn("ts_gmt", F.timestamp_micros("decision_micros")).drop("decision_micros")
    point = F.col("point")
    spread = F.when(point.isNull() | (point <= 0), F.lit(0.0)).otherwise((F.col("ask") - F.col("bid")) / point)
    rows = (entry_rules(snap).join(instruments.select("symbol", "point"), "symbol", "left")
            .withColumn("spread_points", spread)
            .withColumn("ts_gmt", F.date_trunc("second", "ts_gmt"))
            .withColumn("schema_version", F.lit(1).cast("short"))
            .withColumn("signal_id", signal_id(F.col("symbol"), F.col("tf"), F.col("bar_time"))))
    return rows.select(*schemas.SIGNAL_OUTPUT_COLUMNS, "bar_no",
                       F.date_from_unix_date(F.floor(F.unix_seconds("ts_gmt") / 86400).cast("int")).alias("day"))


def run_signal_stream(bars: DataFrame, instruments: DataFrame, sink: str, checkpoint: str,
                      params: SignalParams | None = None) -> None:
    """Append signal rows, partitioned by UTC day, to ``sink`` until the bar stream is drained."""
    writer = (signal_stream(bars, instruments, params).writeStream.format("parquet").option("path", sink)
              .partitionBy("day").outputMode("append"))
    with rocksdb_state(bars.sparkSession):
        run_until_idle(writer, checkpoint)
