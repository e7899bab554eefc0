"""Entry rules on closed bars: trend bias, EMA/MACD crossovers, skip reasons and the 22-column signal row.

All rules are plain Column expressions, so they run inside whole-stage code generation. Comparisons are
strict and made on unrounded values; rounding only happens when rows are written as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import indicators

# Reason texts of the entry rules, as logged. They name EMA50 and EMA200 whatever the periods are,
# because they are part of the stored log format.
LONG_REASONS = (
    "long: close not above EMA200",
    "long: EMA50 not above EMA200",
    "long: no bullish EMA50/200 cross on signal bar",
    "long: no bullish MACD cross on signal bar",
)
SHORT_REASONS = (
    "short: close not below EMA200",
    "short: EMA50 not below EMA200",
    "short: no bearish EMA50/200 cross on signal bar",
    "short: no bearish MACD cross on signal bar",
)


@dataclass(frozen=True)
class SignalParams:
    """Indicator periods of the entry rules. Defaults are the production settings."""

    fast: int = 21
    slow: int = 55
    macd_fast: int = 8
    macd_slow: int = 17
    macd_signal: int = 7
    atr_period: int = 10

    def __post_init__(self):
        if self.fast <= 0 or self.slow <= 0 or self.fast >= self.slow:
            raise ValueError("Invalid EMA periods")
        if self.macd_fast <= 0 or self.macd_slow <= 0 or self.macd_signal <= 0 or self.macd_fast >= self.macd_slow:
            raise ValueError("Invalid MACD periods")
        if self.atr_period <= 0:
            raise ValueError("Invalid ATR period")

    @property
    def warmup_bars(self) -> int:
        """Closed bars before the first row whose snapshot is complete."""
        return max(self.atr_period, self.macd_signal, 1)


def cross_up(a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    """Line a crosses above b between the previous bar (2) and this bar (1)."""
    return (a2 <= b2) & (a1 > b1)


def cross_down(a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    return (a2 >= b2) & (a1 < b1)


def bias_columns(close: Column, fast: Column, slow: Column) -> tuple[Column, Column]:
    return (close > slow) & (fast > slow), (close < slow) & (fast < slow)


def entry_rules(df: DataFrame) -> DataFrame:
    """Adds bias, entry flags, skip_reason and would_trade from the snapshot columns.

    Expects close1, ema_fast_1/2, ema_slow_1/2, macd_main1/2, macd_sig1/2.
    """
    c, f1, s1, f2, s2 = (F.col(x) for x in ("close1", "ema_fast_1", "ema_slow_1", "ema_fast_2", "ema_slow_2"))
    m1, g1, m2, g2 = (F.col(x) for x in ("macd_main1", "macd_sig1", "macd_main2", "macd_sig2"))
    why_long = (F.when(c <= s1, LONG_REASONS[0]).when(f1 <= s1, LONG_REASONS[1])
                .when(~cross_up(f1, s1, f2, s2), LONG_REASONS[2])
                .when(~cross_up(m1, g1, m2, g2), LONG_REASONS[3]).otherwise(""))
    why_short = (F.when(c >= s1, SHORT_REASONS[0]).when(f1 >= s1, SHORT_REASONS[1])
                 .when(~cross_down(f1, s1, f2, s2), SHORT_REASONS[2])
                 .when(~cross_down(m1, g1, m2, g2), SHORT_REASONS[3]).otherwise(""))
    bl, bs = bias_columns(c, f1, s1)
    out = (df.withColumn("_wl", why_long).withColumn("_ws", why_short)
           .withColumn("sig_long", F.col("_wl") == "").withColumn("sig_short", F.col("_ws") == "")
           .withColumn("bias_long", bl).withColumn("bias_short", bs))
    both = F.col("sig_long") & F.col("sig_short")
    neither = ~F.col("sig_long") & ~F.col("sig_short")
    return (out.withColumn("skip_reason", F.when(both, "both_signals")
                           .when(neither, F.concat(F.lit("L:"), "_wl", F.lit("|S:"), "_ws")).otherwise(""))
            .withColumn("would_trade", F.col("sig_long") != F.col("sig_short"))
            .drop("_wl", "_ws"))


def signal_id(symbol: Column, tf: Column, bar_time: Column) -> Column:
    return F.concat_ws("_", symbol, tf, bar_time.cast("string"))


def snapshots(bars: DataFrame, params: SignalParams, chunk_rows: int = indicators.ROW_CHUNK) -> DataFrame:
    """Bars with indicator values at this bar (shift 1) and the previous one (shift 2).

    ``bars`` are either closed bars carrying their decision tick (``ts_gmt, bid, ask``) or all bars
    carrying their own first tick (``first_ts, first_bid, first_ask``); in the second case the decision
    tick is the next bar's first tick and the last bar of each series is withheld. The decision-tick
    lead, the shift-2 lags and the moving averages share one window specification over row chunks of
    each series with a halo (``indicators.with_row_chunks``), so the bars are shuffled and sorted once for
    all of them and no task holds a whole series. Only bars whose snapshot is complete are kept: from bar
    ``warmup + 1`` of each series on.
    """
    own_first_tick = "first_ts" in bars.columns
    ind = indicators.indicator_frame(bars, params.fast, params.slow, params.macd_fast, params.macd_slow,
                                     params.macd_signal, params.atr_period, ahead=1 if own_first_tick else 0,
                                     keep_halo=True, chunk_rows=chunk_rows)
    w = indicators.series_window(indicators.CHUNKED_SERIES)
    extra = []
    if own_first_tick:
        extra.append(F.lead(F.struct("first_ts", "first_bid", "first_ask")).over(w).alias("_next"))
    snap = ind.select(
        "*",
        F.lag("ema_fast").over(w).alias("ema_fast_2"),
        F.lag("ema_slow").over(w).alias("ema_slow_2"),
        F.lag("macd_main").over(w).alias("macd_main2"),
        F.lag("macd_signal").over(w).alias("macd_sig2"),
        *extra,
    )
    if own_first_tick:
        snap = (snap.where(F.col("_next").isNotNull())
                .withColumn("ts_gmt", F.col("_next.first_ts")).withColumn("bid", F.col("_next.first_bid"))
                .withColumn("ask", F.col("_next.first_ask")).drop("_next", "first_ts", "first_bid", "first_ask"))
    return snap.where((F.col("_halo") == 0) & (F.col("bar_no") > params.warmup_bars)).drop("_cc", "_halo")


def signal_rows_from_bars(bars: DataFrame, instruments: DataFrame, params: SignalParams,
                          chunk_rows: int = indicators.ROW_CHUNK) -> DataFrame:
    """The 22-column signal row for every closed bar with a complete snapshot.

    The instrument spec is a small dimension (one row per symbol); the join is left to Catalyst and AQE,
    which broadcast it when its measured size allows.
    """
    snap = snapshots(bars, params, chunk_rows).select(
        "symbol", "tf", "bar_time", "bar_no",
        F.col("open").alias("open1"), F.col("high").alias("high1"), F.col("low").alias("low1"),
        F.col("close").alias("close1"),
        F.col("ema_fast").alias("ema_fast_1"), F.col("ema_slow").alias("ema_slow_1"),
        F.col("macd_main").alias("macd_main1"), F.col("macd_signal").alias("macd_sig1"),
        F.col("atr").alias("atr1"), "ema_fast_2", "ema_slow_2", "macd_main2", "macd_sig2",
        "ts_gmt", "bid", "ask")
    spec = instruments.select("symbol", "point")
    point = F.col("point")
    spread = F.when(point.isNull() | (point <= 0), F.lit(0.0)).otherwise((F.col("ask") - F.col("bid")) / point)
    rows = (entry_rules(snap).join(spec, "symbol", "left")
            .withColumn("spread_points", spread)
            .withColumn("ts_gmt", F.date_trunc("second", "ts_gmt"))
            .withColumn("schema_version", F.lit(1).cast("short"))
            .withColumn("signal_id", signal_id(F.col("symbol"), F.col("tf"), F.col("bar_time"))))
    return rows.select(*schemas.SIGNAL_OUTPUT_COLUMNS, "bar_no")


def without_startup_rows(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("bar_time") != 0)


def crossovers(signals: DataFrame) -> DataFrame:
    """EMA and MACD crossings between consecutive logged bars of each series (all false on the first)."""
    # Consecutive rows within chunks of row ordinals per series, each chunk holding the previous row.
    signals = indicators.with_row_chunks(
        indicators.with_ordinal(signals, order=("bar_time", "signal_id"), out="_ord"), back=1, ordinal="_ord")
    w = Window.partitionBy("symbol", "tf", "_cc").orderBy("bar_time", "signal_id")
    prev = {c: F.lag(c).over(w) for c in ("ema_fast_1", "ema_slow_1", "macd_main1", "macd_sig1")}
    a, b, m, s = (F.col(c) for c in ("ema_fast_1", "ema_slow_1", "macd_main1", "macd_sig1"))
    first = prev["ema_fast_1"].isNull()

    def flag(expr: Column) -> Column:
        return F.when(first, F.lit(False)).otherwise(F.coalesce(expr, F.lit(False)))

    return signals.select(
        "signal_id", "_halo",
        flag(cross_up(a, b, prev["ema_fast_1"], prev["ema_slow_1"])).alias("ema_up"),
        flag(cross_down(a, b, prev["ema_fast_1"], prev["ema_slow_1"])).alias("ema_down"),
        flag(cross_up(m, s, prev["macd_main1"], prev["macd_sig1"])).alias("macd_up"),
        flag(cross_down(m, s, prev["macd_main1"], prev["macd_sig1"])).alias("macd_down"),
    ).where(F.col("_halo") == 0).drop("_halo")


def signal_flag_audit(signals: DataFrame) -> DataFrame:
    """Rows whose logged bias, trade or skip flags disagree with the rules applied to their own values."""
    bl, bs = bias_columns(F.col("close1"), F.col("ema_fast_1"), F.col("ema_slow_1"))
    sl, ss = F.col("sig_long"), F.col("sig_short")
    wt = sl != ss
    reason = F.col("skip_reason")
    reason_ok = (F.when(F.col("would_trade"), reason == "")
                 .when(sl & ss, reason == "both_signals")
                 .otherwise(reason.startswith("L:") & reason.contains("|S:")))
    checks = [
        ("bias_long", ~F.col("bias_long").eqNullSafe(bl)),
        ("bias_short", ~F.col("bias_short").eqNullSafe(bs)),
        ("would_trade", ~F.col("would_trade").eqNullSafe(wt)),
        ("skip_reason", ~F.coalesce(reason_ok, F.lit(False))),
    ]
    parts = [F.when(cond, F.lit(name)) for name, cond in checks]
    return (signals.select("signal_id", F.concat_ws(",", *parts).alias("mismatch"))
            .where(F.col("mismatch") != ""))


REGIME_COLUMNS = ("ema_fast_1", "ema_slow_1", "macd_main1", "macd_sig1", "bias_long", "bias_short")


def regime_tag(df: DataFrame) -> Column:
    """Rule regime: trend_long, trend_short, or chop (ties and NULLs included)."""
    f, s, m, g = (F.col(c) for c in ("ema_fast_1", "ema_slow_1", "macd_main1", "macd_sig1"))
    long_ = (f > s) & (m > g) & F.col("bias_long")
    short = (f < s) & (m < g) & F.col("bias_short")
    return (F.when(F.coalesce(long_, F.lit(False)), "trend_long")
            .when(F.coalesce(short, F.lit(False)), "trend_short").otherwise("chop"))


def session_tag(bar_time: Column, offset_hours: int = 0) -> Column:
    """Trading session of a bar's hour (broker time, shifted by ``offset_hours``): asia, london, ny or off."""
    hour = F.floor(F.pmod(bar_time + F.lit(3600 * int(offset_hours)), F.lit(86400)) / 3600)
    return (F.when(hour.isNull(), "off").when(hour < 7, "asia").when(hour < 12, "london")
            .when(hour < 21, "ny").otherwise("off"))
