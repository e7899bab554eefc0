"""Jobs from the tick feed to bars, indicators and signal rows, and checks over logged signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import bars as bars_op
from barwise.operators import gaps, indicators
from barwise.operators import signals as sig
from barwise.plans import dataset_jobs
from barwise.plans.common import merged_signals, write_and_read
from barwise.session import use_utc
from barwise.sources import tables

# Reference SQL (DuckDB dialect) for the jobs below, at the default timeframe PERIOD_M5 and offset 0.
CLOSED_BARS_CTE = """unique_ticks AS (
  SELECT symbol, ts, seq, bid, ask, CAST(floor(epoch(ts) / 300) AS BIGINT) * 300 AS bar_time FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY recv_ts) AS rn FROM ticks
    WHERE bid IS NOT NULL AND CAST(bid AS VARCHAR) NOT IN ('nan', '-nan') AND bid > 0) WHERE rn = 1),
all_bars AS (
  SELECT symbol, bar_time, max(bid) AS high, min(bid) AS low, count(*) AS n_ticks,
         max(CASE WHEN r_first = 1 THEN bid END) AS open, max(CASE WHEN r_last = 1 THEN bid END) AS close,
         max(CASE WHEN r_first = 1 THEN ts END) AS first_ts, max(CASE WHEN r_first = 1 THEN bid END) AS first_bid,
         max(CASE WHEN r_first = 1 THEN ask END) AS first_ask
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY ts, seq) AS r_first,
               row_number() OVER (PARTITION BY symbol, bar_time ORDER BY ts DESC, seq DESC) AS r_last
        FROM unique_ticks) GROUP BY symbol, bar_time),
closed AS (
  SELECT symbol, 'PERIOD_M5' AS tf, bar_time, open, high, low, close, n_ticks,
         lead(first_ts) OVER w AS ts_gmt, lead(first_bid) OVER w AS bid, lead(first_ask) OVER w AS ask,
         row_number() OVER w AS bar_no
  FROM all_bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
  QUALIFY lead(first_ts) OVER w IS NOT NULL)"""

CLOSED_BARS_SQL = f"""WITH {CLOSED_BARS_CTE}
SELECT symbol, tf, bar_time, open, high, low, close, n_ticks, ts_gmt, bid, ask FROM closed"""

ATR_SERIES_SQL = f"""WITH {CLOSED_BARS_CTE},
tr AS (SELECT *, CASE WHEN lag(close) OVER w IS NOT NULL
                      THEN greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) END AS true_range
       FROM closed WINDOW w AS (PARTITION BY symbol, tf ORDER BY bar_time))
SELECT symbol, tf, bar_time, true_range,
       CASE WHEN count(true_range) OVER f = 10 THEN avg(true_range) OVER f END AS atr
FROM tr WINDOW f AS (PARTITION BY symbol, tf ORDER BY bar_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

SIGNAL_LOG_GAPS_SQL = f"""WITH periods AS (
  SELECT * FROM (VALUES {", ".join(f"('{tf}', {n})" for tf, n in schemas.TIMEFRAME_SECONDS.items())}) p(tf, period)),
logged AS (SELECT DISTINCT symbol, tf, period, bar_time FROM signal_rows JOIN periods USING (tf) WHERE bar_time > 0),
series AS (SELECT symbol, tf, period, min(bar_time) AS lo, max(bar_time) AS hi FROM logged GROUP BY ALL),
expected AS (
  SELECT DISTINCT s.symbol, s.tf, CAST(floor((epoch(t.ts) // 1 + {gaps.BROKER_OFFSET}) / period) AS BIGINT) * period AS bar_time, lo, hi
  FROM series s JOIN ticks t ON t.symbol = s.symbol WHERE t.bid > 0 AND CAST(t.bid AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT symbol, tf, CAST(to_timestamp(e.bar_time // 86400 * 86400) AS DATE) AS day, count(*) AS expected,
       count(*) FILTER (WHERE l.bar_time IS NULL) AS missing, min(e.bar_time) FILTER (WHERE l.bar_time IS NULL) AS first_missing
FROM expected e LEFT JOIN logged l USING (symbol, tf, bar_time) WHERE e.bar_time BETWEEN lo AND hi GROUP BY ALL"""


def ema_recursion_sql(periods: list[int]) -> str:
    """A recursive CTE ``ema(symbol, tf, bar_time, period, bar_no, ema)`` over ``closed``: the plain loop."""
    values = ", ".join(f"({int(p)})" for p in periods)
    return f"""periods(p) AS (VALUES {values}),
ema(symbol, tf, bar_time, period, bar_no, ema) AS (
  SELECT c.symbol, c.tf, c.bar_time, p.p, c.bar_no, c.close FROM closed c, periods p WHERE c.bar_no = 1
  UNION ALL
  SELECT c.symbol, c.tf, c.bar_time, e.period, c.bar_no,
         (2.0 / (e.period + 1)) * c.close + (1 - 2.0 / (e.period + 1)) * e.ema
  FROM ema e JOIN closed c ON c.symbol = e.symbol AND c.tf = e.tf AND c.bar_no = e.bar_no + 1)"""


EMA_SERIES_SQL = f"""WITH RECURSIVE {CLOSED_BARS_CTE}, {ema_recursion_sql([21, 55])}
SELECT symbol, tf, bar_time, CAST(period AS INTEGER) AS period, bar_no, ema FROM ema"""

MACD_SERIES_SQL = f"""WITH RECURSIVE {CLOSED_BARS_CTE}, {ema_recursion_sql([8, 17])},
main AS (SELECT f.symbol, f.tf, f.bar_time, f.ema - s.ema AS macd_main FROM ema f JOIN ema s
         ON f.symbol = s.symbol AND f.tf = s.tf AND f.bar_time = s.bar_time AND f.period = 8 AND s.period = 17)
SELECT symbol, tf, bar_time, macd_main,
       CASE WHEN count(*) OVER w = 7 THEN avg(macd_main) OVER w END AS macd_signal
FROM main WINDOW w AS (PARTITION BY symbol, tf ORDER BY bar_time ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

_REGIME = """CASE WHEN ema_fast_1 > ema_slow_1 AND macd_main1 > macd_sig1 AND bias_long THEN 'trend_long'
     WHEN ema_fast_1 < ema_slow_1 AND macd_main1 < macd_sig1 AND bias_short THEN 'trend_short'
     ELSE 'chop' END"""

REGIME_TAG_SQL = f"WITH {dataset_jobs.MERGED_SIGNALS_CTE} SELECT signal_id, {_REGIME} AS regime_rule_v1 FROM merged_signals"

CROSSOVERS_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE},
p AS (SELECT *, lag(ema_fast_1) OVER w AS pa, lag(ema_slow_1) OVER w AS pb, lag(macd_main1) OVER w AS pm,
             lag(macd_sig1) OVER w AS ps
      FROM merged_signals WHERE bar_time <> 0 WINDOW w AS (PARTITION BY symbol, tf ORDER BY bar_time, signal_id))
SELECT signal_id,
       coalesce(pa <= pb AND ema_fast_1 > ema_slow_1, false) AS ema_up,
       coalesce(pa >= pb AND ema_fast_1 < ema_slow_1, false) AS ema_down,
       coalesce(pm <= ps AND macd_main1 > macd_sig1, false) AS macd_up,
       coalesce(pm >= ps AND macd_main1 < macd_sig1, false) AS macd_down
FROM p"""

SIGNAL_FLAG_AUDIT_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE},
c AS (SELECT signal_id,
        bias_long IS DISTINCT FROM (close1 > ema_slow_1 AND ema_fast_1 > ema_slow_1) AS m1,
        bias_short IS DISTINCT FROM (close1 < ema_slow_1 AND ema_fast_1 < ema_slow_1) AS m2,
        would_trade IS DISTINCT FROM (sig_long <> sig_short) AS m3,
        NOT coalesce(CASE WHEN would_trade THEN skip_reason = ''
                          WHEN sig_long AND sig_short THEN skip_reason = 'both_signals'
                          ELSE starts_with(skip_reason, 'L:') AND contains(skip_reason, '|S:') END, false) AS m4
      FROM merged_signals WHERE bar_time <> 0)
SELECT signal_id, concat_ws(',', CASE WHEN m1 THEN 'bias_long' END, CASE WHEN m2 THEN 'bias_short' END,
                            CASE WHEN m3 THEN 'would_trade' END, CASE WHEN m4 THEN 'skip_reason' END) AS mismatch
FROM c WHERE m1 OR m2 OR m3 OR m4"""


_TF_SECONDS_SQL = "CASE tf " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in schemas.TIMEFRAME_SECONDS.items()) + " END"
DECISION_LATENCY_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE},
lat AS (SELECT symbol, tf, epoch(ts_gmt) - (bar_time + {_TF_SECONDS_SQL} - 7200) AS latency
        FROM merged_signals WHERE bar_time <> 0 AND {_TF_SECONDS_SQL} IS NOT NULL)
SELECT symbol, tf, count(*) AS n, avg(latency) AS mean_latency_s, max(latency) AS max_latency_s,
       count(*) FILTER (WHERE latency > 60) AS late FROM lat GROUP BY symbol, tf"""


def closed_bars(spark: SparkSession, root: str, tf: str = "PERIOD_M5", offset: int = 0) -> DataFrame:
    """Closed OHLC bars of the bid per symbol with the decision tick that closes each bar."""
    use_utc(spark)
    return bars_op.closed_bars(tables.ticks(spark, root), tf=tf, offset=offset).select(*bars_op.BAR_COLUMNS)


def ema_series(spark: SparkSession, root: str, periods: Sequence[int] = (21, 55), tf: str = "PERIOD_M5") -> DataFrame:
    """EMAs of bar closes per series for several periods in one scan; one row per bar and period."""
    use_utc(spark)
    periods = [int(p) for p in periods]
    closes = ("symbol", "tf", "bar_time", "close")
    bars = write_and_read(bars_op.closed_bars(tables.ticks(spark, root), tf=tf, columns=closes).select(*closes), "bars")
    e = indicators.with_ema(bars, periods, name="ema_{p}")
    stacked = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"ema_{p}").alias("ema")) for p in periods]))
    return (e.select("symbol", "tf", "bar_time", "bar_no", stacked.alias("_e"))
            .select("symbol", "tf", "bar_time", F.col("_e.period").cast("int").alias("period"),
                    F.col("bar_no").cast("long").alias("bar_no"), F.col("_e.ema").alias("ema")))


def macd_series(spark: SparkSession, root: str, fast: int = 8, slow: int = 17, signal: int = 7,
                tf: str = "PERIOD_M5") -> DataFrame:
    """MACD main (fast EMA minus slow EMA) and its simple-mean signal line per series."""
    use_utc(spark)
    closes = ("symbol", "tf", "bar_time", "close")
    bars = write_and_read(bars_op.closed_bars(tables.ticks(spark, root), tf=tf, columns=closes).select(*closes), "bars")
    e = indicators.with_ema(bars, [fast, slow], name="_ema_{p}")
    e = e.withColumn("macd_main", F.col(f"_ema_{fast}") - F.col(f"_ema_{slow}"))
    e = indicators.with_row_chunks(e, back=signal)
    e = indicators.with_sma(e, "macd_main", signal, "macd_signal", keys=indicators.CHUNKED_SERIES)
    return e.where(F.col("_halo") == 0).select("symbol", "tf", "bar_time", "macd_main", "macd_signal")


def atr_series(spark: SparkSession, root: str, period: int = 10, tf: str = "PERIOD_M5") -> DataFrame:
    """True range and its simple mean over ``period`` bars per series."""
    use_utc(spark)
    bars = bars_op.closed_bars(tables.ticks(spark, root), tf=tf, columns=("symbol", "tf", "bar_time", "high", "low", "close"))
    e = indicators.with_row_chunks(bars, back=period + 1)
    keys = indicators.CHUNKED_SERIES
    e = indicators.with_sma(indicators.with_true_range(e, keys=keys), "true_range", period, "atr", keys=keys)
    return e.where(F.col("_halo") == 0).select("symbol", "tf", "bar_time", "true_range", "atr")


def signals_from_ticks(spark: SparkSession, root: str, params: sig.SignalParams | None = None,
                       tf: str = "PERIOD_M5", offset: int = 0) -> DataFrame:
    """The 22-column signal rows (plus bar_no) computed from the tick feed."""
    use_utc(spark)
    params = params or sig.SignalParams()
    bars = bars_op.all_bars(tables.ticks(spark, root), tf=tf, offset=offset).select(
        "symbol", "tf", "bar_time", "open", "high", "low", "close", F.col("first_tick.ts").alias("first_ts"),
        F.col("first_tick.bid").alias("first_bid"), F.col("first_tick.ask").alias("first_ask"))
    # The EMA scan reads the bars twice; storing them keeps the tick aggregation to a single pass.
    bars = write_and_read(bars, "bars")
    return sig.signal_rows_from_bars(bars, tables.instruments(spark, root), params)


def tick_to_signals(spark: SparkSession, root: str, params: sig.SignalParams | None = None,
                    tf: str = "PERIOD_M5", offset: int = 0) -> DataFrame:
    """Signal rows from raw ticks, written partitioned by the UTC day of ts_gmt and read back."""
    rows = signals_from_ticks(spark, root, params, tf, offset).drop("bar_no")
    rows = rows.withColumn("day", F.to_date("ts_gmt"))
    stored = write_and_read(rows, "tick-signals", partition_by=["day"])
    return stored.select(*schemas.SIGNAL_OUTPUT_COLUMNS)


def crossovers(spark: SparkSession, root: str) -> DataFrame:
    return sig.crossovers(sig.without_startup_rows(merged_signals(spark, root)))


def signal_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    columns = ["signal_id", "bar_time", "close1", "ema_fast_1", "ema_slow_1", *schemas.FLAG_FEATURES, "would_trade", "skip_reason"]
    return sig.signal_flag_audit(sig.without_startup_rows(merged_signals(spark, root, columns=columns)))


def regime_tag(spark: SparkSession, root: str) -> DataFrame:
    s = merged_signals(spark, root, columns=["signal_id", *sig.REGIME_COLUMNS])
    return s.select("signal_id", sig.regime_tag(s).alias("regime_rule_v1"))


def decision_latency(spark: SparkSession, root: str, broker_offset_seconds: int = 7200, late_seconds: int = 60) -> DataFrame:
    """Per series: how long after its bar closed each signal was decided, to watch the robot's reaction delay.

    The bar closes at ``bar_time + period`` on the broker clock, ``broker_offset_seconds`` ahead of UTC;
    latency is ts_gmt minus that close in UTC seconds. Start-up rows and unknown timeframes are left out.
    """
    s = sig.without_startup_rows(merged_signals(spark, root, columns=["signal_id", "symbol", "tf", "bar_time", "ts_gmt"]))
    period = F.create_map(*[x for k, v in schemas.TIMEFRAME_SECONDS.items() for x in (F.lit(k), F.lit(v))])[F.col("tf")]
    close_utc = F.col("bar_time") + period - F.lit(int(broker_offset_seconds))
    latency = (F.unix_micros("ts_gmt") / F.lit(1_000_000.0)) - close_utc
    return (s.where(period.isNotNull()).withColumn("_lat", latency)
            .groupBy("symbol", "tf")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_lat").alias("mean_latency_s"), F.max("_lat").alias("max_latency_s"),
                 F.count_if(F.col("_lat") > late_seconds).alias("late")))


def signal_log_gaps(spark: SparkSession, root: str, offset: int = gaps.BROKER_OFFSET) -> DataFrame:
    """Bars that had ticks but no logged signal row, counted per series and day of the broker's clock."""
    use_utc(spark)
    return gaps.signal_log_gaps(tables.ticks(spark, root), tables.signal_rows(spark, root), offset)
