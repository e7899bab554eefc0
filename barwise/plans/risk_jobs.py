"""Pre-trade audit jobs: decision context, guards, stops, sizing, position caps, cooldown and order intents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.payloads import parse_score_responses
from barwise.operators import cooldown as cd
from barwise.operators import gate, outcomes, risk
from barwise.operators.buckets import resolve_policy as resolve_bucket_policy
from barwise.operators.signals import without_startup_rows
from barwise.plans import dataset_jobs
from barwise.plans.common import merged_executions, merged_signals, write_and_read
from barwise.session import use_utc
from barwise.sources import tables

FIXED_LOTS = 0.10

# Reference SQL (DuckDB dialect) for the jobs below, at their default parameters.
_MS = dataset_jobs.MERGED_SIGNALS_CTE
_VALID_BID = "t.bid IS NOT NULL AND CAST(t.bid AS VARCHAR) NOT IN ('nan', '-nan') AND t.bid > 0"
_QUOTE = f"""LEFT JOIN LATERAL (SELECT t.ts AS quote_ts, t.bid, t.ask FROM ticks t
    WHERE t.symbol = s.symbol AND t.ts <= s.ts_gmt AND {_VALID_BID} ORDER BY t.ts DESC, t.seq DESC LIMIT 1) q ON TRUE"""
_EQUITY = f"""LEFT JOIN LATERAL (SELECT m.equity FROM equity_marks m WHERE m.account = '{risk.DEFAULT_ACCOUNT}'
    AND m.equity IS NOT NULL AND m.ts <= s.ts_gmt ORDER BY m.ts DESC, m.equity DESC LIMIT 1) e ON TRUE"""

DECISION_CONTEXT_SQL = f"""WITH {_MS}
SELECT s.signal_id, q.quote_ts, q.bid, q.ask, e.equity, i.point, i.digits, i.volume_min, i.volume_max, i.volume_step,
       i.stops_level
FROM merged_signals s {_QUOTE} {_EQUITY} LEFT JOIN instruments i ON i.symbol = s.symbol"""

ENTRY_GUARDS_SQL = f"""WITH {_MS}
SELECT s.signal_id, CASE WHEN s.sig_long THEN 'BUY' ELSE 'SELL' END AS side,
       NOT (s.spread_points IS NULL OR s.spread_points > 50) AS passed,
       CASE WHEN s.spread_points IS NULL OR s.spread_points > 50 THEN 'spread' END AS reason
FROM merged_signals s {_EQUITY} WHERE s.would_trade"""

STOPS_CTE = f"""stops AS (
  SELECT s.signal_id, CASE WHEN s.sig_long THEN 'BUY' ELSE 'SELL' END AS side,
         CASE WHEN s.sig_long THEN q.ask ELSE q.bid END AS px, i.point, i.stops_level, i.contract_size,
         i.quote_to_account, i.volume_min, i.volume_max, i.volume_step, s.ts_gmt,
         i.point IS NULL OR i.point <= 0 OR (CASE WHEN s.sig_long THEN q.ask ELSE q.bid END) IS NULL AS rejected
  FROM merged_signals s {_QUOTE} LEFT JOIN instruments i ON i.symbol = s.symbol WHERE s.would_trade),
levels AS (
  SELECT *, CASE WHEN NOT rejected THEN px END AS entry,
         CASE WHEN NOT rejected THEN (CASE WHEN side = 'BUY' THEN px - 200 * point ELSE px + 200 * point END) END AS sl,
         CASE WHEN NOT rejected THEN (CASE WHEN side = 'BUY' THEN px + 200 * point * 2.0 ELSE px - 200 * point * 2.0 END) END AS tp
  FROM stops)"""

STOP_LEVELS_SQL = f"WITH {_MS}, {STOPS_CTE} SELECT signal_id, side, entry, sl, tp, rejected FROM levels"

VALIDATE_STOPS_SQL = f"""WITH {_MS}, {STOPS_CTE},
checked AS (SELECT signal_id,
  CASE WHEN NOT coalesce(CASE WHEN side = 'BUY' THEN sl < entry ELSE sl > entry END, false) THEN 'sl_side'
       WHEN NOT coalesce(CASE WHEN side = 'BUY' THEN tp > entry ELSE tp < entry END, false) THEN 'tp_side'
       WHEN abs(entry - sl) < stops_level * point - 1e-8 THEN 'sl_distance'
       WHEN abs(tp - entry) < stops_level * point - 1e-8 THEN 'tp_distance' END AS reason
  FROM levels WHERE NOT rejected)
SELECT signal_id, reason IS NULL AS valid, reason FROM checked"""


def normalized_lots_sql(lots: str) -> str:
    raw = f"floor({lots} / volume_step + 1e-12) * volume_step"
    return f"""CASE WHEN volume_step IS NULL OR volume_min IS NULL OR volume_max IS NULL OR volume_step <= 0
         OR volume_min <= 0 OR volume_max <= 0 OR {lots} IS NULL THEN NULL
     WHEN {raw} < volume_min - 1e-12 THEN NULL ELSE least({raw}, volume_max) END"""


NORMALIZE_VOLUME_SQL = f"""WITH {dataset_jobs.MERGED_EXECUTIONS_CTE},
n AS (SELECT x.deal_ticket, {normalized_lots_sql("x.volume")} AS lots
      FROM merged_executions x LEFT JOIN instruments i ON i.symbol = x.symbol)
SELECT deal_ticket, lots, lots IS NULL AS rejected FROM n"""

RISK_SIZING_SQL = f"""WITH {_MS}, {STOPS_CTE},
sized AS (SELECT l.*, e.equity, abs(l.entry - l.sl) * l.contract_size * l.quote_to_account AS loss_per_lot,
                 e.equity * 1.0 / 100.0 AS money
          FROM levels l JOIN merged_signals s USING (signal_id) {_EQUITY} WHERE NOT l.rejected),
raw AS (SELECT *, CASE WHEN equity IS NULL OR money <= 0 OR loss_per_lot IS NULL OR loss_per_lot < 1e-8 THEN NULL
                       ELSE money / loss_per_lot END AS raw_lots FROM sized)
SELECT signal_id, raw_lots, {normalized_lots_sql("raw_lots")} AS lots,
       ({normalized_lots_sql("raw_lots")}) IS NULL AS rejected FROM raw"""

POSITION_CAPS_SQL = f"""WITH {_MS},
open_counts AS (
  SELECT s.signal_id,
         count(p.position_id) FILTER (WHERE upper(trim(p.side)) = 'BUY') AS open_buys,
         count(p.position_id) FILTER (WHERE upper(trim(p.side)) = 'SELL') AS open_sells
  FROM merged_signals s LEFT JOIN position_spans p
    ON p.symbol = s.symbol AND p.magic = {risk.DEFAULT_MAGIC} AND (p.close_ts IS NULL OR p.close_ts > p.open_ts)
   AND p.open_ts < s.ts_gmt AND (p.close_ts IS NULL OR p.close_ts > s.ts_gmt)
  WHERE s.would_trade GROUP BY s.signal_id)
SELECT signal_id, open_buys, open_sells, open_buys + open_sells = 0 AS passed,
       CASE WHEN open_buys + open_sells >= 1 THEN 'max_open' END AS reason FROM open_counts"""

EXPOSURE_BY_SYMBOL_SQL = f"""WITH {_MS},
spans AS (SELECT *, upper(trim(side)) AS s_side, magic = {risk.DEFAULT_MAGIC} AS own FROM position_spans
          WHERE close_ts IS NULL OR close_ts > open_ts)
SELECT s.signal_id, s.symbol, s.ts_gmt,
       count(p.position_id) FILTER (WHERE p.s_side = 'BUY' AND p.own) AS open_buys,
       count(p.position_id) FILTER (WHERE p.s_side = 'SELL' AND p.own) AS open_sells,
       round(coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'BUY' AND p.own), 0), 8) AS buy_lots,
       round(coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'SELL' AND p.own), 0), 8) AS sell_lots,
       round(coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'BUY' AND p.own), 0)
             - coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'SELL' AND p.own), 0), 8) AS net_lots,
       count(p.position_id) FILTER (WHERE p.s_side = 'BUY') AS all_open_buys,
       count(p.position_id) FILTER (WHERE p.s_side = 'SELL') AS all_open_sells,
       round(coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'BUY'), 0), 8) AS all_buy_lots,
       round(coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'SELL'), 0), 8) AS all_sell_lots,
       round(coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'BUY'), 0)
             - coalesce(sum(p.volume) FILTER (WHERE p.s_side = 'SELL'), 0), 8) AS all_net_lots
FROM merged_signals s LEFT JOIN spans p
  ON p.symbol = s.symbol AND p.open_ts < s.ts_gmt AND (p.close_ts IS NULL OR p.close_ts > s.ts_gmt)
WHERE s.would_trade GROUP BY s.signal_id, s.symbol, s.ts_gmt"""

POSITION_OUTCOMES_CTE = """quotes AS (
  SELECT symbol, ts, bid, ask, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq, recv_ts, bid, ask) AS place FROM ticks
  WHERE CAST(bid AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(ask AS VARCHAR) NOT IN ('nan', '-nan') AND bid > 0 AND ask >= bid),
closed AS (SELECT *, upper(trim(side)) = 'BUY' AS buy FROM position_spans WHERE close_ts >= open_ts AND upper(trim(side)) IN ('BUY', 'SELL')),
ends AS (
  SELECT c.*, (SELECT max(place) FROM quotes q WHERE q.symbol = c.symbol AND q.ts <= c.open_ts) AS first,
         (SELECT max(place) FROM quotes q WHERE q.symbol = c.symbol AND q.ts <= c.close_ts) AS last FROM closed c),
entries AS (SELECT e.*, CASE WHEN buy THEN q.ask ELSE q.bid END AS entry_price
            FROM ends e LEFT JOIN quotes q ON q.symbol = e.symbol AND q.place = e.first),
moves AS (
  SELECT e.position_id, q.place = e.last AS at_exit, CASE WHEN buy THEN q.bid ELSE q.ask END AS price,
         CASE WHEN buy THEN q.bid - entry_price ELSE entry_price - q.ask END AS move
  FROM entries e JOIN quotes q ON q.symbol = e.symbol AND q.place BETWEEN e.first AND e.last),
summed AS (SELECT position_id, max(price) FILTER (WHERE at_exit) AS exit_price, max(move) FILTER (WHERE at_exit) AS gain,
                  greatest(max(move), 0) AS best, greatest(max(-move), 0) AS worst FROM moves GROUP BY position_id),
outcomes AS (
  SELECT e.position_id, e.account, e.magic, e.close_ts, entry_price, exit_price, CASE WHEN point > 0 THEN gain / point END AS pnl_points,
         gain * volume * contract_size * quote_to_account AS pnl_money, CASE WHEN point > 0 THEN best / point END AS mfe_points,
         CASE WHEN point > 0 THEN worst / point END AS mae_points
  FROM entries e LEFT JOIN summed USING (position_id) LEFT JOIN instruments i ON i.symbol = e.symbol)"""
POSITION_OUTCOMES_SQL = f"""WITH {POSITION_OUTCOMES_CTE}
SELECT position_id, entry_price, exit_price, pnl_points, pnl_money, mfe_points, mae_points FROM outcomes"""

STRATEGY_PERFORMANCE_SQL = f"""WITH {POSITION_OUTCOMES_CTE},
priced AS (SELECT *, CASE WHEN CAST(pnl_money AS VARCHAR) NOT IN ('nan', '-nan') THEN pnl_money END AS profit FROM outcomes),
running AS (SELECT *, coalesce(sum(profit) OVER w, 0) AS total FROM priced
            WINDOW w AS (PARTITION BY account, magic ORDER BY close_ts, position_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
falls AS (SELECT *, greatest(max(total) OVER w, 0) - total AS fall FROM running
          WINDOW w AS (PARTITION BY account, magic ORDER BY close_ts, position_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT account, magic, count(profit) AS positions, count(*) - count(profit) AS unpriced, count(*) FILTER (profit > 0) AS wins,
       count(*) FILTER (profit < 0) AS losses, coalesce(sum(profit), 0) AS net_profit,
       coalesce(sum(profit) FILTER (profit > 0), 0) / -(sum(profit) FILTER (profit < 0)) AS profit_factor, max(fall) AS max_drawdown
FROM falls GROUP BY ALL"""

EXPOSURE_TIMELINE_SQL = """WITH spans AS (
  SELECT *, upper(trim(side)) AS s_side, coalesce(CAST(volume AS DOUBLE), 0) AS lots FROM position_spans
  WHERE close_ts IS NULL OR close_ts > open_ts),
ev AS (
  SELECT account, symbol, magic, position_id, open_ts AS event_ts, 'open' AS event, 1 AS k,
         CASE WHEN s_side = 'BUY' THEN 1 ELSE 0 END AS db, CASE WHEN s_side = 'SELL' THEN 1 ELSE 0 END AS ds,
         CASE WHEN s_side = 'BUY' THEN lots ELSE 0 END AS lb, CASE WHEN s_side = 'SELL' THEN lots ELSE 0 END AS ls
  FROM spans
  UNION ALL
  SELECT account, symbol, magic, position_id, close_ts, 'close', 0,
         CASE WHEN s_side = 'BUY' THEN -1 ELSE 0 END, CASE WHEN s_side = 'SELL' THEN -1 ELSE 0 END,
         CASE WHEN s_side = 'BUY' THEN -lots ELSE 0 END, CASE WHEN s_side = 'SELL' THEN -lots ELSE 0 END
  FROM spans WHERE close_ts IS NOT NULL)
SELECT account, symbol, magic, position_id, event_ts, event,
       CAST(sum(db) OVER w AS BIGINT) AS open_buys, CAST(sum(ds) OVER w AS BIGINT) AS open_sells,
       round(sum(lb) OVER w, 8) AS buy_lots, round(sum(ls) OVER w, 8) AS sell_lots
FROM ev
WINDOW w AS (PARTITION BY account, symbol, magic ORDER BY event_ts, k, position_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def _tradeable(spark: SparkSession, root: str) -> DataFrame:
    return merged_signals(spark, root).where(F.col("would_trade"))


def decision_context(spark: SparkSession, root: str, account: str | None = risk.DEFAULT_ACCOUNT) -> DataFrame:
    use_utc(spark)
    ctx = risk.decision_context(merged_signals(spark, root), tables.ticks(spark, root),
                                tables.read_table(spark, root, "equity_marks"), tables.instruments(spark, root), account)
    return ctx.select("signal_id", "quote_ts", "bid", "ask", "equity", "point", "digits", "volume_min",
                      "volume_max", "volume_step", "stops_level")


def entry_guards(spark: SparkSession, root: str, account: str | None = risk.DEFAULT_ACCOUNT, max_spread: float = 50,
                 min_equity: float = 0, direction: str = "both") -> DataFrame:
    columns = ["signal_id", "ts_gmt", "spread_points", "sig_long", "would_trade"]
    s = merged_signals(spark, root, columns=columns).where(F.col("would_trade"))
    if min_equity > 0:
        s = risk.with_equity(s, tables.read_table(spark, root, "equity_marks"), account)
    else:  # equity is not asked for
        s = s.withColumn("equity", F.lit(None).cast("double"))
    return risk.entry_guards(s, max_spread, min_equity, direction).select("signal_id", "side", "passed", "reason")


def _stops(spark: SparkSession, root: str, **params) -> DataFrame:
    s = risk.with_spec(risk.with_quote(_tradeable(spark, root), tables.ticks(spark, root)), tables.instruments(spark, root))
    return risk.stop_levels(s, **params)


def stop_levels(spark: SparkSession, root: str, sl_mode: str = "fixed", sl_points: float = 200, atr_mult: float = 1.5,
                tp_mode: str = "rr", tp_points: float = 200, rr: float = 2.0) -> DataFrame:
    out = _stops(spark, root, sl_mode=sl_mode, sl_points=sl_points, atr_mult=atr_mult, tp_mode=tp_mode,
                 tp_points=tp_points, rr=rr)
    return out.select("signal_id", "side", "entry", "sl", "tp", "rejected")


def validate_stops(spark: SparkSession, root: str) -> DataFrame:
    out = risk.validate_stops(_stops(spark, root).where(~F.col("rejected")))
    return out.select("signal_id", "valid", "reason")


def normalize_volume(spark: SparkSession, root: str) -> DataFrame:
    ex = merged_executions(spark, root, keep_lineage=False, columns=["deal_ticket", "symbol", "volume"])
    out = risk.normalize_volume(risk.with_spec(ex, tables.instruments(spark, root)), "volume")
    return out.select("deal_ticket", "lots", "rejected")


def risk_sizing(spark: SparkSession, root: str, account: str | None = risk.DEFAULT_ACCOUNT,
                risk_percent: float = 1.0) -> DataFrame:
    s = _stops(spark, root).where(~F.col("rejected")).drop("rejected")
    # The equity as-of join reads its left side several times: the quote join before it is stored once.
    s = write_and_read(s, "sized-stops")
    s = risk.with_equity(s, tables.read_table(spark, root, "equity_marks"), account)
    return risk.risk_sizing(s, risk_percent).select("signal_id", "raw_lots", "lots", "rejected")


def apply_risk_multiplier(spark: SparkSession, root: str, lo: float = 0.5, hi: float = 1.5) -> DataFrame:
    """Replay the gate's multiplier on the lots of the latest order of each called signal.

    ``applied`` is true where the multiplier set the lots: false at a multiplier of 1, and where the scaled
    lots are rejected and the base lots stay.
    """
    calls = tables.read_table(spark, root, "gate_calls")
    parsed = parse_score_responses(calls, keep=("signal_id",)).where(~F.col("error"))
    ex = merged_executions(spark, root)
    latest = ex.groupBy("signal_id").agg(
        F.max_by(F.struct("symbol", "volume"), F.struct("ts_gmt", "load_id", "source_file", "source_pos")).alias("_o"))
    latest = latest.select("signal_id", F.col("_o.symbol").alias("symbol"), F.col("_o.volume").alias("volume"))
    base = risk.with_spec(latest, tables.instruments(spark, root))
    base = base.withColumn("lots_before", risk.normalized_lots(F.col("volume"), F.col("volume_step"),
                                                               F.col("volume_min"), F.col("volume_max")))
    rows = parsed.select("call_id", "signal_id", "risk_multiplier").join(base, "signal_id")
    out = risk.apply_risk_multiplier(rows, lo, hi)
    return out.select("call_id", "multiplier", "lots_before", "lots_after", "applied")


def position_caps(spark: SparkSession, root: str, magic: int = risk.DEFAULT_MAGIC, account: str | None = None,
                  max_open: int = 1, one_total: bool = True, one_per_dir: bool = False) -> DataFrame:
    s = risk.open_position_counts(_tradeable(spark, root), tables.read_table(spark, root, "position_spans"),
                                  magic, account)
    s = s.withColumn("open_buys", F.coalesce("open_buys", F.lit(0)).cast("long")).withColumn(
        "open_sells", F.coalesce("open_sells", F.lit(0)).cast("long"))
    return risk.position_caps(s, max_open, one_total, one_per_dir).select("signal_id", "open_buys", "open_sells",
                                                                          "passed", "reason")


def position_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Profit and largest moves of every closed position, from the quotes while it was open."""
    use_utc(spark)
    return outcomes.position_outcomes(tables.read_table(spark, root, "position_spans"), tables.ticks(spark, root), tables.instruments(spark, root))


def strategy_performance(spark: SparkSession, root: str) -> DataFrame:
    """Profit, wins, profit factor and worst drawdown of each account and strategy id."""
    return outcomes.strategy_performance(write_and_read(position_outcomes(spark, root), "position-outcomes"), tables.read_table(spark, root, "position_spans"))


def exposure_by_symbol(spark: SparkSession, root: str, magic: int = risk.DEFAULT_MAGIC,
                       account: str | None = None) -> DataFrame:
    """Open positions and lots per side on each tradeable signal's symbol at its decision time, for the
    strategy ``magic`` and for all strategies together, with the net lots (buys minus sells)."""
    s = _tradeable(spark, root).select("signal_id", "symbol", "ts_gmt")
    s = risk.open_exposure(s, tables.read_table(spark, root, "position_spans"), magic, account)
    counts = ("open_buys", "open_sells", "all_open_buys", "all_open_sells")
    lots = ("buy_lots", "sell_lots", "all_buy_lots", "all_sell_lots")
    for c in counts:
        s = s.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    for c in lots:
        s = s.withColumn(c, F.coalesce(c, F.lit(0.0)))
    return s.select("signal_id", "symbol", "ts_gmt", "open_buys", "open_sells", "buy_lots", "sell_lots",
                    F.round(F.col("buy_lots") - F.col("sell_lots"), 8).alias("net_lots"),
                    "all_open_buys", "all_open_sells", "all_buy_lots", "all_sell_lots",
                    F.round(F.col("all_buy_lots") - F.col("all_sell_lots"), 8).alias("all_net_lots"))


def exposure_timeline(spark: SparkSession, root: str, account: str | None = None) -> DataFrame:
    """Open positions and lots by side per account, symbol and strategy id after every position event."""
    return risk.exposure_timeline(tables.read_table(spark, root, "position_spans"), account)


def cooldown_filter(spark: SparkSession, root: str, bars: int = 0, minutes: int = 0) -> DataFrame:
    s = cd.with_bar_no(without_startup_rows(merged_signals(spark, root)))
    return cd.cooldown(s.where(F.col("would_trade")), bars, minutes)


def order_intents(spark: SparkSession, root: str, account: str | None = risk.DEFAULT_ACCOUNT,
                  magic: int = risk.DEFAULT_MAGIC, gate_mode: str = "off", model_id: str = "rf_2026w11",
                  policy_version: str | None = None, threshold: float = 0.65, cooldown_bars: int = 0,
                  cooldown_minutes: int = 0, risk_mode: bool = False, risk_percent: float = 1.0,
                  use_multiplier: bool = False) -> DataFrame:
    """Audit each tradeable signal through every pre-trade check; intents never create positions.

    Checks in order: score gate (unless off), cooldown among gate-passing signals, entry guards, position
    caps, stop levels, stop validation, then lots (fixed 0.10 or risk sizing) and the optional multiplier.
    The first failing check names reject_stage and reject_reason. ``account`` is the one whose equity counts;
    open positions are those of all accounts, as in ``position_caps``.
    """
    use_utc(spark)
    signals = merged_signals(spark, root)
    ordinals = cd.with_bar_no(without_startup_rows(signals)).select("signal_id", "bar_no")
    s = signals.where(F.col("would_trade")).join(ordinals, "signal_id", "left")
    s = risk.decision_context(s, tables.ticks(spark, root), tables.read_table(spark, root, "equity_marks"),
                              tables.instruments(spark, root), account)
    # Gate
    if gate_mode != "off":
        scores = gate.latest_scores(tables.read_table(spark, root, "score_log"), model_id).select("signal_id", "score")
        s = s.join(scores, "signal_id", "left")
        if policy_version is not None:
            s = resolve_bucket_policy(s, tables.read_table(spark, root, "bucket_policy"), policy_version)
            s = gate.score_gate(s.withColumnRenamed("risk_multiplier", "_prm"), gate_mode, threshold,
                                row_threshold=F.col("threshold"), row_multiplier=F.col("_prm"))
        else:
            s = gate.score_gate(s, gate_mode, threshold)
        s = (s.withColumn("gate_ok", F.col("proceed")).withColumn("gate_reason", F.col("reason"))
             .withColumn("gate_mult", F.col("risk_multiplier")))
    else:
        s = s.withColumn("gate_ok", F.lit(True)).withColumn("gate_reason", F.lit(None).cast("string")) \
             .withColumn("gate_mult", F.lit(1.0))
    s = s.select(*[c for c in s.columns if c not in ("reason", "proceed", "allow", "thr_eff", "risk_multiplier")])
    # The context (as-of joins over ticks and equity) feeds the cooldown and every later check: stored once.
    s = write_and_read(s, "order-context")
    # Cooldown among signals that passed the gate.
    cool = cd.cooldown(s.where(F.col("gate_ok") & F.col("bar_no").isNotNull()), cooldown_bars, cooldown_minutes)
    # Open positions are counted on the stored context (their event stream reads it twice), then the
    # cooldown result is joined once.
    s = risk.open_position_counts(s, tables.read_table(spark, root, "position_spans"), magic)
    s = s.join(cool.select("signal_id", F.col("accepted").alias("cool_ok"), F.col("reason").alias("cool_reason")),
               "signal_id", "left")
    # A start-up row stands for no bar, so no cooldown can hold it back.
    s = s.withColumn("cool_ok", F.coalesce("cool_ok", F.col("bar_no").isNull()))
    # Guards, caps, stops, validation.
    s = risk.entry_guards(s).withColumnRenamed("passed", "guard_ok").withColumnRenamed("reason", "guard_reason")
    s = s.withColumn("open_buys", F.coalesce("open_buys", F.lit(0))).withColumn("open_sells", F.coalesce("open_sells", F.lit(0)))
    s = risk.position_caps(s).withColumnRenamed("passed", "caps_ok").withColumnRenamed("reason", "caps_reason")
    s = risk.stop_levels(s).withColumnRenamed("rejected", "rejected_stops")
    s = risk.validate_stops(s).withColumnRenamed("valid", "stops_ok").withColumnRenamed("reason", "stops_reason")
    # Lots.
    if risk_mode:
        s = risk.risk_sizing(s, risk_percent)
        s = s.withColumn("lots_ok", ~F.col("rejected") & F.col("rejected").isNotNull())
    else:
        s = s.withColumn("lots", risk.normalized_lots(F.lit(FIXED_LOTS), F.col("volume_step"), F.col("volume_min"),
                                                      F.col("volume_max")))
        s = s.withColumn("lots_ok", F.col("lots").isNotNull())
    if use_multiplier:
        s = risk.apply_risk_multiplier(s.withColumn("lots_before", F.col("lots")), mult_col="gate_mult")
        s = s.withColumn("lots", F.col("lots_after"))
    stage = (F.when(~F.col("gate_ok"), "score_gate")
             .when(~F.col("cool_ok"), "cooldown")
             .when(~F.col("guard_ok"), "entry_guards")
             .when(~F.col("caps_ok"), "position_caps")
             .when(F.col("rejected_stops"), "stop_levels")
             .when(~F.col("stops_ok"), "validate_stops")
             .when(~F.col("lots_ok"), "risk_sizing" if risk_mode else "normalize_volume"))
    reason = (F.when(~F.col("gate_ok"), F.col("gate_reason"))
              .when(~F.col("cool_ok"), F.col("cool_reason"))
              .when(~F.col("guard_ok"), F.col("guard_reason"))
              .when(~F.col("caps_ok"), F.col("caps_reason"))
              .when(F.col("rejected_stops"), F.lit("no quote, point or ATR for stops"))
              .when(~F.col("stops_ok"), F.col("stops_reason"))
              .when(~F.col("lots_ok"), F.lit("lots rejected")))
    s = s.withColumn("reject_stage", stage).withColumn("reject_reason", reason)
    ok = F.col("reject_stage").isNull()
    return s.select("signal_id", F.when(ok, F.col("side")).alias("side"), F.when(ok, F.col("entry")).alias("entry"),
                    F.when(ok, F.col("sl")).alias("sl"), F.when(ok, F.col("tp")).alias("tp"),
                    F.when(ok, F.col("lots")).alias("lots"), "reject_stage", "reject_reason")
