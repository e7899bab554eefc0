"""Jobs over the stored logs: merged tables, the labelled dataset and its building blocks.

Each job takes the session and the folder holding the stored tables and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwise import schemas
from barwise.operators import dataset as ds
from barwise.operators import outcomes, quality
from barwise.plans.common import merged_executions, merged_signals, write_and_read
from barwise.session import use_utc, work_path
from barwise.sources import dataset_io, merge, tables

# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# below return. Tests run it and compare.
_SIGNAL_COLS = ", ".join(schemas.SIGNAL_OUTPUT_COLUMNS)
_SIGNAL_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in schemas.SIGNAL_COLUMNS)
_EXEC_COLS = ", ".join(schemas.EXECUTION_OUTPUT_COLUMNS)

MERGED_SIGNALS_CTE = f"""merged_signals AS (
  SELECT {_SIGNAL_COLS}, load_id, source_file, source_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY load_id, source_file, source_pos) AS rn
    FROM signal_rows WHERE schema_version = 1 AND {_SIGNAL_NOT_NULL}) WHERE rn = 1)"""

MERGED_EXECUTIONS_CTE = f"""merged_executions AS (
  SELECT {_EXEC_COLS}, load_id, source_file, source_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_ticket ORDER BY load_id, source_file, source_pos) AS rn
    FROM exec_rows WHERE schema_version = 1 AND deal_ticket IS NOT NULL) WHERE rn = 1)"""

LATEST_ORDER_CTE = """latest_orders AS (
  SELECT signal_id, deal_ticket, side AS fill_side, entry_price AS fill_entry_price, sl AS fill_sl, tp AS fill_tp,
         n_orders FROM (
    SELECT *, count(*) OVER (PARTITION BY signal_id) AS n_orders,
           row_number() OVER (PARTITION BY signal_id
                              ORDER BY ts_gmt DESC, load_id DESC, source_file DESC, source_pos DESC) AS rn
    FROM merged_executions) WHERE rn = 1)"""

FORWARD_CLOSE_CTE = """forward AS (
  SELECT s.signal_id, n.bar_time AS next_bar_time, n.close1 AS forward_close_1
  FROM merged_signals s LEFT JOIN LATERAL (
    SELECT x.bar_time, x.close1 FROM merged_signals x
    WHERE x.symbol = s.symbol AND x.tf = s.tf AND x.bar_time > s.bar_time
    ORDER BY x.bar_time, x.signal_id LIMIT 1) n ON TRUE)"""

DATASET_SELECT = f"""SELECT {", ".join("s." + c for c in schemas.SIGNAL_OUTPUT_COLUMNS)},
  o.signal_id IS NOT NULL AS y_has_fill, o.fill_entry_price, o.fill_side, o.fill_sl, o.fill_tp, f.forward_close_1,
  g.r AS initial_r_price,
  CASE WHEN g.r IS NULL THEN NULL WHEN g.side = 'BUY' THEN o.fill_entry_price + g.r ELSE o.fill_entry_price - g.r END AS plus_1r_price,
  CASE WHEN g.r IS NULL THEN NULL WHEN g.side = 'BUY' THEN o.fill_entry_price - g.r ELSE o.fill_entry_price + g.r END AS minus_1r_price,
  CASE WHEN g.r IS NULL OR f.forward_close_1 IS NULL THEN NULL
       WHEN g.side = 'BUY' THEN CAST(f.forward_close_1 >= o.fill_entry_price + g.r AS DOUBLE)
       ELSE CAST(f.forward_close_1 <= o.fill_entry_price - g.r AS DOUBLE) END AS y_proxy_1bar_close_ge_plus_1r
FROM merged_signals s LEFT JOIN latest_orders o USING (signal_id) JOIN forward f USING (signal_id)
LEFT JOIN LATERAL (
  SELECT upper(trim(o.fill_side)) AS side,
         CASE WHEN upper(trim(o.fill_side)) = 'BUY' THEN o.fill_entry_price - o.fill_sl
              WHEN upper(trim(o.fill_side)) = 'SELL' THEN o.fill_sl - o.fill_entry_price END AS raw_r) g0 ON TRUE
LEFT JOIN LATERAL (SELECT g0.side, CASE WHEN g0.raw_r > 0 AND isfinite(g0.raw_r) THEN g0.raw_r END AS r) g ON TRUE"""

DATASET_CTE = f"""{MERGED_SIGNALS_CTE}, {MERGED_EXECUTIONS_CTE}, {LATEST_ORDER_CTE}, {FORWARD_CLOSE_CTE},
dataset_all AS ({DATASET_SELECT}), dataset AS (SELECT * FROM dataset_all WHERE would_trade)"""

MERGE_SIGNAL_LOADS_SQL = f"WITH {MERGED_SIGNALS_CTE} SELECT {_SIGNAL_COLS} FROM merged_signals"
MERGE_EXECUTION_LOADS_SQL = f"WITH {MERGED_EXECUTIONS_CTE} SELECT {_EXEC_COLS} FROM merged_executions"
LABELLED_DATASET_SQL = f"WITH {DATASET_CTE} SELECT * FROM dataset"
HAS_FILL_SQL = f"""WITH {MERGED_SIGNALS_CTE}, {MERGED_EXECUTIONS_CTE}
SELECT s.signal_id, count(e.deal_ticket) > 0 AS y_has_fill, count(e.deal_ticket) AS n_orders
FROM merged_signals s LEFT JOIN merged_executions e USING (signal_id) GROUP BY s.signal_id"""
LATEST_ORDER_SQL = f"""WITH {MERGED_EXECUTIONS_CTE}, {LATEST_ORDER_CTE}
SELECT signal_id, deal_ticket, fill_side, fill_entry_price, fill_sl, fill_tp, n_orders FROM latest_orders"""
FORWARD_CLOSE_SQL = f"WITH {MERGED_SIGNALS_CTE}, {FORWARD_CLOSE_CTE} SELECT * FROM forward"
R_GEOMETRY_LABELS_SQL = f"""WITH {DATASET_CTE}
SELECT signal_id, upper(trim(fill_side)) AS side, initial_r_price, plus_1r_price, minus_1r_price,
       y_proxy_1bar_close_ge_plus_1r FROM dataset WHERE y_has_fill"""
SOURCE_COUNTS_SQL = f"""WITH {MERGED_SIGNALS_CTE}, {MERGED_EXECUTIONS_CTE}
SELECT (SELECT count(*) FROM merged_signals) AS n_signals, (SELECT count(*) FROM merged_executions) AS n_orders,
       (SELECT count(*) FROM merged_signals WHERE would_trade) AS n_would_trade"""
LATEST_SIGNALS_SQL = f"""WITH {MERGED_SIGNALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY ts_gmt DESC, signal_id DESC) AS INTEGER) AS rank, signal_id, ts_gmt,
       symbol, tf, bar_time, would_trade, skip_reason
FROM merged_signals ORDER BY ts_gmt DESC, signal_id DESC LIMIT 5"""
_REQUIRED = [c for c in schemas.DATASET_COLUMNS if c not in schemas.DATASET_OPTIONAL_COLUMNS]
_QC_CHECKS = (
    [("empty", "", "error", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END")]
    + [("null", c, "error", f"count(*) FILTER (WHERE {c} IS NULL)") for c in _REQUIRED]
    + [("negative", c, "error", f"count(*) FILTER (WHERE {c} < 0)")
       for c in ("open1", "high1", "low1", "close1", "atr1", "spread_points")]
    + [("high_below", "", "error", "count(*) FILTER (WHERE high1 < low1 OR high1 < open1 OR high1 < close1)"),
       ("low_above", "", "error", "count(*) FILTER (WHERE low1 > open1 OR low1 > close1)"),
       ("bad_version", "", "error", "count(*) FILTER (WHERE schema_version <> 1)"),
       ("duplicate_id", "", "error", "count(*) - count(DISTINCT signal_id)"),
       ("fill_without_entry", "", "info", "count(*) FILTER (WHERE y_has_fill AND fill_entry_price IS NULL)"),
       ("positives", "", "info", "count(*) FILTER (WHERE y_has_fill)")])
DATASET_QC_SQL = f"""WITH {DATASET_CTE},
counts AS ({" UNION ALL ".join(f"SELECT '{k}' AS \"check\", '{c}' AS \"column\", '{sev}' AS severity, CAST(({e}) AS BIGINT) AS n FROM dataset"
                                for k, c, sev, e in _QC_CHECKS)})
SELECT "check", "column", n, severity FROM counts WHERE n > 0 OR severity = 'info'"""

SIGNAL_ORDERS_SQL = f"""WITH {MERGED_SIGNALS_CTE}, {MERGED_EXECUTIONS_CTE}
SELECT s.signal_id, s.ts_gmt, s.symbol, s.would_trade,
       count(e.deal_ticket) OVER (PARTITION BY s.signal_id) > 0 AS has_fill, e.deal_ticket, e.side, e.entry_price,
       e.sl, e.tp, e.ts_gmt AS order_ts_gmt
FROM merged_signals s LEFT JOIN merged_executions e USING (signal_id)"""

FIRST_TOUCH_CTE = """bars AS (SELECT symbol, tf, bar_time, max(high1) AS high, min(low1) AS low FROM merged_signals GROUP BY ALL),
first_touch AS (
  SELECT signal_id, CASE WHEN plus_1r_price IS NULL THEN NULL WHEN b.bar_time IS NULL THEN 'none' WHEN b.plus AND b.minus THEN 'both'
                         WHEN b.plus THEN 'plus_1r' ELSE 'minus_1r' END AS outcome, b.bar_time AS touch_bar_time
  FROM dataset d LEFT JOIN LATERAL (
    SELECT bar_time, plus, minus FROM (
      SELECT x.bar_time, CASE WHEN upper(trim(d.fill_side)) = 'BUY' THEN x.high >= d.plus_1r_price ELSE x.low <= d.plus_1r_price END AS plus,
             CASE WHEN upper(trim(d.fill_side)) = 'BUY' THEN x.low <= d.minus_1r_price ELSE x.high >= d.minus_1r_price END AS minus
      FROM bars x WHERE x.symbol = d.symbol AND x.tf = d.tf AND x.bar_time > d.bar_time)
    WHERE plus OR minus ORDER BY bar_time LIMIT 1) b ON TRUE
  WHERE d.y_has_fill)"""
FIRST_TOUCH_LABELS_SQL = f"""WITH {DATASET_CTE}, {FIRST_TOUCH_CTE}
SELECT *, CASE outcome WHEN 'plus_1r' THEN 1.0 WHEN 'minus_1r' THEN 0.0 END AS hit_plus_1r_before_minus_1r FROM first_touch"""

THRESHOLDS = (0.60, 0.63, 0.65, 0.68, 0.72)
GATE_THRESHOLD_OUTCOMES_SQL = f"""WITH {DATASET_CTE}, {FIRST_TOUCH_CTE},
cleaned AS (SELECT model_id, signal_id, scored_at, CASE WHEN CAST(score AS VARCHAR) NOT IN ('nan', '-nan') THEN score END AS score FROM score_log),
latest AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY model_id, signal_id ORDER BY scored_at DESC, score DESC NULLS LAST) = 1),
rows AS (SELECT model_id, t.threshold, outcome = 'plus_1r' AS won, coalesce(score >= t.threshold, false) AS allowed
         FROM latest JOIN first_touch USING (signal_id), (SELECT CAST(unnest({list(THRESHOLDS)}) AS DOUBLE) AS threshold) t
         WHERE outcome IN ('plus_1r', 'minus_1r'))
SELECT model_id, threshold, count(*) FILTER (won AND allowed) AS wins_allowed, count(*) FILTER (NOT won AND allowed) AS losses_allowed,
       count(*) FILTER (won AND NOT allowed) AS wins_blocked, count(*) FILTER (NOT won AND NOT allowed) AS losses_blocked,
       count(*) FILTER (NOT won AND NOT allowed) - count(*) FILTER (won AND NOT allowed) AS r_gained FROM rows GROUP BY ALL"""
ORDER_RECONCILIATION_SQL = f"""WITH {MERGED_SIGNALS_CTE}, {MERGED_EXECUTIONS_CTE},
o AS (SELECT e.*, upper(trim(e.side)) AS way, s.signal_id IS NULL AS unknown, s.would_trade, s.sig_long, s.ts_gmt AS signal_ts,
             count(*) OVER (PARTITION BY e.signal_id) AS n FROM merged_executions e LEFT JOIN merged_signals s USING (signal_id))
SELECT deal_ticket, signal_id, list_filter([
  CASE WHEN unknown THEN 'unknown_signal' END, CASE WHEN NOT would_trade THEN 'not_tradeable' END, CASE WHEN n > 1 THEN 'several_orders' END,
  CASE WHEN would_trade AND way <> CASE WHEN sig_long THEN 'BUY' ELSE 'SELL' END THEN 'wrong_side' END,
  CASE WHEN ts_gmt < signal_ts THEN 'before_signal' END,
  CASE WHEN way = 'BUY' AND sl >= entry_price OR way = 'SELL' AND sl <= entry_price THEN 'bad_stop' END,
  CASE WHEN way = 'BUY' AND tp <= entry_price OR way = 'SELL' AND tp >= entry_price THEN 'bad_target' END], lambda x: x IS NOT NULL) AS issues
FROM o"""


def merge_signal_loads(spark: SparkSession, root: str) -> DataFrame:
    """Merge all signal loads into the signals table (first eligible row per signal_id wins).

    Writes the merged table and a per-load report of rows read and inserted next to it.
    """
    use_utc(spark)
    rows = tables.signal_rows(spark, root)
    merged = write_and_read(merge.merge_signal_loads(rows, keep_lineage=True), "signals")
    write_and_read(merge.load_report(rows, merged, "signal_id"), "signals-load-report")
    return merged.select(*schemas.SIGNAL_OUTPUT_COLUMNS)


def merge_execution_loads(spark: SparkSession, root: str) -> DataFrame:
    """Merge all execution loads into the executions table keyed on deal_ticket and write it."""
    use_utc(spark)
    rows = tables.exec_rows(spark, root)
    merged = write_and_read(merge.merge_execution_loads(rows, keep_lineage=True), "executions")
    return merged.select(*schemas.EXECUTION_OUTPUT_COLUMNS)


def labelled_dataset(spark: SparkSession, root: str, all_rows: bool = False) -> DataFrame:
    """The labelled dataset, stored and read back."""
    built = ds.build_dataset(merged_signals(spark, root), merged_executions(spark, root), all_rows=all_rows)
    path = work_path(spark, "dataset-all" if all_rows else "dataset")
    dataset_io.write_dataset(built, path)
    return dataset_io.read_dataset(spark, path)


def build_labelled_dataset(spark: SparkSession, root: str, all_rows: bool = False) -> DataFrame:
    """Build the labelled dataset, store it, read it back and run the quality checks on the stored copy."""
    stored = labelled_dataset(spark, root, all_rows=all_rows)
    write_and_read(quality.dataset_qc(stored), "dataset-qc")
    return stored


def dataset_qc(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return quality.dataset_qc(labelled_dataset(spark, root), strict=strict)


def has_fill(spark: SparkSession, root: str) -> DataFrame:
    return ds.has_fill(merged_signals(spark, root, columns=["signal_id"]),
                       merged_executions(spark, root, keep_lineage=False, columns=["deal_ticket", "signal_id"]))


def latest_order(spark: SparkSession, root: str) -> DataFrame:
    return ds.latest_order(merged_executions(spark, root, columns=["deal_ticket", "signal_id", "ts_gmt", "side", "entry_price", "sl", "tp"]))


def forward_close(spark: SparkSession, root: str) -> DataFrame:
    return ds.forward_close(merged_signals(spark, root)).select("signal_id", "next_bar_time", "forward_close_1")


def r_geometry_labels(spark: SparkSession, root: str) -> DataFrame:
    return ds.r_geometry_labels(labelled_dataset(spark, root))


def first_touch_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whether price reached +1R or -1R first after each filled trade, however long that took."""
    signals = merged_signals(spark, root)
    dataset = write_and_read(ds.build_dataset(signals, merged_executions(spark, root)), "dataset")
    return outcomes.first_touch_labels(dataset, signals)


def gate_threshold_outcomes(spark: SparkSession, root: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Winning and losing trades that the model gate would have let through and blocked at each threshold."""
    return outcomes.gate_threshold_outcomes(first_touch_labels(spark, root), tables.read_table(spark, root, "score_log"), thresholds)


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What is wrong with each stored order, checked against its signal."""
    signals = merged_signals(spark, root, columns=["signal_id", "would_trade", "sig_long", "ts_gmt"])
    orders = merged_executions(spark, root, keep_lineage=False, columns=["deal_ticket", "signal_id", "side", "entry_price", "sl", "tp", "ts_gmt"])
    return ds.order_reconciliation(orders, signals)


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    return ds.source_counts(merged_signals(spark, root, columns=["signal_id", "would_trade"]),
                            merged_executions(spark, root, keep_lineage=False, columns=["deal_ticket"]))


def latest_signals(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    columns = ["signal_id", "ts_gmt", "symbol", "tf", "bar_time", "would_trade", "skip_reason"]
    return ds.latest_signals(merged_signals(spark, root, columns=columns), k=k)


def signal_orders(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    signals = merged_signals(spark, root, columns=["signal_id", "ts_gmt", "symbol", "would_trade"])
    order = ["deal_ticket", "signal_id", "side", "entry_price", "sl", "tp", "ts_gmt"]
    return ds.signal_orders(signals, merged_executions(spark, root, keep_lineage=False, columns=order), ids=ids)
