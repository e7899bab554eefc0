"""Labelled dataset: which signals were filled, by which order, and did price reach +1R by the next bar.

Inputs are merged signals and merged executions (see ``barwise.sources.merge``). The dataset is built
with one window over each series (the forward close), one aggregate over orders keyed by signal_id
(fill flag, order count and the latest order) and one left join between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise import schemas

SERIES = ("symbol", "tf")
INF = float("inf")


def order_summary(executions: DataFrame) -> DataFrame:
    """Per signal_id with orders: n_orders and the latest order.

    Latest is the greatest order ``ts_gmt``; among equal times, the order whose stored copy came later in
    load order. ``executions`` must keep the lineage columns (``merge_execution_loads(keep_lineage=True)``).
    """
    order_key = F.struct("ts_gmt", *schemas.LOAD_ORDER)
    latest = F.max_by(F.struct("deal_ticket", "side", "entry_price", "sl", "tp"), order_key)
    return (executions.groupBy("signal_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), latest.alias("_latest"))
            .select("signal_id", "n_orders",
                    F.col("_latest.deal_ticket").alias("deal_ticket"),
                    F.col("_latest.side").alias("fill_side"),
                    F.col("_latest.entry_price").alias("fill_entry_price"),
                    F.col("_latest.sl").alias("fill_sl"),
                    F.col("_latest.tp").alias("fill_tp")))


def latest_order(executions: DataFrame) -> DataFrame:
    """One row per signal_id that has orders: its latest order's ticket, side, entry, stop and target."""
    return order_summary(executions).select(
        "signal_id", "deal_ticket", "fill_side", "fill_entry_price", "fill_sl", "fill_tp", "n_orders")


def has_fill(signals: DataFrame, executions: DataFrame) -> DataFrame:
    """Every signal with ``y_has_fill`` (an order exists, never NULL) and its order count.

    An existence join: orders are counted per signal_id first, so several orders never add rows.
    """
    counts = executions.groupBy("signal_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return (signals.select("signal_id").join(counts, "signal_id", "left")
            .select("signal_id",
                    F.col("n_orders").isNotNull().alias("y_has_fill"),
                    F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders")))


FORWARD_CHUNK_SECONDS = 7 * 86400


def forward_close(signals: DataFrame, chunk_seconds: int = FORWARD_CHUNK_SECONDS) -> DataFrame:
    """Adds ``next_bar_time`` and ``forward_close_1``: the close of the next later bar of the same series.

    The next bar is the smallest strictly greater ``bar_time`` of the series, however far; ties on it
    resolve to the smallest signal_id. Found in two levels so that no series is sorted in one task: inside
    each week of bar_time a descending frame up to the row before the current value, and for a week's
    last bar the earliest bar of any later week of the series (a window over one row per week).
    """
    keys = list(SERIES)
    rec = F.struct("bar_time", "signal_id", "close1")
    s = signals.withColumn("_wk", F.floor(F.col("bar_time") / F.lit(int(chunk_seconds))).cast("long"))
    inside = (Window.partitionBy(*keys, "_wk").orderBy(F.col("bar_time").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    first_of_week = s.groupBy(*keys, "_wk").agg(F.min(rec).alias("_first"))
    later = Window.partitionBy(*keys).orderBy(F.col("_wk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = first_of_week.select(*keys, "_wk", F.min("_first").over(later).alias("_after"))
    return (s.withColumn("_in", F.min(rec).over(inside))
            .join(after, keys + ["_wk"])
            .withColumn("_next", F.coalesce("_in", "_after"))
            .withColumn("next_bar_time", F.col("_next.bar_time"))
            .withColumn("forward_close_1", F.col("_next.close1"))
            .select(*signals.columns, "next_bar_time", "forward_close_1"))


def r_geometry(df: DataFrame) -> DataFrame:
    """R, the +1R and -1R prices and the one-bar proxy label from the fill columns and forward close.

    R is entry minus stop for BUY and stop minus entry for SELL (side trimmed, upper-cased). All prices and
    the label are NULL unless R is finite and positive. The label is 1.0 when the next close reaches +1R.
    """
    side = F.upper(F.trim(F.col("fill_side")))
    entry, sl = F.col("fill_entry_price"), F.col("fill_sl")
    r = (F.when(side == "BUY", entry - sl).when(side == "SELL", sl - entry))
    ok_r = r.isNotNull() & (r > 0) & (r < INF)
    r_price = F.when(ok_r, r)
    plus = F.when(ok_r, F.when(side == "BUY", entry + r).otherwise(entry - r))
    minus = F.when(ok_r, F.when(side == "BUY", entry - r).otherwise(entry + r))
    fwd = F.col("forward_close_1")
    reached = F.when(side == "BUY", fwd >= F.col("plus_1r_price")).otherwise(fwd <= F.col("plus_1r_price"))
    return (df.withColumn("initial_r_price", r_price)
            .withColumn("plus_1r_price", plus)
            .withColumn("minus_1r_price", minus)
            .withColumn("y_proxy_1bar_close_ge_plus_1r",
                        F.when(fwd.isNull() | F.col("plus_1r_price").isNull(), F.lit(None).cast("double"))
                        .otherwise(reached.cast("double"))))


def build_dataset(signals: DataFrame, executions: DataFrame, all_rows: bool = False) -> DataFrame:
    """The labelled dataset: tradeable signals (all signals with ``all_rows``) with fill label, latest
    order, forward close, R geometry and proxy label.

    The forward close looks at every signal of the series, so the ``would_trade`` filter comes after the
    window. ``executions`` must keep the lineage columns for the latest-order tie-break.
    """
    schemas.require_columns(signals, schemas.SIGNAL_OUTPUT_COLUMNS, "signals")
    base = forward_close(signals.select(*schemas.SIGNAL_OUTPUT_COLUMNS))
    if not all_rows:
        base = base.where(F.col("would_trade"))
    orders = order_summary(executions)
    joined = (base.join(orders, "signal_id", "left")
              .withColumn("y_has_fill", F.col("n_orders").isNotNull()))
    labelled = r_geometry(joined)
    return labelled.select(*schemas.DATASET_COLUMNS)


def source_counts(signals: DataFrame, executions: DataFrame) -> DataFrame:
    """One row: stored signals, stored orders and tradeable signals."""
    s = signals.agg(F.count(F.lit(1)).alias("n_signals"), F.lit(None).cast("long").alias("n_orders"),
                    F.count_if(F.col("would_trade")).alias("n_would_trade"))
    e = executions.agg(F.lit(None).cast("long").alias("n_signals"), F.count(F.lit(1)).alias("n_orders"),
                       F.lit(None).cast("long").alias("n_would_trade"))
    # Two one-row counts stacked and folded into one row.
    return s.unionByName(e).agg(*[F.max(c).cast("long").alias(c) for c in ("n_signals", "n_orders", "n_would_trade")])


def latest_signals(signals: DataFrame, k: int = 5) -> DataFrame:
    """The newest ``k`` signals by ts_gmt (ties: signal_id descending), rank 1 the newest.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of k rows per partition;
    the rank window then runs over those k rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = signals.orderBy(F.col("ts_gmt").desc(), F.col("signal_id").desc()).limit(k)
    w = Window.orderBy(F.col("ts_gmt").desc(), F.col("signal_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "signal_id", "ts_gmt", "symbol", "tf",
                      "bar_time", "would_trade", "skip_reason")


def signal_orders(signals: DataFrame, executions: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Requested signals with all their orders: one row per (signal, order), or one with NULL order columns.

    The id list is a small driver-side literal, so it is applied as a filter that reaches the scan.
    """
    sig = signals.select("signal_id", "ts_gmt", "symbol", "would_trade")
    ex = executions
    if ids is not None:
        sig = sig.where(F.col("signal_id").isin(list(ids)))
        ex = ex.where(F.col("signal_id").isin(list(ids)))
    orders = ex.select("signal_id", "deal_ticket", "side", "entry_price", "sl", "tp",
                       F.col("ts_gmt").alias("order_ts_gmt"), F.lit(True).alias("_matched"))
    # A left join gives a signal either all its orders or one unmatched row, so whether the row matched
    # is whether the signal has any order: no grouping by signal is needed.
    return (sig.join(orders, "signal_id", "left")
            .select("signal_id", "ts_gmt", "symbol", "would_trade", F.col("_matched").isNotNull().alias("has_fill"),
                    "deal_ticket", "side", "entry_price", "sl", "tp", "order_ts_gmt"))


def order_reconciliation(executions: DataFrame, signals: DataFrame) -> DataFrame:
    """Every order with what is wrong with it: no or no tradeable signal, another order for the same signal, the wrong side,
    a time before the signal, or a stop or target on the wrong side of the entry (not checked without an entry price)."""
    orders = executions.groupBy("signal_id").agg(F.count(F.lit(1)).alias("_orders"))
    known = signals.select("signal_id", "would_trade", "sig_long", F.col("ts_gmt").alias("_signal_ts"))
    side, entry = F.upper(F.trim("side")), F.col("entry_price")
    above = F.when(side == "BUY", 1).when(side == "SELL", -1)
    issues = {
        "unknown_signal": F.col("_signal_ts").isNull(), "not_tradeable": ~F.col("would_trade"), "several_orders": F.col("_orders") > 1,
        "wrong_side": F.col("would_trade") & (side != F.when(F.col("sig_long"), "BUY").otherwise("SELL")),
        "before_signal": F.col("ts_gmt") < F.col("_signal_ts"),
        "bad_stop": (entry - F.col("sl")) * above <= 0, "bad_target": (F.col("tp") - entry) * above <= 0}
    return (executions.join(orders, "signal_id").join(known, "signal_id", "left")
            .select("deal_ticket", "signal_id", F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in issues.items()])).alias("issues")))


def r_geometry_labels(dataset: DataFrame) -> DataFrame:
    """The R geometry and proxy label of the filled dataset rows."""
    return (dataset.where(F.col("y_has_fill"))
            .select("signal_id", F.upper(F.trim("fill_side")).alias("side"), "initial_r_price",
                    "plus_1r_price", "minus_1r_price", "y_proxy_1bar_close_ge_plus_1r"))
