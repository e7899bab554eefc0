"""How trades turned out: first touch of +1R or -1R, profit and price moves of closed positions, and what follows from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.asof import asof_backward
from barwise.operators.gate import latest_scores
from barwise.operators.extremes import extremes_between, first_beyond
from barwise.plans.common import write_and_read

QUOTE_ORDER = ("ts", "seq", "recv_ts", "bid", "ask")


def first_touch_labels(dataset: DataFrame, signals: DataFrame) -> DataFrame:
    """For each filled dataset row, whether price reached +1R or -1R first on the later bars of its series.

    All ``signals`` make the bars, tradeable or not; those of one ``bar_time`` form one bar. A bar that reaches both
    gives 'both', as their order is unknown, and no such bar 'none'. Without R prices the outcome is NULL.
    """
    trades = dataset.where(F.col("y_has_fill")).select(
        F.col("signal_id").alias("id"), "symbol", "tf", F.col("bar_time").alias("after"), "plus_1r_price", "minus_1r_price",
        F.greatest("plus_1r_price", "minus_1r_price").alias("upper"), F.least("plus_1r_price", "minus_1r_price").alias("lower"))
    bars = signals.select("symbol", "tf", F.col("bar_time").alias("at"), F.col("high1").alias("high"), F.col("low1").alias("low"))
    touched = first_beyond(trades, bars, ["symbol", "tf"])
    long = F.col("plus_1r_price") > F.col("minus_1r_price")
    up, down = F.col("touch.high") >= F.col("upper"), F.col("touch.low") <= F.col("lower")
    outcome = (F.when(F.col("upper").isNull(), F.lit(None)).when(F.col("touch").isNull(), "none").when(up & down, "both")
               .when(F.coalesce(up, F.lit(False)) == long, "plus_1r").otherwise("minus_1r"))
    return touched.select(
        F.col("id").alias("signal_id"), outcome.alias("outcome"), F.col("touch.at").alias("touch_bar_time"),
        F.when(outcome == "plus_1r", 1.0).when(outcome == "minus_1r", 0.0).alias("hit_plus_1r_before_minus_1r"))


def valid_quotes(ticks: DataFrame) -> DataFrame:
    """Quotes with a positive bid and an ask not below it."""
    sound = ~F.isnan("bid") & ~F.isnan("ask") & (F.col("bid") > 0) & (F.col("ask") >= F.col("bid"))
    return ticks.where(sound).select("symbol", *QUOTE_ORDER)


def position_outcomes(positions: DataFrame, ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Entry and exit price, profit, and the largest favourable and adverse move of each closed position.

    A position is priced by the latest valid quotes at its opening and closing: a BUY enters at the ask and leaves at the
    bid, a SELL the other way. Moves are taken on the leaving side over all quotes in between. Without an entry quote
    all is NULL, without an instrument all but the prices, and with a ``point`` of 0 or less what is counted in points.
    """
    side = F.upper(F.trim("side"))
    closed = positions.where((F.col("close_ts") >= F.col("open_ts")) & side.isin("BUY", "SELL")).select("position_id", "symbol", side.alias("side"), "volume", "open_ts", "close_ts")
    quotes = valid_quotes(ticks)
    # Both ends of a position look for their quote in one join.
    ends = closed.select("position_id", "symbol", F.posexplode(F.array("open_ts", "close_ts")).alias("end", "end_ts")).withColumn("end_id", F.concat_ws(":", "position_id", "end"))
    matched = asof_backward(ends, quotes, "end_id", [("symbol", "symbol")], "end_ts", "ts", order=QUOTE_ORDER, values=(), bucket_seconds=60, out="quote")
    spans = matched.groupBy(F.col("position_id").alias("id"), "symbol").agg(*[F.max(F.when(F.col("end") == k, F.col("quote"))).alias(name) for k, name in enumerate(("first", "last"))])
    spans = write_and_read(spans, "position-quotes")
    moves = extremes_between(spans.where(F.col("first").isNotNull()), quotes, ["symbol"], QUOTE_ORDER, ["bid", "ask"])
    buy = F.col("side") == "BUY"

    def gain(price: Column) -> Column:
        return F.when(buy, price - F.col("entry_price")).otherwise(F.col("entry_price") - price)

    best = F.when(buy, F.col("bid_high")).otherwise(F.col("ask_low"))
    worst = F.when(buy, F.col("bid_low")).otherwise(F.col("ask_high"))
    points = lambda x: F.when(F.col("point") > 0, x / F.col("point"))
    return (closed.join(spans.drop("symbol"), closed["position_id"] == spans["id"]).drop("id")
            .join(moves, F.col("position_id") == moves["id"], "left")
            .join(instruments.select("symbol", "point", "contract_size", "quote_to_account"), "symbol", "left")
            .withColumn("entry_price", F.when(buy, F.col("first.ask")).otherwise(F.col("first.bid")))
            .withColumn("exit_price", F.when(buy, F.col("last.bid")).otherwise(F.col("last.ask")))
            .withColumn("exit_price", F.when(F.col("entry_price").isNotNull(), F.col("exit_price")))
            .select("position_id", "entry_price", "exit_price", points(gain(F.col("exit_price"))).alias("pnl_points"),
                    (gain(F.col("exit_price")) * F.col("volume") * F.col("contract_size") * F.col("quote_to_account")).alias("pnl_money"),
                    points(F.when(gain(best) > 0, gain(best)).when(best.isNotNull(), 0.0)).alias("mfe_points"),
                    points(F.when(gain(worst) < 0, -gain(worst)).when(worst.isNotNull(), 0.0)).alias("mae_points")))


def gate_threshold_outcomes(labels: DataFrame, score_log: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Per model and threshold: winning and losing trades that the gate would have allowed and blocked.

    ``labels`` are ``first_touch_labels``; trades with another outcome than +1R or -1R are left out. A missing or NaN
    score is blocked. ``r_gained`` is what blocking would have brought, in units of R.
    """
    trades = labels.where(F.col("outcome").isin("plus_1r", "minus_1r")).select("signal_id", (F.col("outcome") == "plus_1r").alias("won"))
    scores = latest_scores(score_log.withColumn("score", F.when(~F.isnan("score"), F.col("score"))))
    rows = (scores.join(trades, "signal_id").withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
            .withColumn("allowed", F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))))
    won, allowed = F.col("won"), F.col("allowed")
    return (rows.groupBy("model_id", "threshold")
            .agg(F.count_if(won & allowed).alias("wins_allowed"), F.count_if(~won & allowed).alias("losses_allowed"),
                 F.count_if(won & ~allowed).alias("wins_blocked"), F.count_if(~won & ~allowed).alias("losses_blocked"))
            .withColumn("r_gained", F.col("losses_blocked") - F.col("wins_blocked")))


def strategy_performance(outcomes: DataFrame, positions: DataFrame) -> DataFrame:
    """Per account and strategy id: closed positions, wins, losses, net and relative profit, and the worst drawdown.

    Positions without a profit (no quote or instrument) only count as ``unpriced``. The drawdown is the largest fall of the
    running profit below its highest value, which starts at 0. It is found per day first, and then over one row a
    day, so no task holds a whole history.
    """
    profit = F.when(~F.isnan("pnl_money"), F.col("pnl_money"))
    rows = (outcomes.select("position_id", profit.alias("profit")).join(positions.select("position_id", "account", "magic", "close_ts"), "position_id")
            .withColumn("day", F.floor(F.unix_seconds("close_ts") / 86400)))
    keys = ["account", "magic"]
    until = Window.partitionBy(*keys, "day").orderBy("close_ts", "position_id").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("sum", F.coalesce(F.sum("profit").over(until), F.lit(0.0)))
    running = running.withColumn("fall", F.greatest(F.max("sum").over(until), F.lit(0.0)) - F.col("sum"))
    gain, loss = F.when(F.col("profit") > 0, F.col("profit")), F.when(F.col("profit") < 0, F.col("profit"))
    days = running.groupBy(*keys, "day").agg(
        F.count("profit").alias("positions"), F.count_if(F.col("profit").isNull()).alias("unpriced"), F.count(gain).alias("wins"), F.count(loss).alias("losses"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("net"), F.sum(gain).alias("gained"), F.sum(loss).alias("lost"),
        F.max("sum").alias("high"), F.min("sum").alias("low"), F.max("fall").alias("fall"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.coalesce(F.sum("net").over(before), F.lit(0.0)))
    days = days.withColumn("peak", F.greatest(F.max(F.col("start") + F.col("high")).over(before), F.lit(0.0)))
    fall = F.greatest("fall", F.col("peak") - F.col("start") - F.col("low"))
    return days.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("positions", "unpriced", "wins", "losses")], F.sum("net").alias("net_profit"),
        (F.coalesce(F.sum("gained"), F.lit(0.0)) / -F.sum("lost")).alias("profit_factor"), F.max(fall).alias("max_drawdown"))
