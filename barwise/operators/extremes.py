"""Price extremes over any stretch of time, and the first time a price went beyond a level.

Spark has no join for either, and pairing every trade with all later prices would grow with the square of the
history. Prices are summed up in blocks instead: each block row holds its highest and lowest price and the list of
its parts (the parts of the shortest blocks are the prices themselves), and blocks are parts of longer blocks. A
search then joins one row of each block length and looks through that row's parts, a few hundred at most. Whole
blocks that hold nothing of interest are skipped, and no task ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.plans.common import write_and_read

DAY = 86400
# Lengths of the blocks in seconds, each a multiple of the one before; one more row holds all blocks of the last length.
BAR_BLOCKS = (DAY // 3, 14 * DAY, 728 * DAY)
QUOTE_BLOCKS = (60, DAY // 6, 40 * DAY)


def _start(at: Column, width: int | None) -> Column:
    """Start of the block of ``width`` seconds that holds a time; None is the one for all time."""
    return F.lit(0).cast("long") if width is None else (F.floor(at / width) * width).cast("long")


def _blocks(parts: DataFrame, keys: Sequence[str], width: int | None) -> DataFrame:
    """Blocks of ``width`` seconds with their start ``at``, the extremes of their parts, and the ``parts``."""
    measures = [c for c in parts.columns if c not in (*keys, "at", "parts")]
    extremes = [(F.max if c.endswith("high") else F.min)(c).alias(c) for c in measures]
    return (parts.withColumn("_start", _start(F.col("at"), width)).groupBy(*keys, "_start")
            .agg(*extremes, F.array_sort(F.collect_list(F.struct("at", *measures))).alias("parts"))
            .withColumnRenamed("_start", "at"))


def _index(parts: DataFrame, keys: Sequence[str], widths: Sequence[int]) -> list[DataFrame]:
    """Blocks of every length over ``parts``; the shortest, which all others are made of, are stored."""
    index = [write_and_read(_blocks(parts, keys, widths[0]), "price-blocks")]
    for width in [*widths[1:], None]:
        index.append(_blocks(index[-1], keys, width))
    return index


def _with_parts(rows: DataFrame, blocks: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Adds the ``parts`` of the block that starts at ``block``, NULL if there is none."""
    own = blocks.select(*keys, F.col("at").alias("_block"), "parts")
    return rows.withColumn("_block", block).join(own, [*keys, "_block"], "left").drop("_block")


def _filter_parts(rank: Callable[[Column], Column], low: Column, high: Column, strict: bool) -> Column:
    """The ``parts`` whose rank lies between two values, which count too unless ``strict``."""
    if strict:
        return F.filter("parts", lambda p: (rank(p) > low) & (rank(p) < high))
    return F.filter("parts", lambda p: (rank(p) >= low) & (rank(p) <= high))


def first_beyond(levels: DataFrame, prices: DataFrame, keys: Sequence[str], widths: Sequence[int] = BAR_BLOCKS) -> DataFrame:
    """Adds ``touch`` to each row of ``levels``: the first price row (``at``, ``high``, ``low``) of the same keys that is
    later than the row's ``after`` and reaches its ``upper`` price or falls to its ``lower`` one; NULL if none does.

    ``prices`` has the keys, ``at`` (whole seconds), ``high`` and ``low``; rows of equal time count as one, and NaN
    prices as none. ``id`` tells the rows of ``levels`` apart.
    """
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    merged = prices.groupBy(*keys, "at").agg(F.max(known("high")).alias("high"), F.min(known("low")).alias("low"))
    index, ways = _index(merged, keys, widths), [*widths, None]
    beyond = lambda p: (p["high"] >= F.col("upper")) | (p["low"] <= F.col("lower"))
    rows = levels.select("id", *keys, "after", "upper", "lower")
    # Upwards: what is left of the shortest block that holds the row, then the later parts of each longer one.
    for k, width in enumerate(ways):
        passed = F.col("after") if k == 0 else _start(F.col("after"), widths[k - 1])
        rows = _with_parts(rows, index[k], keys, _start(F.col("after"), width)).withColumn("_passed", passed)
        rows = rows.withColumn(f"_up{k}", F.get(F.filter("parts", lambda p: (p["at"] > F.col("_passed")) & beyond(p)), F.lit(0))).drop("parts", "_passed")
    # Downwards: from the first block that goes beyond, by its first part that does, to the price row.
    found = f"_up{len(widths)}"
    for k in reversed(range(len(widths))):
        rows = _with_parts(rows, index[k], keys, F.col(f"{found}.at"))
        rows = rows.withColumn(f"_down{k}", F.coalesce(f"_up{k}", F.get(F.filter("parts", beyond), F.lit(0)))).drop("parts")
        found = f"_down{k}"
    return levels.join(rows.select("id", F.col(found).alias("touch")), "id", "left")


def extremes_between(spans: DataFrame, quotes: DataFrame, keys: Sequence[str], order: Sequence[str], prices: Sequence[str],
                     widths: Sequence[int] = QUOTE_BLOCKS) -> DataFrame:
    """Per ``id``, the highest and lowest of each price (as ``bid_high``, ``bid_low``) over all quotes of the same keys from
    the quote ``first`` to the quote ``last``, both included.

    ``order`` are the quotes' columns, a timestamp first, that rank them; ``first`` and ``last`` are structs of these.
    Quotes are read one by one only in the blocks of the shortest length that hold an end of a span.
    """
    second = lambda ts: F.unix_seconds(ts)
    measures = [f"{p}_{way}" for p in prices for way in ("high", "low")]
    quotes = quotes.select(*keys, *order, _start(second(F.col(order[0])), widths[0]).alias("at"))
    summary = quotes.groupBy(*keys, "at").agg(*[f(p).alias(f"{p}_{way}") for p in prices for way, f in (("high", F.max), ("low", F.min))])
    index = _index(summary, keys, widths[1:])
    rows = spans.select("id", *keys, "first", "last", F.explode(F.array(*[second(F.col(f"{end}.{order[0]}")) for end in ("first", "last")])).alias("_end"))
    wanted = rows.select(*keys, _start(F.col("_end"), widths[0]).alias("at")).distinct()
    quote = F.struct(*order, *[F.col(p).alias(f"{p}_{way}") for p in prices for way in ("high", "low")])
    single = quotes.join(wanted, [*keys, "at"], "left_semi").groupBy(*keys, "at").agg(F.collect_list(quote).alias("parts"))
    for k, (blocks, width) in enumerate(zip([single, *index], [*widths, None])):
        rows = _with_parts(rows, blocks, keys, _start(F.col("_end"), width))
        if k == 0:
            low, high = (F.struct(*[F.col(f"{end}.{c}") for c in order]) for end in ("first", "last"))
            inside = _filter_parts(lambda p: F.struct(*[p[c] for c in order]), low, high, strict=False)
        else:  # the parts that hold the ends have been searched already
            low, high = (_start(second(F.col(f"{end}.{order[0]}")), widths[k - 1]) for end in ("first", "last"))
            inside = _filter_parts(lambda p: p["at"], low, high, strict=True)
        rows = rows.withColumn("parts", inside)
        for m in measures:
            best = (F.array_max if m.endswith("high") else F.array_min)(F.transform("parts", lambda p: p[m]))
            rows = rows.withColumn(m, best if k == 0 else (F.greatest if m.endswith("high") else F.least)(m, best))
        rows = rows.drop("parts")
    return rows.groupBy("id").agg(*[(F.max if m.endswith("high") else F.min)(m).alias(m) for m in measures])
