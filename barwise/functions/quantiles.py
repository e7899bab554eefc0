"""Exact and approximate quantiles that never gather a whole group in one task.

``exact_quantiles`` refines an approximate sketch: ``percentile_approx`` (whose rank error is at most
n/accuracy) brackets each wanted rank with two values; rows below the lower bracket are only counted,
and the rows inside the bracket, a sliver of about 8n/accuracy values, are ranked exactly. Linear
interpolation between order statistics at position p*(n-1) (0-based) matches NumPy's default.
The result has one row per group, so it is small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import ensure_checkpoint_dir, work_path

ACCURACY = 10_000


def _clean(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    v = F.col(value)
    return df.where(v.isNotNull() & ~F.isnan(v)).select(*groups, v.cast("double").alias("_v"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                     accuracy: int = ACCURACY) -> DataFrame:
    """Per group: exact count ``n`` and one approximate quantile column ``q{i}`` per probability."""
    g = list(groups)
    base = _clean(df, value, g)
    agg = base.groupBy(*g).agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx("_v", list(probs), accuracy).alias("_q"))
    return agg.select(*g, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


# Half-width of the first bracket around each wanted rank, in units of the sketch's error bound. A bracket
# that misses its rank is widened fourfold.
BRACKET = 4.0


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                    accuracy: int = ACCURACY) -> DataFrame:
    """Per group: ``n`` and exact linearly interpolated quantiles ``q{i}``; NULL quantiles when n is 0.

    The result (one row per group) is checkpointed to the shared checkpoint folder, so the refinement
    runs once and its bracket check reads only the small result.
    """
    probs = [float(p) for p in probs]
    ensure_checkpoint_dir(df.sparkSession)
    half = BRACKET
    while True:
        result = _refine(df, value, probs, list(groups), accuracy, half / accuracy).checkpoint(eager=True)
        if half >= accuracy or _missed(result, len(probs)) == 0:
            return result
        half *= 4


def _missed(result: DataFrame, k: int) -> int:
    gap = F.lit(False)
    for i in range(k):
        gap = gap | F.col(f"q{i}").isNull()
    return result.where((F.col("n") > 0) & gap).count()


def _refine(df: DataFrame, value: str, probs: list[float], groups: list[str], accuracy: int,
            eps: float) -> DataFrame:
    """One pass of bracket refinement with brackets p +- eps around each wanted fraction p."""
    k = len(probs)
    base = _clean(df, value, groups)
    if not groups:
        # One global group has a constant key.
        base = base.withColumn("_g", F.lit(0))
    g = groups or ["_g"]
    stats = base.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - eps) for p in probs], accuracy).alias("_lo"),
        F.percentile_approx("_v", [min(1.0, p + eps) for p in probs], accuracy).alias("_hi"))
    # Read back as a table, the statistics have a known size: of few groups they are broadcast, so that no large
    # group's rows are shuffled to one task, and of many groups they are joined by a shuffle.
    path = work_path(df.sparkSession, "quantile-brackets")
    stats.write.parquet(path)
    stats = df.sparkSession.read.parquet(path)
    joined = base.join(stats, g)
    # Rows below each bracket are only counted; rows inside a bracket (a sliver of the group) are ranked.
    below = joined.groupBy(*g).agg(*[F.count_if(F.col("_v") < F.col("_lo")[i]).alias(f"_b{i}") for i in range(k)])
    below = below.select(*g, F.array(*[F.col(f"_b{i}") for i in range(k)]).alias("_below"))
    inside = F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda i: (F.col("_v") >= F.get(F.col("_lo"), i)) & (F.col("_v") <= F.get(F.col("_hi"), i)))
    band = (joined.select(*g, "_v", F.explode(inside).alias("_i"))
            .groupBy(*g, "_i", "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*g, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    pos = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1) * (F.col("_n") - 1)
    ranked = (band.withColumn("_end", F.sum("_c").over(w))
              .join(below, g).join(stats.select(*g, "_n"), g)
              .withColumn("_start", F.get(F.col("_below"), F.col("_i")) + F.col("_end") - F.col("_c"))
              .withColumn("_last", F.col("_start") + F.col("_c") - 1)
              .withColumn("_rlo", F.floor(pos)).withColumn("_rhi", F.ceil(pos))
              .withColumn("_frac", pos - F.floor(pos)))
    hit_lo = (F.col("_start") <= F.col("_rlo")) & (F.col("_rlo") <= F.col("_last"))
    hit_hi = (F.col("_start") <= F.col("_rhi")) & (F.col("_rhi") <= F.col("_last"))
    picked = (ranked.groupBy(*g, "_i")
              .agg(F.max(F.when(hit_lo, F.col("_v"))).alias("_vlo"), F.max(F.when(hit_hi, F.col("_v"))).alias("_vhi"),
                   F.first("_frac").alias("_frac"))
              .withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    per_group = picked.groupBy(*g).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(k)])
    out = stats.select(*g, F.col("_n").alias("n")).join(per_group, g, "left")
    if not groups:
        # Exactly one row, also for an empty input.
        return out.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
                       *[F.max(f"q{i}").alias(f"q{i}") for i in range(k)])
    return out.select(*groups, F.col("n").cast("long"), *[f"q{i}" for i in range(k)])
