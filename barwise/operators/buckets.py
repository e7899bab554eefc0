"""Volatility and regime buckets, their statistics, and the per-bucket threshold policy.

A policy maps a bucket (ATR quartile, rule regime, or both) to a score threshold and a risk multiplier.
Edges are fitted on train rows only; statistics come from grouped aggregates; a policy table is small
by construction (at most four quartiles times three regimes per version).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.quantiles import exact_quantiles
from barwise.operators.signals import regime_tag

QUARTILE_LABELS = ("q1_low", "q2", "q3", "q4_high")
MODES = ("combined", "atr", "regime")
DEFAULT_THRESHOLD = 0.65
EDGE_STEP = 1e-12


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown bucket mode {mode!r}; expected one of {MODES}")
    return mode


def fit_atr_edges(train: DataFrame, value: str = "atr1") -> list[float]:
    """Exact 25/50/75 percent quantiles of non-NULL ATR on train rows; needs 4 rows.

    An edge not strictly above the previous one is moved to previous + 1e-12.
    """
    q = exact_quantiles(train, value, [0.25, 0.5, 0.75]).collect()
    n = q[0]["n"] if q else 0
    if n < 4:
        raise ValueError(f"need at least 4 non-NULL {value} values on train rows to fit edges, got {n}")
    edges = [float(q[0][f"q{i}"]) for i in range(3)]
    for i in (1, 2):
        if not edges[i] > edges[i - 1]:
            edges[i] = edges[i - 1] + EDGE_STEP
    return edges


def atr_quartile(atr: Column, edges: Column | Sequence[float] | None) -> Column:
    """Right-closed bins from three edges; a missing ATR gives the text 'nan'."""
    if edges is None:
        return F.when(atr.isNull() | F.isnan(atr), F.lit("nan"))
    if isinstance(edges, Column):
        e1, e2, e3 = edges[0], edges[1], edges[2]
    else:
        e1, e2, e3 = (F.lit(float(e)) for e in edges)
    return (F.when(atr.isNull() | F.isnan(atr), "nan")
            .when(atr <= e1, QUARTILE_LABELS[0]).when(atr <= e2, QUARTILE_LABELS[1])
            .when(atr <= e3, QUARTILE_LABELS[2]).otherwise(QUARTILE_LABELS[3]))


def bucket_key(mode: str | Column, quartile: Column, regime: Column) -> Column:
    if isinstance(mode, Column):
        return (F.when(mode == "combined", F.concat_ws("|", quartile, regime))
                .when(mode == "atr", quartile).when(mode == "regime", regime))
    check_mode(mode)
    if mode == "combined":
        return F.concat_ws("|", quartile, regime)
    return quartile if mode == "atr" else regime


def assign_buckets(df: DataFrame, edges: Sequence[float], mode: str = "combined") -> DataFrame:
    """Adds atr_quartile, regime_rule_v1 and bucket_id."""
    check_mode(mode)
    out = (df.withColumn("atr_quartile", atr_quartile(F.col("atr1"), edges))
           .withColumn("regime_rule_v1", regime_tag(df)))
    return out.withColumn("bucket_id", bucket_key(mode, F.col("atr_quartile"), F.col("regime_rule_v1")))


def mode_dimensions(mode: str) -> list[str]:
    check_mode(mode)
    return {"combined": ["bucket_id", "atr_quartile", "regime_rule_v1"],
            "atr": ["bucket_id", "atr_quartile"], "regime": ["bucket_id", "regime_rule_v1"]}[mode]


def bucket_frequencies(bucketed: DataFrame, mode: str = "combined") -> DataFrame:
    """Per (split, dimension, value): count and percent of the split's rows, half-even to 2 places.

    NULL values form their own group.
    """
    dims = mode_dimensions(mode)
    stacked = bucketed.select("split", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("_d"))
    counts = (stacked.groupBy("split", F.col("_d.dimension").alias("dimension"), F.col("_d.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = bucketed.groupBy("split").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, "split")
            .select("split", "dimension", "value", F.col("n").cast("long").alias("n"),
                    F.bround(F.lit(100.0) * F.col("n") / F.col("_total"), 2).alias("pct")))


def bucket_stats(bucketed: DataFrame) -> DataFrame:
    """Per (split, bucket_id): rows, fill rate and proxy-label rate (NULL when all labels are NULL)."""
    return bucketed.groupBy("split", "bucket_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.col("y_has_fill").cast("double")).alias("fill_rate"),
        F.avg(F.col("y_proxy_1bar_close_ge_plus_1r")).alias("proxy_plus_1r_rate"))


def suggest_threshold(n: Column, rate: Column, default: float = DEFAULT_THRESHOLD) -> Column:
    d = F.lit(float(default))
    return (F.when((n < 5) | rate.isNull(), d)
            .when(rate >= 0.78, F.lit(0.60)).when(rate >= 0.72, F.lit(0.63))
            .when(rate >= 0.68, d).when(rate >= 0.62, F.lit(0.68)).otherwise(F.lit(0.72)))


def suggest_multiplier(rate: Column) -> Column:
    """0.85 for a fill rate below 0.62, whatever the row count; otherwise 1.0."""
    return F.when(rate.isNotNull() & (rate < 0.62), F.lit(0.85)).otherwise(F.lit(1.0))


def suggest_policies(train_stats: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    return train_stats.select(
        "bucket_id", "n", "fill_rate",
        suggest_threshold(F.col("n"), F.col("fill_rate"), default).alias("threshold"),
        suggest_multiplier(F.col("fill_rate")).alias("risk_multiplier"))


def policy_summary(policy: DataFrame) -> DataFrame:
    """Per policy version: sorted distinct thresholds, bucket count, buckets that differ from the default."""
    rm = F.col("risk_multiplier")
    differs = (F.col("threshold") != F.col("default_threshold")) | (rm.isNotNull() & (rm != 1.0))
    return policy.groupBy("policy_version").agg(
        F.array_sort(F.collect_set("threshold")).alias("thresholds"),
        F.count(F.lit(1)).cast("long").alias("n_buckets"),
        F.count_if(F.coalesce(differs, F.lit(False))).cast("long").alias("n_non_default"))


def resolve_policy(df: DataFrame, policy: DataFrame, policy_version: str) -> DataFrame:
    """Attach bucket_id, atr_quartile, regime_rule_v1, threshold and risk_multiplier from a stored policy.

    The version's mode, edges and default come from its rows. Missing buckets fall back to the version
    default, then to 0.65, and the multiplier to 1.0. The one-row version header is
    broadcast; how the policy's rows are joined is left to their measured size.
    """
    version = policy.where(F.col("policy_version") == policy_version)
    # All rows of a version carry the same mode, edges and default; max() picks them deterministically.
    header = version.agg(F.max("mode").alias("_mode"), F.max("atr_edges").alias("_edges"),
                         F.max("default_threshold").alias("_default"))
    lookup = version.select("bucket_id", F.col("threshold").alias("_thr"), F.col("risk_multiplier").alias("_rm"))
    # The header is one row by construction (a global aggregate); it is joined on the version key.
    with_header = (df.withColumn("_version", F.lit(policy_version))
                   .join(F.broadcast(header.withColumn("_version", F.lit(policy_version))), "_version")
                   .drop("_version"))
    edges = F.col("_edges")
    quartile = F.when(edges.isNull() | (F.size(edges) < 3),
                      F.when(F.col("atr1").isNull() | F.isnan("atr1"), F.lit("nan"))).otherwise(atr_quartile(F.col("atr1"), edges))
    out = (with_header.withColumn("atr_quartile", quartile)
           .withColumn("regime_rule_v1", regime_tag(df))
           .withColumn("bucket_id", bucket_key(F.col("_mode"), F.col("atr_quartile"), F.col("regime_rule_v1")))
           .join(lookup, "bucket_id", "left")
           .withColumn("threshold", F.coalesce("_thr", "_default", F.lit(DEFAULT_THRESHOLD)))
           .withColumn("risk_multiplier", F.coalesce("_rm", F.lit(1.0))))
    return out.drop("_mode", "_edges", "_default", "_thr", "_rm")
