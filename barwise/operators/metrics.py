"""Model-score metrics as grouped aggregates: Brier score, log loss, average precision, calibration.

Average precision needs, per group, the running count of positives and rows over scores from high to
low. Instead of one ordered window over a whole group, scores are cut into ranges that hold about equally many
distinct scores, with borders from a quantile sketch: totals per range are prefix-summed over at most
``SCORE_RANGES`` rows per group, and the ordered window runs only inside one range. Where the borders lie has no
influence on the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15
SCORE_RANGES = 128


def with_score_range(per_score: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    """Adds ``_b``, the number of the range that holds each row's score; higher scores have higher numbers."""
    g = list(groups)
    cuts = [k / SCORE_RANGES for k in range(1, SCORE_RANGES)]
    borders = per_score.groupBy(*g).agg(F.percentile_approx(score, cuts, 10 * SCORE_RANGES).alias("_borders"))
    below = F.size(F.filter(F.array_distinct("_borders"), lambda border: border < F.col(score)))
    return per_score.join(borders, g).withColumn("_b", below).drop("_borders")


def average_precision(scored: DataFrame, groups: Sequence[str], score: str = "score", label: str = "y") -> DataFrame:
    """Per group: sum over distinct scores (high to low) of recall gain times precision at that score.

    NULL when the group has no positive.
    """
    g = list(groups)
    per_score = scored.groupBy(*g, score).agg(F.sum(label).alias("_tp"), F.count(F.lit(1)).alias("_n"))
    per_score = with_score_range(per_score, g, score)
    per_bucket = per_score.groupBy(*g, "_b").agg(F.sum("_tp").alias("_btp"), F.sum("_n").alias("_bn"))
    # Rows and positives in strictly higher buckets (a bounded window: one row per bucket).
    higher = Window.partitionBy(*g).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*g, "_b", F.coalesce(F.sum("_btp").over(higher), F.lit(0)).alias("_otp"),
                                F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"))
    inside = Window.partitionBy(*g, "_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_score.withColumn("_ctp", F.sum("_tp").over(inside)).withColumn("_cn", F.sum("_n").over(inside))
           .join(offsets, g + ["_b"]))
    totals = per_bucket.groupBy(*g).agg(F.sum("_btp").alias("_pos"))
    terms = cum.join(totals, g).select(
        *g, F.try_divide(F.col("_tp") * (F.col("_ctp") + F.col("_otp")),
                         F.col("_pos") * (F.col("_cn") + F.col("_on"))).alias("_t"),
        "_pos")
    return terms.groupBy(*g).agg(F.when(F.max("_pos") > 0, F.sum("_t")).alias("pr_auc"))


def binary_metrics(scored: DataFrame, groups: Sequence[str], score: str = "score", label: str = "y") -> DataFrame:
    """Per group: n, positive_rate, brier, log_loss, pr_auc and note ('single_class' or '')."""
    g = list(groups)
    p = F.least(F.greatest(F.col(score), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label)
    base = scored.groupBy(*g).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(y).alias("positive_rate"),
        F.avg((F.col(score) - y) * (F.col(score) - y)).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("_ll"),
        F.min(y).alias("_ymin"), F.max(y).alias("_ymax"))
    ap = average_precision(scored, g, score, label)
    single = F.col("_ymin") == F.col("_ymax")
    return (base.join(ap, g, "left")
            .select(*g, "n", "positive_rate", "brier",
                    F.when(~single, F.col("_ll")).alias("log_loss"),
                    F.when(~single, F.col("pr_auc")).alias("pr_auc"),
                    F.when(single, "single_class").otherwise("").alias("note")))


def calibration_table(scored: DataFrame, groups: Sequence[str], bins: int = 8, score: str = "score",
                      label: str = "y") -> DataFrame:
    """Per group and bin with rows: n, mean_pred and frac_pos. A score's bin counts inner edges k/bins below it."""
    if bins < 1:
        raise ValueError("bins must be positive")
    edges = F.array(*[F.lit(k / bins) for k in range(1, bins)]) if bins > 1 else F.array().cast("array<double>")
    b = F.size(F.filter(edges, lambda e: e < F.col(score))).cast("int")
    return (scored.groupBy(*groups, b.alias("bin"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(score).alias("mean_pred"), F.avg(label).alias("frac_pos")))


def accuracy_and_macro_f1(predicted: DataFrame, groups: Sequence[str], truth: str = "label_text",
                          pred: str = "pred_text") -> DataFrame:
    """Per group: n, accuracy and macro F1 over classes present in truth or prediction (0 on zero division)."""
    g = list(groups)
    n = predicted.groupBy(*g).agg(F.count(F.lit(1)).cast("long").alias("n"),
                                  F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))
    classes = (predicted.select(*g, F.col(truth).alias("_c")).unionByName(predicted.select(*g, F.col(pred).alias("_c")))
               .distinct())
    tp = predicted.where(F.col(truth) == F.col(pred)).groupBy(*g, F.col(truth).alias("_c")).agg(F.count(F.lit(1)).alias("_tp"))
    t = predicted.groupBy(*g, F.col(truth).alias("_c")).agg(F.count(F.lit(1)).alias("_t"))
    pr = predicted.groupBy(*g, F.col(pred).alias("_c")).agg(F.count(F.lit(1)).alias("_p"))
    per_class = (classes.join(tp, g + ["_c"], "left").join(t, g + ["_c"], "left").join(pr, g + ["_c"], "left")
                 .fillna(0, ["_tp", "_t", "_p"]))
    f1 = F.when(F.col("_t") + F.col("_p") > 0, 2.0 * F.col("_tp") / (F.col("_t") + F.col("_p"))).otherwise(F.lit(0.0))
    macro = per_class.groupBy(*g).agg(F.avg(f1).alias("macro_f1"))
    return n.join(macro, g, "left")
