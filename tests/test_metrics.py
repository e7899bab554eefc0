"""Metrics of scores and predicted classes against values worked out by hand or by a plain loop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwise.operators import metrics


def plain_average_precision(rows: list[tuple[float, float]]) -> float:
    positives, hits, seen, total = sum(y for _, y in rows), 0.0, 0, 0.0
    for score in sorted({s for s, _ in rows}, reverse=True):
        own = [y for s, y in rows if s == score]
        hits, seen = hits + sum(own), seen + len(own)
        total += sum(own) / positives * hits / seen
    return total


def test_narrow_scores_spread_over_many_ranges(spark):
    """All scores lie within 0.001; no range holds much more than its share, and the result stays exact."""
    scored = spark.range(40_000).select(F.lit("m").alias("g"), (0.5 + F.pmod(F.xxhash64("id"), F.lit(20_000)) * 5e-8).alias("score"),
                                        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).cast("double").alias("y"))
    per_score = scored.groupBy("g", "score").agg(F.count("*").alias("n"))
    sizes = [r["count"] for r in metrics.with_score_range(per_score, ["g"], "score").groupBy("_b").count().collect()]
    assert len(sizes) >= 0.9 * metrics.SCORE_RANGES and max(sizes) < 3 * sum(sizes) / len(sizes)
    got = metrics.average_precision(scored, ["g"]).first().pr_auc
    positives = hits = seen = 0
    rows = scored.groupBy("score").agg(F.sum("y").alias("y"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    positives, expected = sum(r.y for r in rows), 0.0
    for r in rows:
        hits, seen = hits + r.y, seen + r.n
        expected += r.y / positives * hits / seen
    assert got == pytest.approx(expected, rel=1e-9)


def test_ties_and_scores_outside_the_unit_interval(spark):
    rows = [(1.7, 1.0), (0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 0.0), (0.25, 1.0), (-3.0, 0.0), (-3.0, 1.0)]
    frame = spark.createDataFrame([("a", *r) for r in rows] + [("b", 0.5, 0.0)], "g string, score double, y double")
    got = {r.g: r.pr_auc for r in metrics.average_precision(frame, ["g"]).collect()}
    assert got == {"a": pytest.approx(plain_average_precision(rows)), "b": None}


def test_macro_f1_by_hand(spark):
    """Truth a a b b c, predicted a b b b d: F1 is 2/3 for a, 4/5 for b, and 0 for c and d."""
    frame = spark.createDataFrame(list(zip("ggggg", "aabbc", "abbbd")), "g string, label_text string, pred_text string")
    r = metrics.accuracy_and_macro_f1(frame, ["g"]).first()
    assert (r.n, r.accuracy, r.macro_f1) == (5, pytest.approx(3 / 5), pytest.approx((2 / 3 + 4 / 5) / 4))
