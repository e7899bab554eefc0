"""Boundary cases of single operators on small rows built here (including NULLs, ties and repeats)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.functions.quantiles import approx_quantiles, exact_quantiles
from barwise.operators import buckets as bk
from barwise.operators import dataset as ds
from barwise.operators import  metrics
from barwise.operators.signals import cross_down, cross_up

UTC = dt.timezone.utc


def ts(minutes: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def test_cross_rules(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0, 1.0), (0.0, 1.0, 1.0, 1.0)], "a2 double, b2 double, a1 double, b1 double")
    out = df.select(cross_up(F.col("a1"), F.col("b1"), F.col("a2"), F.col("b2")).alias("up"),
                    cross_down(F.col("a1"), F.col("b1"), F.col("a2"), F.col("b2")).alias("down")).collect()
    assert [(r.up, r.down) for r in out] == [(True, False), (False, False)]


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    rng = np.random.default_rng(11)
    vals = [float(v) for v in rng.integers(0, 50, 2000)] + [None, float("nan")]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, groups=["g"], accuracy=100).collect()}
    for g in range(3):
        x = np.array([v for i, v in enumerate(vals) if i % 3 == g and v is not None and not math.isnan(v)])
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(x, p)), abs=1e-12)
        assert got[g]["n"] == len(x)


def test_fit_atr_edges_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "atr1 double")
    assert bk.fit_atr_edges(df) == pytest.approx([1.75, 3.0, 5.0])
    same = spark.createDataFrame([(1.0,)] * 4, "atr1 double")
    e = bk.fit_atr_edges(same)
    assert e[1] - e[0] == pytest.approx(1e-12) and e[2] - e[1] == pytest.approx(1e-12)
    with pytest.raises(ValueError):
        bk.fit_atr_edges(spark.createDataFrame([(1.0,), (2.0,), (None,)], "atr1 double"))


def test_atr_quartile_right_closed(spark):
    df = spark.createDataFrame([(0.000204,), (0.000205,), (0.0006,), (None,)], "atr1 double")
    out = df.select(bk.atr_quartile(F.col("atr1"), [0.000204, 0.00033, 0.000511]).alias("q")).collect()
    assert [r.q for r in out] == ["q1_low", "q2", "q4_high", "nan"]


def test_suggested_thresholds(spark):
    df = spark.createDataFrame([(5, .78), (5, .72), (5, .68), (5, .62), (5, .6), (4, .5), (9, None)],
                               "n long, fill_rate double")
    out = df.select(bk.suggest_threshold(F.col("n"), F.col("fill_rate")).alias("t"),
                    bk.suggest_multiplier(F.col("fill_rate")).alias("m")).collect()
    assert [r.t for r in out] == pytest.approx([.60, .63, .65, .68, .72, .65, .65])
    assert [r.m for r in out] == pytest.approx([1, 1, 1, 1, .85, .85, 1])


def test_r_geometry_cases(spark):
    rows = [("BUY", 100.0, 98.0, 102.0), (" sell ", 100.0, 102.0, 99.0), ("BUY", 100.0, 101.0, 105.0)]
    df = spark.createDataFrame(rows, "fill_side string, fill_entry_price double, fill_sl double, forward_close_1 double")
    out = ds.r_geometry(df).collect()
    assert (out[0].initial_r_price, out[0].y_proxy_1bar_close_ge_plus_1r) == (2.0, 1.0)
    assert (out[1].initial_r_price, out[1].y_proxy_1bar_close_ge_plus_1r) == (2.0, 0.0)
    assert out[2].initial_r_price is None and out[2].y_proxy_1bar_close_ge_plus_1r is None


def test_forward_close_skips_gaps_and_sees_all_rows(spark):
    df = spark.createDataFrame([("S_300", "S", "M5", 300, 1.0), ("S_600", "S", "M5", 600, 2.0),
                                ("S_1500", "S", "M5", 1500, 3.0)],
                               "signal_id string, symbol string, tf string, bar_time long, close1 double")
    got = {r.signal_id: r.forward_close_1 for r in ds.forward_close(df).collect()}
    assert got == {"S_300": 2.0, "S_600": 3.0, "S_1500": None}


def test_forward_close_across_weeks_matches_plain_search(spark):
    # Built series with gaps of many weeks, equal bar times (ties go to the smaller signal_id) and a
    # start-up row at bar_time 0; small weeks so that most next bars lie in a later week.
    rng = np.random.default_rng(13)
    rows = []
    for sym, tf in (("A", "M5"), ("A", "H1"), ("B", "M5")):
        times = np.sort(rng.choice(3000, size=120, replace=False)) * 300
        times[5] = times[4]
        rows += [(f"{sym}{tf}_{i:03d}", sym, tf, int(t), float(i)) for i, t in enumerate(times)]
        rows.append((f"{sym}{tf}_start", sym, tf, 0, -1.0))
    df = spark.createDataFrame(rows, "signal_id string, symbol string, tf string, bar_time long, close1 double")
    got = {r.signal_id: (r.next_bar_time, r.forward_close_1) for r in ds.forward_close(df, chunk_seconds=7200).collect()}
    expected = {}
    for sid, sym, tf, t, _ in rows:
        later = sorted((t2, sid2, c2) for sid2, s2, tf2, t2, c2 in rows if (s2, tf2) == (sym, tf) and t2 > t)
        expected[sid] = (later[0][0], later[0][2]) if later else (None, None)
    assert got == expected


def test_average_precision_brier_log_loss_and_calibration(spark):
    rows = [(.9, 1.0), (.8, 0.0), (.8, 1.0), (.5, 0.0), (.25, 1.0), (.1, 0.0)]
    df = spark.createDataFrame([("m",) + r for r in rows], "g string, score double, y double")
    m = metrics.binary_metrics(df, ["g"]).first()
    assert m.pr_auc == pytest.approx(0.7555555556) and m.brier == pytest.approx(0.2520833333)
    assert m.log_loss == pytest.approx(0.6871240061)
    cal = {r.bin: (r.mean_pred, r.frac_pos) for r in metrics.calibration_table(df, ["g"]).collect()}
    flat = [x for pair in sorted(cal.values()) for x in pair]
    assert flat == pytest.approx([.1, 0, .25, 1, .5, 0, .8, .5, .9, 1])


def test_single_class_gives_brier_only(spark):
    df = spark.createDataFrame([("m", .3, 1.0), ("m", .6, 1.0)], "g string, score double, y double")
    m = metrics.binary_metrics(df, ["g"]).first()
    assert m.note == "single_class" and m.log_loss is None and m.pr_auc is None and m.brier is not None


def test_approx_quantiles_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    for i, p in enumerate((0.25, 0.5, 0.75)):
        assert abs(r[f"q{i}"] - p * 10000) <= 0.001 * 10000
