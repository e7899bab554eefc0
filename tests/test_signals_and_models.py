"""Signal rows from ticks against a plain Python recomputation; models learn a planted rule and reload."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import models as md
from barwise.operators.signals import LONG_REASONS, SHORT_REASONS, SignalParams
from barwise.plans import signal_jobs


def brute_force_signals(bars, params: SignalParams, points: dict):
    """Indicators and rules by plain loops over each series (bars: list of dicts sorted by time).

    MACD lines are small differences of large EMAs, so they are compared with an absolute tolerance.
    """
    out = {}
    by_series = {}
    for b in bars:
        by_series.setdefault((b["symbol"], b["tf"]), []).append(b)
    for (sym, tf), rows in by_series.items():
        ema = {p: None for p in (params.fast, params.slow, params.macd_fast, params.macd_slow)}
        mains, trs, prev_close, snaps = [], [], None, []
        for i, b in enumerate(rows, start=1):
            for p in ema:
                a = 2.0 / (p + 1)
                ema[p] = b["close"] if ema[p] is None else a * b["close"] + (1 - a) * ema[p]
            main = ema[params.macd_fast] - ema[params.macd_slow]
            mains = (mains + [main])[-params.macd_signal:]
            sig = sum(mains) / params.macd_signal if len(mains) == params.macd_signal else None
            if prev_close is not None:
                trs = (trs + [max(b["high"], prev_close) - min(b["low"], prev_close)])[-params.atr_period:]
            atr = sum(trs) / params.atr_period if len(trs) == params.atr_period else None
            prev_close = b["close"]
            snaps.append((ema[params.fast], ema[params.slow], main, sig))
            if i <= params.warmup_bars:
                continue
            f1, s1, m1, g1 = snaps[-1]
            f2, s2, m2, g2 = snaps[-2]
            c = b["close"]
            wl = (LONG_REASONS[0] if c <= s1 else LONG_REASONS[1] if f1 <= s1 else
                  LONG_REASONS[2] if not (f2 <= s2 and f1 > s1) else LONG_REASONS[3] if not (m2 <= g2 and m1 > g1) else "")
            ws = (SHORT_REASONS[0] if c >= s1 else SHORT_REASONS[1] if f1 >= s1 else
                  SHORT_REASONS[2] if not (f2 >= s2 and f1 < s1) else SHORT_REASONS[3] if not (m2 >= g2 and m1 < g1) else "")
            sl, ss = wl == "", ws == ""
            point = points.get(sym)
            spread = 0.0 if point is None or point <= 0 else (
                None if b["ask"] is None else (b["ask"] - b["bid"]) / point)
            out[f"{sym}_{tf}_{b['bar_time']}"] = dict(
                ema_fast_1=f1, ema_slow_1=s1, macd_main1=m1, macd_sig1=g1, atr1=atr, sig_long=sl, sig_short=ss,
                would_trade=sl != ss, bias_long=c > s1 and f1 > s1, bias_short=c < s1 and f1 < s1,
                skip_reason="both_signals" if sl and ss else ("" if sl != ss else f"L:{wl}|S:{ws}"),
                spread_points=spread)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tick_to_signals_matches_plain_loops(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    params = SignalParams(fast=3, slow=8, macd_fast=5, macd_slow=13, macd_signal=5, atr_period=10)
    bars = [r.asDict() for r in signal_jobs.closed_bars(spark, root).orderBy("symbol", "bar_time").collect()]
    points = {r.symbol: r.point for r in spark.read.parquet(f"{root}/instruments.parquet").collect()}
    expected = brute_force_signals(bars, params, points)
    got = {r.signal_id: r for r in signal_jobs.signals_from_ticks(spark, root, params).collect()}
    assert set(got) == set(expected)
    for sid, e in expected.items():
        g = got[sid]
        for k, v in e.items():
            if isinstance(v, float):
                assert g[k] == pytest.approx(v, rel=1e-9, abs=1e-10), (sid, k)
            else:
                assert g[k] == v, (sid, k)
    assert sum(1 for e in expected.values() if e["would_trade"]) > 0


def test_models_learn_a_planted_rule_and_reload(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        spread = float(rng.uniform(0, 80))
        label = 1.0 if (spread <= 40) != (rng.uniform() < 0.1) else 0.0
        rows.append((f"s{i}", float(1_772_400_000 + 300 * i), *[float(rng.normal()) for _ in range(9)], spread,
                     bool(rng.integers(2)), bool(rng.integers(2)), bool(rng.integers(2)), bool(rng.integers(2)),
                     rng.choice(["A", "B", None, ""]), "PERIOD_M5", label, 1.0))
    cols = ["signal_id", "bar_time", "open1", "high1", "low1", "close1", "ema_fast_1", "ema_slow_1", "macd_main1",
            "macd_sig1", "atr1", "spread_points", "bias_long", "bias_short", "sig_long", "sig_short", "symbol", "tf",
            "label", "weight"]
    df = spark.createDataFrame(rows, cols)
    train, valid = df.where(F.col("bar_time") < 1_772_400_000 + 300 * 420), df.where(F.col("bar_time") >= 1_772_400_000 + 300 * 420)
    for kind in ("logistic", "forest"):
        trained = md.train_classifier(train, kind)
        scored = md.positive_score(trained.model, valid).select("signal_id", "score", "label").toPandas()
        auc_gain = (scored.sort_values("score", ascending=False).label.head(60).mean()) - scored.label.mean()
        assert auc_gain > 0.2, kind
        path = os.path.join(tempfile.mkdtemp(prefix="barwise-model-"), "m")
        trained.save(path)
        again = md.TrainedModel.load(path)
        rescored = md.positive_score(again.model, valid).select("signal_id", "score").toPandas()
        merged = scored.merge(rescored, on="signal_id")
        assert np.allclose(merged.score_x, merged.score_y)
        assert again.manifest["numeric_features"][0] == "bar_time"


def test_forests_remember_reached_nodes_and_grow_the_same_trees(spark, monkeypatch):
    def value(i, n):
        return F.pmod(F.hash("id", F.lit(i)), F.lit(n)).cast("double")

    numbers = [value(i, 97).alias(c) for i, c in enumerate(schemas.NUMERIC_FEATURES)]
    rows = spark.range(400, numPartitions=2).select(*numbers, F.lit("A").alias("symbol"), F.lit("PERIOD_M5").alias("tf"),
                                                    value(50, 3).alias("label"), F.lit(1.0).alias("weight"))
    forest = md.train_classifier(rows, "regime_forest", flags=False).model.stages[-1]
    assert forest.getCacheNodeIds()
    plain = md.RandomForestClassifier
    monkeypatch.setattr(md, "RandomForestClassifier", lambda **settings: plain(**settings | {"cacheNodeIds": False}))
    other = md.train_classifier(rows, "regime_forest", flags=False).model.stages[-1]
    # The first line names the model.
    assert forest.toDebugString.split("\n", 1)[1] == other.toDebugString.split("\n", 1)[1]
