"""Jobs without reference SQL, checked against brute force or against the jobs they are built from."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.plans import model_jobs, policy_jobs, risk_jobs


def test_atr_edges_approx_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from barwise.plans.common import merged_signals
    s = merged_signals(spark, root).where((F.col("bar_time") != 0) & F.col("atr1").isNotNull())
    values = {}
    for r in s.select("tf", "atr1").collect():
        values.setdefault(r.tf, []).append(r.atr1)
    for r in policy_jobs.atr_edges_approx(spark, root).collect():
        x = np.sort(np.array(values[r.tf]))
        assert r.n == len(x)
        for p, e in zip((0.25, 0.5, 0.75), (r.edge_1, r.edge_2, r.edge_3)):
            lo, hi = np.searchsorted(x, e, "left"), np.searchsorted(x, e, "right")
            assert lo - 0.001 * len(x) - 1 <= p * len(x) <= hi + 0.001 * len(x) + 1
        assert r.edge_1 <= r.edge_2 <= r.edge_3


def test_metrics_by_atr_quartile_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    val = model_jobs._validation(spark, root).where(F.col("atr1").isNotNull()).toPandas()
    got = {(r.model_id, r.bin): r for r in model_jobs.metrics_by_atr_quartile(spark, root).collect()}
    for model, g in val.groupby("model_id"):
        edges = sorted(set(np.quantile(g.atr1.to_numpy(), [0, .25, .5, .75, 1])))
        bins = np.searchsorted(edges[1:-1], g.atr1.to_numpy(), side="left") + 1
        for b in range(1, len(edges)):
            rows = g[bins == b]
            r = got[(model, b)]
            assert r.n == len(rows)
            assert (r.lower, r.upper) == pytest.approx((edges[b - 1], edges[b]))
            if len(rows):
                assert r.event_rate == pytest.approx(rows.y.mean()) and r.mean_pred == pytest.approx(rows.score.mean())


def test_compare_models_agrees_with_binary_metrics(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    m = {(r.model_id, r.split): r.pr_auc for r in model_jobs.binary_metrics(spark, root).collect()}
    c = model_jobs.compare_models(spark, root).first()
    assert c.pr_auc_a == pytest.approx(m[("rf_2026w11", "validation")])
    assert c.pr_auc_b == pytest.approx(m[("gbt_2026w11", "validation")])
    assert c.b_better == (c.pr_auc_b > c.pr_auc_a)


def test_order_intents_follow_the_individual_checks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    intents = {r.signal_id: r for r in risk_jobs.order_intents(spark, root).collect()}
    guards = {r.signal_id: r for r in risk_jobs.entry_guards(spark, root).collect()}
    caps = {r.signal_id: r for r in risk_jobs.position_caps(spark, root).collect()}
    stops = {r.signal_id: r for r in risk_jobs.stop_levels(spark, root).collect()}
    valid = {r.signal_id: r for r in risk_jobs.validate_stops(spark, root).collect()}
    assert set(intents) == set(guards)
    for sid, it in intents.items():
        expected_stage = ("entry_guards" if not guards[sid].passed else "position_caps" if not caps[sid].passed
                          else "stop_levels" if stops[sid].rejected else "validate_stops" if not valid[sid].valid
                          else None)
        if it.reject_stage != "normalize_volume":
            assert it.reject_stage == expected_stage, sid
        if it.reject_stage is None:
            assert (it.side, it.entry, it.sl, it.tp) == (stops[sid].side, stops[sid].entry, stops[sid].sl, stops[sid].tp)
            assert it.lots == pytest.approx(0.10)
        else:
            assert it.entry is None and it.lots is None and it.reject_reason
