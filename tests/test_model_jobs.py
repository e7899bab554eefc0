"""Walk-forward evaluation and replayed scoring requests. The requests and their answers are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import models, scoring
from barwise.operators.metrics import binary_metrics
from barwise.plans import dataset_jobs, model_jobs


def test_walk_forward_folds(spark, data_dir, monkeypatch):
    """Folds follow one another in time, and each model sees earlier rows only."""
    root = os.path.join(data_dir, "sf0.01")
    seen = []

    def train(rows, kind, scheme):
        seen.append({r.signal_id for r in rows.select("signal_id").collect()})
        return models.TrainedModel(None, {})

    monkeypatch.setattr(model_jobs, "_train_weighted", train)
    monkeypatch.setattr(model_jobs.md, "positive_score", lambda model, rows: rows.withColumn("score", F.pmod(F.xxhash64("signal_id"), F.lit(1000)) / 1000))
    data = sorted(dataset_jobs.labelled_dataset(spark, root).select("ts_gmt", "signal_id", "y_has_fill").collect())
    n, folds = len(data), 3
    got = model_jobs.walk_forward_evaluation(spark, root, folds).orderBy("fold").collect()
    assert [r.fold for r in got] == [1, 2, 3] and len(seen) == folds
    for i, r in enumerate(got, 1):
        start, end = n * i // (folds + 1), n * (i + 1) // (folds + 1)
        own = data[start:end]
        assert (r.n_train, r.n_val) == (start, end - start) and seen[i - 1] == {d.signal_id for d in data[:start]}
        assert r.positive_rate == pytest.approx(sum(d.y_has_fill for d in own) / len(own))
        rows = spark.createDataFrame([(1, d.signal_id, float(d.y_has_fill)) for d in own], "g int, signal_id string, y double")
        m = binary_metrics(model_jobs.md.positive_score(None, rows), ["g"]).first()
        assert (r.brier, r.log_loss, r.pr_auc) == pytest.approx((m.brier, m.log_loss, m.pr_auc))


def test_walk_forward_without_enough_rows(spark, data_dir, monkeypatch):
    few = dataset_jobs.labelled_dataset(spark, os.path.join(data_dir, "sf0.01")).orderBy("ts_gmt", "signal_id").limit(2)
    monkeypatch.setattr(dataset_jobs, "labelled_dataset", lambda *a: few)
    got = model_jobs.walk_forward_evaluation(spark, "", 4).orderBy("fold").collect()
    assert [(r.n_train, r.n_val) for r in got] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert all(r.pr_auc is None and r.brier is None for r in got) and got[0].val_start is None and got[1].val_start is not None


@pytest.fixture(scope="module")
def small_model(spark, data_dir):
    rows = dataset_jobs.labelled_dataset(spark, os.path.join(data_dir, "sf0.01")).withColumn("label", F.col("y_has_fill").cast("double"))
    return models.train_classifier(rows, "logistic", weight_col=None)


def test_replayed_requests(spark, data_dir, small_model, tmp_path):
    small_model.save(str(tmp_path / "model"))
    model = models.TrainedModel.load(str(tmp_path / "model"))
    full = {c: 1.5 for c in schemas.NUMERIC_FEATURES} | {c: True for c in schemas.FLAG_FEATURES} | {"symbol": "EURUSD", "tf": "PERIOD_M5", "bar_time": 1772445600}
    full |= {"ema_fast_1": 2.0, "macd_main1": 2.0}
    missing = {k: v for k, v in full.items() if k != "atr1"}
    reply = '{"score": 0.9, "threshold": 0.5, "would_allow": %s}'
    calls = [
        (1, json.dumps(full), 200, reply % "true"), (2, json.dumps(dict(reversed(full.items())) | {"extra": 1}, indent=2), 200, reply % "false"),
        (3, json.dumps(missing), 200, reply % "true"), (4, "no json", 422, None), (5, "[1]", None, None), (6, "null", None, None),
        (7, json.dumps(full | {"atr1": None}), 500, None), (8, json.dumps(full | {"atr1": "NaN"}), 200, reply % "true"),
        (9, json.dumps(full | {"atr1": model.manifest["medians"]["atr1"]}), 200, reply % "true")]
    frame = spark.createDataFrame(calls, "call_id long, request string, http_status int, response string")
    policy = spark.createDataFrame([("v", "combined", "nan|trend_long", 0.0, 0.9, [0.1, 0.2, 0.3], 2.0), ("v", "combined", "q1_low|chop", 0.7, 1.0, [0.1, 0.2, 0.3], 2.0)],
                                   "policy_version string, mode string, bucket_id string, threshold double, risk_multiplier double, atr_edges array<double>, default_threshold double")
    got = {r.call_id: r for r in scoring.replay_requests(model, frame, policy, "v").collect()}
    assert len(got) == len(calls)
    for i in (3, 4, 5, 6):
        assert tuple(got[i])[1:] == (422, None, None, None, None, None, True if i == 3 else None, None)
    assert got[1].score == got[2].score and 0 <= got[1].score <= 1
    assert (got[1].bucket_id, got[1].threshold, got[1].risk_multiplier, got[1].would_allow, got[1].changed, got[2].changed) == ("q4_high|trend_long", 2.0, 1.0, False, True, False)
    assert got[7].score == got[8].score == got[9].score
    assert (got[7].bucket_id, got[7].would_allow, got[7].logged_allow, got[7].changed) == ("nan|trend_long", True, None, None)
    with pytest.raises(ValueError, match="volume"):
        scoring.replay_requests(models.TrainedModel(model.model, model.manifest | {"numeric_features": ["volume"]}), frame, policy, "v")
