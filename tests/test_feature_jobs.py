"""Features, scoring payloads and trained models against plain versions and what the planted fill rule lets them learn."""

from __future__ import annotations

import collections
import functools
import json
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import models
from barwise.plans import dataset_jobs, model_jobs, policy_jobs, risk_jobs
from barwise.sources import tables


@pytest.fixture(scope="module")
def split_rows(spark, data_dir):
    return policy_jobs.fraction_split(spark, os.path.join(data_dir, "odd")).collect()


def test_scaled_numbers(spark, data_dir, split_rows):
    got = {r.signal_id: r for r in model_jobs.scale_numeric(spark, os.path.join(data_dir, "odd")).collect()}
    assert len(got) == len(split_rows) > 20
    for c in schemas.NUMERIC_FEATURES:
        train = [float(r[c]) for r in split_rows if r.split == "train" and r[c] is not None]
        middle = statistics.median(train)
        filled = [middle if r[c] is None else float(r[c]) for r in split_rows if r.split == "train"]
        mean, sd = statistics.fmean(filled), statistics.pstdev(filled) or 1.0
        for r in split_rows:
            assert got[r.signal_id][c] == pytest.approx(((middle if r[c] is None else float(r[c])) - mean) / sd, abs=1e-7) and got[r.signal_id].split == r.split


@pytest.mark.parametrize("cap", [32, 3])
def test_one_hot_categories(spark, data_dir, split_rows, cap):
    found = model_jobs.encode_categorical(spark, os.path.join(data_dir, "odd"), max_categories=cap).collect()
    got = {(r.signal_id, r.column, r.category): r.indicator for r in found}
    expected = {}
    for c in ("symbol", "tf"):
        count = collections.Counter(r[c] for r in split_rows if r.split == "train")
        ranked = sorted(count, key=lambda v: (-count[v], v))
        kept = ranked if len(ranked) <= cap else ranked[: cap - 1]
        for r in split_rows:
            expected.update({(r.signal_id, c, k): float(r[c] == k) for k in kept})
            if len(ranked) > cap:
                expected[r.signal_id, c, "infrequent"] = float(r[c] in ranked[cap - 1 :])
    assert got == expected and len(found) == len(got)


@pytest.mark.parametrize("job", [model_jobs.train_logistic, model_jobs.train_booster])
def test_fill_models_beat_the_base_rate(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(models, "GBTClassifier", functools.partial(_with_rounds, models.GBTClassifier, 10))
    root = os.path.join(data_dir, "sf0.1")
    rows = policy_jobs.fraction_split(spark, root).groupBy("split").agg(F.count("*").alias("n"), F.avg(F.col("y_has_fill").cast("double")).alias("rate")).collect()
    got = {r.split: r for r in job(spark, root).collect()}
    assert {k: (r.n, r.positive_rate) for k, r in got.items()} == {r.split: (r.n, pytest.approx(r.rate)) for r in rows}
    assert got["validation"].pr_auc > got["validation"].positive_rate and got["train"].brier < 0.25


def _with_rounds(classifier, rounds: int, **params):
    """Fewer rounds than the job trains, to save time."""
    return classifier(**{**params, "maxIter": rounds})


def test_regime_model_beats_the_most_common_class(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    counts = {(r.split, r.regime): r.n for r in policy_jobs.regime_counts(spark, root).collect() if r.split in ("train", "validation")}
    got = {r.split: r for r in model_jobs.train_regime_model(spark, root).collect()}
    for split, r in got.items():
        own = [n for (s, _), n in counts.items() if s == split]
        assert r.n == sum(own) and 0 <= r.macro_f1 <= 1
        assert r.accuracy > max(own) / sum(own)


def test_a_tradeable_start_up_row_has_no_cooldown(spark, data_dir, tmp_path):
    """The stored tables hold no tradeable row with ``bar_time`` 0, so one accepted signal is made into such a row."""
    root = os.path.join(data_dir, "sf0.01")
    accepted = risk_jobs.order_intents(spark, root).where("reject_stage is null").first().signal_id
    rows = tables.signal_rows(spark, root)
    rows.withColumn("bar_time", F.when(F.col("signal_id") == accepted, 0).otherwise(F.col("bar_time"))).write.parquet(str(tmp_path / "signal_rows.parquet"))
    for name in ("ticks", "instruments", "equity_marks", "position_spans", "exec_rows"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(root, f"{name}.parquet"))
    for minutes in (0, 600):
        intent = risk_jobs.order_intents(spark, str(tmp_path), cooldown_minutes=minutes).where(F.col("signal_id") == accepted).first()
        assert intent.reject_stage is None and intent.lots == pytest.approx(0.10)


def test_the_stored_dataset_is_read_back_whole(spark, data_dir):
    stored = dataset_jobs.build_labelled_dataset(spark, os.path.join(data_dir, "odd"))
    assert tuple(stored.columns) == schemas.DATASET_COLUMNS and stored.count() > 0
