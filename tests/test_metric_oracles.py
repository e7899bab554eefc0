"""Logged-score metrics and model inputs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from barwise.plans import model_jobs as mj
from frames import assert_frames_match, duck

CASES = [
    ("binary_metrics", mj.binary_metrics, mj.BINARY_METRICS_SQL, ["model_id", "split"]),
    ("calibration_table", mj.calibration_table, mj.CALIBRATION_TABLE_SQL, ["model_id", "bin"]),
    ("metrics_by_symbol", mj.metrics_by_symbol, mj.METRICS_BY_SYMBOL_SQL, ["model_id", "symbol"]),
    ("class_weights", mj.class_weights, mj.CLASS_WEIGHTS_SQL, ["scheme", "label"]),
    ("feature_matrix", mj.feature_matrix, mj.FEATURE_MATRIX_SQL, ["signal_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, keys):
    root = os.path.join(data_dir, folder)
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetchdf()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_=1e-12)
