"""Log merging and the labelled dataset against their reference SQL, on the regular and odd-row tables."""

from __future__ import annotations

import os

import pytest

from barwise.plans import dataset_jobs as dj
from frames import assert_frames_match, duck

CASES = [
    ("merge_signal_loads", dj.merge_signal_loads, dj.MERGE_SIGNAL_LOADS_SQL, ["signal_id"]),
    ("merge_execution_loads", dj.merge_execution_loads, dj.MERGE_EXECUTION_LOADS_SQL, ["deal_ticket"]),
    ("build_labelled_dataset", dj.build_labelled_dataset, dj.LABELLED_DATASET_SQL, ["signal_id"]),
    ("has_fill", dj.has_fill, dj.HAS_FILL_SQL, ["signal_id"]),
    ("latest_order", dj.latest_order, dj.LATEST_ORDER_SQL, ["signal_id"]),
    ("forward_close", dj.forward_close, dj.FORWARD_CLOSE_SQL, ["signal_id"]),
    ("r_geometry_labels", dj.r_geometry_labels, dj.R_GEOMETRY_LABELS_SQL, ["signal_id"]),
    ("first_touch_labels", dj.first_touch_labels, dj.FIRST_TOUCH_LABELS_SQL, ["signal_id"]),
    ("gate_threshold_outcomes", dj.gate_threshold_outcomes, dj.GATE_THRESHOLD_OUTCOMES_SQL, ["model_id", "threshold"]),
    ("order_reconciliation", dj.order_reconciliation, dj.ORDER_RECONCILIATION_SQL, ["deal_ticket"]),
    ("source_counts", dj.source_counts, dj.SOURCE_COUNTS_SQL, ["n_signals"]),
    ("latest_signals", dj.latest_signals, dj.LATEST_SIGNALS_SQL, ["rank"]),
    ("signal_orders", dj.signal_orders, dj.SIGNAL_ORDERS_SQL, ["signal_id", "deal_ticket"]),
    ("dataset_qc", dj.dataset_qc, dj.DATASET_QC_SQL, ["check", "column"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, keys):
    root = os.path.join(data_dir, folder)
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetchdf()
    assert_frames_match(actual, expected, keys)
