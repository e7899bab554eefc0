"""Splits, buckets, policies and the score gate against their reference SQL."""

from __future__ import annotations

import os

import pytest

from barwise.plans import policy_jobs as pj
from frames import assert_frames_match, duck

CASES = [
    ("split_by_index", pj.split_by_index, pj.SPLIT_BY_INDEX_SQL, ["signal_id"]),
    ("split_by_fraction", pj.split_by_fraction, pj.SPLIT_BY_FRACTION_SQL, ["signal_id"]),
    ("purge_split", pj.purge_split, pj.PURGE_SPLIT_SQL, ["train_rows"]),
    ("regime_counts", pj.regime_counts, pj.REGIME_COUNTS_SQL, ["split", "regime"]),
    ("session_stats", pj.session_stats, pj.SESSION_STATS_SQL, ["session_hour_v1"]),
    ("session_tags", pj.session_tags, pj.SESSION_TAGS_SQL, ["signal_id"]),
    ("atr_edges", pj.atr_edges, pj.ATR_EDGES_SQL, ["edge_1"]),
    ("bucket_assignment", pj.bucket_assignment, pj.BUCKET_ASSIGNMENT_SQL, ["signal_id"]),
    ("bucket_stats", pj.bucket_stats, pj.BUCKET_STATS_SQL, ["split", "bucket_id"]),
    ("bucket_frequencies", pj.bucket_frequencies, pj.BUCKET_FREQUENCIES_SQL, ["split", "dimension", "value"]),
    ("suggest_policies", pj.suggest_policies, pj.SUGGEST_POLICIES_SQL, ["bucket_id"]),
    ("policy_summary", pj.policy_summary, pj.POLICY_SUMMARY_SQL, ["policy_version"]),
    ("resolve_policy", pj.resolve_policy, pj.RESOLVE_POLICY_SQL, ["signal_id"]),
    ("score_gate", pj.score_gate, pj.SCORE_GATE_SQL, ["signal_id"]),
    ("policy_change_impact", pj.policy_change_impact, pj.POLICY_CHANGE_IMPACT_SQL, ["model_id", "old_bucket", "new_bucket"]),
    ("gate_decisions", pj.gate_decisions, pj.GATE_DECISIONS_SQL, ["signal_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, keys):
    root = os.path.join(data_dir, folder)
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetchdf()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_=1e-12)
