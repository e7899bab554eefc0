"""Decision context and pre-trade checks against their reference SQL."""

from __future__ import annotations

import os

import pytest

from barwise.plans import risk_jobs as rj
from frames import assert_frames_match, duck

CASES = [
    ("decision_context", rj.decision_context, rj.DECISION_CONTEXT_SQL, ["signal_id"]),
    ("entry_guards", rj.entry_guards, rj.ENTRY_GUARDS_SQL, ["signal_id"]),
    ("stop_levels", rj.stop_levels, rj.STOP_LEVELS_SQL, ["signal_id"]),
    ("validate_stops", rj.validate_stops, rj.VALIDATE_STOPS_SQL, ["signal_id"]),
    ("normalize_volume", rj.normalize_volume, rj.NORMALIZE_VOLUME_SQL, ["deal_ticket"]),
    ("risk_sizing", rj.risk_sizing, rj.RISK_SIZING_SQL, ["signal_id"]),
    ("position_caps", rj.position_caps, rj.POSITION_CAPS_SQL, ["signal_id"]),
    ("exposure_by_symbol", rj.exposure_by_symbol, rj.EXPOSURE_BY_SYMBOL_SQL, ["signal_id"]),
    ("position_outcomes", rj.position_outcomes, rj.POSITION_OUTCOMES_SQL, ["position_id"]),
    ("strategy_performance", rj.strategy_performance, rj.STRATEGY_PERFORMANCE_SQL, ["account", "magic"]),
    ("exposure_timeline", rj.exposure_timeline, rj.EXPOSURE_TIMELINE_SQL, ["position_id", "event"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, keys):
    root = os.path.join(data_dir, folder)
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetchdf()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_=1e-12)
