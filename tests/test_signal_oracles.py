"""Bars, indicators and rules on logged signals against their reference SQL (the EMA as a plain loop)."""

from __future__ import annotations

import os

import pytest

from barwise.plans import signal_jobs as sj
from frames import assert_frames_match, duck

CASES = [
    ("closed_bars", sj.closed_bars, sj.CLOSED_BARS_SQL, ["symbol", "tf", "bar_time"], 1e-12),
    ("atr_series", sj.atr_series, sj.ATR_SERIES_SQL, ["symbol", "tf", "bar_time"], 1e-9),
    ("ema_series", sj.ema_series, sj.EMA_SERIES_SQL, ["symbol", "tf", "bar_time", "period"], 1e-9),
    ("macd_series", sj.macd_series, sj.MACD_SERIES_SQL, ["symbol", "tf", "bar_time"], 1e-6),
    ("regime_tag", sj.regime_tag, sj.REGIME_TAG_SQL, ["signal_id"], 1e-12),
    ("crossovers", sj.crossovers, sj.CROSSOVERS_SQL, ["signal_id"], 1e-12),
    ("signal_flag_audit", sj.signal_flag_audit, sj.SIGNAL_FLAG_AUDIT_SQL, ["signal_id"], 1e-12),
    ("signal_log_gaps", sj.signal_log_gaps, sj.SIGNAL_LOG_GAPS_SQL, ["symbol", "tf", "day"], 1e-12),
    ("decision_latency", sj.decision_latency, sj.DECISION_LATENCY_SQL, ["symbol", "tf"], 1e-12),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, keys, rel):
    root = os.path.join(data_dir, folder)
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).fetchdf()
    assert_frames_match(actual, expected, keys, rel=rel, abs_=1e-12)


SMALL_CHUNK_CASES = [c for c in CASES if c[0] in ("closed_bars", "atr_series", "macd_series", "crossovers")]
