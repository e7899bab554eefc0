"""Searches over price blocks against plain loops, with short blocks so that every kind of block takes part."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from barwise.operators import extremes

WIDTHS = (4, 20, 100)


def test_first_price_beyond_a_level(spark):
    rng = random.Random(4)
    prices = [(k, at, p + 2.0, p - 2.0) for k in ("a", "b") for at in rng.sample(range(1500), 500) for p in [rng.gauss(100, 4)]]
    prices += prices[:5] + [("a", 1600, float("nan"), float("nan")), ("a", 1700, 500.0, 400.0), ("b", 1700, 101.0, 1.0)]
    levels = [(i, rng.choice("abc"), rng.randrange(1750), 100 + width, 100 - width) for i in range(600) for width in [rng.choice([3.0, 8.0, 12.0, 15.0, 1000.0])]]
    levels.append((600, "a", 5, None, None))
    frame = spark.createDataFrame(levels, "id long, k string, after long, upper double, lower double")
    found = extremes.first_beyond(frame, spark.createDataFrame(prices, "k string, at long, high double, low double"), ["k"], WIDTHS).collect()
    assert len(found) == len(levels)
    seen = set()
    for r in found:
        later = sorted(p[1:] for p in prices if p[0] == r.k and p[1] > r.after and r.upper is not None and (p[2] >= r.upper or p[3] <= r.lower))
        assert (tuple(r.touch) if r.touch else None) == (later[0] if later else None), r
        seen.add(None if not later else next((i for i, w in enumerate(WIDTHS) if later[0][0] // w == r.after // w), 3))
    assert seen == {None, 0, 1, 2, 3}


@pytest.mark.parametrize("widths", [WIDTHS, extremes.QUOTE_BLOCKS])
def test_extremes_between_quotes(spark, widths):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    quotes = [(k, start + dt.timedelta(seconds=rng.randrange(1500)), seq, bid, bid + rng.random()) for k in "ab" for seq in range(700) for bid in [rng.gauss(50, 5)]]
    quotes += quotes[:9]
    by_key = {k: sorted(q[1:] for q in quotes if q[0] == k) for k in "ab"}
    spans = []
    for i in range(300):
        own = by_key[k := rng.choice("ab")]
        low = rng.randrange(len(own))
        spans.append((i, k, own[low], own[min(len(own) - 1, low + rng.choice([0, 1, 3, 20, 600]))]))
    order = "struct<ts:timestamp,seq:long,bid:double,ask:double>"
    got = extremes.extremes_between(spark.createDataFrame(spans, f"id long, k string, first {order}, last {order}"),
                                    spark.createDataFrame(quotes, "k string, ts timestamp, seq long, bid double, ask double"), ["k"], ["ts", "seq", "bid", "ask"], ["bid", "ask"], widths).collect()
    assert len(got) == len(spans)
    for r in got:
        _, k, first, last = spans[r.id]
        own = [q for q in by_key[k] if first <= q <= last]
        assert (r.bid_high, r.bid_low, r.ask_high, r.ask_low) == (max(q[2] for q in own), min(q[2] for q in own), max(q[3] for q in own), min(q[3] for q in own))
