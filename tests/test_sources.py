"""Log parsing, idempotent merging and appends, export round trips, journals and payloads on built rows."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions import journal
from barwise.sources import logs, merge

SIG_HEADER = ",".join(schemas.SIGNAL_COLUMNS)
V1_HEADER = ",".join(schemas.EXECUTION_COLUMNS_V1)
V2_HEADER = ",".join(schemas.EXECUTION_COLUMNS_V2)


def signal_line(version="1", ts="2026-03-02T10:00:05Z", sid="EURUSD_PERIOD_M5_1772445600", price="1.10000",
                flag="true", symbol="EURUSD"):
    return (f"{version},{ts},{symbol},PERIOD_M5,1772445600,{price},1.1001,1.0999,1.1000,1.1,1.09,0.001,0.0005,"
            f"0.0002,12.5,{flag},false,{flag},false,,{flag},{sid}")


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_signal_log_rules(spark):
    f = "logs/EURUSD/signals_EURUSD_M5_20260302.csv"
    rows = [(f, 1, "\ufeff" + SIG_HEADER), (f, 2, signal_line(flag="YES")), (f, 3, signal_line(version="3", sid="b")),
            (f, 4, signal_line(price="1.5d", sid="c")), (f, 5, ",".join(signal_line(sid="d").split(",")[:10])),
            (f, 6, signal_line(flag="y", ts="2026-03-02 10:00", symbol=" EURUSD ")), (f, 7, ""),
            (f, 2, signal_line(flag="YES"))]  # the repeated line (same file and line_no) is a copy
    bad = "logs/X/signals_X_M5_20260302.csv"
    swapped = SIG_HEADER.replace("ts_gmt,symbol", "symbol,ts_gmt")
    rows += [(bad, 1, swapped), (bad, 2, signal_line(sid="z"))]
    parsed = {(r.file, r.line_no): r for r in logs.parse_signal_lines(lines_df(spark, rows)).collect()}
    assert parsed[(f, 2)].status == "ok" and parsed[(f, 2)].bias_long is True and parsed[(f, 2)].skip_reason == ""
    assert parsed[(f, 3)].status == "wrong_version"
    assert parsed[(f, 4)].status == "bad" and parsed[(f, 4)].cause == "unparsable open1"
    assert parsed[(f, 5)].status == "bad" and parsed[(f, 5)].cause == "too few fields"
    assert parsed[(f, 6)].status == "ok" and parsed[(f, 6)].bias_long is False and parsed[(f, 6)].symbol == "EURUSD"
    assert (f, 7) not in parsed
    assert parsed[(bad, 2)].status == "bad_header"
    kept = logs.first_accepted(logs.parse_signal_lines(lines_df(spark, rows)), "signal_id", schemas.SIGNAL_COLUMNS).collect()
    assert len(kept) == 1 and kept[0].bias_long is True
    audit = {r.file: r for r in logs.ingest_audit(lines_df(spark, rows)).collect()}
    assert (audit[f].rows_parsed, audit[f].wrong_version, audit[f].bad, audit[f].new_rows) == (2, 1, 2, 1)
    assert audit[bad].header_ok is False and audit[bad].rows_parsed == 0


def test_execution_logs_of_both_versions(spark):
    v1 = "logs/EURUSD/executions_EURUSD_20260302.csv"
    v2 = "logs/EURUSD/executions_EURUSD_20260303.csv"
    rows = [(v1, 1, V1_HEADER), (v1, 2, "1,2026-03-02T10:00:05Z,S1,EURUSD,PERIOD_M5,BUY,0.10,1.09,1.11,10009,7,2026-03-02T10:00:05Z"),
            (v2, 1, V2_HEADER), (v2, 2, "1,2026-03-03T10:00:05Z,S2,EURUSD,PERIOD_M5, sell ,0.10,1.1,1.11,1.09,10009,8,2026-03-03T10:00:05Z"),
            (v2, 3, "1,2026-03-03T10:05:05Z,S3,EURUSD,PERIOD_M5,BUY,0.10,,1.09,1.11,10009,9,2026-03-03T10:05:05Z"),
            (v2, 4, "1,2026-03-03T10:05:05Z,S3,EURUSD,PERIOD_M5,BUY,0.10,1.1,1.09,1.11,10009,7,2026-03-03T10:05:05Z")]
    parsed = logs.parse_execution_lines(lines_df(spark, rows))
    first = {r.deal_ticket: r for r in logs.first_accepted(parsed, "deal_ticket", schemas.EXECUTION_COLUMNS_V2).collect()}
    assert first[7].entry_price is None and first[7].signal_id == "S1"
    assert first[8].entry_price == 1.1 and first[8].side == "sell"
    assert first[9].entry_price is None


def test_merge_first_eligible_row_wins_and_is_idempotent(spark):
    base = dict(zip(schemas.SIGNAL_COLUMNS, [1, None, "A", "M5", 300, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0,
                                             True, False, False, False, "", False, "A_M5_300"]))
    import datetime as dt
    base["ts_gmt"] = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    r1 = {**base, "atr1": None, "load_id": 1, "source_file": "a", "source_pos": 2}   # not eligible: NULL column
    r2 = {**base, "close1": 2.0, "load_id": 1, "source_file": "b", "source_pos": 3}  # first eligible
    r3 = {**base, "close1": 3.0, "load_id": 2, "source_file": "a", "source_pos": 1}  # later re-run copy
    cols = list(schemas.SIGNAL_COLUMNS) + list(schemas.LOAD_ORDER)
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in schemas.SIGNAL_TYPES.items()) + \
        ", load_id int, source_file string, source_pos long"
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (r3, r1, r2)], schema)
    merged = merge.merge_signal_loads(df, keep_lineage=True)
    assert [r.close1 for r in merged.collect()] == [2.0]
    again = merge.merge_signal_loads(merged.unionByName(df), keep_lineage=True)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_append_new_inserts_once(spark):
    folder = tempfile.mkdtemp(prefix="barwise-test-")
    table = os.path.join(folder, "t")
    batch = spark.createDataFrame([(1, "a", 1), (1, "b", 0), (2, "c", 5)], "k long, v string, pos long")
    assert merge.append_new(batch, table, "k", ["pos"], ["k", "v"]) == (3, 2)
    assert merge.append_new(batch, table, "k", ["pos"], ["k", "v"]) == (3, 0)
    assert sorted((r.k, r.v) for r in spark.read.parquet(table).collect()) == [(1, "b"), (2, "c")]


def test_pruned_append_matches_full_check(spark):
    # Built ids over several days, one without a time suffix; each batch repeats stored ids.
    folder = tempfile.mkdtemp(prefix="barwise-test-")
    pruned, full = os.path.join(folder, "p"), os.path.join(folder, "f")
    batches = [
        [("EURUSD_PERIOD_M5_86400", 1), ("EURUSD_PERIOD_M5_90000", 2), ("odd-id", 3)],
        [("EURUSD_PERIOD_M5_90000", 4), ("EURUSD_PERIOD_M5_172800", 5), ("odd-id", 6)],
        [("EURUSD_PERIOD_M5_864000", 7), ("EURUSD_PERIOD_M5_86400", 8), ("GBPUSD_PERIOD_H1_86400", 9)],
    ]
    for rows in batches:
        b = spark.createDataFrame(rows, "signal_id string, pos long").withColumn(
            "id_day", merge.signal_id_day(F.col("signal_id")))
        got = merge.append_new(b, pruned, "signal_id", ["pos"], ["signal_id", "pos", "id_day"], prune="id_day")
        want = merge.append_new(b, full, "signal_id", ["pos"], ["signal_id", "pos", "id_day"])
        assert got == want
    read = sorted((r.signal_id, r.pos, r.id_day) for r in spark.read.parquet(pruned).collect())
    assert read == sorted((r.signal_id, r.pos, r.id_day) for r in spark.read.parquet(full).collect())
    assert ("odd-id", 3, -1) in read and ("EURUSD_PERIOD_M5_86400", 1, 1) in read and len(read) == 6


def test_journal_decoding(spark):
    # Made-up tester journal text for the test.
    text = "1\tSFG AiGate: signal_id=NOK-7 score=0.5 bucket=chop thr_eff=0.4 hint=low score=0.125 bucket=q2|chop thr_eff=0.55 " \
           "allow=true shadow=false took=3ms reason=ok\r\n2\tFILTER BLOCK, final balance 310.5 USD\n" \
           "3\ttester MOCK score=0.9 thr_eff=0.8\r4\tfinal balance 12.25\r\n" \
           "5\tSFG AiGate: signal_id=NOK-8 bucket=chop score=0.5 thr_eff=0.4 allow=true shadow=false reason=order\n" \
           "6\tSFG AiGate: signal_id=NOK-9 score=0.5 bucket=chop thr_eff=0.4 allow=maybe shadow=false reason=flag\n"
    utf16 = b"\xff\xfe" + text.encode("utf-16-le") + b"\x00"   # BOM and an odd trailing byte
    utf8 = text.replace("12.25", "99").encode("utf-8") + b"\xff"
    files = spark.createDataFrame([("wide", bytearray(utf16)), ("narrow", bytearray(utf8)), ("none", bytearray(b""))], "file string, content binary")
    lines = journal.read_journals(files)
    by_file = {}
    for r in lines.orderBy("line_no").collect():
        by_file.setdefault(r.file, []).append(r.line)
    assert len(by_file["narrow"]) == len(by_file["wide"]) == 7 and "none" not in by_file
    assert by_file["narrow"][3] == "4\tfinal balance 99" and by_file["narrow"][6] == by_file["wide"][6] == "\ufffd"
    events = {(r.file, r.line_no, r.kind): tuple(r)[3:] for r in journal.parse_gate_journal(lines).collect()}
    none = (None,) * 7
    assert {k[1:]: v for k, v in events.items() if k[0] == "wide"} == {
        (1, "decision"): ("NOK-7", 0.125, "q2|chop", 0.55, True, False, "ok", None),
        (2, "block"): (None, *none), (2, "balance"): (*none, 310.5),
        (3, "mock"): (None, 0.9, None, 0.8, None, None, None, None), (4, "balance"): (*none, 12.25)}
    summary = {r.file: tuple(r)[1:] for r in journal.journal_summary(files, lines).collect()}
    assert summary == {"wide": (1, 1, 1, 0.9, 0.8, 12.25), "narrow": (1, 1, 1, 0.9, 0.8, 99.0), "none": (0, 0, 0, None, None, None)}


def test_gate_agreement_against_plain_loop(spark):
    # Made-up gate events, scores and policy rows for the test; odd rows: an unknown signal, a missing
    # score, two models, a threshold outside (0, 1] and a bucket missing from the policy.
    events = spark.createDataFrame([
        ("f", 1, "decision", "A", 0.2100, "q1_low|chop", 0.63, False),
        ("f", 2, "decision", "A", 0.7000, "q1_low|chop", 0.63, True),
        ("f", 3, "decision", "B", 0.5000, "q2|chop", 0.65, False),
        ("f", 4, "decision", "C", 0.9000, "q3|chop", 0.65, False),
        ("f", 5, "mock", None, 0.7, None, 0.63, None),
        ("g", 1, "decision", "D", 0.4000, "q9", 0.65, False),
    ], "file string, line_no long, kind string, signal_id string, score double, bucket_id string, "
       "thr_eff double, allow boolean")
    t = "timestamp"
    scores = spark.createDataFrame([
        ("A", "m1", "2026-03-01 10:00:00", 0.21004), ("A", "m2", "2026-03-01 10:00:01", 0.69996),
        ("A", "m1", "2026-03-01 09:00:00", 0.70000), ("B", "m1", "2026-03-01 10:00:00", None),
        ("C", "m1", "2026-03-01 10:00:00", 0.90000),
    ], "signal_id string, model_id string, scored_at string, score double").withColumn("scored_at", F.col("scored_at").cast(t))
    policy = spark.createDataFrame([
        ("v1", "q1_low|chop", 0.63, 0.6), ("v1", "q2|chop", 1.4, 0.6), ("v1", "q3|chop", 0.65, 0.6),
        ("v2", "q1_low|chop", 0.70, 0.65),
    ], "policy_version string, bucket_id string, threshold double, default_threshold double")
    got = {(r.file, r.line_no): r for r in journal.gate_agreement(events, scores, policy, "v1").collect()}
    latest = {("A", "m1"): 0.21004, ("A", "m2"): 0.69996, ("B", "m1"): None, ("C", "m1"): 0.9}
    thresholds = {"q1_low|chop": 0.63, "q2|chop": 1.4, "q3|chop": 0.65}
    expected = {}
    for f, n, kind, sid, score, bucket, thr, allow in events.collect():
        if kind != "decision":
            continue
        models = sorted(m for (s_, m), v in latest.items() if s_ == sid and v is not None and abs(v - score) <= 5e-5)
        p = thresholds.get(bucket)
        p = p if p is not None and 0 < p <= 1 else 0.6
        score_ok, thr_ok, allow_ok = bool(models), abs(p - thr) <= 5e-5, allow == (score >= thr)
        expected[(f, n)] = (models[0] if models else None, p, score_ok, thr_ok, allow_ok,
                            score_ok and thr_ok and allow_ok)
    assert set(got) == set(expected)
    for k, e in expected.items():
        r = got[k]
        assert (r.matching_model, r.policy_threshold, r.score_agrees, r.threshold_agrees, r.allow_consistent,
                r.agrees) == e, (k, r, e)
    assert got[("f", 2)].latest_score == 0.69996


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (a != a and b != b)
    return a == b


def test_dataset_round_trip_parquet_and_csv(spark, data_dir):
    from barwise.plans import dataset_jobs
    from barwise.sources import dataset_io

    for folder in ("sf0.01", "odd"):
        built = dataset_jobs.labelled_dataset(spark, os.path.join(data_dir, folder), all_rows=True)
        # A text value with a comma and quotes, and an empty one, next to the real rows.
        odd = built.limit(2).withColumn("skip_reason", F.when(F.col("signal_id").isNotNull(), F.lit('a, "b"')))
        df = built.unionByName(odd.limit(1)).unionByName(odd.limit(1).withColumn("skip_reason", F.lit("")))
        expected = sorted(map(tuple, df.collect()), key=repr)
        for fmt in ("parquet", "csv"):
            path = os.path.join(tempfile.mkdtemp(prefix="barwise-dataset-"), "d")
            dataset_io.write_dataset(df, path, fmt)
            back = dataset_io.read_dataset(spark, path, fmt)
            assert back.schema == df.schema, fmt
            got = sorted(map(tuple, back.collect()), key=repr)
            assert len(got) == len(expected)
            for g, e in zip(got, expected):
                bad = [(n, x, y) for n, x, y in zip(df.columns, g, e) if not _same(x, y)]
                assert not bad, (fmt, bad)
    with pytest.raises(ValueError):
        dataset_io.write_dataset(spark.createDataFrame([(1,)], "x int"), os.path.join(tempfile.mkdtemp(), "d"))
