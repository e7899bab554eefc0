"""Log and journal files on disk, with odd line ends, overlapping patterns and gzip. All file contents are made up."""

from __future__ import annotations

import gzip

from barwise.sources import logs, raw_files


def test_files_become_numbered_lines(spark, tmp_path):
    logs_dir = tmp_path / "logs" / "day=1"
    logs_dir.mkdir(parents=True)
    texts = {"signals_1.csv": "﻿head\r\na\rb \r\n\r\n\nlast", "signals_[2] x.csv": "one\n", "empty.csv": "", "cr.csv": "a\r\r\nb\r"}
    for name, text in texts.items():
        (logs_dir / name).write_bytes(text.encode())
        (logs_dir / f"packed_{name}.gz").write_bytes(gzip.compress(text.encode()))
    (logs_dir / "long.csv").write_bytes(b"x\n" * (raw_files.LINES_AT_ONCE + 5) + b"\xff")
    (tmp_path / "run.log").write_bytes(b"\xff\xfe" + "SFG AiGate: x\r\ny".encode("utf-16-le"))
    patterns = [str(tmp_path / "logs"), str(logs_dir / "*.csv"), str(logs_dir)]
    got: dict = {}
    for r in raw_files.read_raw_files(spark, patterns, [str(tmp_path / "*.log")], f"file://{tmp_path}/").collect():
        got.setdefault((r.kind, r.file), []).append((r.line_no, r.line))
    long = sorted(got.pop(("log", "logs/day=1/long.csv")))
    assert [n for n, _ in long] == list(range(1, raw_files.LINES_AT_ONCE + 7)) and long[-1][1] == "�"
    expected = {"signals_1.csv": ["﻿head", "a\rb ", "", "", "last"], "signals_[2] x.csv": ["one"], "cr.csv": ["a\r", "b\r"]}
    lines = {("journal", "run.log"): ["SFG AiGate: x", "y"]}
    for name, text in expected.items():
        lines["log", f"logs/day=1/{name}"] = lines["log", f"logs/day=1/packed_{name}"] = text
    assert {k: sorted(v) for k, v in got.items()} == {k: list(enumerate(v, 1)) for k, v in lines.items()}


def test_lines_read_from_files_feed_the_log_parser(spark, tmp_path):
    from test_sources import SIG_HEADER, signal_line

    (tmp_path / "signals_a.csv").write_text("﻿" + SIG_HEADER + "\r\n" + signal_line() + "\r\n", encoding="utf-8", newline="")
    lines = raw_files.log_lines(raw_files.find_files(spark, [str(tmp_path)], str(tmp_path)))
    assert [(r.line_no, r.status) for r in logs.parse_signal_lines(lines).collect()] == [(2, "ok")]
