"""Real log and journal files, plain or gzipped, as numbered text lines.

The robot writes one log file per series and day, and the tester one journal per run, so a file is read in one task; many
files are read side by side. Log lines end at LF or CRLF only. Everything else of a line is kept, a byte order mark
and a lone CR too, which Spark's own text reader would take away.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.journal import DEFAULT_MARKER, read_journals

LINES_AT_ONCE = 50_000
LINES = "file string, line_no long, line string"


def find_files(spark: SparkSession, patterns: Sequence[str], root: str) -> DataFrame:
    """``file`` (the path below ``root``) and ``content`` of every file that a pattern names, once each.

    A pattern is a path with Hadoop's wildcards; one that names a folder stands for all files below it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    # Overlapping patterns would read a file twice: the paths alone are listed first, without any content.
    paths = [r.path for r in reader.load(list(patterns)).select("path").distinct().orderBy("path").collect()]
    below = re.sub("^file:/*", "/", root).rstrip("/") + "/"
    return (reader.load([re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths])
            .select(F.substring_index("path", below, -1).alias("file"), "content"))


def _text_lines(content: bytes) -> Iterator[str]:
    """Lines of a log file, decompressed as they are read; bytes that are no UTF-8 become U+FFFD."""
    raw = io.BytesIO(content)
    packed = content[:2] == b"\x1f\x8b"
    for line in io.TextIOWrapper(gzip.open(raw) if packed else raw, encoding="utf-8", errors="replace", newline="\n"):
        yield line.removesuffix("\n").removesuffix("\r") if line.endswith("\n") else line


def log_lines(files: DataFrame) -> DataFrame:
    """The lines of log files (``file``, ``content``), numbered from 1; a ``.gz`` ending is not part of the name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines, number = [], 1
                for line in _text_lines(content.as_py()):
                    lines.append(line)
                    if len(lines) == LINES_AT_ONCE:
                        yield _batch(name, number, lines)
                        number, lines = number + len(lines), []
                yield _batch(name, number, lines)

    return files.select(F.regexp_replace("file", r"\.gz$", "").alias("file"), "content").mapInArrow(run, LINES)


def _batch(name: str, number: int, lines: list[str]) -> pa.RecordBatch:
    columns = [pa.array([name] * len(lines), pa.string()), pa.array(range(number, number + len(lines)), pa.int64()), pa.array(lines, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["file", "line_no", "line"])


def read_raw_files(spark: SparkSession, logs: Sequence[str], journals: Sequence[str], root: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Lines of all log and journal files that the patterns name: kind ('log' or 'journal'), file, line_no and line."""
    of_logs = log_lines(find_files(spark, logs, root)).select(F.lit("log").alias("kind"), "file", "line_no", "line")
    of_journals = read_journals(find_files(spark, journals, root), marker).select(F.lit("journal").alias("kind"), "file", "line_no", "line")
    return of_logs.unionByName(of_journals)
