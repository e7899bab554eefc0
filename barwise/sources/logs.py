"""Reading raw signal and execution CSV logs held as lines: header checks, row parsing, quarantine.

Input is a DataFrame of ``(file, line_no, line)`` with line 1 the header, as ``raw_files`` makes it from a
folder. Lines repeated under one (file, line_no) are copies and count once. Each file's header decides its layout; rows then parse with native casts, and every row gets
a status: ``ok``, ``wrong_version`` (dropped, not an error), ``bad`` (quarantined with a cause) or
``bad_header`` (its file is rejected).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions import formats as fm
from barwise.session import ensure_checkpoint_dir
from barwise.sources.merge import first_by_key

BOM = "\ufeff"


def unique_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["file", "line_no"])


def log_kind(file: Column) -> Column:
    """'signals' or 'executions' from the file name, else NULL."""
    base = F.regexp_extract(file, r"([^/\\]*)$", 1)
    return (F.when(base.startswith("signals_") | file.contains("/signals_"), "signals")
            .when(base.startswith("executions_") | file.contains("/executions_"), "executions"))


def header_fields(line: Column) -> Column:
    """Header names, each trimmed with a leading BOM removed."""
    return F.transform(F.split(line, ",", -1), lambda h: F.regexp_replace(F.trim(h), "^" + BOM + "+", ""))


def _header_version(line: Column, layouts: dict[str, tuple[str, ...]]) -> Column:
    fields = header_fields(line)
    out = None
    for name, cols in layouts.items():
        cond = fields == F.array(*[F.lit(c) for c in cols])
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _with_headers(lines: DataFrame, layouts: dict[str, tuple[str, ...]]) -> DataFrame:
    """Data lines with their file's layout (NULL when the header matches none)."""
    lines = unique_lines(lines)
    headers = (lines.where(F.col("line_no") == 1)
               .select("file", _header_version(F.col("line"), layouts).alias("layout")))
    data = lines.where(F.col("line_no") > 1)
    return data.join(headers, "file", "left")


def _field(name: str, cols: tuple[str, ...]) -> Column:
    return F.try_element_at(F.col("_f"), F.lit(cols.index(name) + 1))


def _status(ok_version: Column, version_parsed: Column, short: Column, failures: list[tuple[str, Column]]) -> tuple[Column, Column]:
    """(status, cause) in rule order: version unparsable, version not 1, too few fields, a field failing."""
    status = (F.when(F.col("layout").isNull(), "bad_header")
              .when(version_parsed.isNull(), "bad").when(~ok_version, "wrong_version").when(short, "bad"))
    cause = (F.when(F.col("layout").isNull(), "bad header")
             .when(version_parsed.isNull(), "unparsable schema_version").when(~ok_version, "schema_version not 1")
             .when(short, "too few fields"))
    for name, failed in failures:
        status = status.when(failed, "bad")
        cause = cause.when(failed, F.lit(f"unparsable {name}"))
    return status.otherwise("ok"), cause


def parse_signal_lines(lines: DataFrame) -> DataFrame:
    """Every data line of signal files with status, cause and the 22 parsed columns (NULL unless ok)."""
    cols = schemas.SIGNAL_COLUMNS
    df = (_with_headers(lines.where(log_kind(F.col("file")) == "signals"), {"v1": cols})
          .where(F.trim(F.col("line")) != "")
          .withColumn("_f", F.split(F.col("line"), ",", -1)))
    f = {c: _field(c, cols) for c in cols}
    version = fm.parse_int(f["schema_version"], "short")
    parsed = {
        "schema_version": version,
        "ts_gmt": fm.parse_utc_timestamp(f["ts_gmt"]),
        "symbol": F.trim(f["symbol"]), "tf": F.trim(f["tf"]),
        "bar_time": fm.parse_int(f["bar_time"], "long"),
        **{c: fm.parse_double(f[c]) for c in ("open1", "high1", "low1", "close1", "ema_fast_1", "ema_slow_1",
                                              "macd_main1", "macd_sig1", "atr1", "spread_points")},
        **{c: fm.parse_bool(f[c]) for c in ("bias_long", "bias_short", "sig_long", "sig_short", "would_trade")},
        "skip_reason": F.coalesce(f["skip_reason"], F.lit("")),
        "signal_id": F.trim(f["signal_id"]),
    }
    checked = ["ts_gmt", "bar_time", "open1", "high1", "low1", "close1", "ema_fast_1", "ema_slow_1",
               "macd_main1", "macd_sig1", "atr1", "spread_points"]
    failures = [(c, parsed[c].isNull()) for c in checked]
    status, cause = _status(version == 1, version, F.size("_f") < len(cols), failures)
    out = df.withColumn("status", status).withColumn("cause", cause)
    ok = F.col("status") == "ok"
    return out.select("file", "line_no", "status", "cause",
                      *[F.when(ok, parsed[c]).cast(schemas.SIGNAL_TYPES[c]).alias(c) for c in cols])


def parse_execution_lines(lines: DataFrame) -> DataFrame:
    """Every data line of execution files (v1 or v2 header) with status, cause and the 13 columns."""
    v1, v2 = schemas.EXECUTION_COLUMNS_V1, schemas.EXECUTION_COLUMNS_V2
    df = (_with_headers(lines.where(log_kind(F.col("file")) == "executions"), {"v1": v1, "v2": v2})
          .where(F.trim(F.col("line")) != "")
          .withColumn("_f", F.split(F.col("line"), ",", -1)))
    is_v2 = F.col("layout") == "v2"

    def fld(name: str) -> Column:
        if name == "entry_price":
            return F.when(is_v2, _field(name, v2))
        return F.when(is_v2, _field(name, v2)).otherwise(_field(name, v1))

    version = fm.parse_int(fld("schema_version"), "short")
    entry_text = F.trim(fld("entry_price"))
    parsed = {
        "schema_version": version,
        "ts_gmt": fm.parse_utc_timestamp(fld("ts_gmt")),
        "signal_id": F.trim(fld("signal_id")), "symbol": F.trim(fld("symbol")), "tf": F.trim(fld("tf")),
        "side": F.trim(fld("side")),
        "volume": fm.parse_double(fld("volume")),
        "entry_price": F.when(entry_text != "", fm.parse_double(entry_text)),
        "sl": fm.parse_double(fld("sl")), "tp": fm.parse_double(fld("tp")),
        "retcode": fm.parse_int(fld("retcode"), "int"),
        "deal_ticket": fm.parse_int(fld("deal_ticket"), "long"),
        "deal_time_gmt": fm.parse_utc_timestamp(fld("deal_time_gmt")),
    }
    failures = [(c, parsed[c].isNull()) for c in ("ts_gmt", "volume", "sl", "tp", "retcode", "deal_ticket", "deal_time_gmt")]
    failures.append(("entry_price", is_v2 & (entry_text != "") & parsed["entry_price"].isNull()))
    need = F.when(is_v2, F.lit(len(v2))).otherwise(F.lit(len(v1)))
    status, cause = _status(version == 1, version, F.size("_f") < need, failures)
    out = df.withColumn("status", status).withColumn("cause", cause)
    ok = F.col("status") == "ok"
    return out.select("file", "line_no", "status", "cause",
                      *[F.when(ok, parsed[c]).cast(schemas.EXECUTION_TYPES[c]).alias(c) for c in v2])


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: kind and whether its header matches a known layout."""
    lines = unique_lines(lines)
    kind = log_kind(F.col("file"))
    sig = _header_version(F.col("line"), {"v1": schemas.SIGNAL_COLUMNS})
    exe = _header_version(F.col("line"), {"v1": schemas.EXECUTION_COLUMNS_V1, "v2": schemas.EXECUTION_COLUMNS_V2})
    files = lines.select("file").distinct()
    headers = lines.where(F.col("line_no") == 1).select(
        "file", F.when(kind == "signals", sig.isNotNull()).when(kind == "executions", exe.isNotNull())
        .otherwise(F.lit(False)).alias("header_ok"))
    return (files.join(headers, "file", "left")
            .select("file", log_kind(F.col("file")).alias("kind"), F.coalesce("header_ok", F.lit(False)).alias("header_ok")))


def first_accepted(parsed: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per key among ok rows: the first in (file, line_no) order."""
    ok = parsed.where(F.col("status") == "ok")
    return first_by_key(ok, key, ["file", "line_no"], [c for c in columns if c != key]).select(*columns)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number and cause (bad rows and rows of rejected files)."""
    return parsed.where(F.col("status").isin("bad", "bad_header")).select("file", "line_no", "status", "cause")


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Dry run per file: rows parsed, wrong version, bad, and new against earlier lines of all files."""
    heads = header_report(lines)
    sig = parse_signal_lines(lines).select("file", "line_no", "status", F.col("signal_id").alias("_key"),
                                           F.lit("signals").alias("_kind"))
    exe = parse_execution_lines(lines).select("file", "line_no", "status", F.col("deal_ticket").cast("string").alias("_key"),
                                              F.lit("executions").alias("_kind"))
    # Statuses feed both the first-key search and the per-file counts: checkpointed to the shared
    # checkpoint folder so the lines are parsed once.
    ensure_checkpoint_dir(lines.sparkSession)
    rows = sig.unionByName(exe).checkpoint(eager=True)
    firsts = (rows.where(F.col("status") == "ok")
              .groupBy("_kind", "_key").agg(F.min(F.struct("file", "line_no")).alias("_first"))
              .select(F.col("_first.file").alias("file"), F.col("_first.line_no").alias("line_no"),
                      F.lit(True).alias("_new")))
    counted = (rows.join(firsts, ["file", "line_no"], "left")
               .groupBy("file").agg(
                   F.count_if(F.col("status") == "ok").alias("rows_parsed"),
                   F.count_if(F.col("status") == "wrong_version").alias("wrong_version"),
                   F.count_if(F.col("status") == "bad").alias("bad"),
                   F.count_if((F.col("status") == "ok") & F.coalesce("_new", F.lit(False))).alias("new_rows")))
    return (heads.join(counted, "file", "left")
            .select("file", "kind", "header_ok",
                    *[F.when(F.col("header_ok"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)
                      for c in ("rows_parsed", "wrong_version", "bad", "new_rows")]))
