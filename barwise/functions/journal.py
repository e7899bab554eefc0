"""Tester journals: decoding mixed-encoding files into lines, extracting gate events, per-file summary.

Decoding is a vectorised pandas UDF over the binary column (Python's codecs substitute U+FFFD for
malformed input, where Spark's ``decode`` raises); line splitting and pattern matching are JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from barwise.operators.gate import latest_scores

DEFAULT_MARKER = "SFG AiGate"


def _decoder(marker: str):
    marker_text = marker

    @pandas_udf("string")
    def decode(content: pd.Series) -> pd.Series:
        def one(b):
            if b is None:
                return None
            b = bytes(b)
            text = b.decode("utf-16-le", errors="replace")
            if marker_text not in text:
                text = b.decode("utf-8", errors="replace")
            return text[1:] if text.startswith("\ufeff") else text
        return content.map(one)

    return decode


def read_journals(journal_files: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """One row per text line: file, line_no (from 1), line. A final line break adds no empty line."""
    text = F.col("_text")
    body = F.regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    lines = F.when(text == "", F.array()).otherwise(F.split(body, r"\r\n|\n|\r", -1))
    return (journal_files.select("file", _decoder(marker)(F.col("content")).alias("_text"))
            .select("file", F.posexplode(lines).alias("_pos", "line"))
            .select("file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line"))


def _words_after(text: str) -> Column:
    """The space-separated words that follow the first ``text`` in the line, NULL where it has none."""
    return F.split(F.get(F.split("line", rf"\Q{text}\E", 2), 1), " ")


def _value(words: str, place: Column | int, key: str) -> Column:
    """The value of the word ``key=value`` at a place; NULL if another word stands there or the value is empty."""
    word = F.get(F.col(words), F.lit(place) if isinstance(place, int) else place)
    return F.when(word.startswith(f"{key}=") & ~word.rlike(r"\s") & (F.length(word) > len(key) + 1), F.substr(word, F.lit(len(key) + 2)))


def _number(text: Column) -> Column:
    """The digits and dots that a text starts with, NULL if it starts with neither."""
    return F.nullif(F.regexp_extract(text, "^[0-9.]+", 0), F.lit(""))


def _only_number(text: Column) -> Column:
    return F.when(F.translate(text, "0123456789.", "") == "", text)


def _flag(text: Column) -> Column:
    return F.when(text.startswith("true"), F.lit(True)).when(text.startswith("false"), F.lit(False))


def _last_place(words: str, before: Column, found: Callable[[Column], Column]) -> Column:
    """The last place earlier than ``before`` where ``found`` holds, NULL if there is none."""
    places = F.sequence(F.lit(0), F.size(words) - 1)
    return F.when(F.col(words).isNotNull(), F.array_max(F.filter(places, lambda i: (i < before) & F.coalesce(found(i), F.lit(False)))))


def parse_gate_journal(lines: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Typed gate events: decision, block, mock and balance rows (a line can give several kinds).

    A decision names, after its signal id, the score, bucket and threshold side by side, later the two flags side by
    side, and later a reason. Other fields may stand between; of repeated fields the last count.
    """
    found = (lines.select("file", "line_no", "line", _words_after(f"{marker}: signal_id=").alias("gate"),
                          _words_after("tester MOCK ").alias("mock"), _words_after("final balance ").alias("final"))
             .withColumn("why", _last_place("gate", F.size("gate"), lambda i: _value("gate", i, "reason").isNotNull()))
             .withColumn("flags", _last_place("gate", F.col("why") - 1, lambda i: _value("gate", i, "allow").isin("true", "false")
                                              & _flag(_value("gate", i + 1, "shadow")).isNotNull()))
             .withColumn("scores", _last_place("gate", F.col("flags") - 2, lambda i: _only_number(_value("gate", i, "score")).isNotNull()
                                               & _value("gate", i + 1, "bucket").isNotNull()
                                               & _number(_value("gate", i + 2, "thr_eff")).isNotNull())))
    scores, flags = F.col("scores"), F.col("flags")
    event = "kind string, signal_id string, score double, bucket_id string, thr_eff double, allow boolean, shadow boolean, reason string, balance double"
    names = [field.split(" ")[0] for field in event.split(", ")]

    def row(kind: str, **values: Column) -> Column:
        every = {"kind": F.lit(kind), **values}
        return F.struct(*[every.get(n, F.lit(None)).alias(n) for n in names]).cast(f"struct<{event.replace(' ', ':').replace(',:', ',')}>")

    mock_score, mock_threshold = _only_number(_value("mock", 0, "score")), _number(_value("mock", 1, "thr_eff"))
    balance = _number(F.get("final", 0))
    kinds = F.array_compact(F.array(
        F.when(scores.isNotNull(), row(
            "decision", signal_id=F.get("gate", 0), score=_value("gate", scores, "score").try_cast("double"),
            bucket_id=_value("gate", scores + 1, "bucket"), thr_eff=_number(_value("gate", scores + 2, "thr_eff")).try_cast("double"),
            allow=_flag(_value("gate", flags, "allow")), shadow=_flag(_value("gate", flags + 1, "shadow")),
            reason=_value("gate", F.col("why"), "reason"))),
        F.when(F.col("line").contains("FILTER BLOCK"), row("block")),
        F.when(mock_score.isNotNull() & mock_threshold.isNotNull(),
               row("mock", score=mock_score.try_cast("double"), thr_eff=mock_threshold.try_cast("double"))),
        F.when(balance.isNotNull(), row("balance", balance=balance.try_cast("double")))))
    return found.select("file", "line_no", F.explode(kinds).alias("event")).select("file", "line_no", "event.*")


def journal_summary(files: DataFrame, lines: DataFrame, marker: str = DEFAULT_MARKER,
                    stamp: str | None = None) -> DataFrame:
    """Per file: decisions, allowed, blocks, last mock settings and last final balance.

    ``stamp`` keeps only lines whose first 20 characters contain it (a substring test).
    """
    if stamp is not None:
        lines = lines.where(F.substring("line", 1, 20).contains(stamp))
    ev = parse_gate_journal(lines, marker)
    k = F.col("kind")
    agg = ev.groupBy("file").agg(
        F.count_if(k == "decision").alias("decisions"),
        F.count_if((k == "decision") & F.col("allow")).alias("allowed"),
        F.count_if(k == "block").alias("blocks"),
        F.max_by(F.when(k == "mock", F.struct("score", "thr_eff")), F.when(k == "mock", F.col("line_no"))).alias("_mock"),
        F.max_by(F.when(k == "balance", F.col("balance")), F.when(k == "balance", F.col("line_no"))).alias("final_balance"))
    return (files.select("file").distinct().join(agg, "file", "left")
            .select("file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("decisions", "allowed", "blocks")],
                    F.col("_mock.score").alias("mock_score"), F.col("_mock.thr_eff").alias("mock_thr"), "final_balance"))


def gate_agreement(events: DataFrame, score_log: DataFrame, policy: DataFrame, policy_version: str,
                   default_threshold: float = 0.65, tolerance: float = 5e-5) -> DataFrame:
    """Per logged gate decision: does it agree with the stored scores and the stored policy?

    ``score_agrees``: the logged score is within ``tolerance`` (journals print four decimals) of some
    model's latest stored score for the signal; ``matching_model`` names the first such model.
    ``threshold_agrees``: the logged effective threshold equals the policy's for the logged bucket (a
    threshold outside (0, 1] or a missing bucket falls back to the version default, then to
    ``default_threshold``). ``allow_consistent``: the logged allow flag equals score >= threshold.

    Scores are folded into one map per signal before the join, so every decision line meets one row.
    """
    decisions = events.where(F.col("kind") == "decision").select(
        "file", "line_no", "signal_id", "bucket_id", F.col("score").alias("logged_score"),
        F.col("thr_eff").alias("logged_threshold"), F.col("allow").alias("logged_allow"))
    per_signal = latest_scores(score_log).groupBy("signal_id").agg(
        F.map_from_entries(F.collect_list(F.struct("model_id", "score"))).alias("_scores"),
        F.max_by("score", F.struct("scored_at", "model_id")).alias("latest_score"))
    version = policy.where(F.col("policy_version") == policy_version)
    header = version.agg(F.max("default_threshold").alias("_default")).withColumn("_v", F.lit(policy_version))
    lookup = version.groupBy("bucket_id").agg(F.max("threshold").alias("_thr"))
    thr = F.col("_thr")
    fallback = F.coalesce(F.col("_default"), F.lit(float(default_threshold)))
    policy_thr = F.when((thr > 0) & (thr <= 1), thr).otherwise(fallback)
    matches = F.filter(F.map_entries("_scores"),
                       lambda e: F.abs(e["value"] - F.col("logged_score")) <= F.lit(float(tolerance)))
    matching = F.array_min(F.transform(matches, lambda e: e["key"]))
    out = (decisions.join(per_signal, "signal_id", "left")
           .join(lookup, "bucket_id", "left")
           .withColumn("_v", F.lit(policy_version)).join(F.broadcast(header), "_v", "left")
           .withColumn("policy_threshold", policy_thr)
           .withColumn("matching_model", matching))
    score_ok = F.col("matching_model").isNotNull()
    thr_ok = F.coalesce(F.abs(F.col("policy_threshold") - F.col("logged_threshold")) <= F.lit(float(tolerance)), F.lit(False))
    allow_ok = F.coalesce(F.col("logged_allow") == (F.col("logged_score") >= F.col("logged_threshold")), F.lit(False))
    return out.select(
        "file", "line_no", "signal_id", "bucket_id", "logged_score", "latest_score", "matching_model",
        "logged_threshold", "policy_threshold", "logged_allow",
        score_ok.alias("score_agrees"), thr_ok.alias("threshold_agrees"), allow_ok.alias("allow_consistent"),
        (score_ok & thr_ok & allow_ok).alias("agrees"))
