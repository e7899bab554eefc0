"""Streaming ingestion with idempotent appends: signal loads, execution loads, raw log files, score gating.

Each micro-batch is handled by ``foreachBatch`` as a plain DataFrame: the first row per key in load
order is kept, keys already stored are removed with an anti-join, and the rest is appended. A batch
replayed after a failure or restart therefore inserts nothing twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barwise import schemas
from barwise.functions.formats import utc_day
from barwise.operators import buckets as bk
from barwise.operators import gate
from barwise.sources import logs, merge
from barwise.streaming.runner import run_until_idle


def _report(spark, path: str, batch_id: int, read: int, inserted: int) -> None:
    spark.createDataFrame([(int(batch_id), int(read), int(inserted))],
                          "batch_id long, rows_read long, rows_inserted long").write.mode("append").parquet(path)


def run_signal_ingest(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Append eligible signal rows of each batch whose signal_id is new; table partitioned by UTC day.

    Stored rows carry ``id_day`` (the day encoded in the signal id), so each batch checks only stored
    keys within its own range of id days."""
    cols = list(schemas.SIGNAL_OUTPUT_COLUMNS) + ["id_day", "day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = (merge.eligible_signal_rows(batch).withColumn("day", utc_day(F.col("ts_gmt")))
              .withColumn("id_day", merge.signal_id_day(F.col("signal_id"))))
        read, inserted = merge.append_new(ok, table, "signal_id", list(schemas.LOAD_ORDER), cols, partition_by=["day"],
                                          prune="id_day")
        _report(batch.sparkSession, table + "-report", batch_id, read, inserted)

    run_until_idle(rows.writeStream.foreachBatch(handle), checkpoint)


def run_execution_ingest(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Append eligible execution rows of each batch whose deal_ticket is new."""
    cols = list(schemas.EXECUTION_OUTPUT_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch if "entry_price" in batch.columns else batch.withColumn("entry_price", F.lit(None).cast("double"))
        ok = merge.eligible_execution_rows(b)
        read, inserted = merge.append_new(ok, table, "deal_ticket", list(schemas.LOAD_ORDER), cols, prune="deal_ticket")
        _report(batch.sparkSession, table + "-report", batch_id, read, inserted)

    run_until_idle(rows.writeStream.foreachBatch(handle), checkpoint)


def run_log_file_ingest(lines: DataFrame, signals_table: str, executions_table: str, quarantine_table: str,
                        checkpoint: str) -> None:
    """Parse whole raw log files arriving as (file, line_no, line) batches; quarantine and append."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsing is the dear part, and each table takes several passes over the rows.
        sig = logs.parse_signal_lines(batch).persist()
        exe = logs.parse_execution_lines(batch).persist()
        try:
            rejected = logs.quarantine(sig).unionByName(logs.quarantine(exe))
            _append_quarantine(rejected, quarantine_table)
            sig_ok = sig.where(F.col("status") == "ok").withColumn("id_day", merge.signal_id_day(F.col("signal_id")))
            merge.append_new(sig_ok, signals_table, "signal_id", ["file", "line_no"],
                             list(schemas.SIGNAL_COLUMNS) + ["id_day"], prune="id_day")
            merge.append_new(exe.where(F.col("status") == "ok"), executions_table, "deal_ticket", ["file", "line_no"],
                             list(schemas.EXECUTION_COLUMNS_V2), prune="deal_ticket")
        finally:
            sig.unpersist()
            exe.unpersist()

    run_until_idle(lines.writeStream.foreachBatch(handle), checkpoint)


def _append_quarantine(rejected: DataFrame, table: str) -> None:
    keyed = rejected.withColumn("qkey", F.concat_ws("#", "file", F.col("line_no").cast("string")))
    merge.append_new(keyed, table, "qkey", ["file", "line_no"], ["qkey", "file", "line_no", "status", "cause"],
                     prune="file")


BEST_SCORE_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()), T.StructField("signal_id", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("scored_at", T.TimestampType())])
BEST_STATE_SCHEMA = T.StructType([
    T.StructField("signal_ids", T.ArrayType(T.StringType())), T.StructField("scored_us", T.ArrayType(T.LongType())),
    T.StructField("scores", T.ArrayType(T.DoubleType()))])
SCORE_GROUPS = 64


def _keep_best(key, batches, state):
    """Emit a signal's score when it beats the best one seen; the best lives in state until the watermark
    passes it (a later arrival is then newer anyway, and an older one is dropped as late).

    A call handles one group of a model's signals. Times are epoch microseconds of the UTC session clock."""
    arrived = [pdf[["signal_id", "score", "scored_at"]] for pdf in batches if len(pdf)]
    if state.hasTimedOut and not arrived:
        state.remove()
        return
    ids, times, scores = state.get if state.exists else ([], [], [])
    best = pd.DataFrame({"signal_id": pd.Series(ids, dtype=object), "score": pd.Series(scores, dtype="float64"),
                         "scored_at": pd.to_datetime(pd.Series(times, dtype="int64"), unit="us"), "new": False})
    rows = pd.concat([x for x in (best, *(a.assign(new=True) for a in arrived)) if len(x)], ignore_index=True)
    rows["us"] = rows["scored_at"].astype("datetime64[us]").astype("int64")
    rows["rank"] = rows["score"].astype("float64").fillna(float("-inf"))
    # Of equal scores the stored one stays, so it sorts behind the new ones.
    rows = rows.sort_values(["us", "rank", "new"], ascending=[True, True, False], kind="mergesort")
    top = rows.drop_duplicates("signal_id", keep="last")
    better = top[top["new"].astype(bool)]
    if len(better):
        yield better[["signal_id", "score", "scored_at"]].assign(model_id=key[0])[BEST_SCORE_SCHEMA.names]
    watermark = state.getCurrentWatermarkMs()
    kept = top[top["us"] // 1000 >= watermark]
    state.update((kept["signal_id"].tolist(), kept["us"].tolist(),
                  [None if pd.isna(x) else float(x) for x in kept["score"]]))
    state.setTimeoutTimestamp(max(int(top["us"].max()) // 1000, watermark + 1))


def best_scores(scores: DataFrame, model_id: str, lateness: str = "1 hour") -> DataFrame:
    """Per (model_id, signal_id): each score that beats every earlier one, within ``lateness``.

    Signals share ``SCORE_GROUPS`` states, as a state of its own for each would cost far more than its few scores."""
    s = scores.where(F.col("model_id") == model_id).withWatermark("scored_at", lateness)
    group = F.pmod(F.xxhash64("signal_id"), F.lit(SCORE_GROUPS)).alias("signals")
    return (s.select("model_id", "signal_id", "score", "scored_at", group).groupBy("model_id", "signals")
            .applyInPandasWithState(_keep_best, BEST_SCORE_SCHEMA, BEST_STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def run_score_gate(scores: DataFrame, signals: DataFrame, policy: DataFrame, table: str, checkpoint: str,
                   model_id: str, policy_version: str = "adaptive_a", mode: str = "filter",
                   threshold: float = 0.65, lateness: str = "1 hour") -> None:
    """Gate each arriving score against the static policy and append its decision to ``table``.

    A repeated score of a signal yields a new decision only when it is newer (latest scored_at, ties to
    the higher score) than the best one kept in state, which expires with the watermark; readers take
    the newest decision per signal (``latest_decisions``). The file sink commits each batch once, so a
    restart resumes without repeats.
    """
    tradeable = signals.where(F.col("would_trade")).select(*[c for c in signals.columns if c not in ("score", "scored_at")])
    best = best_scores(scores, model_id, lateness)
    resolved = bk.resolve_policy(best.join(tradeable, "signal_id"), policy, policy_version)
    decided = gate.score_gate(resolved.withColumnRenamed("risk_multiplier", "_prm"), mode, threshold,
                              row_threshold=F.col("threshold"), row_multiplier=F.col("_prm"))
    decided = decided.select("model_id", "signal_id", "bucket_id", "score", "thr_eff", "allow", "proceed",
                             "reason", "risk_multiplier", "scored_at")
    writer = decided.writeStream.format("parquet").option("path", table).outputMode("append")
    run_until_idle(writer, checkpoint)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The newest stored decision per (model_id, signal_id)."""
    cols = [c for c in decisions.columns if c not in ("model_id", "signal_id")]
    order = F.struct("scored_at", F.coalesce("score", F.lit(float("-inf"))))
    return (decisions.groupBy("model_id", "signal_id").agg(F.max_by(F.struct(*cols), order).alias("_d"))
            .select("model_id", "signal_id", *[F.col(f"_d.{c}").alias(c) for c in cols]))
