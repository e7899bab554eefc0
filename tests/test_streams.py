"""Stream operators on built micro-batches: the watermarked best score per (model, signal)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from barwise.plans import model_jobs
from barwise.plans.common import merged_signals
from barwise.sources import tables
from barwise.streaming import ingest, scoring
from barwise.streaming.runner import PARTITIONS, file_stream, run_until_idle

UTC = dt.timezone.utc
SCHEMA = "model_id string, signal_id string, score double, scored_at timestamp"


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 2, hour, minute, tzinfo=UTC)


def test_best_scores_keep_newer_and_drop_late(spark):
    # Made-up score log batches for the test, one file per micro-batch.
    batches = [
        [("m", "A", 0.5, at(10)), ("m", "B", 0.4, at(10)), ("x", "A", 0.9, at(10))],
        [("m", "A", 0.7, at(10, 30)), ("m", "A", 0.6, at(10, 30)), ("m", "B", 0.9, at(9, 59))],
        [("m", "C", 0.8, at(13)), ("m", "A", None, at(12, 30))],
        [("m", "A", 0.99, at(11)), ("m", "C", 0.85, at(13))],
        [("m", "D", 0.1, at(11, 59))],
    ]
    base = tempfile.mkdtemp(prefix="barwise-stream-")
    source, sink, ckpt = (os.path.join(base, x) for x in ("in", "out", "ckpt"))
    os.makedirs(source)
    table_schema = pa.schema([("model_id", pa.string()), ("signal_id", pa.string()), ("score", pa.float64()),
                              ("scored_at", pa.timestamp("us", tz="UTC"))])
    for i, rows in enumerate(batches):
        path = os.path.join(source, f"{i:02d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(table_schema.names, r)) for r in rows], table_schema), path)
        os.utime(path, (1_772_000_000 + i, 1_772_000_000 + i))  # the stream takes files in the order of these times
    stream = file_stream(spark.readStream, source, spark.createDataFrame([], SCHEMA).schema)
    writer = ingest.best_scores(stream, "m").writeStream.format("parquet").option("path", sink).outputMode("append")
    run_until_idle(writer, ckpt)
    # Scores of equal time come in the order in which the stream wrote them.
    written = spark.read.parquet(sink).select("*", "_metadata.file_modification_time")
    got = [(r.signal_id, r.scored_at, r.score) for r in
           sorted(written.collect(), key=lambda r: (r.signal_id, r.scored_at, r.file_modification_time))]
    # A: 0.5, then 0.7 (newer; the tie at 10:30 keeps the higher score), then the NULL score at 12:30
    # (newer still); 0.99 at 11:00 is older than the kept 12:30. B keeps 0.4 (the repeat is older).
    # C: 0.85 ties on time and beats 0.8. D (11:59) arrives once the watermark has reached 12:00: Spark
    # drops rows older than the watermark of the previous micro-batch, so D is late and dropped.
    names = [(s, v) for s, _, v in got]
    assert names == [("A", 0.5), ("A", 0.7), ("A", None), ("B", 0.4), ("C", 0.8), ("C", 0.85)], names


def test_many_signals_share_few_states_and_keep_their_own_best(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    minutes = 20
    for i in range(2):  # made-up scores: of the second batch, those of even signals are newer
        spark.range(1000).selectExpr(
            "'m' AS model_id", "concat('S', id) AS signal_id", f"{i} + id / 1000.0D AS score",
            f"timestamp'2026-03-02 10:00:00' + make_interval(0, 0, 0, 0, 0, {i} * if(id % 2 = 0, {minutes}, -{minutes})) AS scored_at",
        ).coalesce(1).write.mode("append").parquet(source)
        stream = file_stream(spark.readStream, source, spark.createDataFrame([], SCHEMA).schema)
        query = (ingest.best_scores(stream, "m").writeStream.format("parquet").option("path", sink).outputMode("append")
                 .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        query.awaitTermination()
        assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= ingest.SCORE_GROUPS
    got = sorted((r.signal_id, r.score) for r in spark.read.parquet(sink).collect())
    assert got == sorted((f"S{i}", b + i / 1000) for b in range(2) for i in range(1000) if b == 0 or i % 2 == 0)


def test_streams_hold_no_more_states_than_the_cluster_has_cores(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    spark.range(100).write.parquet(source)
    own = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, "64")
    try:
        counts = file_stream(spark.readStream, source, "id long", files_per_batch=100).groupBy("id").count()
        run_until_idle(counts.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: batch.write.mode("append").parquet(sink)), ckpt)
        assert spark.conf.get(PARTITIONS) == "64"
    finally:
        spark.conf.set(PARTITIONS, own)
    assert spark.read.parquet(sink).count() == 100
    states = [x for x in os.listdir(os.path.join(ckpt, "state", "0")) if x.isdigit()]
    assert len(states) <= max(8, spark.sparkContext.defaultParallelism)


def test_arriving_signals_are_scored_as_in_a_batch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    model, source, scores, ckpt = (str(tmp_path / x) for x in ("model", "in", "scores", "ckpt"))
    model_jobs.train_forest(spark, root, model_dir=model)
    signals = merged_signals(spark, root)
    policy = tables.read_table(spark, root, "bucket_policy")
    for part in (0, 1):  # the second run resumes where the first one stopped
        signals.where(f"pmod(hash(signal_id), 2) = {part}").write.mode("append").parquet(source)
        stream = spark.readStream.schema(signals.schema).parquet(source)
        scoring.run_signal_scoring(stream, policy, model, scores, ckpt)
    expected = sorted(map(tuple, model_jobs.score_rows(spark, root, model_dir=model).collect()))
    assert sorted(map(tuple, spark.read.parquet(scores).collect())) == expected and expected
