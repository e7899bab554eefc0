"""Rules at the edges of the data: many digits, spans without length, padded text, unseen categories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions import journal
from barwise.operators import features, models
from barwise.plans import model_jobs, policy_jobs, risk_jobs
from barwise.sources import dataset_io

T0 = dt.datetime(2026, 3, 2, 12)


def test_only_the_final_line_break_of_a_journal_is_dropped(spark):
    files = spark.createDataFrame([("f", bytearray(b"one\n\n"))], "file string, content binary")
    assert [r.line for r in journal.read_journals(files).orderBy("line_no").collect()] == ["one", ""]


def test_csv_datasets_keep_spaces_around_text(spark, tmp_path):
    rows = spark.createDataFrame([(T0, True, " buy ")], "ts_gmt timestamp, y_has_fill boolean, side string")
    dataset_io.write_dataset(rows, str(tmp_path / "set"), "csv")
    assert dataset_io.read_dataset(spark, str(tmp_path / "set"), "csv").first().side == " buy "


def test_unseen_categories_are_all_zeros(spark):
    names = [f"S{i:02d}" for i in range(40)]
    train = spark.createDataFrame([(n, "PERIOD_M5") for n in names for _ in range(2 if n < "S31" else 1)], "symbol string, tf string")
    vocab = features.fit_vocabulary(train)
    numbers = {c: 0.0 for c in schemas.NUMERIC_FEATURES}
    sql, columns = models.preprocessing_sql(features.ScalerFit(numbers, numbers, {c: 1.0 for c in numbers}), vocab, flags=False)
    rows = spark.createDataFrame([("S00", "PERIOD_M5"), ("S39", "PERIOD_M5"), ("NEW", "PERIOD_M5")], "symbol string, tf string")
    rows = rows.select("*", *[F.lit(0.0).alias(c) for c in schemas.NUMERIC_FEATURES])
    coded = spark.sql(sql.replace("__THIS__", "{rows}"), rows=rows).collect()
    symbol = [c for c in columns if c.startswith("f_cat_symbol")]
    assert [sum(r[c] for c in symbol) for r in coded] == [1.0, 1.0, 0.0]
    assert coded[1][symbol[-1]] == 1.0


def test_intents_reject_what_position_caps_rejects(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    intents = risk_jobs.order_intents(spark, root).where("reject_stage is null").select("signal_id")
    assert intents.join(risk_jobs.position_caps(spark, root).where("not passed"), "signal_id").count() == 0


def test_policy_drift_counts_every_dataset_row_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    drift = policy_jobs.policy_drift(spark, root)
    rows = drift.collect()
    assert sum(r.n for r in rows) == policy_jobs.labelled_dataset(spark, root).count()
    assert len({(r.window_start, r.bucket_id) for r in rows}) == len(rows)
    assert all(r.window_start.weekday() == 0 for r in drift.select(F.to_date("window_start").alias("window_start")).collect())


def test_scoring_with_a_saved_model_trains_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    model_jobs.train_forest(spark, root, model_dir=str(tmp_path / "model"))
    first = {r.signal_id: r.score for r in model_jobs.score_rows(spark, root, model_dir=str(tmp_path / "model")).collect()}
    again = {r.signal_id: r.score for r in model_jobs.score_rows(spark, root, model_dir=str(tmp_path / "model")).collect()}
    assert first == again and all(0 <= s <= 1 for s in first.values())
