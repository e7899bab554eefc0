"""Scoring of arriving signals with a saved fill model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwise.operators.models import TrainedModel
from barwise.operators.scoring import score_signals
from barwise.streaming.runner import run_until_idle


def run_signal_scoring(signals: DataFrame, policy: DataFrame, model_dir: str, table: str, checkpoint: str,
                       policy_version: str | None = "adaptive_a") -> None:
    """Append the score and policy of each arriving tradeable signal to ``table``.

    ``signals`` streams a table that holds each signal once, as ``run_signal_ingest`` keeps it. ``model_dir`` is a
    folder that a training job wrote; its preprocessing uses train-time values only, so a signal gets the same
    score here as in a batch. The file sink commits each batch once: a restart neither repeats nor loses rows.
    """
    model = TrainedModel.load(model_dir).model
    scored = score_signals(model, signals, policy, policy_version)
    run_until_idle(scored.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
