"""Scores of signals by a saved fill model, with the threshold of each signal's bucket."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions.payloads import parse_feature_payloads, parse_score_responses
from barwise.operators import buckets as bk
from barwise.operators.models import TrainedModel, positive_score


def score_signals(model: PipelineModel, signals: DataFrame, policy: DataFrame | None = None,
                  policy_version: str | None = None, threshold: float = 0.65) -> DataFrame:
    """One row per tradeable signal: score, class, bucket, threshold, multiplier and whether it would be allowed.

    Works on stored and on arriving signals. Without a ``policy_version`` all signals have ``threshold``.
    """
    scored = positive_score(model, signals.where(F.col("would_trade")))
    if policy_version is not None:
        scored = bk.resolve_policy(scored, policy, policy_version)
    else:
        scored = (scored.withColumn("bucket_id", F.lit(None).cast("string"))
                  .withColumn("threshold", F.lit(float(threshold))).withColumn("risk_multiplier", F.lit(1.0)))
    return scored.select("signal_id", "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("int").alias("predicted_class"),
                         "bucket_id", "threshold", "risk_multiplier",
                         (F.col("score") >= F.col("threshold")).alias("would_allow"))


def replay_requests(model: TrainedModel, calls: DataFrame, policy: DataFrame, policy_version: str) -> DataFrame:
    """Answer logged scoring requests again with a saved model and policy, and compare with the logged answers.

    A request that is no JSON object or lacks a key gets status 422 and no answer. Missing numbers (NaN too) are filled as in
    training. The logged HTTP status only decides whether there is a logged answer to compare with.
    """
    needed = [c for kind in ("numeric_features", "categorical_features", "flag_features") for c in model.manifest[kind]]
    unknown = sorted(set(needed) - set(schemas.PAYLOAD_KEYS))
    if unknown:
        raise ValueError(f"the saved model needs features that requests do not have: {unknown}")
    requests = parse_feature_payloads(calls)
    numbers = {c: F.when(~F.isnan(c), F.col(c)) for c in schemas.NUMERIC_FEATURES if c != "bar_time"}
    scored = positive_score(model.model, requests.where(~F.col("rejected")).withColumns(numbers))
    answers = bk.resolve_policy(scored, policy, policy_version).select(
        "call_id", F.lit(200).alias("status"), "score", "bucket_id", "threshold", "risk_multiplier",
        F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False)).alias("would_allow"))
    logged = parse_score_responses(calls).select("call_id", F.col("would_allow").alias("logged_allow"))
    return (logged.join(answers, "call_id", "left")
            .select("call_id", F.coalesce("status", F.lit(422)).alias("status"), "score", "bucket_id", "threshold", "risk_multiplier",
                    "would_allow", "logged_allow", (F.col("would_allow") != F.col("logged_allow")).alias("changed")))
