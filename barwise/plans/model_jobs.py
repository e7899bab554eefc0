"""Jobs for logged-score metrics, model features and the trained fill and regime models."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions.quantiles import exact_quantiles
from barwise.operators import features as ft
from barwise.operators import metrics as mt
from barwise.operators import models as md
from barwise.operators.scoring import replay_requests, score_signals
from barwise.operators.signals import regime_tag
from barwise.operators.splits import with_row_index
from barwise.plans import policy_jobs
from barwise.plans.common import merged_signals, write_and_read
from barwise.plans.policy_jobs import TRAIN_FRACTION, fraction_split
from barwise.session import work_path
from barwise.sources import tables

MODEL_A = "rf_2026w11"
MODEL_B = "gbt_2026w11"
METRIC_COLUMNS = ("split", "n", "positive_rate", "brier", "log_loss", "pr_auc")

# Reference SQL (DuckDB dialect) for the metric jobs below.
SCORED_CTE = f"""{policy_jobs.dataset_jobs.DATASET_CTE}, {policy_jobs.split_cte('dataset')},
latest AS (SELECT model_id, signal_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, signal_id ORDER BY scored_at DESC, score DESC) AS rn
  FROM score_log WHERE score IS NOT NULL) WHERE rn = 1),
scored AS (SELECT l.model_id, l.signal_id, l.score, s.split, s.symbol, s.atr1, CAST(s.y_has_fill AS DOUBLE) AS y
           FROM latest l JOIN splitted s USING (signal_id))"""


def average_precision_sql(groups: str) -> str:
    """``ap``: average precision per group of ``scored`` (grouping columns comma-separated)."""
    return f"""per_score AS (SELECT {groups}, score, sum(y) AS tp, count(*) AS n FROM scored GROUP BY {groups}, score),
cum AS (SELECT *, sum(tp) OVER w AS ctp, sum(n) OVER w AS cn, sum(tp) OVER (PARTITION BY {groups}) AS pos
        FROM per_score WINDOW w AS (PARTITION BY {groups} ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ap AS (SELECT {groups}, CASE WHEN max(pos) > 0 THEN sum(tp / pos * ctp / cn) END AS pr_auc FROM cum GROUP BY {groups})"""


BINARY_METRICS_SQL = f"""WITH {SCORED_CTE}, {average_precision_sql("model_id, split")},
base AS (SELECT model_id, split, count(*) AS n, avg(y) AS positive_rate, avg((score - y) * (score - y)) AS brier,
                avg(-(y * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                      + (1 - y) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS ll,
                min(y) = max(y) AS single FROM scored GROUP BY model_id, split)
SELECT b.model_id, b.split, b.n, b.positive_rate, b.brier, CASE WHEN NOT single THEN ll END AS log_loss,
       CASE WHEN NOT single THEN a.pr_auc END AS pr_auc, CASE WHEN single THEN 'single_class' ELSE '' END AS note
FROM base b LEFT JOIN ap a USING (model_id, split)"""

CALIBRATION_TABLE_SQL = f"""WITH {SCORED_CTE}
SELECT model_id, CAST(len(list_filter([0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875], lambda e: e < score)) AS INTEGER) AS bin,
       count(*) AS n, avg(score) AS mean_pred, avg(y) AS frac_pos
FROM scored WHERE split = 'validation' GROUP BY ALL"""

METRICS_BY_SYMBOL_SQL = f"""WITH {SCORED_CTE.replace("JOIN splitted s USING (signal_id))", "JOIN splitted s USING (signal_id) WHERE s.split = 'validation')")},
{average_precision_sql("model_id, symbol")},
base AS (SELECT model_id, symbol, count(*) AS n, avg(y) AS event_rate, avg(score) AS mean_pred,
                count(*) >= 2 AND min(y) <> max(y) AS ok FROM scored GROUP BY model_id, symbol)
SELECT b.model_id, b.symbol, b.n, b.event_rate, b.mean_pred, CASE WHEN ok THEN a.pr_auc END AS pr_auc
FROM base b LEFT JOIN ap a USING (model_id, symbol)"""

CLASS_WEIGHTS_SQL = f"""WITH {policy_jobs.dataset_jobs.DATASET_CTE}, {policy_jobs.split_cte('dataset')},
c AS (SELECT count(*) FILTER (WHERE NOT y_has_fill) AS n0, count(*) FILTER (WHERE y_has_fill) AS n1
      FROM splitted WHERE split = 'train'),
k AS (SELECT *, (n0 > 0)::INT + (n1 > 0)::INT AS k FROM c)
SELECT 'balanced' AS scheme, 0.0 AS label, n0 AS n_label, CASE WHEN n0 > 0 THEN (n0 + n1) / (k * n0) END AS weight FROM k
UNION ALL SELECT 'balanced', 1.0, n1, CASE WHEN n1 > 0 THEN (n0 + n1) / (k * n1) END FROM k
UNION ALL SELECT 'positive', 0.0, n0, 1.0 FROM k
UNION ALL SELECT 'positive', 1.0, n1, CASE WHEN n1 > 0 THEN n0 / n1 ELSE 1.0 END FROM k"""

FEATURE_MATRIX_SQL = f"""WITH {policy_jobs.dataset_jobs.DATASET_CTE}
SELECT signal_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in schemas.NUMERIC_FEATURES + schemas.FLAG_FEATURES)},
       symbol, tf, CASE WHEN y_has_fill THEN 1.0 ELSE 0.0 END AS label FROM dataset"""


# ---------------------------------------------------------------- logged scores

def scored_rows(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Per (model_id, signal_id): the latest non-NULL logged score (ties: higher score) joined to the
    labelled dataset with its split; ``y`` is the fill label as 0/1."""
    log = tables.read_table(spark, root, "score_log").where(F.col("score").isNotNull())
    latest = (log.groupBy("model_id", "signal_id")
              .agg(F.max_by("score", F.struct("scored_at", "score")).alias("score")))
    split = write_and_read(fraction_split(spark, root, frac), "split-dataset")
    rows = split.select("signal_id", "split", "symbol", "atr1", F.col("y_has_fill").cast("double").alias("y"))
    # Metrics read the scored rows several times (counts, per-score sums, totals): stored once.
    return write_and_read(latest.join(rows, "signal_id"), "scored-rows")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.binary_metrics(scored_rows(spark, root), ["model_id", "split"]).select(
        "model_id", "split", "n", "positive_rate", "brier", "log_loss", "pr_auc", "note")


def _validation(spark: SparkSession, root: str) -> DataFrame:
    return scored_rows(spark, root).where(F.col("split") == "validation")


def calibration_table(spark: SparkSession, root: str, bins: int = 8) -> DataFrame:
    return mt.calibration_table(_validation(spark, root), ["model_id"], bins).select(
        "model_id", "bin", "n", "mean_pred", "frac_pos")


def _by_symbol(scored: DataFrame, groups: list[str]) -> DataFrame:
    base = scored.groupBy(*groups).agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("y").alias("event_rate"),
                                       F.avg("score").alias("mean_pred"), F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    ap = mt.average_precision(scored, groups)
    ok = (F.col("n") >= 2) & (F.col("_lo") != F.col("_hi"))
    return base.join(ap, groups, "left").select(*groups, "n", "event_rate", "mean_pred",
                                                F.when(ok, F.col("pr_auc")).alias("pr_auc"))


def metrics_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return _by_symbol(_validation(spark, root), ["model_id", "symbol"])


def _by_atr_quartile(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Quartile bins of the rows' own ATR (duplicate edges merged, right-closed, lowest value in bin 1)."""
    rows = scored.where(F.col("atr1").isNotNull() & ~F.isnan("atr1"))
    q = exact_quantiles(rows, "atr1", [0.0, 0.25, 0.5, 0.75, 1.0], groups=groups)
    edges = q.select(*groups, F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(5)])).alias("_e"))
    edges = edges.where(F.size("_e") >= 2)
    bins = edges.select(*groups, "_e", F.posexplode(F.slice("_e", 2, 100)).alias("_i", "upper")).select(
        *groups, (F.col("_i") + 1).cast("int").alias("bin"), F.element_at("_e", F.col("_i") + 1).alias("lower"), "upper")
    inner = F.slice(F.col("_e"), 2, F.size("_e") - 2)
    binned = rows.join(edges, groups).withColumn(
        "bin", (F.lit(1) + F.size(F.filter(inner, lambda e: e < F.col("atr1")))).cast("int"))
    stats = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("event_rate"),
                                               F.avg("score").alias("mean_pred"))
    return (bins.join(stats, groups + ["bin"], "left")
            .select(*groups, "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "event_rate", "mean_pred"))


def metrics_by_atr_quartile(spark: SparkSession, root: str) -> DataFrame:
    return _by_atr_quartile(_validation(spark, root), ["model_id"])


def compare_models(spark: SparkSession, root: str, model_a: str = MODEL_A, model_b: str = MODEL_B) -> DataFrame:
    """Validation average precision of two logged models and whether the second is strictly better."""
    val = _validation(spark, root).where(F.col("model_id").isin(model_a, model_b))
    m = mt.binary_metrics(val, ["model_id"]).select("model_id", "pr_auc")
    pivot = m.groupBy().agg(F.max(F.when(F.col("model_id") == model_a, F.col("pr_auc"))).alias("pr_auc_a"),
                            F.max(F.when(F.col("model_id") == model_b, F.col("pr_auc"))).alias("pr_auc_b"))
    a, b = F.col("pr_auc_a"), F.col("pr_auc_b")
    return pivot.select(F.lit(model_a).alias("model_a"), F.lit(model_b).alias("model_b"), a, b,
                        F.when(a.isNotNull() & b.isNotNull(), b > a).alias("b_better"))


# ---------------------------------------------------------------- features

def _split_features(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION, all_rows: bool = False,
                    flags: bool = True) -> DataFrame:
    split = write_and_read(fraction_split(spark, root, frac, all_rows=all_rows), "split-dataset")
    fm = ft.feature_matrix(split, flags=flags)
    return fm.join(split.select("signal_id", "split"), "signal_id")


def feature_matrix(spark: SparkSession, root: str, flags: bool = True) -> DataFrame:
    from barwise.plans.dataset_jobs import labelled_dataset
    return ft.feature_matrix(labelled_dataset(spark, root), flags=flags)


def scale_numeric(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    rows = _split_features(spark, root, frac)
    fit = ft.fit_scaler(rows.where(F.col("split") == "train"))
    return rows.select("signal_id", "split", *[fit.scaled(c).alias(c) for c in schemas.NUMERIC_FEATURES])


def encode_categorical(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION, max_categories: int = 32) -> DataFrame:
    rows = _split_features(spark, root, frac)
    train = rows.where(F.col("split") == "train")
    vocab = ft.fit_vocabulary(train, max_categories=max_categories)
    return ft.encode_categorical(rows, train, vocab)


def class_weights(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    rows = _split_features(spark, root, frac)
    return ft.class_weight_table(rows.where(F.col("split") == "train"))


# ---------------------------------------------------------------- models

def _label_counts(train: DataFrame, label: str = "label") -> dict[float, int]:
    return {float(r[label]): int(r["n"]) for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _train_weighted(train: DataFrame, kind: str, scheme: str) -> md.TrainedModel:
    train = train.withColumn("weight", ft.weight_column(_label_counts(train), scheme)).persist()
    try:
        return md.train_classifier(train, kind, weight_col="weight")
    finally:
        train.unpersist()


def _fit_fill_model(spark: SparkSession, root: str, kind: str, scheme: str, frac: float = TRAIN_FRACTION):
    """Train a fill model on train rows; returns (model, all rows with split and score)."""
    split = write_and_read(fraction_split(spark, root, frac), "split-dataset")
    if split.where(F.col("split") == "validation").count() < 2:
        raise ValueError("training needs at least 2 validation rows")
    rows = split.withColumn("label", F.col("y_has_fill").cast("double"))
    trained = _train_weighted(rows.where(F.col("split") == "train"), kind, scheme)
    scored = md.positive_score(trained.model, rows).withColumn("y", F.col("label"))
    return trained, scored


def _split_metrics(scored: DataFrame) -> DataFrame:
    return mt.binary_metrics(scored, ["split"]).select(*METRIC_COLUMNS)


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced logistic regression; metrics per split; the pipeline is saved with its manifest."""
    trained, scored = _fit_fill_model(spark, root, "logistic", "balanced")
    trained.save(work_path(spark, "model-logistic"))
    return _split_metrics(write_and_read(scored.select("split", "score", "y"), "scored-logistic"))


def train_forest(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The default fill model: balanced random forest, 200 trees, depth 6; metrics per split."""
    trained, scored = _fit_fill_model(spark, root, "forest", "balanced")
    trained.save(model_dir or work_path(spark, "model-forest"))
    return _split_metrics(write_and_read(scored.select("split", "score", "y"), "scored-forest"))


def walk_forward_evaluation(spark: SparkSession, root: str, folds: int = 4) -> DataFrame:
    """Train the default fill model on a growing history and test each model on the period that follows it.

    The time-ordered dataset is cut into ``folds + 1`` equal parts; fold i trains on the first i and is tested on the next.
    A fold with fewer than two test rows, or with one class only to learn from, has no scores.
    """
    from barwise.plans.dataset_jobs import labelled_dataset

    if folds < 1:
        raise ValueError("folds must be at least 1")
    rows = write_and_read(with_row_index(labelled_dataset(spark, root)).withColumn("y", F.col("y_has_fill").cast("double")), "numbered-dataset")
    n = rows.count()
    ends = [n * i // (folds + 1) for i in range(1, folds + 2)]
    place = F.col("row_idx")
    sizes = spark.createDataFrame([(i + 1, ends[i], ends[i + 1] - ends[i]) for i in range(folds)], "fold int, n_train long, n_val long")
    fold_of = sum(((place > end).cast("int") for end in ends[:-1]), F.lit(0))
    tested = rows.where(place > ends[0]).withColumn("fold", fold_of)
    scored = []
    for fold, (start, end) in enumerate(zip(ends, ends[1:]), 1):
        train = rows.where(place <= start).withColumn("label", F.col("y"))
        if end - start >= 2 and len(_label_counts(train)) == 2:
            model = _train_weighted(train, "forest", "balanced").model
            scored.append(md.positive_score(model, tested.where(F.col("fold") == fold)).select("fold", "score", "y"))
    periods = tested.groupBy("fold").agg(F.min("ts_gmt").alias("val_start"), F.avg("y").alias("positive_rate"))
    out = sizes.join(periods, "fold", "left")
    if scored:
        every = write_and_read(functools.reduce(DataFrame.unionByName, scored), "scored-folds")
        out = out.join(mt.binary_metrics(every, ["fold"]).select("fold", "brier", "log_loss", "pr_auc"), "fold", "left")
    else:
        out = out.withColumns({c: F.lit(None).cast("double") for c in ("brier", "log_loss", "pr_auc")})
    return out.select("fold", "n_train", "n_val", "val_start", "positive_rate", "brier", "log_loss", "pr_auc")


def replay_score_requests(spark: SparkSession, root: str, model_dir: str, policy_version: str = "adaptive_a") -> DataFrame:
    """Answer all logged scoring requests again with the model saved in ``model_dir`` and a stored policy."""
    return replay_requests(md.TrainedModel.load(model_dir), tables.read_table(spark, root, "gate_calls"),
                           tables.read_table(spark, root, "bucket_policy"), policy_version)


def train_booster(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with positive-class weights; metrics per split plus calibration, per-symbol and
    per-ATR-quartile reports written beside the saved model."""
    trained, scored = _fit_fill_model(spark, root, "booster", "positive")
    path = work_path(spark, "model-booster")
    trained.save(path)
    scored = write_and_read(scored.select("signal_id", "split", "symbol", "atr1", "score", "y"), "scored-booster")
    val = scored.where(F.col("split") == "validation").withColumn("model_id", F.lit("booster"))
    mt.calibration_table(val, ["model_id"]).write.parquet(path + "/calibration")
    _by_symbol(val, ["model_id", "symbol"]).write.parquet(path + "/by_symbol")
    _by_atr_quartile(val, ["model_id"]).write.parquet(path + "/by_atr_quartile")
    return _split_metrics(scored)


def train_regime_model(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Multiclass forest predicting the rule regime without the four flags; accuracy and macro F1 per split.

    Per-symbol accuracy (NULL under 2 rows) is written as a report beside the model.
    """
    from pyspark.ml.feature import IndexToString, StringIndexer

    split = write_and_read(fraction_split(spark, root, frac, all_rows=True), "split-dataset-all")
    rows = split.withColumn("label_text", regime_tag(split))
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    rows = indexer.transform(rows)
    train = rows.where(F.col("split") == "train")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    k, n = len(counts), sum(counts.values())
    w = F.lit(1.0)
    for lab, c in counts.items():
        w = F.when(F.col("label") == lab, F.lit(n / (k * c))).otherwise(w)
    train = train.withColumn("weight", w)
    trained = md.train_classifier(train, "regime_forest", weight_col="weight", flags=False, meaning="regime_rule_v1",
                                  classes=list(indexer.labels))
    path = work_path(spark, "model-regime")
    trained.save(path)
    pred = trained.model.transform(rows)
    pred = IndexToString(inputCol="prediction", outputCol="pred_text", labels=indexer.labels).transform(pred)
    pred = write_and_read(pred.select("signal_id", "split", "symbol", "label_text", "pred_text"), "regime-predictions")
    per_symbol = pred.groupBy("split", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label_text") == F.col("pred_text")).cast("double")).alias("_acc"))
    per_symbol.select("split", "symbol", "n", F.when(F.col("n") >= 2, F.col("_acc")).alias("accuracy")) \
        .write.parquet(path + "/by_symbol")
    return mt.accuracy_and_macro_f1(pred, ["split"]).select("split", "n", "accuracy", "macro_f1")


def score_rows(spark: SparkSession, root: str, policy_version: str | None = "adaptive_a",
               threshold: float = 0.65, model_dir: str | None = None) -> DataFrame:
    """Score tradeable signals with a saved fill model and resolve thresholds from a policy.

    ``model_dir`` is a folder that a training job wrote; without it the default model is trained first.
    """
    path = model_dir
    if path is None:
        path = work_path(spark, "model-forest")
        train_forest(spark, root, model_dir=path)
    model = md.TrainedModel.load(path).model
    policy = tables.read_table(spark, root, "bucket_policy") if policy_version is not None else None
    return score_signals(model, merged_signals(spark, root), policy, policy_version, threshold)
