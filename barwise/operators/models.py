"""Fill and regime classifiers with MLlib, saved as pipelines with a feature manifest.

The preprocessing fitted on train rows (median imputation, standard scaling, one-hot vocabularies) is
frozen into a ``SQLTransformer`` statement of literals, so the saved ``PipelineModel`` applies the exact
train-time transform to any rows, in batch or streaming, without Python code.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from barwise import schemas
from barwise.operators.features import INFREQUENT, ScalerFit, Vocabulary, fit_scaler, fit_vocabulary

MANIFEST = "manifest.json"


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def preprocessing_sql(scaler: ScalerFit, vocab: Vocabulary, flags: bool = True) -> tuple[str, list[str]]:
    """The frozen transform as SQL over ``__THIS__`` and the ordered feature column names it produces."""
    exprs, names = ["*"], []
    for c in schemas.NUMERIC_FEATURES:
        med = scaler.medians.get(c)
        x = f"CAST({c} AS DOUBLE)" if med is None else f"COALESCE(CAST({c} AS DOUBLE), {_sql_literal(med)})"
        name = f"f_num_{c}"
        exprs.append(f"({x} - {_sql_literal(scaler.means[c])}) / {_sql_literal(scaler.scales[c])} AS {name}")
        names.append(name)
    for c in schemas.CATEGORICAL_FEATURES:
        mode = vocab.modes.get(c)
        value = f"CASE WHEN {c} IS NULL OR {c} = '' THEN {_sql_literal(mode)} ELSE {c} END"
        cats = vocab.categories.get(c, [])
        for i, k in enumerate(cats):
            name = f"f_cat_{c}_{i}"
            if k == INFREQUENT:
                rare = ", ".join(_sql_literal(x) for x in vocab.rare[c])  # train values without a category of their own
                cond = f"({value}) IN ({rare})"
            else:
                cond = f"({value}) = {_sql_literal(k)}"
            exprs.append(f"CASE WHEN {cond} THEN 1.0 ELSE 0.0 END AS {name}")
            names.append(name)
    if flags:
        for c in schemas.FLAG_FEATURES:
            name = f"f_flag_{c}"
            exprs.append(f"CASE WHEN {c} THEN 1.0 ELSE 0.0 END AS {name}")
            names.append(name)
    return "SELECT " + ", ".join(exprs) + " FROM __THIS__", names


@dataclass
class TrainedModel:
    model: PipelineModel
    manifest: dict

    def save(self, path: str) -> None:
        """Save the pipeline and its manifest (feature lists in order, label, versions)."""
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(os.path.join(path, "pipeline"))
        text = json.dumps(self.manifest, sort_keys=True)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, MANIFEST))

    @staticmethod
    def load(path: str) -> "TrainedModel":
        spark = SparkSession.getActiveSession()
        model = PipelineModel.load(os.path.join(path, "pipeline"))
        text = spark.read.text(os.path.join(path, MANIFEST)).first()["value"]
        return TrainedModel(model, json.loads(text))


def _assemble(train: DataFrame, flags: bool, max_categories: int = 32):
    scaler = fit_scaler(train)
    vocab = fit_vocabulary(train, max_categories=max_categories)
    sql, names = preprocessing_sql(scaler, vocab, flags)
    stages = [SQLTransformer(statement=sql), VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")]
    manifest = {
        "numeric_features": list(schemas.NUMERIC_FEATURES),
        "categorical_features": list(schemas.CATEGORICAL_FEATURES),
        "flag_features": list(schemas.FLAG_FEATURES) if flags else [],
        "vector_columns": names,
        "medians": scaler.medians, "means": scaler.means, "scales": scaler.scales,
        "categories": vocab.categories, "modes": vocab.modes,
    }
    return stages, manifest


def train_classifier(train: DataFrame, kind: str, weight_col: str | None = "weight", seed: int = 42,
                     label: str = "label", flags: bool = True, meaning: str = "y_has_fill",
                     classes: list[str] | None = None) -> TrainedModel:
    """Fit preprocessing and one classifier on ``train`` (which holds the label and optional weight).

    The manifest names what the label means and, with ``classes``, the name of each predicted index. Forests remember
    the node that each row has reached in each tree, so that a deeper level does not walk every row down from the root.
    """
    stages, manifest = _assemble(train, flags)
    wc = {"weightCol": weight_col} if weight_col else {}
    n = max(train.count(), 1)
    if kind == "logistic":
        clf = LogisticRegression(labelCol=label, featuresCol="features", maxIter=2000, regParam=1.0 / n,
                                 elasticNetParam=0.0, standardization=False, **wc)
    elif kind == "forest":
        clf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=200, maxDepth=6, seed=seed, cacheNodeIds=True,
                                     **wc)
    elif kind == "booster":
        clf = GBTClassifier(labelCol=label, featuresCol="features", maxIter=400, maxDepth=4, stepSize=0.06,
                            subsamplingRate=0.85, featureSubsetStrategy="0.85", seed=seed, **wc)
    elif kind == "regime_forest":
        clf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=300, maxDepth=8, seed=seed, cacheNodeIds=True,
                                     **wc)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    model = Pipeline(stages=stages + [clf]).fit(train)
    manifest.update({"label": meaning, "classes": classes, "model_kind": kind, "seed": seed, "format_version": 1})
    return TrainedModel(model, manifest)


def positive_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``score``, the positive-class probability."""
    out = model.transform(df)
    return out.withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[c for c in out.columns if c.startswith("f_num_") or c.startswith("f_cat_") or c.startswith("f_flag_")])
