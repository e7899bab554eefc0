"""Model features: the feature matrix, train-fitted imputation and scaling, one-hot vocabularies, class weights.

Everything fitted (medians, means, deviations, vocabularies) is computed on train rows by aggregates and
returned as small Python values, so it can be frozen into a saved pipeline and applied to any rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions.quantiles import exact_quantiles

INFREQUENT = "infrequent"


def feature_matrix(dataset: DataFrame, flags: bool = True) -> DataFrame:
    """signal_id, 11 numeric features as doubles, 4 flags as 0/1 (unless ``flags`` is false), symbol, tf, label."""
    needed = ["signal_id", "y_has_fill", *schemas.NUMERIC_FEATURES, *schemas.CATEGORICAL_FEATURES]
    if flags:
        needed += list(schemas.FLAG_FEATURES)
    schemas.require_columns(dataset, needed, "dataset")
    cols = [F.col(c).cast("double").alias(c) for c in schemas.NUMERIC_FEATURES]
    if flags:
        cols += [F.col(c).cast("double").alias(c) for c in schemas.FLAG_FEATURES]
    cols += [F.col(c) for c in schemas.CATEGORICAL_FEATURES]
    return dataset.select("signal_id", *cols,
                          F.when(F.col("y_has_fill"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"))


@dataclass
class ScalerFit:
    """Train medians (for NULLs) and mean / population deviation of the imputed train values."""

    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    def imputed(self, c: str) -> Column:
        m = self.medians.get(c)
        return F.col(c) if m is None else F.coalesce(F.col(c), F.lit(float(m)))

    def scaled(self, c: str) -> Column:
        return (self.imputed(c) - F.lit(self.means[c])) / F.lit(self.scales[c])


def fit_scaler(train: DataFrame, columns=schemas.NUMERIC_FEATURES) -> ScalerFit:
    """Exact train medians (midpoint of the two middle values), then mean and population sd after imputation.

    The columns are stacked into (feature, value) rows so all medians come from one grouped pass.
    """
    cols = list(columns)
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                             for c in cols])).alias("_s")).select("_s.feature", "_s.value")
    med = {r["feature"]: r["q0"] for r in exact_quantiles(long, "value", [0.5], groups=["feature"]).collect()}
    fit = ScalerFit(medians={c: med.get(c) for c in cols})
    aggs = []
    for c in cols:
        x = fit.imputed(c)
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    for c in cols:
        mean = row[f"m_{c}"]
        sd = row[f"s_{c}"]
        fit.means[c] = float(mean) if mean is not None else 0.0
        fit.scales[c] = float(sd) if sd not in (None, 0.0) and sd == sd else 1.0
    return fit


@dataclass
class Vocabulary:
    """Per categorical column: the train mode for missing values and the one-hot categories."""

    modes: dict[str, str | None] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)
    rare: dict[str, list[str]] = field(default_factory=dict)  # train values that share the infrequent category

    def value(self, c: str) -> Column:
        raw = F.col(c)
        mode = self.modes.get(c)
        missing = raw.isNull() | (raw == "")
        return F.when(missing, F.lit(mode)).otherwise(raw) if mode is not None else F.when(~missing, raw)


def fit_vocabulary(train: DataFrame, columns=schemas.CATEGORICAL_FEATURES, max_categories: int = 32) -> Vocabulary:
    """Train mode (ties to the smaller value) and up to ``max_categories`` categories per column.

    With more distinct train values than the cap, the ``max_categories - 1`` most frequent (ties by value)
    are kept, plus 'infrequent' for the others. Values never seen in training belong to no category, so the
    distinct train values, one per instrument or timeframe, are part of the vocabulary.
    """
    vocab = Vocabulary()
    for c in columns:
        raw = F.col(c)
        present = train.where(raw.isNotNull() & (raw != ""))
        counts = present.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        top = counts.orderBy(F.col("_n").desc(), F.col(c).asc()).limit(1).collect()
        vocab.modes[c] = top[0][c] if top else None
        if not top:
            vocab.categories[c] = []
            continue
        filled = train.select(vocab.value(c).alias(c)).where(F.col(c).isNotNull())
        counts = filled.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        top = counts.orderBy(F.col("_n").desc(), F.col(c).asc()).collect()
        if len(top) <= max_categories:
            vocab.categories[c] = sorted(r[c] for r in top)
        else:
            vocab.categories[c] = sorted(r[c] for r in top[: max_categories - 1]) + [INFREQUENT]
            vocab.rare[c] = sorted(r[c] for r in top[max_categories - 1 :])
    return vocab


def train_values(train: DataFrame, vocab: Vocabulary, column: str) -> DataFrame:
    """Distinct train values of a column after imputation (used to tell infrequent from unseen values)."""
    return train.select(vocab.value(column).alias("value")).where(F.col("value").isNotNull()).distinct()


def encode_categorical(rows: DataFrame, train: DataFrame, vocab: Vocabulary,
                       columns=schemas.CATEGORICAL_FEATURES) -> DataFrame:
    """Long one-hot output: (signal_id, column, category, indicator) for every row and vocabulary entry."""
    parts = []
    for c in columns:
        cats = vocab.categories.get(c, [])
        if not cats:
            continue
        explicit = [k for k in cats if k != INFREQUENT]
        v = rows.select("signal_id", vocab.value(c).alias("value"))
        if INFREQUENT in cats:
            seen = train_values(train, vocab, c).withColumn("_seen", F.lit(True))
            v = v.join(seen, "value", "left").withColumn("_seen", F.coalesce("_seen", F.lit(False)))
        else:
            v = v.withColumn("_seen", F.lit(False))
        cat = F.explode(F.array(*[F.lit(k) for k in cats])).alias("category")
        v = v.select("signal_id", "value", "_seen", cat)
        hit = F.when(F.col("category") == INFREQUENT,
                     F.col("_seen") & ~F.coalesce(F.col("value").isin(*explicit), F.lit(False))) \
            .otherwise(F.coalesce(F.col("value") == F.col("category"), F.lit(False)))
        parts.append(v.select("signal_id", F.lit(c).alias("column"), "category",
                              F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).alias("indicator")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_weight_table(train: DataFrame, label: str = "label") -> DataFrame:
    """Per (scheme, label 0/1): train count and weight under 'balanced' and 'positive' schemes."""
    counts = train.agg(F.count_if(F.col(label) == 0.0).alias("n0"), F.count_if(F.col(label) == 1.0).alias("n1"))
    n0, n1, n = F.col("n0"), F.col("n1"), F.col("n0") + F.col("n1")
    k = (n0 > 0).cast("int") + (n1 > 0).cast("int")
    rows = counts.select(F.explode(F.array(
        F.struct(F.lit("balanced").alias("scheme"), F.lit(0.0).alias("label"), n0.alias("n_label"),
                 F.when(n0 > 0, n / (k * n0)).alias("weight")),
        F.struct(F.lit("balanced").alias("scheme"), F.lit(1.0).alias("label"), n1.alias("n_label"),
                 F.when(n1 > 0, n / (k * n1)).alias("weight")),
        F.struct(F.lit("positive").alias("scheme"), F.lit(0.0).alias("label"), n0.alias("n_label"),
                 F.lit(1.0).alias("weight")),
        F.struct(F.lit("positive").alias("scheme"), F.lit(1.0).alias("label"), n1.alias("n_label"),
                 F.when(n1 > 0, n0 / n1).otherwise(F.lit(1.0)).alias("weight")),
    )).alias("_r")).select("_r.*")
    return rows.select("scheme", "label", F.col("n_label").cast("long"), F.col("weight").cast("double"))


def weight_column(train_counts: dict[float, int], scheme: str, label: str = "label") -> Column:
    """Sample weight per row from train label counts."""
    n0, n1 = train_counts.get(0.0, 0), train_counts.get(1.0, 0)
    if scheme == "balanced":
        k = (n0 > 0) + (n1 > 0)
        w0 = (n0 + n1) / (k * n0) if n0 else 1.0
        w1 = (n0 + n1) / (k * n1) if n1 else 1.0
    elif scheme == "positive":
        w0, w1 = 1.0, (n0 / n1 if n1 else 1.0)
    else:
        raise ValueError("scheme must be 'balanced' or 'positive'")
    return F.when(F.col(label) == 1.0, F.lit(float(w1))).otherwise(F.lit(float(w0)))
