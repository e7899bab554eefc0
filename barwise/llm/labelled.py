"""Labelled samples and the small logistic model that calibrates document scores against labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 2000


def held_out(doc_id: str = "doc_id", folds: int = 3):
    """True for the documents no model learns from: crc32 of the id as text leaves 1 when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 1, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels and weights of at most ``per_class`` labelled documents of each class that are not held out.

    Documents are taken in the order of a hash of their id, so the sample is the same on every run. A weight
    is the number of labelled documents that one of the sample stands for.
    """
    marked = labels.where(F.col(label).isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("label"))
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    texts, values, weights = [], [], []
    for value in sorted(totals):
        chosen = marked.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
        rows.sort(key=lambda r: (r.doc_id, r.text or ""))
        texts += [r.text or "" for r in rows]
        values += [value] * len(rows)
        weights += [totals[value] / max(len(rows), 1)] * len(rows)
    return texts, np.array(values, float), np.array(weights, float)


@dataclass
class Logistic:
    """Probability of label 1 from a few document figures."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray, ridge: float = 1.0) -> Logistic:
        """Newton's method with a ridge penalty; one class alone gives its smoothed share as every score."""
        total = sample_weight.sum()
        share = float((sample_weight * y).sum() + 1) / (total + 2)
        centre, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        w = np.zeros(x.shape[1] + 1)
        w[0] = np.log(share / (1 - share))
        if len(np.unique(y)) == 2:
            a = np.column_stack([np.ones(len(x)), (x - centre) / scale])
            penalty = np.diag([0.0] + [ridge] * x.shape[1])
            sample_weight = sample_weight * len(x) / total
            for _ in range(50):
                p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
                slope = a.T @ (sample_weight * (y - p)) - penalty @ w
                bend = (a * (sample_weight * p * (1 - p))[:, None]).T @ a + penalty + 1e-9 * np.eye(len(w))
                step = np.linalg.solve(bend, slope)
                w += np.clip(step, -2, 2)
                if np.abs(step).max() < 1e-8:
                    break
        return cls(centre, scale, w)

    def score(self, x: np.ndarray) -> np.ndarray:
        z = self.weights[0] + ((x - self.centre) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def scored(docs: DataFrame, score, folds: int = 3) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` per row of ``docs``; ``score`` maps a slice (raw, starts) to scores."""
    import pyarrow as pa

    from barwise.llm.texts import slices

    def run(batches):
        for batch in batches:
            for rows, raw, starts in slices(batch):
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(score(raw, starts), pa.float64())], ["doc_id", "held_out", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(folds=folds).alias("held_out"), "text").mapInArrow(run, "doc_id long, held_out boolean, score double")
