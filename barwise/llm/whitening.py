"""Whitening of embeddings along their principal components, found by spectral divide and conquer.

Vectors are put on a grid of whole numbers first (``floor(scale * c) + offset``), so that sums are exact and do not
depend on how the rows are spread. Mean and covariance are taken over the distinct vectors: copies don't weigh more.
The covariance is split by the polar factor of ``V - shift``, which QDWH iterations give: it has value 1 on the
components above the shift and -1 on those below. Both subspaces are split again until single components are left.

Vectors that are null, or hold a null, NaN or infinite entry or one too large for the grid (2**52), take no part.
Vectors of different lengths are whitened apart. A direction in which vectors do not vary has no whitened values, so
fewer components, or none, are returned for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.plans.common import write_and_read

LEAST_SHARE = 1e-10  # of the largest variance: below it, rounding has a say in a component's direction
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix by dynamically weighted Halley iterations with QR.

    Nothing is assumed of its smallest singular value but that it is no rounding error, so at most 7 steps are needed.
    """
    x = a / np.linalg.norm(a)
    least, one = 1e-16, np.eye(len(a))
    while abs(least - 1) > 1e-15:
        square = least * least
        g = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + g) + np.sqrt(8 - 4 * g + 8 * (2 - square) / (square * np.sqrt(1 + g))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[: len(a)] @ basis[len(a) :].T
        least = min(least * (p + q * square) / (1 + r * square), 1.0)
    return x


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and unit eigenvectors as columns."""
    noise = np.finfo(float).eps * np.linalg.norm(v)
    random = np.random.default_rng(11)
    done, left = [], [np.eye(len(v))] if len(v) else []
    while left:
        basis = left.pop()
        own = basis.T @ v @ basis
        own = (own + own.T) / 2
        size, middle, spread = len(own), np.trace(own) / len(own), np.linalg.norm(own - np.trace(own) / len(own) * np.eye(len(own)))
        if size == 1 or spread <= noise * size:  # one component, or several of equal variance
            done.append(basis)
            continue
        # the mean lies between the smallest and the largest eigenvalue; the median splits more evenly
        for shift in (np.median(np.diag(own)), middle, *(middle + spread / size * t for t in (0.1, -0.1, 0.01, -0.01))):
            sign = polar_factor(own - shift * np.eye(size)) if np.linalg.norm(own - shift * np.eye(size)) > 0 else np.zeros_like(own)
            above = round((np.trace(sign) + size) / 2)
            if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-8:
                break
        else:  # eigenvalues too close to be told apart
            done.append(basis)
            continue
        projector = (sign + np.eye(size)) / 2
        subspace = np.linalg.qr(projector @ random.normal(size=(size, above)))[0]
        split = np.linalg.qr(projector @ subspace, mode="complete")[0]
        left += [basis @ split[:, :above], basis @ split[:, above:]]
    vectors = np.hstack(done) if done else np.zeros((0, 0))
    values = np.einsum("ij,ik,kj->j", vectors, v, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Space:
    """The distinct vectors of one length: their number, exact sums and principal components.

    The mean is kept as whole numbers and a rest, so that centring loses no digits.
    """

    n: int
    sums: list[int]
    values: np.ndarray | None = None
    vectors: np.ndarray | None = None
    explained: np.ndarray | None = None
    error: float = 0.0

    def __post_init__(self) -> None:
        self.whole = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n for s in self.sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def set_components(self, covariance: np.ndarray, count: int) -> None:
        values, vectors = principal_components(covariance)
        kept = min(count, int((values > LEAST_SHARE * max(values[0], 0)).sum()))
        self.values, self.vectors, self.explained = values[:kept], vectors[:, :kept], values[:kept] / np.trace(covariance) if kept else values[:0]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum over dimensions of (n * x - sum) squared; None if it does not fit 64 bits."""
        apart = x - self.whole
        if float(np.abs(apart).max(initial=0) + 1) ** 2 * self.n**2 * x.shape[1] < 2.0**62:
            return ((apart * self.n - self.rest) ** 2).sum(1).tolist()
        exact = ((apart.astype(object) * self.n - self.rest.astype(object)) ** 2).sum(1).tolist()
        return [v if v < 2**63 else None for v in exact]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length among a batch's vectors (column ``x``): the rows that have it, and the vectors as a matrix."""
    x = batch.column(batch.schema.get_field_index("x"))
    size = x.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == length)
        yield rows, x.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)


def _covariances(distinct: DataFrame, spaces: dict[int, Space], view: str) -> dict[int, np.ndarray]:
    """Per length of vectors, the covariance of what the spaces' method ``view`` makes of them, its mean being zero.

    Each task adds up its own products; a row of the matrix at a time is then added up over all tasks.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch):
                seen = getattr(spaces[x.shape[1]], view)(x)
                total[x.shape[1]] = total.get(x.shape[1], 0) + seen.T @ seen
        for length, products in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(products), pa.int32()), pa.array(range(len(products)), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))], ["size", "line", "products"])

    def add(lines: pa.Table) -> pa.Table:
        total = np.sum(lines.column("products").to_pylist(), axis=0)
        return pa.table([lines.column("size")[:1], lines.column("line")[:1], pa.array([total], pa.list_(pa.float64()))], ["size", "line", "products"])

    schema = "size int, line int, products array<double>"
    lines = distinct.mapInArrow(multiply, schema).groupBy("size", "line").applyInArrow(add, schema).collect()
    return {size: np.array([r.products for r in sorted(lines, key=lambda r: r.line) if r.size == size]) / spaces[size].n for size in {r.size for r in lines}}


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance: the whitened value, the component's
    share of all variance, the vector's squared distance from the mean times n squared, and the largest entry by
    which the covariance of the whitened distinct vectors differs from the identity."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < 2.0**52))
    grid = F.transform(values, lambda v: F.floor(v * scale).cast("long") + offset)
    rows = embeddings.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), grid.alias("x"))
    distinct = write_and_read(rows.select("x").distinct(), "distinct-vectors")
    sums = (distinct.select(F.size("x").alias("size"), F.posexplode("x").alias("line", "value"))
            .groupBy("size", "line").agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect())
    sums.sort(key=lambda r: r.line)
    spaces = {size: Space(next(r.n for r in sums if r["size"] == size), [int(r.total) for r in sums if r["size"] == size]) for size in {r["size"] for r in sums}}
    for size, covariance in _covariances(distinct, spaces, "centred").items():
        spaces[size].set_components(covariance, components)
    for size, covariance in _covariances(distinct, spaces, "whitened").items():
        spaces[size].error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _by_length(batch):
                space = spaces[x.shape[1]]
                whitened = space.whitened(x)
                count, kept = whitened.shape
                every = pa.array(np.repeat(np.arange(count), kept))
                columns = [batch.column(0).take(pa.array(at)).take(every), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)), pa.array(np.full(count * kept, space.n)),
                           pa.array(space.deviation(x), pa.int64()).take(every), pa.array(whitened.ravel()), pa.array(np.tile(space.explained, count)), pa.array(np.full(count * kept, space.error))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, RESULT)
