"""Approximate nearest neighbours by collision counting.

Vectors are projected on ``PROJECTIONS`` random lines and sorted along each. Around a query's own projection a
window opens on every line; all windows widen together (virtual rehashing), and each adds one to the count
of the vectors it newly reaches. A vector counted on ``COLLISIONS`` lines is compared with the query itself.
The search ends when the k-th best is so near that one as near would have been counted on enough lines with
about 95 % certainty, or when the windows hold all vectors.

Nearness is the largest inner product: vectors get one more component that makes them all equally long, so
that the nearest ones are those of largest inner product. Vectors that are null, zero, or hold a null, NaN
or infinite component take no part; only vectors of equal length meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 16
COLLISIONS = 11
FIRST_WINDOW = 0.4
WIDER = 1.3
REACH = 1.34  # window over distance from which a vector collides on COLLISIONS of PROJECTIONS lines, 19 times in 20
BLOCK_VALUES = 1 << 22
QUERY_BLOCK = 512
RESULT = "query_id long, query_copy int, vec_id long, score double"


class CollisionIndex:
    """A block of vectors (rows), each a line's order and sorted projections; ``longest`` bounds their lengths."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        self.longest = longest
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        unit = vectors / longest
        rest = np.sqrt(np.maximum(1 - (unit**2).sum(1), 0))
        projected = unit @ self.lines[:-1] + rest[:, None] * self.lines[-1]
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, 1)

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best vectors met and all that may tie with the last, for an exact comparison to choose from."""
        length = np.linalg.norm(query)
        centre = (query / length) @ self.lines[:-1]
        single = query.astype(np.float32)
        # two inner products in single precision may be wrong by this much together
        margin = (len(query) + 2) * 2.0**-22 * length * self.longest
        count = np.zeros(len(self.vectors), np.uint8)
        low = high = [int(np.searchsorted(line, c)) for line, c in zip(self.sorted, centre)]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        width = FIRST_WINDOW
        while True:
            wider_low = [int(np.searchsorted(line, c - width)) for line, c in zip(self.sorted, centre)]
            wider_high = [int(np.searchsorted(line, c + width)) for line, c in zip(self.sorted, centre)]
            before = count >= COLLISIONS
            for order, a, b, c, d in zip(self.order, wider_low, low, high, wider_high):
                count[order[a:b]] += 1
                count[order[c:d]] += 1
            low, high = wider_low, wider_high
            new = np.flatnonzero((count >= COLLISIONS) & ~before)
            found, scores = np.append(found, new), np.append(scores, self.vectors[new] @ single)
            if len(found) > k:
                kth = -np.partition(-scores, k - 1)[k - 1]
                best = scores >= float(kth) - margin
                found, scores = found[best], scores[best]
                distance = np.sqrt(max(2 - 2 * float(kth) / (length * self.longest), 0))
                if distance * REACH <= width:
                    return found
            if all(a == 0 for a in low) and all(b == len(self.vectors) for b in high):
                return found
            width *= WIDER


def smallest_of_equal(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The rows left when of equal vectors only those with the ``k`` smallest ids stay; no others can be among
    the ``k`` best, as equal vectors tie for every query."""
    _, group = np.unique((vectors + 0.0).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    first = np.searchsorted(group[order], group[order])
    return np.sort(order[np.arange(len(order)) - first < k])


def nearest(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query, a row whose vec_id is divisible by ``every``: query_id,
    rank, vec_id and score (inner product in double precision), ties to the smaller vec_id.

    All rows but the query's own are searched, in blocks: every block of queries meets every block of vectors.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = embeddings.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("v"), F.size(values).alias("size"))
    # rows that share an id are told apart
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vec_id").orderBy(F.xxhash64("v"))))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, v: s + v * v))
    total = rows.agg(F.count("*").alias("n"), F.max("size").alias("size"), F.max(length).alias("longest")).first()
    blocks = max(1, -(-total.n * (total.size or 1) // BLOCK_VALUES))
    asked = rows.where(F.col("vec_id") % every == 0)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    longest = total.longest or 1.0
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    hashed = lambda n: F.pmod(F.xxhash64("vec_id", "copy"), F.lit(n)).cast("int")
    stored = rows.withColumn("block", hashed(blocks)).withColumn("asked_in", spread(query_blocks))
    queries = asked.withColumn("asked_in", hashed(query_blocks)).withColumn("block", spread(blocks)).select(*(F.col(c).alias(f"q_{c}") for c in ("vec_id", "v", "size", "copy", "block", "asked_in")))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        out: tuple[list, ...] = ([], [], [], [])
        if own.num_rows and asked.num_rows:
            matrix = lambda t, name: t.column(name).combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            vectors, ids, copies = matrix(own, "v"), own.column("vec_id").to_numpy(), own.column("copy").to_numpy()
            kept = smallest_of_equal(vectors, ids, k + 1)  # one may be the query itself
            vectors, ids, copies = vectors[kept], ids[kept], copies[kept]
            index = CollisionIndex(vectors, longest)
            for query_id, copy, query in zip(asked.column("q_vec_id").to_pylist(), asked.column("q_copy").to_pylist(), matrix(asked, "q_v")):
                found = index.search(query, k + 1)
                found = found[(ids[found] != query_id) | (copies[found] != copy)]
                score = (vectors[found] * query).sum(1)
                best = np.lexsort((ids[found], -score))[:k]
                for column, value in zip(out, ([query_id] * len(best), [copy] * len(best), ids[found][best].tolist(), score[best].tolist())):
                    column.extend(value)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(out, types)], names=["query_id", "query_copy", "vec_id", "score"])

    met = stored.groupBy("size", "block", "asked_in").cogroup(queries.groupBy("q_size", "q_block", "q_asked_in")).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
