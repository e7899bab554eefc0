"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each, the counts of zeros and ones after the last 0, 1, ... ``DEPTH``
bytes give Krichevsky-Trofimov estimates, and the contexts' own success on the training text weighs all
depths into one probability. A context that training never met adds nothing to the shallower ones. Text is
read with A-Z in lower case, and each text ends with a byte 0.

The tree is never held in one place. What lies below a context of ``SHARED`` bytes depends on the grams with that
context only, so buckets of contexts are weighed apart, and the few shallower nodes are built from their sums. The
most frequent grams' probabilities are sent to all tasks; a text's other grams are looked up in their buckets.

Beside it stands a plain word model: each word, and the end of each text, by its share of the training text. The most
frequent words' counts are sent to all tasks too; only the others are looked up in buckets.

A null text is empty; repeated rows are scored each on its own. Without any training text every byte has
probability 1/256.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm import packed
from barwise.llm.labelled import held_out
from barwise.llm.texts import Words, slices
from barwise.plans.common import write_and_read

DEPTH = 5
SHARED = 3
MODEL_GRAMS = 800_000  # grams, and words, that every task knows
BUCKET_GRAMS = 50_000
SLICE_BYTES = 1 << 20  # texts scored at once: their words and grams are in memory together
BATCH_BYTES = 4 << 20  # texts handed to a task at once: Spark and the task each hold a copy or two
FOLDS = 5
_TRAINED, _ASKED = 2, 3  # phases of gram rows; those of word rows are 0 and 1
_SPREAD = 0x9E3779B1
_GATHER = pow(_SPREAD, -1, 1 << 32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def grams(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte (and each text's end) with the ``DEPTH`` bytes before it, latest lowest, the byte itself the
    lowest of all; and each text's first gram (one more than texts). Before a text lie zeros."""
    n = len(starts) - 1
    gap = DEPTH  # zeros between texts: the first is the end, and none of a text reaches the next
    places = starts + np.arange(n + 1) * gap
    spread = np.zeros(len(raw) + n * gap + gap, np.uint8)
    keep = np.ones(len(spread), bool)
    for j in range(gap):
        keep[places + j] = False
    spread[keep] = _LOWER[raw]
    keep[places[1:]] = True
    out = spread.astype(np.uint64)
    for j in range(1, DEPTH + 1):
        earlier = spread[:-j].astype(np.uint64)
        earlier <<= np.uint64(8 * j)
        out[j:] |= earlier
    return out[keep], starts + np.arange(n + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from 8 on."""
    shift = np.zeros_like(x)
    y = x.copy()
    for _ in range(8):
        low = y < 8
        shift[low] += np.log(y[low])
        y[low] += 1
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    half = _log_gamma(np.array([0.5]))[0]
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * half - _log_gamma(zeros + ones + 1.0)


Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def _leaves(counted: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The deepest nodes (context, bits of the byte so far) with how often a zero and a one came next."""
    context, byte = counted & ~np.uint64(255), counted & np.uint64(255)
    bits = [np.uint64(b) for b in range(8)]
    every = np.concatenate([context | np.uint64(1) << b | (byte >> np.uint64(8) - b) for b in bits])
    one = np.concatenate([counts * ((byte >> np.uint64(7) - b) & np.uint64(1)) for b in bits])
    node, place = np.unique(every, return_inverse=True)
    ones = np.bincount(place, one, len(node))
    return node, np.bincount(place, np.tile(counts, 8), len(node)) - ones, ones


def _weigh(depth: int, least: int, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, parts: np.ndarray | None = None) -> tuple[list[Level], tuple]:
    """The levels from ``depth`` up to ``least``, shallowest first, and the nodes above them: node, zeros, ones and
    ``parts``, the logarithm of what the deeper contexts make of the same text."""
    levels: list[Level] = []
    while depth >= least:
        total = own = _estimate(zeros, ones)
        weight = np.ones(len(node))
        if parts is not None:
            total = np.logaddexp(own, parts) - np.log(2)
            weight = 1 / (1 + np.exp(np.clip(parts - own, -700, 700)))
        levels.insert(0, (node, ((ones + 0.5) / (zeros + ones + 1)).astype(np.float32), weight.astype(np.float32)))
        node, place = np.unique(node & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
        zeros, ones, parts = (np.bincount(place, x, len(node)) for x in (zeros, ones, total))
        depth -= 1
    return levels, (node, zeros, ones, parts)


class ContextTree:
    """The weighted tree as sorted arrays per depth: node (context, bits of the byte so far), probability of a
    one, and the weight of the node's own estimate against deeper contexts.

    With ``shared``, the levels above a context of ``SHARED`` bytes, the grams may be those of some such contexts only.
    """

    def __init__(self, counted: np.ndarray, counts: np.ndarray, shared: list[Level] | None = None):
        levels, _ = _weigh(DEPTH, 0 if shared is None else SHARED, *_leaves(counted, counts))
        self.levels = [*(shared or []), *levels]

    def compute(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(grams))
        context, byte = grams & ~np.uint64(255), grams & np.uint64(255)
        for bit in range(8):
            node = context | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
            one = (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1
            chance = np.full(len(grams), 0.5)
            for depth, (nodes, estimate, weight) in enumerate(reversed(self.levels)):
                key = node & np.uint64((1 << 8 * (DEPTH - depth + 1)) - 1)
                at = np.minimum(np.searchsorted(nodes, key), max(len(nodes) - 1, 0))
                met = nodes[at] == key if len(nodes) else np.zeros(len(key), bool)
                mixed = weight[at] * estimate[at] + (1 - weight[at]) * np.where(seen, chance, estimate[at]) if depth and len(nodes) else estimate[at] if len(nodes) else chance
                chance = np.where(met, mixed, chance)
                seen = met if not depth else seen | met
            out += np.log10(np.where(one, chance, 1 - chance))
        return out


def _keys(grams: np.ndarray) -> np.ndarray:
    """Keys of grams for ``packed``: the upper half, which chooses the bucket, is the context of ``SHARED`` bytes."""
    context = (grams >> np.uint64(8)) & np.uint64(0xFFFFFF)
    rest = (grams >> np.uint64(32)) << np.uint64(8) | grams & np.uint64(255)
    return (context * np.uint64(_SPREAD) & np.uint64(0xFFFFFFFF)) << np.uint64(32) | rest


def _grams(keys: np.ndarray) -> np.ndarray:
    context = (keys >> np.uint64(32)) * np.uint64(_GATHER) & np.uint64(0xFFFFFFFF)
    rest = keys & np.uint64(0xFFFFFF)
    return (rest >> np.uint64(8)) << np.uint64(32) | context << np.uint64(8) | rest & np.uint64(255)


class Frequent(NamedTuple):
    """The most frequent grams, ascending, and the log10 probability of each."""

    grams: np.ndarray
    scores: np.ndarray

    def score(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's log10 probability as far as its grams are frequent; all other grams, and the text of each."""
        found, first = grams(raw, starts)
        coded = pa.array(found.view(np.int64)).dictionary_encode()
        unique, place = np.asarray(coded.dictionary).view(np.uint64), np.asarray(coded.indices)
        at = np.minimum(np.searchsorted(self.grams, unique), max(len(self.grams) - 1, 0))
        known = self.grams[at] == unique if len(self.grams) else np.zeros(len(unique), bool)
        each = np.where(known, self.scores[at], 0.0) if len(self.grams) else np.zeros(len(unique))
        rare = np.flatnonzero(~known[place])
        sums = np.add.reduceat(each[place], first[:-1]) if len(starts) > 1 else np.zeros(0)
        return sums, found[rare], np.searchsorted(first, rare, "right") - 1


def _count(docs: DataFrame, find: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str) -> DataFrame:
    """``key`` and ``n``: how often ``find`` gives each key over all texts of ``docs``, written to the shared folder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pa.array(find(raw, starts).view(np.int64)) for _, raw, starts in slices(batch, size=SLICE_BYTES)]
            found = pa.chunked_array(parts, pa.int64()).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["key", "n"])

    packed.limit_batches(docs.sparkSession, BATCH_BYTES)
    counted = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return write_and_read(counted, name)


def _frequent_from(counted: DataFrame) -> tuple[int, int]:
    """The least count, a power of two, that no more than ``MODEL_GRAMS`` keys reach; and how many keys there are."""
    sizes = {r["digits"]: r["count"] for r in counted.groupBy(F.length(F.bin("n")).alias("digits")).count().collect()}
    digits = max(sizes, default=0) + 1
    while digits > 1 and sum(n for d, n in sizes.items() if d >= digits - 1) <= MODEL_GRAMS:
        digits -= 1
    return 1 << (digits - 1), sum(sizes.values())


def _deal_counts(counted: DataFrame, buckets: int, phase: int, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The counted keys, as ``keys`` turns them, in rows of ``packed.SCHEMA`` with their counts as values."""

    def dealt(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        key, n = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))
        return packed.deal(buckets, phase, keys(key.view(np.uint64)), values=n.astype("<i8"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 1 << 20:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    return counted.select("key", "n").mapInArrow(send, packed.SCHEMA)


class Model(NamedTuple):
    """The context tree of a corpus: its shallow levels, its frequent grams, and all grams' counts in buckets."""

    shared: list[Level]
    frequent: Frequent
    buckets: int
    counts: DataFrame


def _trained(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """A bucket's grams and their counts."""
    parts = [(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["values"], "<i8")) for row in rows]
    keys, counts = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0))
    return _grams(keys), counts.astype(float)


def train(docs: DataFrame) -> Model:
    """The context tree of all texts of ``docs``, every gram with its full depth."""
    spark = docs.sparkSession
    counted = _count(docs, lambda raw, starts: grams(raw, starts)[0], "byte-grams")
    least, distinct = _frequent_from(counted)
    buckets = max(distinct // BUCKET_GRAMS, 1)

    def upper(bucket: int, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        _, (node, *sums) = _weigh(DEPTH, SHARED, *_leaves(*_trained(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *map(pa.array, sums)], ["node", "zeros", "ones", "parts"])

    def often(bucket: int, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        gram, n = _trained(rows)
        chosen = gram[n >= least]
        scores = ContextTree(gram, n, above.value).compute(chosen)
        yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64)), pa.array(scores)], ["gram", "score"])

    counts = _deal_counts(counted, buckets, _TRAINED, _keys)
    nodes = packed.per_bucket(counts, upper, "node long, zeros double, ones double, parts double")
    sums = nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "parts")]).orderBy("node").toArrow()
    shared, _ = _weigh(SHARED - 1, 0, sums["node"].to_numpy().view(np.uint64), *(sums[c].to_numpy() for c in ("zeros", "ones", "parts")))
    above = spark.sparkContext.broadcast(shared)
    scored = packed.per_bucket(counts, often, "gram long, score double").toArrow()
    gram = scored["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    return Model(shared, Frequent(gram[order], scored["score"].to_numpy()[order]), buckets, counts)


def _rare_sums(model: Model, asked: DataFrame) -> DataFrame:
    """Per row the log10 probability of its grams in ``asked``: row and rare."""
    above = asked.sparkSession.sparkContext.broadcast(model.shared)

    def look_up(bucket: int, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        tree, trained = None, []
        for part in rows:
            if part["phase"] == _TRAINED:
                trained.append(part)
                continue
            if tree is None:  # grams of the training text are asked for again and again: each is weighed once
                met, counts = _trained(trained)
                tree = ContextTree(met, counts, above.value)
                table = np.sort(_keys(met))
                scores = tree.compute(_grams(table))
            keys, owners, _ = packed.unpack(part)
            place = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
            new = np.flatnonzero(table[place] != keys) if len(table) else np.arange(len(keys))
            each = scores[place] if len(table) else np.zeros(len(keys))
            unique, back = np.unique(keys[new], return_inverse=True)
            each[new] = tree.compute(_grams(unique))[back]
            row, at = np.unique(owners, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.bincount(at, each))], ["row", "rare"])

    return packed.per_bucket(model.counts.unionByName(asked), look_up, "row long, rare double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out (crc32 of the id modulo ``FOLDS``) and score all.

    Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word model) and score (context
    tree), both log10 probabilities of the whole text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(folds=FOLDS).alias("held_out"), "text")
    learnt = rows.where(~F.col("held_out"))
    model = train(learnt)
    counted = _count(learnt, lambda raw, starts: Words(raw, starts).hash, "word-counts")
    least, distinct = _frequent_from(counted)
    often = counted.where(F.col("n") >= least).orderBy("key").toArrow()
    common = spark.sparkContext.broadcast((often["key"].to_numpy(), often["n"].to_numpy()))
    frequent, gram_buckets = spark.sparkContext.broadcast(model.frequent), model.buckets
    buckets = packed.bucket_count(docs)
    schema = packed.SCHEMA + ", row long, doc_id long, held_out boolean, n_words long, score double, logs double, known long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows for the word counts' buckets, and one row per document (bucket null)."""
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts, raw, starts in slices(batch, size=SLICE_BYTES):
                words = Words(raw, starts)
                count = np.diff(words.first)
                owner = np.repeat(np.arange(len(count)), count)
                times, met = _look_up(*common.value, words.hash.view(np.int64))
                logs = np.bincount(owner[met], np.log10(times[met] + 0.5), len(count))
                known = np.bincount(owner[met], minlength=len(count))
                yield _padded(packed.deal(buckets, 1, words.hash[~met], owner[~met] + row))
                ids = pa.array(np.arange(len(count)) + row)
                empty = [pa.nulls(len(count), t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())]
                scores, rare, text = frequent.value.score(raw, starts)
                yield _padded(packed.deal(gram_buckets, _ASKED, _keys(rare), text + row))
                yield pa.RecordBatch.from_arrays([*empty, ids, texts.column(0), texts.column(1), pa.array(count), pa.array(scores), pa.array(logs), pa.array(known)], names)
                row += len(count)

    names = [c.split()[0] for c in schema.split(", ")]

    def _padded(batch: pa.RecordBatch) -> pa.RecordBatch:
        nulls = [pa.nulls(batch.num_rows, t) for t in (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64(), pa.int64())]
        return pa.RecordBatch.from_arrays([*batch.columns, *nulls], names)

    packed.limit_batches(spark, BATCH_BYTES)
    found = write_and_read(rows.mapInArrow(read, schema), "scored-words")

    def look_up(bucket: int, own: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        """Per document its rarer words' sum of log10(count + 0.5) and how many were trained on."""
        table, total, parts = None, None, []
        for part in own:
            keys, owners, values = packed.unpack(part, "<i8")
            if part["phase"] == 0:
                parts.append((keys, values))
                continue
            if table is None:
                table, total = _summed(parts)
            count, _ = _look_up(table, total, keys)
            row, place = np.unique(owners, return_inverse=True)
            columns = row, np.bincount(place, np.log10(count + 0.5)), np.bincount(place, count > 0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "logs", "known"])

    dealt = found.select("bucket", "phase", "keys", "owners", "values")
    rarer = _deal_counts(counted.where(F.col("n") < least), buckets, 0, lambda words: words)
    sums = packed.per_bucket(rarer.unionByName(dealt.where(F.col("phase") == 1)), look_up, "row long, logs double, known long")
    sums = sums.unionByName(_rare_sums(model, dealt.where(F.col("phase") == _ASKED)), allowMissingColumns=True)
    sums = sums.groupBy("row").agg(F.sum("logs").alias("rarer_logs"), F.sum("known").alias("rarer_known"), F.sum("rare").alias("rare"))
    documents = found.where("bucket is null").drop("bucket", "phase", "keys", "owners", "values")
    trained = documents.where(~F.col("held_out")).agg(F.count("*").alias("texts"), F.sum("n_words").alias("words")).first()
    tokens = trained.texts + (trained.words or 0)
    distinct += trained.texts > 0  # the end of a text is a token too
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))
    end = float(np.log10(trained.texts + 0.5))
    n_tokens = F.col("n_words") + 1
    n_known = F.col("known") + F.coalesce("rarer_known", F.lit(0)) + int(trained.texts > 0)
    return documents.join(sums, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), n_known.cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rarer_logs", F.lit(0.0)) + end - n_tokens * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rare", F.lit(0.0))).alias("score"),
    )


def _look_up(table: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's count in the ascending ``table``, 0 if it has none; and whether it has one."""
    if not len(table):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    met = table[at] == keys
    return np.where(met, counts[at], 0), met


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed values."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0)
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([v for _, v in parts]))
