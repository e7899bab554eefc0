"""Exact Jaccard join of documents on their sets of word n-grams, by prefix trees.

1. Every document's n-grams are counted over the corpus. One that a single document has can link nothing, so a
   document whose other n-grams are too few for the threshold drops out here, and most do.
2. The n-grams of the rest stand in one global order, rarest first. Two linked documents share an n-gram
   among the first few of both, so candidates are grouped by those.
3. The sets of a group are stored in a prefix tree, the most frequent n-grams at its root. A set is compared
   with all others in one walk: overlaps with a common beginning are counted once, and a branch is left when
   the n-grams still to come cannot reach the threshold.

Documents with equal sets are one node throughout. A null or empty text has no n-grams and is linked with
nothing; a null ``doc_id`` takes part and is never the id of a component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm import packed
from barwise.llm.components import components
from barwise.llm.texts import Words, mix, slices
from barwise.plans.common import write_and_read

FREQUENT_IN_SLICE = 8
GROUP_GRAMS = 2_000_000
TEXT_BYTES = 2 << 20  # read together by one task
BUCKET_BYTES = 4 << 20  # of text, whose n-grams are counted together
NO_ID = -(2**63)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("text_key", "<i8"), ("size", "<i8")])
_COUNTED = np.dtype([("gram", "<u8"), ("df", "<u4")])


def gram_sets(raw: np.ndarray, starts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams per text (gram, owner), the sets' sizes and 64-bit signatures (0 for an empty set)."""
    value, first = Words(raw, starts).runs(k)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    order = np.lexsort((value, owner))
    value = value[order]
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))[: len(value)]
    value, owner = value[new], owner[new]
    size = np.bincount(owner, minlength=len(starts) - 1)
    sums = np.append(np.uint64(0), np.cumsum(mix(value ^ np.uint64(0x5851F42D4C957F2D))))
    ends = np.cumsum(size)
    signature = np.where(size > 0, mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)) | np.uint64(1), np.uint64(0))
    return value, owner, size, signature


def _count_grams(bucket: int, rows: Iterable[dict], buckets: int) -> Iterator[pa.RecordBatch]:
    """Send each document the n-grams that others have too, with their document counts."""
    grams, owners, sums = [], [], []
    table = None

    def counts() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        owner = np.concatenate([np.zeros(0, np.int64), *owners])
        grams.clear(), owners.clear()
        order = np.lexsort((owner, gram))
        gram, owner = gram[order], owner[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1]))[: len(gram)]
        gram, owner = gram[new], owner[new]
        many = np.concatenate([np.zeros(0, np.uint64), *(g for g, _ in sums)])
        weight = np.concatenate([np.zeros(0, np.int64), *(n for _, n in sums)])
        known, place = np.unique(np.concatenate([gram, many]), return_inverse=True)
        return gram, owner, known, np.bincount(place, np.concatenate([np.ones(len(gram)), weight]), len(known)).astype(np.uint32)

    def answer(gram: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        df = table[1][np.searchsorted(table[0], gram)]
        shared = df > 1
        value = np.empty(int(shared.sum()), _COUNTED)
        value["gram"], value["df"] = gram[shared], df[shared]
        to = owner[shared].view(np.uint64)
        order = np.argsort(to, kind="stable")
        return packed.deal(buckets, 1, to[order], values=value[order])

    for row in rows:
        keys, owner, values = packed.unpack(row, "<u4" if row["phase"] == 0 else "u1")
        if row["phase"] == 0 and len(values):
            sums.append((keys, values))
        elif row["phase"] == 0:
            grams.append(keys)
            owners.append(owner)
        else:
            if table is None:
                gram, own, *table = counts()
                yield answer(gram, own)
            if row["phase"] == 1:
                yield answer(keys, owner)
            else:
                yield packed.rows([[value] for value in {**row, "phase": 0}.values()])
    if table is None:
        gram, own, *table = counts()
        yield answer(gram, own)


def _candidates(bucket: int, rows: Iterable[dict], percent: int) -> Iterator[pa.RecordBatch]:
    """Documents that share enough of their n-grams with others: their shared n-grams, rarest first, and how
    many of those a linked document must have one of."""
    size: dict[int, int] = {}
    keys, values = [np.zeros(0, np.uint64)], [np.zeros(0, _COUNTED)]
    for row in rows:
        if row["phase"] == 0:
            own, _, documents = packed.unpack(row, _DOCUMENT)
            size.update(zip(own.tolist(), documents["size"].tolist()))
        else:
            own, _, counted = packed.unpack(row, _COUNTED)
            keys.append(own)
            values.append(counted)
    key, value = np.concatenate(keys), np.concatenate(values)
    order = np.lexsort((value["gram"], value["df"], key))
    key, value = key[order], value[order]
    new = np.append(True, (key[1:] != key[:-1]) | (value[1:] != value[:-1]))[: len(key)]
    key, value = key[new], value[new]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    out = []
    for a, b in zip(first.tolist(), np.append(first[1:], len(key)).tolist()):
        n = size[int(key[a])]
        need = -(-percent * n // 100)
        if b - a >= need:
            part = value[a:b]
            out.append((int(key[a].view(np.int64)), n, part["gram"].view(np.int64)[: b - a - need + 1].tolist(), part["gram"].tobytes(), part["df"].astype("<u4").tobytes()))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()))], ["node", "size", "prefix", "grams", "dfs"])


class PrefixTree:
    """Sets of small integers, stored by their common beginnings."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        names = [s.astype(">u4").tobytes() for s in sets]
        parent, depth, sample, leaf = [-1], [0], [0], [-1]
        path = [0]
        last = None
        for i in sorted(range(len(sets)), key=names.__getitem__):
            own = sets[i]
            common = 0
            if last is not None:
                n = min(len(own), len(last))
                differ = np.flatnonzero(own[:n] != last[:n])
                common = int(differ[0]) if len(differ) else n
            child = None
            while depth[path[-1]] > common:
                child = path.pop()
            if child is not None and depth[path[-1]] < common:  # the beginning ends inside the child's stretch
                parent.append(path[-1]), depth.append(common), sample.append(sample[child]), leaf.append(-1)
                parent[child] = len(parent) - 1
                path.append(len(parent) - 1)
            parent.append(path[-1]), depth.append(len(own)), sample.append(i), leaf.append(i)
            path.append(len(parent) - 1)
            last = own
        self.leaf = np.array(leaf)
        self.parent, depth_of = np.array(parent), np.array(depth)
        stretches = [sets[sample[k]][depth[parent[k]] : depth[k]] if k else np.zeros(0, np.int64) for k in range(len(parent))]
        length = np.array([len(s) for s in stretches])
        self.items = np.concatenate([*stretches, np.zeros(1, np.int64)]).astype(np.int64)  # one more, for an empty last stretch
        self.start, self.length = np.cumsum(length) - length, length
        self.last_item = np.array([int(sets[sample[k]][depth[k] - 1]) if depth[k] else -1 for k in range(len(parent))])
        self.smallest = np.array([sizes[i] if i >= 0 else 2**62 for i in leaf])
        self.ahead = np.zeros(len(parent), np.int64)
        for k in np.lexsort((-np.arange(len(parent)), -depth_of)):
            if k:
                up = parent[k]
                self.smallest[up] = min(self.smallest[up], self.smallest[k])
                self.ahead[up] = max(self.ahead[up], self.ahead[k] + length[k])
        order = np.argsort(self.parent, kind="stable")
        self.children = order
        self.first_child = np.searchsorted(self.parent[order], np.arange(len(parent) + 1))

    def search(self, own: np.ndarray, size: int, total: int, percent: int) -> np.ndarray:
        """The stored sets whose Jaccard similarity with ``own`` reaches ``percent`` (``size`` counts its unshared items too)."""
        has = np.zeros(total + 1, np.int64)
        has[own] = 1
        after = len(own) - np.cumsum(has)  # items of ``own`` behind each place; -1 is the place before all
        after[-1] = len(own)
        nodes, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
        found = []
        while len(nodes):
            need = -(-percent * (size + self.smallest[nodes]) // (100 + percent))
            alive = overlap + np.minimum(self.ahead[nodes], after[self.last_item[nodes]]) >= need
            nodes, overlap = nodes[alive], overlap[alive]
            found.append((self.leaf[nodes], overlap))
            count = self.first_child[nodes + 1] - self.first_child[nodes]
            step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            nodes, overlap = self.children[np.repeat(self.first_child[nodes], count) + step], np.repeat(overlap, count)
            length = self.length[nodes]
            step = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
            shared = np.append(0, np.cumsum(has[self.items[np.repeat(self.start[nodes], length) + step]]))
            ends = np.cumsum(length)
            overlap = overlap + shared[ends] - shared[ends - length]
        leaf, overlap = (np.concatenate(x) for x in zip(*found))
        return np.stack([leaf, overlap])[:, leaf >= 0]


def link_sets(nodes: list[int], sizes: np.ndarray, grams: list[np.ndarray], dfs: list[np.ndarray], parts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets of a group which similarities connect (not every similar pair).

    Sets of different ``parts`` are compared with each other only, those of one part among themselves.
    """
    gram, df = np.concatenate(grams), np.concatenate(dfs)
    unique, first, place = np.unique(gram, return_index=True, return_inverse=True)
    rank = np.empty(len(unique), np.int64)
    rank[np.lexsort((unique, -df[first].astype(np.int64)))] = np.arange(len(unique))
    items = np.split(rank[place], np.cumsum([len(g) for g in grams])[:-1])
    items = [np.sort(s) for s in items]
    head = list(range(len(nodes)))

    def top(i: int) -> int:
        while head[i] != i:
            head[i] = head[head[i]]
            i = head[i]
        return i

    two = parts.min() != parts.max()
    stored = np.flatnonzero(parts == parts.max())
    tree = PrefixTree([items[i] for i in stored], sizes[stored])
    for i in np.flatnonzero(parts == parts.min()) if two else range(len(nodes)):
        other, overlap = tree.search(items[i], int(sizes[i]), len(unique), percent)
        other = stored[other]
        similar = 100 * overlap >= percent * (sizes[i] + sizes[other] - overlap)
        for j in other[similar].tolist():
            a, b = top(i), top(j)
            if a != b:
                head[max(a, b)] = min(a, b)
                yield nodes[i], nodes[j]


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that links lead to; then
    text_key (a hash of the text) and group (equal in a component, null without n-grams).

    Two documents are linked when their sets of runs of ``words`` words have a Jaccard similarity of at least
    ``percent`` hundredths. A text with fewer words has one run.
    """
    buckets = packed.bucket_count(docs, size=BUCKET_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, starts in slices(batch, size=TEXT_BYTES):
                gram, owner, size, signature = gram_sets(raw, starts, words)
                once = np.zeros(len(size), bool)
                once[np.unique(signature, return_index=True)[1]] = True
                keep = once[owner]
                gram, owner = gram[keep], signature[owner[keep]].view(np.int64)
                unique, place, n = np.unique(gram, return_inverse=True, return_counts=True)
                frequent = n >= FREQUENT_IN_SLICE
                often = frequent[place]
                yield packed.deal(buckets, 0, gram[~often], owner[~often])
                yield packed.deal(buckets, 0, unique[frequent], values=n[frequent].astype("<u4"))
                yield packed.deal(buckets, 1, gram[often], owner[often])
                document = np.empty(len(size), _DOCUMENT)
                document["doc_id"], document["text_key"] = rows.column(0).fill_null(NO_ID).to_numpy(), rows.column(1).to_numpy()
                document["size"] = size
                yield packed.deal(buckets, 2, signature, values=document)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    counted = packed.per_bucket(texts.mapInArrow(read, packed.SCHEMA), lambda b, rows: _count_grams(b, rows, buckets), packed.SCHEMA)
    counted = write_and_read(counted, "shared-grams")
    candidates = packed.per_bucket(counted, lambda b, rows: _candidates(b, rows, percent), "node long, size long, prefix array<bigint>, grams binary, dfs binary")
    candidates = write_and_read(candidates, "similar-candidates")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, _, document = packed.unpack(row, _DOCUMENT)
                ids = pa.array(document["doc_id"], mask=document["doc_id"] == NO_ID)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), ids, pa.array(document["text_key"].copy()), pa.array(document["size"].copy())], ["node", "doc_id", "text_key", "n_shingles"])

    members = counted.where("phase = 0").mapInArrow(documents, "node long, doc_id long, text_key long, n_shingles long")
    roots = components(_links(candidates, percent))
    lowest = members.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("low"))
    class_of = lowest.join(roots, "node", "left").select("node", "low", F.coalesce("root", "node").alias("root"))
    lowest = class_of.groupBy("root").agg(F.min("low").alias("component_id"))
    named = class_of.join(lowest, "root").select("node", "component_id", "root")
    return members.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", F.col("root").alias("group"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (all columns) with one row of each similar group: that of the smallest doc_id (a null one comes
    last), and of several with this id the one whose text hashes lowest. Texts without words all stay."""
    rows = write_and_read(similar_groups(docs, words, percent).where("n_shingles > 0").select("doc_id", "text_key", "group"), "similar-groups")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    chosen = rows.groupBy("group").agg(F.min(order).alias("first"))
    others = rows.join(chosen, "group").where(order != F.col("first")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    kept = docs.join(others, docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left_anti")
    if rows.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        return kept
    # rows repeated as a whole: the first of each text that has words stays
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.length("text")))
    return kept.withColumn("_copy", copy).where((F.col("_copy") == 1) | ~F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))).drop("_copy")


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """Links between candidates, compared within groups that share a rare n-gram.

    A group of more than ``GROUP_GRAMS`` n-grams is split into parts, and every two parts meet in a task of
    their own.
    """
    prefixes = candidates.select("node", F.explode("prefix").alias("gram"))
    hubs = prefixes.groupBy("gram").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select("gram", "hub")
    groups = components(prefixes.join(hubs, "gram").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    grouped = candidates.join(groups, "node").drop("prefix")
    sizes = grouped.groupBy("root").agg(F.ceil(F.sum(F.length("dfs")) / (4 * GROUP_GRAMS)).cast("int").alias("parts"))
    own = grouped.join(sizes, "root").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    spread = own.withColumn("pair", F.explode(pairs)).select("root", "pair.low", "pair.high", "part", "node", "size", "grams", "dfs")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, key=lambda r: (r["root"], r["low"], r["high"])):
            own = list(group)
            found = list(link_sets([r["node"] for r in own], np.array([r["size"] for r in own]), [np.frombuffer(r["grams"], "<u8") for r in own], [np.frombuffer(r["dfs"], "<u4") for r in own], np.array([r["part"] for r in own]), percent))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return spread.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high").mapInArrow(link, "a long, b long")
