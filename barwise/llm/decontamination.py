"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a run of ``LEAST_TILE`` words are tiled: the longest common run of
words not yet marked is marked in both, again and again, found by running Karp-Rabin matching. The share of
the item's words under tiles tells a leak, also where its sentences stand in another order. Words are
compared with A-Z in lower case. Null or empty texts, and items of fewer than ``LEAST_TILE`` words, match
nothing; each of several rows with one item id is matched as an item of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.texts import Words, keep_where, slices

LEAST_TILE = 5
COVERED_FROM = 0.5
BLOCK_BYTES = 8 << 20
_PRIME = (1 << 61) - 1
_BASE = 1_000_003


def _run_hashes(words: list[int], size: int) -> list[int]:
    """Karp-Rabin hashes of all runs of ``size`` words, each from the one before it."""
    if len(words) < size:
        return []
    top = pow(_BASE, size, _PRIME)
    value, out = 0, []
    for i, w in enumerate(words):
        value = (value * _BASE + w) % _PRIME
        if i >= size:
            value = (value - words[i - size] * top) % _PRIME
        if i >= size - 1:
            out.append(value)
    return out


def tiles(text: list[int], item: list[int], least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, words), the longest first; no word is in two tiles."""
    used_text, used_item = bytearray(len(text)), bytearray(len(item))
    found: list[tuple[int, int, int]] = []
    size = max(least, len(item) // 2)
    while True:
        places: dict[int, list[int]] = {}
        for j, h in enumerate(_run_hashes(item, size)):
            if not any(used_item[j : j + size]):
                places.setdefault(h, []).append(j)
        matches = []
        for i, h in enumerate(_run_hashes(text, size) if places else []):
            for j in places.get(h, ()):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and not (used_text[i + n] or used_item[j + n]):
                    n += 1
                if n >= size:
                    matches.append((-n, i, j))
        for n, i, j in sorted(matches):
            if not (any(used_text[i : i - n]) or any(used_item[j : j - n])):
                used_text[i : i - n] = used_item[j : j - n] = b"\x01" * -n
                found.append((i, j, -n))
        if size == least:
            # what overlapped a longer tile may still leave runs of the least size
            if not matches:
                return found
        else:
            size = max(least, size // 2)


class _Items:
    """A block of benchmark items, looked up by the runs of words they hold."""

    def __init__(self, ids: list, texts: list):
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        self.ids, self.words = [], []
        runs, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows, raw, starts in slices(batch):
            words = Words(raw, starts)
            for k in range(rows.num_rows):
                self.words.append(words.hash[words.first[k] : words.first[k + 1]])
            value, first = words.runs(LEAST_TILE)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            full = np.diff(words.first)[owner] >= LEAST_TILE
            runs.append(value[full])
            owners.append(owner[full] + len(self.words) - rows.num_rows)
            places.append((np.arange(len(value)) - first[owner])[full])
        self.ids = ids
        run = np.concatenate(runs)
        order = np.argsort(run, kind="stable")
        self.run, self.owner, self.place = run[order], np.concatenate(owners)[order], np.concatenate(places)[order]
        self.present = np.zeros(1 << 22, bool)
        self.present[run >> np.uint64(42)] = True

    def leaks(self, raw: np.ndarray, starts: np.ndarray, share: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(row of the slice, item, words covered, words of the item, tiles) where ``share`` of an item is covered."""
        words = Words(raw, starts)
        value, first = words.runs(LEAST_TILE)
        near = np.flatnonzero(self.present[value >> np.uint64(42)])
        low, high = np.searchsorted(self.run, value[near], "left"), np.searchsorted(self.run, value[near], "right")
        hits = high - low
        at = np.repeat(near, hits)
        entry = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
        row = np.searchsorted(first, at, "right") - 1
        pair = row * len(self.ids) + self.owner[entry]
        order = np.argsort(pair, kind="stable")
        cuts = np.flatnonzero(np.diff(pair[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            k, item = divmod(int(pair[group[0]]), len(self.ids))
            target = self.words[item]
            seen = np.zeros(len(target) + 1, np.int64)
            np.add.at(seen, self.place[entry[group]], 1)
            np.add.at(seen, np.minimum(self.place[entry[group]] + LEAST_TILE, len(target)), -1)
            if (np.cumsum(seen)[:-1] > 0).sum() < share * len(target):
                continue  # tiles hold nothing but shared runs
            begin = np.unique(at[group] - first[k])
            own = words.hash[words.first[k] : words.first[k + 1]]
            keep = np.unique(np.minimum(begin[:, None] + np.arange(LEAST_TILE), len(own) - 1))
            text: list[int] = []
            for run in np.split(keep, np.flatnonzero(np.diff(keep) > 1) + 1):
                text += [int(w) for w in own[run]] + [-1]  # no tile reaches over a gap
            found = tiles(text, [int(w) for w in target])
            covered = sum(n for _, _, n in found)
            if covered >= share * len(target):
                yield k, item, covered, len(target), len(found)


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, each sent to all tasks."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = benchmark.where((F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) & F.col("text").isNotNull()).select("item_id", "text").collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = COVERED_FROM) -> DataFrame:
    """One row per document and benchmark item of which it covers at least ``share``: doc_id, item_id,
    covered_words, item_words, coverage and tiles.

    Each block of the benchmark is held against all documents in one pass, so it may have any size.
    """
    schema = "doc_id long, item_id long, covered_words int, item_words int, coverage double, tiles int"
    found = docs.sparkSession.createDataFrame([], schema)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in _blocks(benchmark):

        def match(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            items = _Items(*block.value)
            for batch in batches:
                for rows, raw, starts in slices(batch):
                    out = [(rows.column(0)[k].as_py(), items.ids[i], c, n, c / n, t) for k, i, c, n, t in items.leaks(raw, starts, share)]
                    if out:
                        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32())
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "item_id", "covered_words", "item_words", "coverage", "tiles"])

        found = found.union(texts.mapInArrow(match, schema))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, share: float = COVERED_FROM) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; all columns stay."""
    for block in _blocks(benchmark):

        def clean(block: Broadcast = block):
            items = _Items(*block.value)

            def mask(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
                keep = np.ones(len(starts) - 1, bool)
                keep[[k for k, *_ in items.leaks(raw, starts, share)]] = False
                return keep

            return mask

        docs = keep_where(docs, clean)
    return docs
