"""Vectorised views of text columns: raw bytes, words and hashes of words and word runs.

Inside a task a batch of texts is one byte array plus offsets, so words and their 64-bit hashes are found
for all texts of the batch at once. Memory is about 60 bytes per byte of the texts handled together;
``slices`` keeps that to a few megabytes of text, or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can serve as a key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and each text's start in it (one more than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("") if not pa.types.is_large_string(column.type) or column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows holding about ``size`` bytes of text (at least one row), each with ``flat`` of it."""
    raw, starts = flat(batch.column(batch.schema.get_field_index(text)))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield batch.slice(row, end - row), raw[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a slice of texts, A-Z lower-cased for their hashes.

    ``start`` and ``end`` are byte positions in the slice, ``hash`` 64-bit values equal for equal words, and
    ``first`` the index of each text's first word (one more than texts).
    """

    def __init__(self, raw: np.ndarray, starts: np.ndarray):
        solid = ~IS_SPACE[raw]
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        inner = starts[:-1][np.diff(starts) > 0]
        before[inner] = False
        self.start = np.flatnonzero(solid & ~before)
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        after[inner[inner > 0] - 1] = False
        self.end = np.flatnonzero(solid & ~after) + 1
        self.first = np.searchsorted(self.start, starts)
        up, down = _powers(1 << max(int(len(raw)).bit_length(), 16))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LOWER_CODES[raw] * up[: len(raw)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words, and the index of each text's first run (one more than texts).

        A text of one to ``k - 1`` words has one run: all its words. A text without words has none.
        """
        count = np.diff(self.first)
        total = len(self.hash)
        value = np.zeros(total, np.uint64)
        left = np.repeat(self.first[1:], count) - np.arange(total)
        for j in range(k):
            part = np.zeros(total, np.uint64)
            part[: max(total - j, 0)] = self.hash[j:]
            part[left <= j] = 0
            value = mix(value * np.uint64(3) + part + np.uint64(j + 1))
        keep = left >= k
        short = (count > 0) & (count < k)
        keep[self.first[:-1][short]] = True
        ends = np.zeros(total + 1, np.int64)
        np.cumsum(keep, out=ends[1:])
        return value[keep], ends[self.first]


def keep_where(docs: DataFrame, decide: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` (all columns) whose text is kept: ``decide()``, called once per task, returns a
    function from a slice (raw, starts) to a mask of the texts to keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask_of = decide()
        for batch in batches:
            for rows, raw, starts in slices(batch):
                yield rows.filter(pa.array(mask_of(raw, starts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
