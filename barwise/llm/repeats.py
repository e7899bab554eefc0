"""Removal of long byte strings that earlier documents have too.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller id is removed; strings are
judged on the documents as they come in. Equal strings are found by refining buckets of suffixes:

1. Of all suffixes, those are compared whose first ``GRAM`` bytes have the smallest hash of any in some string
   of ``LENGTH`` bytes around them, so equal strings always hold equal such places. They are bucketed by
   these first bytes.
2. A bucket is refined by an identifier of what lies before and after, as far as a string reaches. A place whose
   surroundings an earlier document has too lies in repeated strings only.
3. Where a bucket falls into several parts, as at the ends of a repeated passage, the identifiers are reused
   and refined again: the strings around these places are bucketed each by all its ``LENGTH`` bytes.

Identifiers are 64-bit hashes. A null text is empty; texts shorter than ``LENGTH`` stay whole. Rows with equal
ids do not count as earlier for each other, and a null id is later than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm import packed
from barwise.llm.texts import _BYTE_CODES, _powers, flat, mix, slices
from barwise.plans.common import write_and_read

LENGTH = 50
GRAM = 24
BUCKET_BYTES = 32 << 20
SLICE_BYTES = 2 << 20
LAST_ID = 2**63 - 1
_OWNER = np.dtype([("doc_id", "<i8"), ("text_key", "<i8"), ("places", "<u4")])
_MARK = np.dtype([("place", "<u4"), ("repeated", "u1")])


class _Strings:
    """Hashes of any byte strings of a slice."""

    def __init__(self, raw: np.ndarray):
        up, self.down = _powers(1 << max(len(raw).bit_length(), 16))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw] * up[: len(raw)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _slide(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``function`` over each value and the ``width - 1`` after it."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        wider = values.copy()
        function(values[:-step], values[step:], out=wider[:-step])
        values, covered = wider, covered + step
    return values


def places(raw: np.ndarray, starts: np.ndarray, strings: _Strings) -> np.ndarray:
    """The places whose first ``GRAM`` bytes have the smallest hash in some string of ``LENGTH`` bytes."""
    n = len(raw)
    if n < LENGTH:
        return np.zeros(0, np.int64)
    none = np.uint64(2**64 - 1)
    gram = np.full(n, none, np.uint64)
    gram[: n - GRAM + 1] = mix((strings.sums[GRAM:] - strings.sums[:-GRAM]) * strings.down[: n - GRAM + 1])
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(n)
    gram[left < GRAM] = none
    width = LENGTH - GRAM + 1
    least = _slide(np.minimum, gram, width)
    least[left < LENGTH] = 0
    return np.flatnonzero((_slide(np.maximum, least[::-1], width)[::-1] == gram) & (gram != none))


def _columns(owners: np.ndarray) -> bytes:
    """Owners byte column by byte column: small numbers leave runs of zeros, which the shuffle compresses away."""
    return owners.view(np.uint8).reshape(-1, _OWNER.itemsize).T.tobytes()


def _owners(columns: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(columns, np.uint8).reshape(_OWNER.itemsize, -1).T).view(_OWNER)[:, 0]


def _deal(buckets: int, keys: np.ndarray, near: np.ndarray, at: np.ndarray, starts: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: keys; the texts that have places in it; what refines a key (32 bits) and the place in its text.

    A bucket is told of no other texts, so what is sent stays in proportion to the places, however many buckets there are.
    """
    text = np.searchsorted(starts, at, "right") - 1
    at = at - starts[text]
    order, ends = packed.split(buckets, keys)
    rows: tuple[list, ...] = ([], [], [], [], [])
    start = 0
    for bucket, end in enumerate(ends):
        if end > start:
            own = order[start:end]
            first = np.flatnonzero(np.append(True, text[own][1:] != text[own][:-1]))
            owners = texts[text[own][first]]
            owners["places"] = np.diff(np.append(first, len(own)))
            place = at[own].astype("<u2" if at[own].max() < 1 << 16 else "<u4")
            for column, value in zip(rows, (bucket, 0, keys[own].tobytes(), _columns(owners), near[own].tobytes() + place.tobytes())):
                column.append(value)
        start = end
    return packed.rows(rows)


def _refine(rows: Iterable[dict], whole: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """Marks for texts: places that an earlier document repeats (1), and places to be looked at closer (0).

    With ``whole`` the keys are those of whole strings, and there is nothing closer to look at.
    """
    parts = []
    for row in rows:
        key = np.frombuffer(row["keys"], "<u8")
        owners = _owners(row["owners"])
        near = np.frombuffer(row["values"], "<u4", len(key))
        place = row["values"][4 * len(key) :]
        at = np.frombuffer(place, f"<u{len(place) // len(key)}").astype("<u4")
        parts.append((key, near, np.repeat(owners["doc_id"], owners["places"]), np.repeat(owners["text_key"], owners["places"]), at))
    key, near, doc_id, text_key, at = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.lexsort((doc_id, near, key))
    key, near, doc_id = key[order], near[order], doc_id[order]
    new_key = np.append(True, key[1:] != key[:-1])
    new_part = new_key | np.append(True, near[1:] != near[:-1])
    part = np.cumsum(new_part) - 1
    repeated = doc_id > doc_id[np.flatnonzero(new_part)][part]
    chosen = repeated
    if not whole:
        first = np.flatnonzero(new_key)
        group = np.cumsum(new_key) - 1
        several = (np.add.reduceat(new_part, first) > 1) & (np.minimum.reduceat(doc_id, first) < np.maximum.reduceat(doc_id, first))
        chosen = repeated | several[group]
    own = order[chosen]
    marks = np.empty(len(own), _MARK)
    marks["place"], marks["repeated"] = at[own], repeated[chosen]
    text = text_key[own]
    order = np.argsort(text, kind="stable")
    text, marks = text[order], marks[order]
    yield packed.deal(buckets, 0, text.view(np.uint64), values=marks)


def _gather(bucket: int, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """All marks of each text in one row."""
    texts, _, marks = (np.concatenate(x) for x in zip(*(packed.unpack(row, _MARK) for row in rows)))
    order = np.argsort(texts, kind="stable")
    texts, marks = texts[order], marks[order]
    first = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
    found = [marks[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(texts)))]
    yield pa.RecordBatch.from_arrays([pa.array(texts[first].view(np.int64)), pa.array(found, pa.binary())], ["text_key", "marks"])


def _marked(sent: DataFrame, whole: bool, buckets: int, name: str) -> DataFrame:
    found = packed.per_bucket(sent, lambda bucket, rows: _refine(rows, whole, buckets), packed.SCHEMA)
    return write_and_read(packed.per_bucket(found, _gather, "text_key long, marks binary"), name)


def _marks(batch: pa.RecordBatch, name: str) -> list[np.ndarray]:
    column = batch.column(batch.schema.get_field_index(name)).to_pylist()
    return [np.frombuffer(m or b"", _MARK) for m in column]


def _string_starts(marks: np.ndarray, size: int) -> np.ndarray:
    """Which places of a text of ``size`` bytes start a string known to be repeated."""
    edge = np.zeros(size + 1, np.int32)
    at = marks["place"][marks["repeated"] == 1].astype(np.int64)
    np.add.at(edge, np.maximum(at - (LENGTH - GRAM), 0), 1)
    np.add.at(edge, np.minimum(at, size - LENGTH) + 1, -1)
    return np.cumsum(edge)[:-1] > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept
    (the remaining bytes, which may cut a character)."""
    buckets = packed.bucket_count(docs, size=BUCKET_BYTES)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), "text")

    def table(batch: pa.RecordBatch) -> np.ndarray:
        texts = np.zeros(batch.num_rows, _OWNER)
        texts["text_key"] = batch.column(1).to_numpy()
        texts["doc_id"] = batch.column(0).fill_null(LAST_ID).to_numpy()
        return texts

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, raw, starts in slices(batch, size=SLICE_BYTES):
                strings = _Strings(raw)
                at = places(raw, starts, strings)
                text = np.searchsorted(starts, at, "right") - 1
                low = np.maximum(at - (LENGTH - GRAM), starts[text])
                high = np.minimum(at + LENGTH, starts[text + 1])
                around = mix(strings.hash(low, high) + (at - low).astype(np.uint64))
                yield _deal(buckets, strings.hash(at, at + GRAM), around.astype("<u4"), at, starts, table(texts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data = [squeeze((t or "").encode()) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(data, pa.binary())], ["doc_id", "text_key", "text"])

    def unpack(batch: pa.RecordBatch) -> pa.RecordBatch:
        open_ = zstandard.ZstdDecompressor().decompress
        texts = pa.array([open_(t).decode() for t in batch.column(batch.schema.get_field_index("text")).to_pylist()], pa.string())
        return batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    def closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings around places to be looked at closer, but for those known to be repeated."""
        for batch in batches:
            for texts, raw, starts in slices(unpack(batch), size=SLICE_BYTES):
                wanted = []
                for k, marks in enumerate(_marks(texts, "marks")):
                    size = int(starts[k + 1] - starts[k])
                    near = np.zeros(size + 1, np.int32)
                    at = marks["place"][marks["repeated"] == 0].astype(np.int64)
                    np.add.at(near, np.maximum(at - (LENGTH - GRAM), 0), 1)
                    np.add.at(near, np.minimum(at, size - LENGTH) + 1, -1)
                    wanted.append(starts[k] + np.flatnonzero((np.cumsum(near)[:-1] > 0) & ~_string_starts(marks, size)))
                at = np.concatenate(wanted)
                keys = _Strings(raw).hash(at, at + LENGTH)
                yield _deal(buckets, keys, np.zeros(len(at), "<u4"), at, starts, table(texts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in batches:
            batch = unpack(batch)
            raw, starts = flat(batch.column(batch.schema.get_field_index("text")))
            out: tuple[list, ...] = ([], [], [], [], [])
            for k, (marks, strings) in enumerate(zip(_marks(batch, "marks"), _marks(batch, "strings"))):
                text = raw[starts[k] : starts[k + 1]]
                removed = np.zeros(len(text), bool)
                if len(marks) or len(strings):
                    begins = _string_starts(marks, len(text))
                    begins[strings["place"]] = True
                    edge = np.zeros(len(text) + 1, np.int32)
                    edge[:-1] += begins
                    edge[LENGTH:] -= begins[: len(text) - LENGTH + 1]
                    removed = np.cumsum(edge)[:-1] > 0
                kept = text[~removed].tobytes()
                spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
                for column, value in zip(out, (len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), *(pa.array(c, t) for c, t in zip(out, types))], names)

    marks = _marked(rows.mapInArrow(first, packed.SCHEMA), False, buckets, "repeated-places")
    texts = rows.mapInArrow(pack, "doc_id long, text_key long, text binary")
    near = texts.join(marks, "text_key").select("doc_id", "text_key", "text", "marks")
    strings = _marked(near.mapInArrow(closer, packed.SCHEMA), True, buckets, "repeated-strings").withColumnRenamed("marks", "strings")
    joined = texts.join(marks, "text_key", "left").join(strings, "text_key", "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
