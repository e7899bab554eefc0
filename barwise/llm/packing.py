"""Mixture-controlled packing of documents into training sequences.

Documents are tokenised once and dealt at random to lanes of about ``LANE_TOKENS`` ids. Within a lane each
source is a queue; a window of 1024 ids is filled by deficit round-robin: every window credits each source
its share, the source with the largest deficit is served next, at least ``MIN_PIECE`` ids at a time, and
what it is owed or has had too much of is carried to the next window, and from lane to lane. The last ids of
a lane, too few for a window, form sequences whose lengths are powers of two, so nothing is padded.

A null text is empty (its end id alone is packed); a null source is a source of its own; every row is
packed, repeated rows too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.texts import slices
from barwise.llm.tokens import Encoder
from barwise.plans.common import write_and_read

WINDOW = 1024
MIN_PIECE = 256
LANE_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenise(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``source``, ``n`` and ``ids`` (little-endian, two bytes an id where all ids allow it, else four)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for rows, raw, starts in slices(batch):
                ids, first = encoder.encode(raw, starts)
                ids = ids.astype(kind)
                texts = [ids[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column(0).cast(pa.int64()), rows.column(1), pa.array(np.diff(first)), pa.array(texts, pa.binary())], ["doc_id", "source", "n", "ids"])

    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return docs.select("doc_id", source.alias("source"), "text").mapInArrow(encode, "doc_id long, source string, n long, ids binary")


class _Queue:
    """The documents of one source in a lane, read as one run of ids."""

    def __init__(self, documents: list[tuple[int, np.ndarray]]):
        self.documents, self.at, self.done = documents, 0, 0
        self.left = sum(len(ids) for _, ids in documents)

    def take(self, size: int) -> Iterator[tuple[int, int, np.ndarray, int]]:
        """Pieces (doc_id, start, ids, its document's ids) of the next ``size`` ids."""
        self.left -= size
        while size:
            doc_id, ids = self.documents[self.at]
            piece = ids[self.done : self.done + size]
            yield doc_id, self.done, piece, len(ids)
            size -= len(piece)
            self.done += len(piece)
            if self.done == len(ids):
                self.at, self.done = self.at + 1, 0


def fill(queues: list[_Queue], shares: np.ndarray, deficits: np.ndarray, window: int = WINDOW, least: int = MIN_PIECE) -> Iterator[list[tuple]]:
    """Sequences of pieces by deficit round-robin; ``deficits`` (ids owed to each source) is carried in place."""
    left = np.array([q.left for q in queues], np.int64)
    while total := int(left.sum()):
        room = window if total >= window else 1 << (total.bit_length() - 1)
        deficits += shares * room
        sequence = []
        while room:
            k = int(np.argmax(np.where(left > 0, deficits, -np.inf)))
            size = int(min(room, left[k], max(least, deficits[k])))
            sequence.extend(queues[k].take(size))
            left[k] -= size
            deficits[k] -= size
            room -= size
        yield sequence


def pack(docs: DataFrame, vocabulary: str, shares: Mapping[str, float] | None = None) -> DataFrame:
    """Pack every id of ``docs`` (doc_id, source, text) into sequences; one row per piece of a document.

    ``shares`` are the sources' target proportions of tokens; by default those of the corpus itself, so that
    all sources last to the end. A source that runs out early leaves its share to the others.
    """
    tokens = write_and_read(tokenise(docs, vocabulary), "packing-tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    lanes = max(1, round(total / LANE_TOKENS))
    dealt = tokens.withColumn("lane", F.pmod(F.xxhash64("doc_id", F.crc32("ids")), F.lit(lanes)).cast("int"))
    counts = dealt.groupBy("source", "lane").agg(F.sum("n").alias("n"))
    by_source = {r.source: r.n for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()} if shares is None else shares
    weight = sum(by_source.values()) or 1
    target = {s: n / weight for s, n in by_source.items()}
    # owed before a lane: the share of all ids in earlier lanes, less what the source had there
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    served = counts.select("source", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("served"))
    lane_totals = counts.groupBy("lane").agg(F.sum("n").alias("n"))
    passed = lane_totals.select("lane", (F.sum("n").over(Window.orderBy("lane")) - F.col("n")).alias("passed"))
    carried = served.join(passed, "lane").groupBy(F.col("lane").alias("to_lane")).agg(F.first("passed").alias("passed"), F.map_from_entries(F.collect_list(F.struct("source", "served"))).alias("served"))

    def pack_lane(key: tuple, documents: pa.Table, state: pa.Table) -> pa.Table:
        kind = None
        queues: dict[str, list] = {}
        documents = documents.sort_by([("doc_id", "ascending"), ("n", "ascending"), ("ids", "ascending")])
        for doc_id, source, n, ids in zip(*(documents.column(c).to_pylist() for c in ("doc_id", "source", "n", "ids"))):
            kind = "<u2" if len(ids) == 2 * n else "<u4"
            queues.setdefault(source, []).append((doc_id, np.frombuffer(ids, kind)))
        names = sorted(queues)
        had = dict(state.column("served")[0].as_py())
        passed = state.column("passed")[0].as_py()
        goal = np.array([target.get(s, 0.0) for s in names])
        deficits = goal * passed - np.array([had.get(s, 0) for s in names], float)
        out: list[list] = [[] for _ in range(7)]
        lane = key[0].as_py()
        for number, sequence in enumerate(fill([_Queue(queues[s]) for s in names], goal, deficits)):
            offset = 0
            for doc_id, start, ids, size in sequence:
                row = (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")), size, (lane << 32) + number, offset)
                for column, value in zip(out, row):
                    column.append(value)
                offset += len(ids)
        return pa.table([pa.array(c, pa.int64()) for c in out], names=[c.split()[0] for c in PIECES.split(", ")])

    return dealt.groupBy("lane").cogroup(carried.groupBy("to_lane")).applyInArrow(pack_lane, PIECES)
