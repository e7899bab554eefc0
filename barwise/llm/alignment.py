"""Alignment of two tokenizers' ids over the same texts.

Every text, with one space before it, is encoded by a byte-level BPE vocabulary (A) and by a SentencePiece model
(B). The ends of their tokens, counted in bytes, are keys of two dictionaries; the keys that both have, sorted,
cut the two id lists into groups that cover the same bytes. In each group the last tokens end together: they
are linked. How often two ids are linked in the whole corpus says how well one stands for the other.

Texts that are null or empty, and texts that a vocabulary does not give back byte for byte (as one with the
character U+2581, which B uses for the space), have no tokens. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barwise.llm.texts import slices
from barwise.llm.tokens import Encoder, _byte_letters, load_vocabulary
from barwise.plans.common import write_and_read

PIECE_MODEL = "piece_bpe_32k.model"
CACHED_WORDS = 100_000
TEXT_BYTES = 2 << 20  # handled together: about 100 bytes of memory per byte
ALIGNED = "doc_id long, n_a long, n_b long, groups string"
STORED = "slice long, doc_id long, n_a long, n_b long, groups_sha256 string, links array<long>"


def load_piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


class _PlainEncoder(Encoder):
    """Encodes the names of added tokens as the ordinary text they are."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.added, self.names = {}, None

    def encode(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self._forget()
        return super().encode(raw, starts)


def word_starts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the texts in ``data``, which start at ``first`` with a space, can be cut without changing their ids: at
    each space after a visible ASCII character or an accented Latin letter. Both vocabularies end a token there. A
    text's last byte is not cut off."""
    solid = (data > 32) & (data < 127)
    solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = solid[:-1] & (data[1:] == 32)
    cut[first[1:] - 1] = False
    cut[first] = True
    return np.flatnonzero(cut[:-1])


class Aligner:
    """Encodes texts with both vocabularies and cuts the ids into groups, once for each of the latest words."""

    def __init__(self, vocabulary: str, piece_model: bytes):
        self.a = _PlainEncoder(vocabulary)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte_of = {c: b for b, c in _byte_letters().items()}
        tokenizer = self.a.tokenizer
        entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.bytes_a = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode() for e in entries]
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.name = [str(i) for i in range(max(len(entries), len(pieces)))]
        self.words: dict[bytes, tuple[int, int, str, bytes] | None] = {}

    def align(self, a: list[int], b: list[int], data: bytes) -> tuple[int, int, str, bytes] | None:
        """The numbers of tokens, the groups as text and the linked ids (A's times 2**32 plus B's, packed); None if a
        vocabulary changes ``data``."""
        own_a, own_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(own_a) != data or b"".join(own_b) != data:
            return None
        end_a = dict(zip(accumulate(map(len, own_a)), range(1, len(a) + 1)))
        end_b = dict(zip(accumulate(map(len, own_b)), range(1, len(b) + 1)))
        name = self.name
        i = j = 0
        groups, links = [], array("q")
        for end in sorted(end_a.keys() & end_b.keys()):
            p, q = end_a[end], end_b[end]
            groups.append(f"{name[a[i]]}|{name[b[j]]}" if p == i + 1 and q == j + 1 else f"{','.join([name[k] for k in a[i:p]])}|{','.join([name[k] for k in b[j:q]])}")
            links.append(a[p - 1] << 32 | b[q - 1])  # no token is without bytes, so only a group's last two end together
            i, j = p, q
        return len(a), len(b), ";".join(groups), links.tobytes()

    def _look_up(self, words: list[bytes]) -> list[tuple[int, int, str, bytes] | None]:
        """``align`` of each word; new ones are encoded together."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        if new:
            ids, at = self.a.encode(np.frombuffer(b"".join(new), np.uint8), np.cumsum([0, *map(len, new)]))
            ids, at = ids.tolist(), at.tolist()
            pieces = self.b.encode([w[1:].decode() for w in new], num_threads=1)  # the model adds the space itself
            self.words.update((w, self.align(ids[at[k] : at[k + 1] - 1], pieces[k], w)) for k, w in enumerate(new))
        return [self.words[w] for w in words]

    def texts(self, raw: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text of a slice: the numbers of its tokens, its groups and its links."""
        filled = np.diff(starts) > 0
        data = np.insert(raw, starts[:-1][filled], 32)
        first = starts + np.append(0, np.cumsum(filled))
        cuts = word_starts(data, first) if len(data) else np.zeros(0, np.int64)
        words = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        aligned = self._look_up(words.dictionary.to_pylist())
        which = words.indices.to_numpy().tolist()
        ends = np.searchsorted(cuts, first).tolist()
        for low, high in zip(ends, ends[1:]):
            own = [aligned[k] for k in which[low:high]]
            if not own or None in own:
                yield 0, 0, "", np.zeros(0, np.int64)
            else:
                n_a, n_b, groups, links = zip(*own)
                yield sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def shared_aligner(vocabulary: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks that a worker process runs, so that each knows the words of the earlier ones."""
    return Aligner(vocabulary, piece_model)


def align_tokens(docs: DataFrame, vocabulary: str, piece_model: bytes) -> DataFrame:
    """Per document: how many tokens each vocabulary makes of it, and the groups, as ``a1,a2|b1;a3|b2,b3``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(vocabulary, piece_model)
        for batch in batches:
            for rows, raw, starts in slices(batch, size=TEXT_BYTES):
                found = [text[:3] for text in aligner.texts(raw, starts)]
                yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string())))], ["doc_id", "n_a", "n_b", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def _stored_links(docs: DataFrame, vocabulary: str, piece_model: bytes) -> DataFrame:
    """Each document's links and its groups' checksum, with the number of the slice of texts it was read in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(vocabulary, piece_model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, raw, starts in slices(batch, size=TEXT_BYTES):
                columns: tuple[list, ...] = ([], [], [], [])
                for n_a, n_b, groups, links in aligner.texts(raw, starts):
                    for column, value in zip(columns, (n_a, n_b, sha256(groups.encode()).hexdigest() if groups else "", links)):
                        column.append(value)
                ends = np.cumsum([0, *map(len, columns[3])]).astype(np.int32)
                links = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[3])))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.num_rows, number)), rows.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), links], ["slice", "doc_id", "n_a", "n_b", "groups_sha256", "links"])
                number += 1

    return write_and_read(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, STORED), "token-links")


def link_strength(docs: DataFrame, vocabulary: str | None = None, piece_model: bytes | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, and how its links fare in the whole corpus.

    An id pair's count is how many links of the corpus hold it. ``n_best`` are the document's links whose count is
    the highest that their B id has with any A id, ties included; ``count_sum`` adds the counts of all its links.

    Links are counted per slice of texts first, so a pair that stands in every text costs one row a slice.
    """
    stored = _stored_links(docs, vocabulary or load_vocabulary(), piece_model or load_piece_model())
    own = stored.select("slice", F.explode("links").alias("pair")).groupBy("slice", "pair").agg(F.count("*").alias("n"))
    counted = own.withColumn("total", F.sum("n").over(Window.partitionBy("pair"))).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    counted = write_and_read(counted.select("slice", "pair", "total", "b"), "link-counts")
    top = counted.groupBy("b").agg(F.max("total").alias("top"))  # at most one row per id of B's vocabulary
    marked = counted.join(F.broadcast(top), "b").select("slice", "pair", "total", (F.col("total") == F.col("top")).alias("best"))

    def score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        known = pairs.column("pair").to_numpy()
        links = texts.column("links").combine_chunks()
        at = np.searchsorted(known, links.flatten().to_numpy())
        size = links.value_lengths().to_numpy()
        ends = np.append(0, np.cumsum(size))
        sums = lambda name: np.diff(np.append(0, np.cumsum(pairs.column(name).to_numpy().astype(np.int64)[at]))[ends])
        columns = [texts.column("doc_id"), texts.column("n_a"), texts.column("n_b"), size.astype(np.int64), size.astype(np.int64), sums("best"), sums("total"), texts.column("groups_sha256")]
        return pa.table(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return stored.groupBy("slice").cogroup(marked.groupBy("slice")).applyInArrow(score, schema)
