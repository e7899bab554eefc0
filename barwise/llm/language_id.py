"""Language identification with string kernels.

Two texts are as similar as the byte n-grams (1 to 4 bytes) that are present in both, over the geometric mean of the
numbers present in each: a blended-spectrum presence kernel. N-grams are told apart by ``BINS`` hash bins, so a text
of any length is one bit vector of 8 KB. Ridge regression in the space that a few hundred landmark texts span
(Nyström) gives one function per language; the highest one names the text's language, ties going to the first
in alphabetical order. As the kernel is an inner product of bit vectors, landmarks and weights fold into one matrix,
with which whole batches of texts are multiplied.

Only the bit vectors of the sample reach the driver. Texts that are null or without a letter are ``und`` with
score 0, as all texts are if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.texts import IS_SPACE, slices
from barwise.plans.common import write_and_read

BINS = 1 << 16
LONGEST = 4
SAMPLE_ROWS = 4000
LANDMARKS = 256
RIDGE = 1.0
UNKNOWN = "und"
TEXTS_AT_ONCE = 256
RESULT = "doc_id long, held_out boolean, lang_pred string, score double"

_SIGNS = np.arange(256, dtype=np.uint32)  # letters in lower case; white space, digits and ASCII signs are one blank
_SIGNS[65:91] += 32
_SIGNS[[b for b in range(128) if IS_SPACE[b] or not chr(b).isalpha()]] = 32


def presence(raw: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Which bins each text's n-grams fall into, as 0 and 1, for runs of at most TEXTS_AT_ONCE texts."""
    for low in range(0, len(starts) - 1, TEXTS_AT_ONCE):
        own = starts[low : low + TEXTS_AT_ONCE + 1]
        sign = _SIGNS[raw[own[0] : own[-1]]]
        text = np.repeat(np.arange(len(own) - 1), np.diff(own))
        found = np.zeros((len(own) - 1, BINS), np.uint8)
        code = np.zeros(len(sign), np.uint32)
        for n in range(1, min(LONGEST, len(sign)) + 1):
            code = (code[: len(sign) - n + 1] << np.uint32(8)) | sign[n - 1 :]
            bins = ((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
            inside = text[: len(code)] == text[n - 1 :]
            found[text[: len(code)][inside], bins[inside]] = 1
        yield found


@dataclass
class LanguageModel:
    """Languages, and the weight of each bin for each of them."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, bits: np.ndarray, languages: list[str]) -> LanguageModel:
        """Learn from packed bit vectors (rows) in the given languages; the first rows of each are landmarks."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((BINS, 0), np.float32))
        which = np.searchsorted(names, languages)
        order = np.argsort(which, kind="stable")
        nth = np.empty(len(order), np.int64)
        nth[order] = np.arange(len(order)) - np.searchsorted(which[order], which[order])
        marks = self_similar(np.unpackbits(bits[nth < max(LANDMARKS // len(names), 1)], axis=1))
        among = marks @ marks.T
        value, vector = np.linalg.eigh(among.astype(float))
        strong = value > 1e-6 * value[-1]
        root = vector[:, strong] / np.sqrt(value[strong])
        places = np.vstack([self_similar(np.unpackbits(bits[i : i + TEXTS_AT_ONCE], axis=1)) @ marks.T for i in range(0, len(bits), TEXTS_AT_ONCE)]) @ root
        target = np.where(which[:, None] == np.arange(len(names)), 1.0, -1.0)
        ridge = np.linalg.solve(places.T @ places + RIDGE * np.eye(places.shape[1]), places.T @ target)
        return cls(names, (marks.T @ (root @ ridge).astype(np.float32)))

    def functions(self, found: np.ndarray) -> np.ndarray:
        """Each text's value for each language: near 1 for its own, near -1 for others."""
        return self_similar(found) @ self.weights


def self_similar(found: np.ndarray) -> np.ndarray:
    """Bit vectors scaled so that each text's kernel with itself is 1 (0 for a text without n-grams)."""
    found = found.astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def held_out() -> Column:
    """True for the documents no model learns from: crc32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents, equally many of each language, that have a language and are not held out.

    They are taken in the order of a hash of their id, so the sample is the same on every run.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~held_out() & F.col("doc_id").isNotNull() & _has_letter()).select("lang", "doc_id", "text")
    ids = usable.select("lang", "doc_id").distinct().withColumn("hash", F.xxhash64("doc_id"))
    sizes = write_and_read(ids.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    each = max(rows // max(sizes.count(), 1), 1)
    # of a language with many documents only those of low hash are ordered, about four times as many as are taken
    low = F.shiftrightunsigned("hash", 32) * F.col("size").cast("double") < F.lit(4.0 * (each + 16) * 2**32)
    first = Window.partitionBy("lang").orderBy(F.shiftrightunsigned("hash", 32), "doc_id")
    chosen = ids.join(F.broadcast(sizes), "lang").where(low).withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= each).select("lang", "doc_id", "nth")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, raw, starts in slices(batch):
                bits = [row.tobytes() for found in presence(raw, starts) for row in np.packbits(found, axis=1)]
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(bits, pa.binary())], ["lang", "nth", "bits"])

    texts = usable.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "nth", "text")
    # rows that share an id and a language count once
    sample = texts.mapInArrow(pack, "lang string, nth int, bits binary").groupBy("lang", "nth").agg(F.min("bits").alias("bits")).collect()
    sample.sort(key=lambda r: (r.lang, r.nth))
    return LanguageModel.fit(np.array([np.frombuffer(r.bits, np.uint8) for r in sample]).reshape(len(sample), BINS // 8), [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document's whole text, and how sure the model is of it, from 0 to 1."""
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, starts in slices(batch):
                known = rows.column(2).to_numpy(zero_copy_only=False)
                best, score = np.full(len(known), len(model.languages)), np.zeros(len(known))
                if model.languages:
                    values = np.vstack([model.functions(found) for found in presence(raw, starts)])
                    best[known] = values.argmax(1)[known]
                    score[known] = np.clip((values.max(1)[known] + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), names.take(pa.array(best)), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), _has_letter().alias("known"), "text").mapInArrow(run, RESULT)
