"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what is typical of toxic and one of ordinary text. Each window
of a document is compressed with both; the difference in length says which text it is closer to. The
differences over a document, calibrated against labels, give its score. The dictionaries hold only what many
labelled texts of one class share and few of the other do, so toxic words that are rare in the labelled texts
do not count: a text with no others scores as ordinary. An empty or null text scores as a
document without any window that differs.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.labelled import Logistic, sample, scored
from barwise.llm.texts import keep_where

WINDOW_BYTES = 128
REJECT_FROM = 0.7
GRAM = 5
#: Stands before every window and dictionary: a match that lets zstandard compress even a window with no other.
LEAD = bytes(range(1, 9)) + bytes(range(14, 22))


def _pieces(text: bytes) -> set[bytes]:
    """The byte runs of length GRAM inside the text's words, with the space on either side."""
    return {w[i : i + GRAM] for w in (b" " + w + b" " for w in set(text.split())) for i in range(len(w) - GRAM + 1)}


def train_dictionary(own: list[bytes], other: list[bytes], least_share: float = 0.02, ratio: float = 30.0, size: int = 4096) -> bytes:
    """Dictionary content for texts ``own``: the stretches of their words made of byte runs that many of them
    share and few of ``other`` do, the most frequent last, where matches are cheapest."""
    here, there = Counter(), Counter()
    for counter, texts in ((here, own), (there, other)):
        for text in texts:
            counter.update(_pieces(text))
    least = max(5, least_share * len(own))
    typical = {g for g, n in here.items() if n >= least and n / len(own) >= ratio * (there[g] + 0.5) / max(len(other), 1)}
    words = Counter(w for text in own for w in text.split())
    stretches: Counter = Counter()
    for word, n in words.items():
        word = b" " + word + b" "
        start = end = None
        for i in range(len(word) - GRAM + 1):
            if word[i : i + GRAM] in typical:
                if end is not None and i > end:
                    stretches[word[start:end]] += n
                    start = None
                start, end = i if start is None else start, i + GRAM
        if end is not None:
            stretches[word[start:end]] += n
    kept: list[bytes] = []
    for stretch, n in sorted(stretches.items(), key=lambda x: (-x[1], x[0])):
        if n < 5 or sum(map(len, kept)) > size:
            break
        if not any(stretch in k for k in kept):
            kept.append(stretch)
    return b"".join(reversed(kept)).ljust(8, b" ")


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    calibration: Logistic | None = None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        # the fast strategy leaves literals as they are, so a length shows matches with the dictionary alone
        settings = zstandard.ZstdCompressionParameters(window_log=13, hash_log=12, chain_log=6, search_log=1, min_match=6, target_length=1, strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_dict_id=False)
        contents = (zstandard.ZstdCompressionDict(LEAD + c, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for c in (self.ordinary, self.toxic))
        return [zstandard.ZstdCompressor(dict_data=c, compression_params=settings) for c in contents]

    def figures(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per text: mean, 90th percentile and maximum of its windows' differences, and the share above 2 bytes."""
        ordinary, toxic = self.compressors()
        text = raw.tobytes().lower()
        out = np.zeros((len(starts) - 1, 4))
        for k, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
            if b > a:
                gain = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in (LEAD + text[i : min(i + WINDOW_BYTES, b)] for i in range(a, b, WINDOW_BYTES))])
                gain.sort()
                out[k] = gain.mean(), gain[(9 * len(gain)) // 10], gain[-1], (gain > 2).mean()
        return out

    def score(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.calibration.score(self.figures(raw, starts))


def fit(texts: list[str], toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Dictionaries from all texts; the calibration sees each half by dictionaries from the other half."""
    data = [t.lower().encode() for t in texts]
    half = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic != 1)) % 2  # of each class alike

    def dictionaries(part: np.ndarray) -> ToxicityModel:
        own, other = ([data[i] for i in np.flatnonzero(part & (toxic == y))] for y in (1, 0))
        return ToxicityModel(train_dictionary(own, other), train_dictionary(other, own)) if own and other else ToxicityModel(b" " * 8, b" " * 8)

    figures = np.zeros((len(data), 4))
    for k in (0, 1):
        rest = np.flatnonzero(half == k)
        starts = np.cumsum([0, *(len(data[i]) for i in rest)])
        figures[rest] = dictionaries(half != k).figures(np.frombuffer(b"".join(data[i] for i in rest), np.uint8), starts)
    model = dictionaries(np.ones(len(data), bool))
    model.calibration = Logistic.fit(figures, toxic, weights)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = REJECT_FROM) -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) and score every row of ``docs``: doc_id, held_out, score, predicted.

    At most ``labelled.SAMPLE_PER_CLASS`` labelled documents of each class are learnt from.
    """
    model = fit(*sample(docs, labels, "toxic"))
    return scored(docs, model.score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, threshold: float = REJECT_FROM) -> DataFrame:
    """``docs`` (all columns) without those that score ``threshold`` or more, learnt from ``labelled_docs``."""
    model = fit(*sample(labelled_docs, labels, "toxic"))
    return keep_where(docs, lambda: lambda raw, starts: model.score(raw, starts) < threshold)
