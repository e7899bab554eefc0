"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is the line's own figures and those of the lines before
and after it; neighbouring lines also influence each other's labels. Training lines take their document's
label. The forward-backward marginals, weighted by line length, give a document's share of good text, which
is calibrated against the labels. An empty or null text is one empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.labelled import Logistic, sample, scored
from barwise.llm.texts import Words, mix

STEPS = 200
KEEP_FROM = 0.5

_KINDS = np.zeros((256, 7), np.float32)  # capitals, small letters, digits, spaces, sentence marks, other marks, beyond ASCII
_KINDS[65:91, 0] = _KINDS[97:123, 1] = _KINDS[48:58, 2] = 1
_KINDS[[9, 11, 12, 13, 32], 3] = 1
_KINDS[[ord(c) for c in ".,;:?'\"-()"], 4] = 1
_KINDS[128:, 6] = 1
_KINDS[33:127, 5] = 1 - _KINDS[33:127].sum(1)


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys are equal to an earlier one."""
    again = np.ones(len(keys), np.float32)
    again[np.unique(keys, return_index=True)[1]] = 0
    return again


def lines(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Figures and length of every line, and each text's first line (one more than texts)."""
    breaks = np.flatnonzero(raw == 10) + 1
    text_of = np.searchsorted(starts, breaks - 1, "right") - 1
    edges = np.concatenate([starts[:-1], breaks])
    owner = np.concatenate([np.arange(len(starts) - 1), text_of])
    order = np.lexsort((edges, owner))
    edges, owner = edges[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(starts)))
    ends = np.append(edges[1:], len(raw))
    last = first[1:] - 1
    ends[last] = starts[1:]
    size = (ends - edges).astype(np.float64)

    def per_line(values: np.ndarray, at_start: np.ndarray, at_end: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1)
        np.cumsum(values, dtype=np.float64, out=sums[1:])
        return sums[at_end] - sums[at_start]

    columns = [np.log1p(size)]
    columns += [per_line(_KINDS[:, k][raw], edges, ends) / np.maximum(size, 1) for k in range(_KINDS.shape[1])]
    words = Words(raw, starts)
    a, b = np.searchsorted(words.start, edges), np.searchsorted(words.start, ends)
    count = np.maximum(b - a, 1)
    place = mix(np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(words.first)))
    pairs = words.hash * np.uint64(3) + np.append(words.hash[1:], words.hash[:1])
    same = np.zeros(len(words.hash), np.float32)
    same[1:] = words.hash[1:] == words.hash[:-1]
    begun = words.first[:-1][np.diff(words.first) > 0]  # no word has a neighbour in another text
    same[begun] = 0
    pairs[begun - 1] = np.uint64(0)
    length = (words.end - words.start).astype(np.float32)
    columns += [np.log1p(b - a), per_line(length, a, b) / count, per_line((length > 20).astype(np.float32), a, b) / count]
    columns += [per_line(same, a, b) / count, per_line(_seen_before(pairs ^ place), a, b) / count]
    return np.column_stack(columns), size, first


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's figures, then those of the line before and after it in its text (zeros beyond the ends)."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([np.ones((len(x), 1)), x, before, after])


def marginals(score: np.ndarray, link: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: each line's probability of being good, and the expected number
    of neighbouring pairs per pair of labels. ``score`` is a line's log-odds, ``link`` the 2 x 2 pair scores."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    own = np.stack([np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))], 1)
    pair = np.exp(link - link.max())
    forward, backward = np.empty_like(own), np.ones_like(own)
    live = len(count)
    state = None
    spans = []
    for step in range(int(count[0]) if len(count) else 0):
        live = int(np.searchsorted(-count[:live], -step, "left"))
        at = begin[:live] + step
        state = own[at] if step == 0 else (state[:live] @ pair) * own[at]
        state = state / state.sum(1, keepdims=True)
        forward[at] = state
        spans.append(at)
    expected = np.zeros((2, 2))
    for step in range(len(spans) - 1, 0, -1):
        at = spans[step]
        ahead = own[at] * backward[at]
        back = ahead @ pair.T
        joint = forward[at - 1][:, :, None] * pair * ahead[:, None, :]
        expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        backward[at - 1] = back / back.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    link: np.ndarray
    calibration: Logistic | None = None

    def figures(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per text: length-weighted share of good text, as such and as log-odds, and the same of single lines' own evidence."""
        x, size, first = lines(raw, starts)
        score = with_neighbours((x - self.centre) / self.scale, first) @ self.weights
        good, _ = marginals(score, self.link, first)
        weight = size + 1
        total = np.add.reduceat(weight, first[:-1])
        share = np.add.reduceat(weight * good, first[:-1]) / total
        near = np.clip(share, 1e-6, 1 - 1e-6)
        alone = np.add.reduceat(weight * np.clip(score, -8, 8), first[:-1]) / total
        return np.column_stack([share, np.log(near / (1 - near)), alone])

    def score(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.calibration.score(self.figures(raw, starts)) if len(starts) > 1 else np.zeros(0)


def fit(texts: list[str], good: np.ndarray, weights: np.ndarray, steps: int = STEPS) -> QualityModel:
    """Maximum conditional likelihood of the lines' labels (Adam), then calibration on documents."""
    data = [t.encode() for t in texts] or [b""]
    good = good if len(texts) else np.zeros(1)
    weights = weights if len(texts) else np.ones(1)
    raw, starts = np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
    x, _, first = lines(raw, starts)
    centre, scale = x.mean(0), x.std(0) + 1e-6
    features = with_neighbours((x - centre) / scale, first)
    count = np.diff(first)
    y = np.repeat(good, count)
    document = np.repeat(1 / count, count)  # a long document counts no more than a short one
    pairs = np.array([[((1 - good) * (count - 1)).sum(), 0], [0, (good * (count - 1)).sum()]])
    theta = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        link = theta[-4:].reshape(2, 2)
        p, expected = marginals(features @ theta[:-4], link, first)
        slope = np.append(features.T @ ((y - p) * document) / len(data), (pairs - expected).reshape(-1) / len(x)) - 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(centre, scale, theta[:-4], theta[-4:].reshape(2, 2))
    model.calibration = Logistic.fit(model.figures(raw, starts), good, weights)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_FROM) -> DataFrame:
    """Learn from ``labels`` (doc_id, quality) and score every row of ``docs``: doc_id, held_out, score, predicted.

    At most ``labelled.SAMPLE_PER_CLASS`` labelled documents of each class are learnt from.
    """
    model = fit(*sample(docs, labels, "quality"))
    return scored(docs, model.score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
