"""Token alignment, language identification and whitening against plain versions, on texts and vectors made up here."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

pytest.importorskip("barwise.llm")

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwise.llm import alignment, language_id, whitening
from barwise.llm.tokens import load_vocabulary

PIECES = ["river", "stone", "the", "Über", "naïve", " ", "  ", "\n", "\t", "1234", "!?", "é", "漢字", "😀", "<|endoftext|>", "<s>", "<0x41>", "_", "\x00", "don't", "x" * 9]


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "a", "has ▁ in it", "<|endoftext|>", " leading", "trailing  ", "the river " * 400]
    return texts + ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(150)]


def byte_of_letter() -> dict[str, int]:
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


def plain_alignment(texts) -> list[tuple[int, int, list[tuple[list[int], list[int]]]]]:
    """Tokens of whole texts by both libraries, cut wherever both end one."""
    a = Tokenizer.from_str(load_vocabulary())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_MODEL))
    letters = byte_of_letter()
    out = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        own_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        own_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups = []
        if text and b"".join(own_a) == b"".join(own_b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            left: tuple[list[int], list[int]] = ([], [])
            while i < len(ids_a) or j < len(ids_b):
                if end_a <= end_b:
                    left[0].append(ids_a[i])
                    end_a, i = end_a + len(own_a[i]), i + 1
                else:
                    left[1].append(ids_b[j])
                    end_b, j = end_b + len(own_b[j]), j + 1
                if end_a == end_b and left[0] and left[1]:
                    groups.append(left)
                    left = ([], [])
        else:
            ids_a, ids_b = [], []
        out.append((len(ids_a), len(ids_b), groups))
    return out


def test_links_and_their_counts(spark):
    texts = odd_texts()
    texts += texts[8:12]
    expected = plain_alignment(texts)
    count = collections.Counter((x[-1], y[-1]) for *_, groups in expected for x, y in groups)
    top = collections.defaultdict(int)
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    rows = [(i, t, "a clashing column", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slice string, links long").repartition(3)
    got = {r.doc_id: r for r in alignment.link_strength(docs).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups) in enumerate(expected):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        own = [(x[-1], y[-1]) for x, y in groups]
        assert tuple(got[i]) == (i, n_a, n_b, len(groups), len(own), sum(count[p] == top[p[1]] for p in own), sum(count[p] for p in own),
                                 hashlib.sha256(text.encode()).hexdigest() if text else ""), texts[i]
    aligned = alignment.align_tokens(docs, load_vocabulary(), alignment.load_piece_model()).collect()
    assert all(r.groups.count("|") == len(expected[r.doc_id][2]) for r in aligned)
    assert alignment.link_strength(docs.limit(0)).count() == 0


def test_texts_are_cut_at_words():
    data, first = np.frombuffer(" ab  c é\n d   fin ".encode(), np.uint8), np.array([0, 14, 19])
    assert alignment.word_starts(data, first).tolist() == [0, 3, 6, 12, 14]


SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ver", "ung", "ein", "ach"], "cc": ["ção", "que", "mente", "os", "ía"]}


def saying(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unread_texts(spark):
    rng = random.Random(1)
    rows = [(i, saying(rng, lang, rng.randint(3, 60)), lang, "x") for i in range(600) for lang in [rng.choice([*SYLLABLES])]]
    odd = [(600, None, "aa", "x"), (601, "", "aa", "x"), (602, " 12 !?", "bb", "x"), (603, "ká" * 90_000, None, "x"), (604, "Ω", None, "x"), (None, "kalo", "aa", "x")]
    docs = spark.createDataFrame(rows + odd + rows[:5], "doc_id long, text string, lang string, nth string")
    found = language_id.identify(docs, language_id.learn(docs)).collect()
    assert len(found) == len(rows) + len(odd) + 5
    got = {r.doc_id: r for r in found}
    unread = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert all(got[r[0]].held_out == (r in unread) for r in rows)
    assert sum(got[r[0]].lang_pred == r[2] for r in unread) >= 0.98 * len(unread) > 90
    assert all(0 <= r.score <= 1 for r in found)
    assert [(got[i].lang_pred, got[i].score) for i in (600, 601, 602)] == [("und", 0.0)] * 3
    assert got[603].lang_pred == "aa" and got[604].lang_pred in SYLLABLES
    assert language_id.identify(docs.limit(0), language_id.learn(docs)).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.learn(docs.limit(0))).collect()} == {"und"}


def test_kernel_functions_equal_plain_ridge_regression():
    """With every text a landmark, Nyström regression is kernel ridge regression."""
    rng = random.Random(2)
    langs = [lang for lang in SYLLABLES for _ in range(12)]
    texts = [saying(rng, lang, 8).encode() for lang in langs]
    found = np.vstack([*language_id.presence(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))])
    sets = [{(n, t[i : i + n]) for n in range(1, 5) for i in range(len(t) - n + 1)} for t in (bytes(language_id._SIGNS[list(t)].astype(np.uint8)) for t in texts)]
    kernel = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets])
    assert np.abs(language_id.self_similar(found) @ language_id.self_similar(found).T - kernel).max() < 0.03  # few bins are shared
    target = np.where(np.array(langs)[:, None] == np.array(sorted(SYLLABLES)), 1.0, -1.0)
    plain = kernel @ np.linalg.solve(kernel + language_id.RIDGE * np.eye(len(kernel)), target)
    model = language_id.LanguageModel.fit(np.packbits(found, axis=1), langs)
    assert np.abs(model.functions(found) - plain).max() < 0.05


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 0], [1e6, 1, 1e-3, 1e-3], [2], [0, 0], [1, 1 + 1e-13, 1 - 1e-13, 1]])
def test_components_equal_the_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values), len(values))))[0]
    matrix = basis * np.array(values, float) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-12 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-11 * max(values)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 20)) @ np.diag(np.linspace(3, 0.3, 20)) + 5
    vectors[10:60] = vectors[10]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [float("nan")] * 20, "x"), (902, [None] * 20, "x"), (903, [float("inf")] + [0.0] * 19, "x"), (904, [1e300] + [0.0] * 19, "x"), (905, [], "x"), (906, [1.0, 2.0], "x"), (7, rows[7][1], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string")
    got = whitening.whiten(frame).collect()
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    value, vector = np.linalg.eigh(np.cov((distinct - 1_000_000).T, bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    expected = (x - sums / n) @ vector / np.sqrt(value)
    assert len(got) == 401 * 16
    sign = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        k = r.component - 1
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.whitened * sign[r.component] == pytest.approx(expected[r.vec_id, k], abs=1e-7)
        assert r.explained == pytest.approx(value[k] / value.sum()) and r.identity_error < 1e-9
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("vec_id = 3")).count() == 0  # one vector does not vary


def test_deviation_beyond_64_bits():
    space = whitening.Space(10**6, [10**12, 0])
    assert space.deviation(np.array([[10**6 + 3, 0], [10**9, 0]])) == [9 * 10**12, None]
