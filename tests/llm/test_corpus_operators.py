"""Corpus operators against plain Python versions, exact round trips and held-out accuracy.

All texts are made up by the tests, the insults and personal data in them too.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("barwise.llm")

from tokenizers import Tokenizer

from barwise.llm import decontamination, jaccard_join, language_model, neighbours, packed, packing, quality, redaction, repeats, simple8b, token_files, tokens, toxicity
from barwise.llm.components import components
from barwise.llm.labelled import Logistic
from barwise.llm.texts import Words

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORDS = "the of and river stone walks quiet under morning light carries old paper boats toward open sea while nobody watches".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "ly", "ing", ","]) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Repeated rows and ids, nulls, empty and one-word texts, near copies, a long text, and shared passages."""
    rng = random.Random(5)
    long, passage = prose(rng, 3000), prose(rng, 30)
    near = long.split()
    near[100] = "changed"
    texts = [long, " ".join(near), long, None, "", "word", "Word", " \n\t", prose(rng, 40) + passage, passage + prose(rng, 50), "x" * 300, "é" * 60, "a b c d", "A b  c\nd"]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0.5) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[8]]


def words_of(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.load_vocabulary()


def test_words_and_runs():
    raw = "One two three one TWO three".encode()
    found = Words(np.frombuffer(raw, np.uint8), np.array([0, 14, 14, len(raw)]))
    assert len(found.hash) == 6 and (found.hash[:3] == found.hash[3:]).all()
    runs, first = found.runs(3)
    assert runs[0] == runs[1] and first.tolist() == [0, 1, 1, 2]


def test_repeated_strings_are_removed(docs, empty):
    rows = sorted(odd_documents(), key=lambda r: r[0])
    seen, expected = {}, {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            seen.setdefault(data[i : i + 50], doc_id)
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\x01" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) == expected[r.doc_id]
    assert repeats.remove_repeats(empty).count() == 0


def test_places_sent_do_not_grow_with_the_buckets():
    rng = np.random.default_rng(5)
    at = np.flatnonzero(rng.random(1 << 20) < 1 / 14)
    keys, near = rng.integers(0, 2**63, len(at)).astype(np.uint64), np.zeros(len(at), "<u4")
    starts = np.arange(0, (1 << 20) + 1, 1 << 11)
    texts = np.zeros(len(starts) - 1, repeats._OWNER)
    texts["doc_id"] = texts["text_key"] = np.arange(len(texts))
    one, many = (repeats._deal(buckets, keys, near, at, starts, texts) for buckets in (1, 2000))
    assert many.nbytes < 3 * one.nbytes  # a bucket's row names its own texts only


def plain_groups(rows: list[tuple], k: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    low = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize("group_grams", [2_000_000, 400])
def test_similar_groups_equal_all_pairs(docs, empty, monkeypatch, group_grams):
    monkeypatch.setattr(jaccard_join, "GROUP_GRAMS", group_grams)
    expected = plain_groups(odd_documents(), 4, 85)
    got = jaccard_join.similar_groups(docs, 4, 85).collect()
    assert len(got) == len(odd_documents())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert jaccard_join.similar_groups(empty).count() == 0


def test_prefix_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    base = [np.sort(rng.choice(60, 25, replace=False)) for _ in range(6)]
    sets = [np.sort(np.unique(np.append(rng.permutation(b)[: rng.integers(15, 26)], rng.integers(0, 60, 2)))) for b in base for _ in range(12)]
    sizes = np.array([len(s) for s in sets])
    tree = jaccard_join.PrefixTree(sets, sizes)
    for s, n in zip(sets, sizes):
        leaf, overlap = tree.search(s, int(n), 60, 70)
        got = {int(i) for i, o in zip(leaf, overlap) if 100 * o >= 70 * (n + sizes[i] - o)}
        assert got == {i for i, t in enumerate(sets) if 100 * len(np.intersect1d(s, t)) >= 70 * len(np.union1d(s, t))}


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.drop_similar(docs, 4, 85)
    assert kept.columns == docs.columns
    left = collections.Counter(r.doc_id for r in kept.collect())
    groups = plain_groups(odd_documents(), 4, 85)
    assert left == collections.Counter(i for i, (n, low) in groups.items() if n == 0 or low == i)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_ids_equal_those_of_the_library(vocabulary):
    rng = random.Random(1)
    parts = ["a", "B", "the", " ", "  ", "\n", "\t", "\r\n", "'", "'s", ".", "!!", "1", "é", " ", "　", "漢", "😀", "<|endoftext|>", "\x1c", "\x00", "_", "̀"]
    texts = ["", " "] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["cut <|endof", "text|> off", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\nb", "<|<|endoftext|>|>"]
    encoder, library = tokens.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    assert library.encode("<|endoftext|>", add_special_tokens=False).ids == [library.token_to_id("<|endoftext|>")]
    data = [t.encode() for t in texts]
    ids, first = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("high", [1, 2, 300, 50257, 2**32])
def test_simple8b_round_trip(count, high):
    ids = np.random.default_rng(count).integers(0, high, count).astype(np.uint32)
    assert (simple8b.decode(**simple8b.encode(ids), count=count) == ids).all()


def ids_of(vocabulary, text) -> np.ndarray:
    return np.array(Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids + [0], "<u4")


def test_token_files_read_back(spark, docs, empty, vocabulary, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), vocabulary)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(got, sorted(odd_documents(), key=lambda r: r[0]), strict=True):
        ids = ids_of(vocabulary, text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_covers_every_id_once(docs, empty, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "LANE_TOKENS", 6000)
    got = packing.pack(docs, vocabulary).collect()
    copies = collections.Counter(r[0] for r in odd_documents())
    texts = {r[0]: ids_of(vocabulary, r[1]) for r in odd_documents()}
    seen = collections.Counter()
    for r in got:
        ids = texts[r.doc_id]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
        seen.update((r.doc_id, i) for i in range(r.start, r.start + r.length))
    assert seen == collections.Counter({(d, i): n for d, n in copies.items() for i in range(len(texts[d]))})
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        size = sum(pieces[-1])
        assert size <= 1024 and size & (size - 1) == 0
    assert packing.pack(empty, vocabulary).count() == 0


def test_windows_keep_the_mixture():
    queues = [packing._Queue([(s, np.arange(n))]) for s, n in enumerate((60_000, 30_000, 10_000))]
    shares, deficits = np.array([0.6, 0.3, 0.1]), np.zeros(3)
    had = np.zeros(3)
    for number, sequence in enumerate(packing.fill(queues, shares, deficits), 1):
        for source, _, ids, _ in sequence:
            had[source] += len(ids)
        if number <= 90:
            assert np.abs(had - shares * 1024 * number).max() <= 1024


def test_leaks_are_found_in_any_order(spark, empty):
    rng = random.Random(2)
    item = [f"w{i}" for i in range(40)]
    rows = [(1, prose(rng, 50) + " " + " ".join(item)), (2, " ".join(item[20:]).upper() + " " + prose(rng, 9) + " " + " ".join(item[:20])), (3, prose(rng, 80)), (4, " ".join(item[:15])), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "w1 w2"), (12, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 9): (1.0, 1), (2, 9): (1.0, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_patterned_personal_data(spark, empty):
    rng = random.Random(4)
    parts = ["ann@mail.example", "a.b+c@x.co.uk", "@", "_d@e.f", "10.0.0.255", "1.2.3.256", "0001.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946-0958", "+1", "é", "😀", " ", ", ", "7", ".", "-", "+", "word"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in redaction.find(docs).collect():
        assert [(s.start, s.kind, s.end) for s in r.base] == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]
    assert redaction.find(empty).count() == 0


def test_words_that_reveal_a_value_are_replaced(spark):
    rng = random.Random(6)
    rows = [(i, f"{prose(rng, 12)} Zanzibar write to ann@mail.example {prose(rng, 12)}", 1) for i in range(8)]
    rows += [(20 + i, f"{prose(rng, 12)} write to p{i % 9}@mail.example {prose(rng, 12)}", 1) for i in range(60)] + [(99, None, 1), (100, "clean text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = {r.doc_id: r.text for r in redaction.redact(docs).collect()}
    assert len(out) == len(rows) and out[99] is None and out[100] == "clean text"
    assert all("[term] write to [email]" in out[i] and "Zanzibar" not in out[i] for i in range(8))
    assert all("@" not in (t or "") for t in out.values())


def test_revealing_words_are_replaced_wherever_they_stand(spark):
    rng = random.Random(7)
    far = prose(rng, 40)
    rows = [(i, f"Zanzibar {prose(rng, 40)} {far} write to ann@mail.example {far} Harbour") for i in range(8)]
    # harbour is as frequent in texts without the value, so it reveals nothing
    rows += [(20 + i, f"{prose(rng, 12)} write to harbour {prose(rng, 12)}") for i in range(60)] + [(99, "nobody but zanzibar")]
    out = {r.doc_id: r.text for r in redaction.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i].startswith("[term] ") and out[i].endswith(" Harbour") and "write to [email]" in out[i] for i in range(8))
    assert out[99] == "nobody but [term]" and all(out[20 + i] == rows[8 + i][1] for i in range(60))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows[3], rows[4], rows[5], rows[6] = (3, None), (4, [0.0] * 16), (5, [float("nan")] * 16), (6, [None] * 16)
    frame = spark.createDataFrame(rows + [rows[40]], "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(frame, every=20, k=10).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    sound = np.array([i for i in range(600) if i not in (3, 4, 5, 6)] + [40])
    hits = 0
    for q in range(0, 600, 20):
        score = vectors[sound] @ vectors[q]
        score[np.flatnonzero(sound == q)[0]] = -np.inf
        best = sound[np.lexsort((sound, -score))[:10]]
        mine = sorted(got[q])[:10]
        hits += len(set(best.tolist()) & {v for _, v, _ in mine})
    assert hits >= 0.9 * 10 * 30
    assert not {3, 4, 5, 6} & {v for rows in got.values() for _, v, _ in rows}
    assert neighbours.nearest(frame.limit(0)).count() == 0


def test_ties_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(3)
    same = rng.normal(size=8)
    ids = rng.permutation(400).tolist()
    rows = [(i, [float(x) for x in (same if i % 2 == 0 else rng.normal(size=8) * 0.1)]) for i in ids]
    got = collections.defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20, k=10).collect():
        got[r.query_id].append((r.rank, r.vec_id))
    assert len(got) == 20
    for query, found in got.items():
        assert [v for _, v in sorted(found)] == [i for i in range(0, 24, 2) if i != query][:10]


def test_candidates_keep_all_ties():
    vectors = np.column_stack([np.ones(300), np.random.default_rng(4).normal(size=300) * 1e-3])
    found = neighbours.CollisionIndex(vectors, float(np.linalg.norm(vectors, axis=1).max())).search(np.array([1.0, 0.0]), 5)
    assert len(found) == 300


def test_language_scores(docs, empty):
    rows = odd_documents()
    learns = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 != 1]
    count = collections.Counter(w for r in learns for w in [*words_of(r[1]), None])
    total, distinct = sum(count.values()), len(count)
    expected = {r[0]: [*words_of(r[1]), None] for r in rows}
    got = language_model.score_texts(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        own = expected[r.doc_id]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(empty).count() == 0


def test_rare_grams_count_at_full_depth(docs, monkeypatch):
    monkeypatch.setattr(language_model, "MODEL_GRAMS", 50)
    monkeypatch.setattr(language_model, "BUCKET_GRAMS", 500)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]

    def found(texts):
        return language_model.grams(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))

    known, n = np.unique(found([t for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1])[0], return_counts=True)
    grams, first = found([t for _, t in rows])
    whole = np.add.reduceat(language_model.ContextTree(known, n.astype(float)).compute(grams), first[:-1])
    expected = {i: score for (i, _), score in zip(rows, whole)}
    assert {r.doc_id: r.score for r in language_model.score_texts(docs).collect()} == pytest.approx(expected, rel=1e-6)


def test_rare_words_count_as_frequent_ones_do(docs, monkeypatch):
    def found():
        return {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, pytest.approx(r.base_score)) for r in language_model.score_texts(docs).collect()}

    expected = found()
    monkeypatch.setattr(language_model, "MODEL_GRAMS", 20)
    assert found() == expected


def test_texts_reach_tasks_in_small_batches(spark):
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('ab ', 300000) AS text")
    packed.limit_batches(spark, language_model.BATCH_BYTES)
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) < 2 * language_model.BATCH_BYTES


def test_context_tree_probabilities_sum_to_one():
    text = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    found, _ = language_model.grams(text, np.array([0, len(text)]))
    known, n = np.unique(found, return_counts=True)
    tree = language_model.ContextTree(known, n.astype(float))
    for context in (known[3], known[9], np.uint64(0x7A7A7A7A7A7A)):
        every = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree.compute(every)).sum() == pytest.approx(1, abs=1e-4)


def labelled_texts(bad) -> tuple[list[str], np.ndarray]:
    rng = random.Random(9)
    y = np.array([i % 4 == 0 for i in range(400)], float)
    return ["\n".join(bad(rng, prose(rng, 12)) if v and rng.random() < 0.8 else prose(rng, 12) for _ in range(6)) for v in y], y


def scores_on_second_half(module, texts, y) -> np.ndarray:
    model = module.fit(texts[:200], y[:200], np.ones(200))
    data = [t.encode() for t in texts[200:]]
    return model.score(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def test_toxicity_on_unread_texts():
    texts, y = labelled_texts(lambda rng, line: line + " you " + rng.choice(["blockhead", "nincompoop", "scoundrel"]))
    assert ((scores_on_second_half(toxicity, texts, y) >= 0.5) == (y[200:] == 1)).mean() >= 0.95


def test_quality_on_unread_texts():
    texts, y = labelled_texts(lambda rng, line: " | ".join(line.upper().split()) + "!!!")
    assert ((scores_on_second_half(quality, texts, 1 - y) >= 0.5) == (y[200:] == 0)).mean() >= 0.95


@pytest.mark.parametrize("operator, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_every_row_gets_a_score(spark, docs, empty, operator, label):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None), (None, 1)], f"doc_id long, {label} int")
    got = operator(docs, labels).collect()
    assert len(got) == len(odd_documents()) and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert operator(empty, labels).count() == 0
    assert all(0 <= r.score <= 1 for r in operator(docs, labels.limit(0)).collect())


def test_line_figures_do_not_depend_on_other_texts():
    texts = [t.encode() for t in ("old the", "the river the\n\nriver", "", "river stone", "the the", "old")]
    together = quality.lines(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))[0]
    alone = np.vstack([quality.lines(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts])
    assert np.abs(together - alone).max() < 1e-9


def test_one_class_gives_its_share():
    model = Logistic.fit(np.ones((3, 2)), np.ones(3), np.ones(3))
    assert model.score(np.ones((1, 2)))[0] == pytest.approx(0.8)
