"""Operators on public tokenizers and the fill-in-middle transformation, each
against a plain version of its rule, on small made-up rows with nulls, empty
and long texts, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from puckline.llm import alignment, fertility, fill_in_middle, pieces, tokens

SCHEMA = "doc_id long, text string, lang string, doc string, place string, `n lines` string"
PROSE = "The quick brown fox jumps over the lazy dog, and then it walks home again.\nNobody saw it."
TEXTS = [
    (1, PROSE), (2, PROSE), (2, PROSE), (None, PROSE + "\n"), (3, None), (4, ""), (5, " "), (6, "\n\n  a\n"), (7, "naïve 日本語\r\n\ttext 𝔘 é"),
    (8, "a ▁ sign"), (9, "has <S> inside\nand more"), (10, "one two three four five six one two three four five\nsame\nsame\n \n "),
    (11, "<s> </s><|endoftext|>"), (12, "x" * 3_000 + "\n" + "line of words\n" * 2_000), (13, "$$$ ### &&&| " * 20),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i == 7 else "en", "x", "y", "z") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_are_those_of_whole_texts():
    texts = [t or "" for _, t in TEXTS]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    path = pieces.default_vocabulary()
    ids, begins = pieces.encode(path, *pieces.with_space(data, offsets))
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == pieces.load(path).model.encode(texts)


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) for j in range(5) if seen[tuple(words[k : k + 5])] > 1}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(docs, nothing):
    got = fertility.judge_quality(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.select("doc", *names).collect())) == Counter((i, *plain_counts(t or "")) for i, t in TEXTS)
    failed = {(r.doc, r.base_failed) for r in got.collect()}
    assert failed == {(i, (c := plain_counts(t or ""))[0] < 10 or 5 * c[4] > c[0]) for i, t in TEXTS}
    assert got.filter("base_failed and kept").count() == 0
    assert fertility.judge_quality(nothing).count() == 0


def test_token_measures_follow_their_definitions():
    ids = np.array([5, 5, 6, 6] * 16 + [9] * 30 + [1, 2, 3, 4])
    even = fertility.token_evenness(ids, np.array([0, 94, 94, 98]))
    # the 30 tokens after the first whole span don't count
    assert np.allclose(even, [1 / 6, 0, 1])


def test_unusual_texts_leave_their_language_band(spark):
    random = np.random.default_rng(3)
    # made-up prose of two languages, with one text in capitals and one of mixed signs in each
    vocabulary = {"en": "the of and to in that was with for walking other people house".split(), "de": "der die und in den von mit wird eine andere Leute Haus gehen".split()}
    rows = [(i, " ".join(random.choice(vocabulary[lang], 80)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    odd = [(1_000, rows[0][1].upper().replace(" ", "!! "), "en"), (1_001, rows[1][1].upper().replace(" ", "!! "), "de"), (1_002, " ".join(f"{i}ꙮ" for i in range(60)), "en")]
    got = {r.doc: r.kept for r in fertility.judge_quality(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert not any(got[i] for i, _, _ in odd)
    assert sum(not got[i] for i, _, _ in rows) <= 4


def test_every_line_end_is_found_again():
    random = np.random.default_rng(1)
    for most in (2, 90, 5_000):
        offsets = np.cumsum(np.append(0, random.integers(1, most, 3_000)))
        index = fill_in_middle.fit_index(offsets)
        assert [index.offset(k) for k in range(len(offsets))] == offsets.tolist()
        assert index.residual.itemsize == 1 and len(index.first) < len(offsets)
    steady = fill_in_middle.fit_index(np.arange(0, 70_000, 7))
    assert len(steady.first) == 1


def plain_middle(doc, text, seed=7):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, _, kind = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return doc, len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if kind % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc, len(units), form, len(p), len(m), output


def test_middles_move_and_come_back(docs, nothing):
    got = fill_in_middle.fill_in_middle(docs).collect()
    assert Counter(map(tuple, got)) == Counter(plain_middle(i, t or "") for i, t in TEXTS)
    assert Counter(fill_in_middle.restore(r.output, r.form) for r in got) == Counter(t or "" for _, t in TEXTS)
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(nothing).count() == 0


def token_ends(names, ids):
    ends, at = [], 0
    for i in ids:
        at += len(names(i))
        ends.append((at, i))
    return ends


def plain_links(text):
    """The aligned groups of a text, as ([a ids], [b ids])."""
    encoding, model = tokens.load(tokens.default_vocabulary())[0], pieces.load(pieces.default_vocabulary()).model
    name = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    if not text:
        return []
    a, b = encoding.encode_ordinary(" " + text), model.encode(text)
    if b"".join(map(name, b)) != (" " + text).encode():
        return []
    a, b = token_ends(encoding.decode_single_token_bytes, a), token_ends(name, b)
    cuts = sorted(dict(a).keys() & dict(b).keys())
    return [([i for e, i in a if low < e <= high], [i for e, i in b if low < e <= high]) for low, high in zip([0, *cuts], cuts)]


def test_alignment_counts_pairs_over_the_corpus(spark, nothing, monkeypatch):
    texts = [(i, t if t is None or len(t) < 5_000 else t[2_900:3_500]) for i, t in TEXTS]
    docs = spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in texts], SCHEMA)
    groups = [(i, plain_links(t)) for i, t in texts]
    links = Counter((a[-1], b[-1]) for _, found in groups for a, b in found)
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    expected = []
    for i, found in groups:
        own = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        digest = hashlib.sha256(written.encode()).hexdigest() if found else ""
        n_a, n_b = (sum(len(g[side]) for g in found) for side in (0, 1))
        expected.append((i, n_a, n_b, len(own), len(own), sum(links[p] == highest[p[1]] for p in own), sum(links[p] for p in own), digest))
    assert Counter(map(tuple, alignment.align_documents(docs).collect())) == Counter(expected)
    counts = alignment.pair_counts(alignment.pair_index(docs)).collect()
    assert {(r.a, r.b): r.n_links for r in counts} == links
    assert {(r.a, r.b): r.n_docs for r in counts} == Counter(p for _, found in groups for p in {(a[-1], b[-1]) for a, b in found})
    assert alignment.align_documents(nothing).count() == 0
    # segments of two documents give the same counts
    monkeypatch.setattr(alignment, "SEGMENT_DOCUMENTS", 2)
    again = alignment.pair_counts(alignment.pair_index(docs.coalesce(1)))
    assert {(r.a, r.b): r.n_links for r in again.collect()} == links


def test_sets_of_places_come_back():
    pair = np.repeat([3, 8, 9], [1, 900, 2])
    place = np.concatenate([[999], np.arange(900), [0, 7]])
    found, dense, sets = alignment.bitmaps(pair, place, 1_000)
    assert found.tolist() == [3, 8, 9] and dense.tolist() == [False, True, False]
    back = [alignment.places(d, b).tolist() for d, b in zip(dense, sets.to_pylist())]
    assert back == [[999], list(range(900)), [0, 7]]
