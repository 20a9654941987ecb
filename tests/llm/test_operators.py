"""Each operator against a plain version of its rule, on small made-up rows
with nulls, empty and long texts, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from puckline.llm import chat_format, columns, hidden_markov, jaccard_join, packing, suffix_dedup, warc
from puckline.llm.decontamination import find_contamination
from puckline.llm.fingerprint import fingerprint, likeness
from puckline.llm.jaccard_join import link_similar
from puckline.llm.substring_dedup import keep_first_occurrences
from puckline.llm.suffix_dedup import remove_repeated_strings
from puckline.llm.toxicity import THRESHOLD, score_toxicity

SCHEMA = "doc_id long, text string, doc string, mark string, row string, anchor string"
BASE = " ".join(f"w{i * i % 97}" for i in range(60))
TEXTS = [
    (5, BASE), (1, "start " + BASE), (3, BASE), (3, BASE), (None, BASE), (7, None), (8, ""), (9, " \n"), (10, "One"), (11, "a a a a a a a a a a a a"),
    (12, BASE.replace("w4 ", "x ", 1)), (13, "é " * 40), (14, "long " + " ".join(f"v{i % 1999}" for i in range(30_000))), (15, "Begin " + BASE[:90] + " end"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z", None) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_passages_stay_where_they_first_occur(docs, nothing):
    size, first = 6, {}
    for i, t in sorted((x for x in TEXTS if x[0] is not None), key=lambda x: x[0]):
        w = split(t)
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    expected = []
    for i, t in TEXTS:
        w = split(t)
        gone = {p for k in range(len(w) - size + 1) if i is not None and first[tuple(w[k : k + size])] < i for p in range(k, k + size)}
        expected.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    got = keep_first_occurrences(docs, window=size).select("doc", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert keep_first_occurrences(nothing).count() == 0
    carried = keep_first_occurrences(docs, window=size, carry=True)
    assert carried.select("row.*").schema == docs.schema and carried.count() == len(TEXTS)


@pytest.mark.parametrize("largest", [2_000, 1])
def test_repeated_strings_go_everywhere(docs, nothing, largest, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LARGEST_GROUP", largest)
    size, seen = 20, Counter()
    data = [(i, (t or "").encode()) for i, t in TEXTS]
    for _, b in data:
        seen.update(b[k : k + size] for k in range(len(b) - size + 1))
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[b[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g)))
    got = remove_repeated_strings(docs, window=size).select("doc", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == Counter(expected)
    assert remove_repeated_strings(nothing).count() == 0


def test_maximal_repeats_have_all_occurrences():
    import numpy as np

    data = np.frombuffer(b"xabcdy-zabcdw-xabc", np.uint8)
    starts = np.arange(len(data))
    order, shared = suffix_dedup.suffix_array(data, starts, np.full(len(data), len(data)))
    left = np.where(starts > 0, data[starts - 1].astype(int), -1)
    found = {(bytes(data[s[0] : s[0] + n]), tuple(sorted(s.tolist()))) for n, s in suffix_dedup.maximal_repeats(order, shared, left, 3)}
    assert found == {(b"abc", (1, 8, 15)), (b"abcd", (1, 8)), (b"xabc", (0, 14)), (b"-xabc"[1:], (0, 14))}


def test_contamination_finds_every_window(spark, docs, nothing):
    items = [(1, BASE[30:90]), (1, BASE[30:90]), (2, "w1, w4"), (3, None), (4, "!"), (None, BASE), (20, "not anywhere in these texts at all I say")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    size, windows = 6, defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(len(w) - min(size, len(w)) + 1 if w and i is not None else 0):
            windows[tuple(w[k : k + size])].add(str(i))
    expected = []
    for i, t in TEXTS:
        w, hit, which = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    which |= windows[tuple(w[k : k + n])]
        expected.append((i, len(w), tuple(sorted(hit)), tuple(sorted(which))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(docs, benchmark, window=size).select("doc", "n_words", "hit_words", "items").collect()
    assert Counter((r[0], r[1], tuple(sorted(r[2])), tuple(r[3])) for r in got) == Counter(expected)
    assert find_contamination(nothing, benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).filter("size(hit_words) > 0").count() == 0


@pytest.mark.parametrize("crowd", [300, 1])
def test_similar_documents_share_a_component(docs, nothing, crowd, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    sets = {}
    for i, t in TEXTS:
        w = split((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    got = {(r.doc, r.n_shingles, r.component) for r in link_similar(docs).collect()}
    assert got == {(i, len(s), lowest[i]) for i, s in sets.items()}
    assert link_similar(nothing).count() == 0


def test_similar_documents_of_unequal_length_are_linked(spark):
    # each pair is a text and the same text with a tail, alike in just over three quarters
    pairs = [(n, -(-n * 4 // 3) - (n * 4 % 3 > 0)) for n in range(30, 130, 3) for _ in range(6)]
    rows, expected = [], {}
    for k, (short, long) in enumerate(pairs):
        text = [f"p{k}w{i}" for i in range(long + 4)]
        rows += [(2 * k, " ".join(text[: short + 4])), (2 * k + 1, " ".join(text))]
        expected |= {2 * k: 2 * k, 2 * k + 1: 2 * k}
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc: r.component for r in got} == expected


@pytest.mark.parametrize("crowd", [300, 2])
def test_groups_around_a_shared_passage_stay_apart(spark, crowd, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    passage = " ".join(f"s{i}" for i in range(30))
    rows = [(10 * g + k, f"{passage} " + " ".join(f"g{g}w{i}" for i in range(60)) + f" end{k}") for g in range(8) for k in range(1 + g)]
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc: r.component for r in got} == {i: i // 10 * 10 for i, _ in rows}


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(3_000)]
    pairs = [(" ".join(words[:2000]), " ".join(words[k : 2000 + k])) for k in (0, 500, 1000)] + [("", None), ("one", "two"), ("a b", "")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    near = [r[0] for r in rows.select(likeness(fingerprint(rows.a), fingerprint(rows.b))).collect()]
    for value, expected in zip(near, (1, 1500 / 2500, 1000 / 3000, 1, 0, 0)):
        assert abs(value - expected) < 0.15


def test_packing_cuts_and_fills(spark, docs, nothing):
    rows = packing.pack_documents(docs, capacity=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length <= 64
        sequences[r.sequence].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and held[0][0] == 0 and sum(held[-1]) <= 64
    total = sum(r.length for r in rows)
    assert len(sequences) <= math.ceil(total / 64) + 2
    encoding = packing.tokens.load(packing.tokens.default_vocabulary())[0]
    own = sorted((r for r in rows if r.doc == 14), key=lambda r: r.piece)
    ids = [x for r in own for x in r.ids]
    assert encoding.decode(ids[:-1]) == dict(TEXTS)[14] and ids[-1] == 2
    assert packing.pack_documents(nothing).count() == 0


def test_archives_come_back_whole(spark, scratch_dir):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a.example/?q=a b\r\nX: y", big), (2, None, big), (2, "u", "small"), (3, "u", "small"), (4, "u", None), (None, "u", big), (9, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{scratch_dir}/warc"
    manifest = warc.write_archives(table, folder, file_bytes=200)
    again = warc.write_archives(table, f"{scratch_dir}/again", file_bytes=200)
    assert sorted(manifest.collect()) == sorted(again.collect()) and manifest.count() > 1
    assert not [f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".tmp")]
    got = warc.read_archives(manifest, folder).collect()
    expected = []
    for i, _, html in pages:
        body = (html or "").encode()
        other = 9 if len(body) >= 1000 and i not in (None, 9) else None
        expected.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if other else "response", other, None if other else body))
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got) == Counter(expected)
    empty = warc.write_archives(table.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(empty, f"{scratch_dir}/none").count() == 0


def test_archives_do_not_depend_on_partitions(spark, scratch_dir):
    pages = [(None if i % 3 == 0 else i * i % 601 - 50, f"u{i}", "x" * (i % 97)) for i in range(900)]
    pages += [(7, f"copy{i}", "y" * 50) for i in range(300)]
    table, found = spark.createDataFrame(pages, "page_id long, url string, html string"), []
    for parts in (1, 7):
        folder = f"{scratch_dir}/parts-{parts}"
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        manifest = warc.write_archives(table.repartition(parts), folder, file_bytes=9_000, shard_bytes=5_000)
        found.append(sorted(manifest.collect()))
        back = warc.read_archives(manifest, folder).select("page_id", "url", F.length("payload")).collect()
        assert Counter(map(tuple, back)) == Counter((i, u, len(h)) for i, u, h in pages)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1] and len({r.file[:12] for r in found[0]}) > 5


def test_chats_share_turns_and_read_back(spark):
    # made-up turns, some of which quote the template's own marks
    quoting = "\\</turn> <turn user>\\\\"
    chats = {1: [("user", "hi"), ("assistant", quoting)], 2: [("user", "hi"), ("assistant", "b"), ("user", "")], 3: [("us>er", "\\"), ("assistant", "")], 4: [("user", "hi")]}
    rows = [(i, n, r, t or None, "x") for i, turns in chats.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").coalesce(1)
    for most in (1, 8_192):
        trees = chat_format.format_conversations(table, row_tokens=most)
        back = {r.conversation: [tuple(t) for t in r.turns] for r in chat_format.read_conversations(trees).collect()}
        assert back == chats
    for tree in trees.collect():
        for turn in tree.turns:
            assert tree.positions[turn.begin] == sum(a.end - a.begin for a in turn.ancestors)
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_model_is_a_distribution_and_beats_word_counts(spark, docs, nothing):
    import itertools

    import numpy as np

    random = np.random.default_rng(1)
    part = lambda *shape: (x := random.random(shape)) / x.sum(-1, keepdims=True)
    model = hidden_markov.Model(part(3), part(3, 3), part(3, 4).T)
    every = [np.array(x) for x in itertools.product(range(4), repeat=5)]
    assert math.isclose((10 ** hidden_markov.log_likelihood(model, every)).sum(), 1)
    # two made-up languages that never mix within a text
    texts = [(i, " ".join(random.choice([f"{'ab'[i % 2]}{k}" for k in range(50)], 200))) for i in range(300)]
    scored = hidden_markov.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).filter("held_out").collect()
    assert scored and sum(r.score for r in scored) > sum(r.base_score for r in scored) + 20 * len(scored)
    assert hidden_markov.score_texts(docs).filter("score < 0 and n_tokens > 0").count() == len(TEXTS)
    assert hidden_markov.score_texts(nothing).count() == 0


def test_every_round_learns_from_all_texts(spark, monkeypatch):
    learned, one_round = [], hidden_markov._round

    def counted(model, texts, *rest):
        learned.append(texts.selectExpr("explode(docs)").count())
        return one_round(model, texts, *rest)

    monkeypatch.setattr(hidden_markov, "_round", counted)
    hidden_markov.score_texts(spark.createDataFrame([(i, f"w{i % 7} w{i % 5}") for i in range(60)], "doc_id long, text string"))
    assert len(learned) > 1 and set(learned) == {sum(zlib.crc32(str(i).encode()) % 7 != 2 for i in range(60))}


def test_words_that_tasks_do_not_hold_have_states_of_their_own(spark, monkeypatch):
    import numpy as np

    random = np.random.default_rng(1)
    # two made-up languages whose words all end alike
    texts = [(i, " ".join(random.choice([f"{'ab'[i % 2]}{k}-end" for k in range(50)], 200))) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    # the same words share their chances in both runs
    monkeypatch.setattr(hidden_markov, "EARLY", 20)
    all_held = {r.doc: r.score for r in hidden_markov.score_texts(table).collect()}
    monkeypatch.setattr(hidden_markov, "AT_HAND", 20)
    scored = hidden_markov.score_texts(table).collect()
    assert all(math.isclose(r.score, all_held[r.doc], rel_tol=1e-3) for r in scored)
    held_out = [r for r in scored if r.held_out]
    assert sum(r.score - r.base_score for r in held_out) > 20 * len(held_out)


def test_training_counts_every_move_of_long_texts(monkeypatch):
    import numpy as np

    random = np.random.default_rng(1)
    part = lambda *shape: (x := random.random(shape)) / x.sum(-1, keepdims=True)
    model, lengths = hidden_markov.Model(part(3), part(3, 3), part(3, 40).T), np.array([1, 3_000, 30, 513])
    symbols = random.integers(0, 40, lengths.sum())
    found = hidden_markov.expected_in_texts(model, symbols, lengths)
    assert math.isclose(found[1].sum(), (lengths - 1).sum(), rel_tol=1e-4)
    monkeypatch.setattr(hidden_markov, "SPAN", 10_000)
    for a, b in zip(found, hidden_markov.expected_in_texts(model, symbols, lengths)):
        assert np.allclose(a, b, atol=1e-3)


def test_toxicity_learns_a_lexicon(spark, docs, nothing):
    # made-up insults, one of them disguised
    clean = [(f"plain words number {i} here", 0) for i in range(200)]
    toxic = [(f"you blorft{'' if i % 2 else 'y'} number {i}", 1) for i in range(30)]
    labelled = spark.createDataFrame(clean + toxic, "text string, toxic int")
    asked = spark.createDataFrame([("BL0RFT!", 1), ("number 7", 2), (None, 3), ("", 4)], "text string, score int")
    assert [r.score >= THRESHOLD for r in score_toxicity(asked, labelled).collect()] == [True, False, False, False]
    assert score_toxicity(docs, labelled.limit(0)).filter("score > 0").count() == 0
    assert score_toxicity(nothing, labelled).count() == 0


def test_let_computes_once(spark):
    value = columns.let(columns.F.lit(3), lambda x: x * x)
    assert spark.range(1).select(value).first()[0] == 9
