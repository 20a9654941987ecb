"""Each stage of the corpus pipeline on small made-up rows with nulls, repeated
rows and unusual column names, and on an empty table."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `odd name-1` string, `a``b` int"
ITEM = "which of these made up planets has the longest day of all known ones"
PASSAGE = "\n".join(f"shared{i} word" for i in range(40))
OWN = {i: " ".join(f"d{i}w{k}" for k in range(40)) for i in range(12)}
ROWS = {1: OWN[1], 2: OWN[2] + "\n\n" + PASSAGE, 3: OWN[3] + "\n  x\n" + PASSAGE + "\n\nthe end", 4: OWN[1], 5: f"{OWN[5]} {ITEM}", 6: None, 7: "", 8: f"you blorft {OWN[8]}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # made-up insults in labelled rows
    labelled = [(100 + i, f"you blorft number {i}" if i % 6 == 0 else f"plain number {i}", int(i % 6 == 0)) for i in range(240)]
    rows = [(i, t) for i, t in ROWS.items()] + [(2, ROWS[2]), (None, OWN[9])]
    docs = [(i, t, "en", "s", len(t or ""), "x", 1) for i, t in [*rows, *((i, t) for i, t, _ in labelled)]]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, _, toxic in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(frame) -> Counter:
    return Counter(r.doc_id for r in frame.collect() if r.doc_id is None or r.doc_id < 100)


ALL = Counter([*ROWS, 2, None])


def test_toxic_texts_go(spark, docs, folder):
    out = pipeline.drop_toxic(spark, docs, folder)
    assert kept(out) == ALL - Counter([8]) and out.columns == docs.columns


def test_one_of_each_group_of_near_copies_stays(spark, docs, folder):
    out = pipeline.drop_near_copies(spark, docs, folder)
    assert kept(out) == ALL - Counter([4, 2]) and out.columns == docs.columns


def test_repeated_passages_go_and_white_space_stays(spark, docs, folder):
    small = docs.filter("doc_id < 4 or doc_id in (6, 7) or doc_id is null").dropDuplicates(["doc_id"])
    out = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, small, folder).collect()}
    assert {i: r.text for i, r in out.items()} == {1: OWN[1], 2: ROWS[2], 3: OWN[3] + "\n  x\nthe end", 6: None, 7: "", None: OWN[9]}
    assert out[3].n_chars == len(out[3].text) and out[3]["odd name-1"] == "x" and out[3]["a`b"] == 1


def test_texts_with_benchmark_passages_go(spark, docs, folder):
    out = pipeline.drop_contaminated(spark, docs, folder)
    assert kept(out) == ALL - Counter([5]) and out.columns == docs.columns


def test_every_text_is_packed(spark, docs, folder):
    assert kept(pipeline.pack(spark, docs, folder)) == ALL


def test_no_documents_give_no_rows(spark, docs, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_keeps_clean_texts(spark, folder):
    assert kept(pipeline.run(spark, folder)) == Counter([1, 2, 3, 6, 7, None])
