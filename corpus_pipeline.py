"""Prepare a document table for training: from raw texts to packed sequences.

Every stage takes what the one before it kept and returns rows with the columns
of ``documents``; the last one returns the places of all pieces in the training
sequences. ``run`` writes each stage's result to the shared folder before the
next one starts, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm.columns import quoted
from puckline.llm.decontamination import find_contamination
from puckline.llm.jaccard_join import link_similar
from puckline.llm.packing import pack_documents
from puckline.llm.substring_dedup import keep_first_occurrences
from puckline.llm.toxicity import THRESHOLD, score_toxicity, training_rows
from puckline.sources.tables import materialize, read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the lexicon learned from ``labels`` finds toxic.
    Null and empty texts aren't; repeated rows stay."""
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    labelled = training_rows(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, labelled, score_col=score).filter(F.col(score) < THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows
    without an id stay, as do null and empty texts; of rows that share an id one stays."""
    first = link_similar(docs).filter("doc = component").select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages that an earlier document has. What is left keeps its
    line breaks and other white space; documents of which nothing remains go.
    Null texts and rows without an id stay as they are."""
    out = keep_first_occurrences(docs, carry=True, spacing=True).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("row.n_chars"))
    return out.select(*(changed.get(c, F.col(f"row.{quoted(c)}")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold passages of ``benchmark``. Null texts hold none; repeated rows stay."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), carry=True)
    return found.filter(F.size("hit_words") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in the training sequences. A null
    text is empty and has the end token alone; repeated rows are packed apart."""
    return pack_documents(docs, with_ids=False).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = materialize(docs, f"{folder}/{number}")
    return docs
