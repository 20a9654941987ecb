"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand
for letters become the plain letter, all else a space. The lexicon's entries
are word beginnings, learned from labelled rows with the weight of evidence
that each carries. An Aho-Corasick automaton finds all entries in one pass.
An entry inside an exception phrase doesn't count. The sum of weights is
divided by a slowly growing function of the text's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.sources.tables import read_table

MOST_LABELLED = 20_000
"""Labelled rows that the lexicon is learned from, chosen by a hash of their ids."""
LEAST_EVIDENCE = 18.0
"""Log-likelihood ratio (G) from which an entry is more than chance."""
SHORTEST, LONGEST = 4, 9
THRESHOLD = 0.3

EXCEPTIONS = ("trash can", "trash bag", "trash bin", "pond scum", "soap scum", "clown fish", "circus clown", "idiot proof")
"""Harmless phrases with words that are insults elsewhere."""

# Cyrillic and Greek letters, digits and signs that are drawn like, or typed for, Latin letters
LOOKALIKES = dict(
    zip("аеорсухіјѕԁһӏкмтвнαεορυικντ", "aeopcyxijsdhlkmtbhaeopuiknt")
) | {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


class _Folding(dict):
    """For ``str.translate``: letters stay, everything unknown becomes a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else ord(" ")
        return self[code]


FOLDING = _Folding({ord(a): ord(b) for a, b in LOOKALIKES.items()})


def fold(text: str | None) -> str:
    return " " + (text or "").lower().translate(FOLDING) + " "


def _entry_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and how many other texts each word beginning stands."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else other).update({w[:n] for w in set(fold(text).split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        entries = toxic.keys() | other.keys()
        yield pd.DataFrame({"entry": list(entries), "toxic": [toxic[e] for e in entries], "other": [other[e] for e in entries]})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings and their weights from rows of ``text, toxic``.

    ``labelled`` must be bounded, which bounds the lexicon too. An entry is kept if toxic texts have it
    clearly more often than others; its weight is the logarithm of how much.
    Longer forms of an entry add nothing and are left out.
    """
    toxic, other = (x or 0 for x in labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not toxic or not other:
        return {}
    a, b = F.col("toxic"), F.col("other")
    share = toxic / (toxic + other)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    found = (
        labelled.mapInPandas(_entry_counts, "entry string, toxic long, other long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(a * other > 20 * b * toxic)
        .withColumn("evidence", 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share))))
        .filter(F.col("evidence") > LEAST_EVIDENCE)
        .select("entry", "evidence", (F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (other + 1))).alias("weight"))
        .collect()
    )
    lexicon: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r.entry), r.entry)):
        if not any(row.entry[:n] in lexicon for n in range(SHORTEST, len(row.entry))):
            lexicon[row.entry] = row.weight
    return lexicon


def raw_scores(texts: pd.Series, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> np.ndarray:
    """Summed weights of each text's entries for its length."""
    if not lexicon:
        return np.zeros(len(texts))
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        automaton.add_word(" " + entry, (weight, len(entry)))
    for phrase in exceptions:
        automaton.add_word(f" {phrase} ", (None, len(phrase)))
    automaton.make_automaton()
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        folded = fold(text)
        hits, spared = [], []
        for end, (weight, length) in automaton.iter(folded):
            (spared if weight is None else hits).append((end - length, end, weight))
        total = sum(w for start, end, w in hits if not any(a <= start + 1 and end <= b for a, b, _ in spared))
        out[i] = total / np.log(np.e + len(folded) / 1000)
    return out


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The raw score from which calling a text toxic makes the fewest errors (highest F1)."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(toxic[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + toxic.sum())
    last = np.append(scores[order][1:] != scores[order][:-1], True)
    best = int(np.argmax(np.where(last & (scores[order] > 0), f1, -1)))
    below = scores[order][best + 1 :]
    return float((scores[order][best] + (below[0] if len(below) else 0)) / 2) or 1.0


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; ``THRESHOLD`` or more is toxic.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) and at most
    ``MOST_LABELLED`` rows, or those with the smallest hashes are taken. The
    score depends on the text alone. Null, empty and untouched texts score 0,
    as does every text if no label tells toxic from harmless. All columns of
    ``docs`` stay; one named like ``score_col`` is replaced.
    """
    sample = labelled.filter("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("text"), "toxic").limit(MOST_LABELLED).repartition(8)
    lexicon = learn_lexicon(sample)

    @F.pandas_udf("double")
    def raw(texts: pd.Series) -> pd.Series:
        return pd.Series(raw_scores(texts, lexicon))

    known = sample.select(raw("text").alias("raw"), "toxic").toPandas() if lexicon else pd.DataFrame({"raw": [], "toxic": []})
    cut = best_cut(known["raw"].to_numpy(), known["toxic"].to_numpy()) if len(known) else 1.0
    # rises from 0 to 1 and passes the threshold at the cut
    half = cut * (1 - THRESHOLD) / THRESHOLD
    return docs.withColumn(score_col, raw(text_col)).withColumn(score_col, F.col(score_col) / (F.col(score_col) + half))


def held_out(doc_id: Column, folds: int = 4, fold_: int = 2) -> Column:
    """Whether a row is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold_, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of at most ``MOST_LABELLED`` labelled documents that aren't held out."""
    chosen = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(MOST_LABELLED)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_table(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), training_rows(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
