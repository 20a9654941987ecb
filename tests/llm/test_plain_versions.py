"""Lexicon scores and fingerprints against plain loops over the same rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest
import xxhash

from puckline.llm.fingerprint import BINS, fingerprint, shingles
from puckline.llm.toxicity import EXCEPTIONS, fold, raw_scores


def plain_score(text: str | None, lexicon: dict[str, float]) -> float:
    folded = fold(text)
    spared = set()
    for phrase in EXCEPTIONS:
        for i in range(len(folded)):
            if folded.startswith(f" {phrase} ", i):
                spared.update(range(i + 1, i + 1 + len(phrase)))
    begins = [i for i in range(1, len(folded)) if folded[i - 1] == " " and i not in spared]
    total = sum(weight for i in begins for entry, weight in lexicon.items() if folded.startswith(entry, i))
    return total / math.log(math.e + len(folded) / 1000)


def test_scores_equal_a_plain_search():
    # made-up texts with mild insults, some disguised
    lexicon = {"trash": 2.0, "scum": 1.5, "clown": 0.7, "idiot": 3.1}
    texts = [
        None, "", "you trash", "TR4SH!", "the trash can", "trash can trash can", "trash cans", "a trash  can", "pond scum, scummy", "ѕсum",
        "clown fish clown", "idiot proof idiot", "atrash", "idi0t " * 3_000, "circus clown fish",
    ]
    found = raw_scores(pd.Series(texts), lexicon)
    assert found.tolist() == pytest.approx([plain_score(t, lexicon) for t in texts])
    by_text = dict(zip(texts, found))
    assert by_text["the trash can"] == by_text["circus clown fish"] == by_text["atrash"] == 0 < by_text["trash cans"] < by_text["idiot proof idiot"]


def chained_hash(*values: tuple[int, int]) -> int:
    """The hash of numbers, each given with its size in bytes."""
    seed = 42
    for value, size in values:
        seed = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_fingerprint(hashes: list[int]) -> list[int]:
    if not hashes:
        return []
    smallest: dict[int, int] = {}
    for h in hashes:
        at, value = h >> 56, h & (2**56 - 1)
        smallest[at] = min(value, smallest.get(at, value))
    values = []
    for b in range(BINS):
        tries = [b, *(chained_hash((b, 4), (t, 4)) % BINS for t in range(6))]
        lender = next((at for at in tries if at in smallest), None)
        if lender is None:
            lender = min(smallest, key=lambda at: chained_hash((b, 4), (at, 8)))
        values.append(smallest[lender] >> b % 48 & 255)
    return [int.from_bytes(bytes(values[i : i + 8]), "big", signed=True) for i in range(0, BINS, 8)]


def test_fingerprints_equal_a_plain_computation(spark):
    texts = [None, "", " \n", "one", "a b c d e", "a b c d e f g", "same " * 50, "é ü " * 9, *(" ".join(f"w{i * i % n}" for i in range(n)) for n in (20, 150, 2_000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in rows.select("text", shingles(rows.text).alias("hashes"), fingerprint(rows.text).alias("packed")).collect():
        assert row.packed == plain_fingerprint(row.hashes), row.text
