"""Quality rules from how a public tokenizer takes a text apart.

Ordinary prose of one language has a steady number of characters to a token,
hardly needs single-byte tokens, and its tokens are spread evenly over the
vocabulary. Shouting, tables, noise and repetition leave these bands. The
bands aren't set by hand: they are taken from the quartiles of all texts of
the language. Plain rules on words, lines and signs come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm import bytetext as bt
from puckline.llm import pieces
from puckline.sources.tables import materialize, read_table, work_dir

FEWEST_WORDS = 10
MOST_REPEATED = 20
"""Percent of words that may stand in repeated windows."""
WINDOW = 5
SPAN = 64
"""Tokens over which their spread is measured, so that long texts compare with short ones."""
WIDTH = 2.5
"""Interquartile ranges from the nearer quartile to the edge of a band."""
SETTLED = 100
"""Tokens at which chance widens a band by the square root of two; in longer texts by less."""
LEAST_RANGE = {"chars_per_token": 0.02, "byte_share": 0.02, "evenness": 0.005}
"""Interquartile ranges count as this much at least, since a language may have many equal texts."""

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many units of each text are marked."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def _within_text(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Codes that are equal only within one text."""
    return bt.mix(codes + bt.mix(text.astype(np.uint64) + np.uint64(1)))


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = data == pieces.LINE_BREAK
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut[: len(data)])
    stops = np.append(starts[1:], len(data))
    stops = stops - (data[stops - 1] == pieces.LINE_BREAK)
    words = np.concatenate([[0], np.cumsum(~bt.WHITE[data])])
    filled = words[stops] > words[starts]
    starts, stops = starts[filled], stops[filled]
    text = np.searchsorted(offsets, starts, "right") - 1
    again = np.ones(len(starts), bool)
    again[np.unique(_within_text(bt.word_codes(data, starts, stops), text), return_index=True)[1]] = False
    return np.bincount(text[again], minlength=len(offsets) - 1)


def repeated_words(codes: np.ndarray, words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Words in windows that their text has twice or more."""
    text = bt.owners(words)
    grams = bt.gram_hash(bt.running_hash(codes), window)
    fits = text[: len(grams)] == text[len(codes) - len(grams) :]
    at = np.flatnonzero(fits)
    _, which, count = np.unique(_within_text(grams[at], text[at]), return_inverse=True, return_counts=True)
    hit = np.zeros(len(codes), bool)
    for step in range(window):
        hit[at[count[which] > 1] + step] = True
    return _per_text(hit, words)


def token_evenness(ids: np.ndarray, begins: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Entropy of each text's tokens in spans of ``span``, as a share of the
    most possible. What is left after whole spans doesn't count."""
    lengths = np.diff(begins)
    place = np.arange(len(ids)) - np.repeat(begins[:-1], lengths)
    counted = place < np.repeat(np.where(lengths < span, lengths, lengths // span * span), lengths)
    spans = np.cumsum(place % span == 0)[counted] - 1
    pairs, count = np.unique(spans * (int(ids.max(initial=0)) + 1) + ids[counted], return_counts=True)
    owner = pairs // (int(ids.max(initial=0)) + 1)
    size = np.bincount(spans)
    spread = np.log2(np.maximum(size, 1)) - np.bincount(owner, count * np.log2(count), len(size)) / np.maximum(size, 1)
    even = np.where(size > 1, spread / np.log2(np.maximum(size, 2)), 1.0)
    first = np.flatnonzero(place % span == 0)
    text = np.searchsorted(begins, first, "right") - 1
    used = np.flatnonzero(size)
    total = np.bincount(text[used], even[used], len(lengths))
    return total / np.maximum(np.bincount(text[used], minlength=len(lengths)), 1)


def _measured(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = pieces.load(vocabulary).single_bytes.copy()
        # white space without a token of its own says nothing about a text
        single[[pieces.load(vocabulary).model.piece_to_id(f"<0x{b:02X}>") for b in np.flatnonzero(bt.WHITE)]] = False
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                starts, stops, words = bt.word_spans(data, offsets)
                character = (data & 0xC0) != 0x80
                ids, begins = pieces.encode(vocabulary, *pieces.with_space(data, offsets))
                n_tokens = np.diff(begins)
                some = np.maximum(n_tokens, 1)
                columns = {
                    "n_words": np.diff(words),
                    "word_chars": _per_text(character & ~bt.WHITE[data], offsets),
                    "n_symbols": _per_text(SYMBOLS[data], offsets),
                    "n_dup_lines": repeated_lines(data, offsets),
                    "n_repeat_words": repeated_words(bt.word_codes(data, starts, stops), words),
                    "n_tokens": n_tokens,
                    "chars_per_token": _per_text(character, offsets) / some,
                    "byte_share": _per_text(single[ids], begins) / some,
                    "evenness": token_evenness(ids, begins),
                }
                kept = [rows.column(c) for c in ("doc", "language")]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns.values())], ["doc", "language", *columns])

    return run


def usual_bands(measured: DataFrame) -> DataFrame:
    """The quartiles of each measure among all texts of each language."""
    # rounded, so that what is counted for a quartile doesn't grow with the number of texts
    quartiles = {m: F.percentile(F.round(m, 3), F.array(F.lit(0.25), F.lit(0.75))) for m in LEAST_RANGE}
    return measured.filter("n_tokens > 0").groupBy("language").agg(*(q.alias(f"usual_{m}") for m, q in quartiles.items()))


def in_band(measure: str) -> Column:
    low, high = F.get(f"usual_{measure}", F.lit(0)), F.get(f"usual_{measure}", F.lit(1))
    slack = WIDTH * F.greatest(high - low, F.lit(LEAST_RANGE[measure])) * F.sqrt(1 + SETTLED / F.greatest("n_tokens", F.lit(1)))
    return F.col(measure).between(low - slack, high + slack)


def judge_quality(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", language_col: str | None = "lang"
) -> DataFrame:
    """Measure every text and tell which to keep.

    A text fails the base rules with fewer than ``FEWEST_WORDS`` words, or if
    more than ``MOST_REPEATED`` percent of its words stand in windows of five
    that it repeats. The others are kept if characters per token, the share of
    single-byte tokens and the evenness of tokens lie in the bands of their
    language, or of all texts if ``language_col`` is None.

    Returns one row per text: ``doc`` (the id), ``language``, the counts, the
    three measures, ``base_failed`` and ``kept``. Null and empty texts have
    neither words nor tokens and fail. Ids may repeat or be null; texts without
    a language have bands of their own. Other columns are ignored.
    """
    language = F.lit("") if language_col is None else F.coalesce(F.col(language_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).cast("long").alias("doc"), language.alias("language"), F.col(text_col).alias("text"))
    schema = ", ".join(["doc long", "language string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in LEAST_RANGE)])
    folder = work_dir(docs.sparkSession, "fertility")
    measured = materialize(base.mapInArrow(_measured(vocabulary or pieces.default_vocabulary()), schema), f"{folder}/measures")
    # written, so that Spark knows how small it is and doesn't gather a language's texts for the join
    bands = materialize(usual_bands(measured), f"{folder}/bands")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = F.lit(True)
    for measure in LEAST_RANGE:
        usual &= F.coalesce(in_band(measure), F.lit(False))
    return (
        measured.join(bands, "language", "left")
        .withColumns({"base_failed": failed, "kept": ~failed & usual})
        .drop(*(f"usual_{m}" for m in LEAST_RANGE))
    )


def quality_rule_table(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict for every document."""
    out = judge_quality(read_table(spark, root, "documents"))
    return out.select(
        F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", *LEAST_RANGE,
    )
