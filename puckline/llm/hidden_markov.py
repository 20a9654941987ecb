"""Score texts with a hidden Markov language model.

Every word has its own chance in each latent state. Baum-Welch rounds run over
all training texts and sum the expected counts of words and states across
partitions. In all rounds but the last, rarer words that end alike share their
chances, so little has to be summed; how often each of them occurs doesn't
matter there, since it is the same in every state. The last round gives every
word its own counts, in a Spark table that may grow with the corpus. The
likelihood of a text is exact: a scaled forward recursion over all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm import bytetext as bt
from puckline.sources.tables import materialize, read_table, work_dir

STATES = 8
AT_HAND = 100_000
"""Most frequent words whose counts every task holds; counts of others are joined for scoring."""
EARLY = 20_000
"""Most frequent words that have their own counts before the last round."""
ENDINGS = 1 << 11
"""Words that end alike lend each other one count, dealt to the states as theirs are."""
ROUNDS = 3
"""Each is over all training texts."""
SPAN, CONTEXT = 512, 32
"""Words that training counts together, and words on either side that it only looks at; scoring has no such bound."""
STEPS = 1 << 12
"""Expected counts are summed in whole steps of one part in so many, so that their order does not matter."""
END = np.uint64(ENDINGS)
SUMS = [f"s{s}" for s in range(STATES)]
BLOCK = "held_out boolean, docs array<long>, lengths array<int>, held array<int>, rest array<long>, symbols binary"


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word and for the end after each text, with the word's ending in the lowest bits."""
    starts, stops, words = bt.word_spans(data, offsets)
    ending = bt.span_hash(bt.running_hash(bt.BYTE_CODES[data]), np.maximum(starts, stops - 3), stops)
    low = np.uint64(ENDINGS - 1)
    codes = (bt.word_codes(data, starts, stops) & ~low) | (ending & low)
    return np.insert(codes, words[1:], END), words + np.arange(len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in bt.text_blocks(batch):
            codes, counts = np.unique(_codes(bt.LOWER[data], offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bt.signed(codes)), pa.array(counts)], ["code", "count"])


def _pack(symbols: np.ndarray) -> bytes:
    """Symbols with their low bytes first, then the next ones: these compress well apart."""
    return pa.compress(symbols.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(packed, 4 * count, "zstd")
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].astype(np.int64)


def _as_blocks(codes: np.ndarray):
    """Blocks of texts, each with its own list of words: places in ``codes`` for those there, then the codes of the rest."""
    order = np.argsort(codes)
    ranked = codes[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for apart in (False, True):
                for rows, data, offsets in bt.text_blocks(whole.filter(pc.equal(whole.column("held_out"), apart))):
                    found, at = _codes(bt.LOWER[data], offsets)
                    words, symbols = np.unique(found, return_inverse=True)
                    place = np.full(len(words), len(codes))
                    if len(codes):
                        near = np.minimum(np.searchsorted(ranked, words), len(codes) - 1)
                        place = np.where(ranked[near] == words, order[near], place)
                    by_place = np.argsort(place, kind="stable")
                    number = np.empty(len(words), np.int64)
                    number[by_place] = np.arange(len(words))
                    n = int((place < len(codes)).sum())
                    columns = [[apart], [rows.column("doc")], [np.diff(at)], [place[by_place[:n]]], [bt.signed(words[by_place[n:]])], [_pack(number[symbols])]]
                    kinds = [pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["held_out", "docs", "lengths", "held", "rest", "symbols"])

    return run


@dataclass
class Model:
    start: np.ndarray
    """Chance of each state at a text's first word."""
    move: np.ndarray
    """From state to state."""
    emit: np.ndarray
    """Symbols by states."""


def expected_counts(model: Model, spans: np.ndarray, first: np.ndarray, lengths: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch expectation over spans of symbols, a row each, longest
    first. ``first`` marks spans that begin a text, ``inner`` the symbols to
    count, each with the move to it."""
    n, steps = spans.shape
    states = len(model.start)
    even = np.full(states, 1 / states, np.float32)
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    alpha = np.zeros((steps, n, states), np.float32)
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(steps)]
    for t in range(steps):
        k = active[t]
        before = np.where(first[:, None], model.start.astype(np.float32), even) if t == 0 else alpha[t - 1, :k] @ move
        now = before[:k] * emit[spans[:k, t]]
        alpha[t, :k] = now / now.sum(1, keepdims=True)
    gamma = np.zeros_like(alpha)
    moves = np.zeros((states, states))
    beta = np.ones((n, states), np.float32)
    for t in reversed(range(steps)):
        k = active[t]
        both = alpha[t, :k] * beta[:k]
        gamma[t, :k] = both / both.sum(1, keepdims=True)
        if t:
            ahead = beta[:k] * emit[spans[:k, t]]
            back = ahead @ move.T
            scale = (alpha[t - 1, :k] * back).sum(1, keepdims=True)
            moves += (alpha[t - 1, :k] * (inner[:k, t, None] / scale)).T @ ahead
            beta[:k] = back / back.sum(1, keepdims=True)
    inside = inner.T
    symbols = spans.T[inside]
    emitted = np.stack([np.bincount(symbols, gamma[..., s][inside], len(emit)) for s in range(states)], 1)
    return gamma[0][first].sum(0), moves * model.move, emitted


@dataclass
class Learned:
    """What all tasks know of the model."""

    start: np.ndarray
    move: np.ndarray
    seen: np.ndarray
    """How often training has each word at hand."""
    counts: np.ndarray
    """Expected counts of the words at hand by state."""
    endings: np.ndarray
    lent: np.ndarray
    """By ending and state, the one count that each word gets besides its own."""
    total: np.ndarray
    """All counts of each state."""

    def of_block(self, block: dict, found: pa.Table | None = None) -> tuple[Model, np.ndarray]:
        """The model over a block's own words, and how often training has these.
        ``found`` has the joined counts; without it the words not at hand share those of their ending."""
        held, rest = np.array(block["held"], np.int64), np.array(block["rest"], np.int64).view(np.uint64)
        seen, counts = np.zeros(len(held) + len(rest), np.int64), np.zeros((len(held) + len(rest), STATES))
        seen[: len(held)], counts[: len(held)] = self.seen[held], self.counts[held]
        if found is not None and len(found):
            at = len(held) + np.searchsorted(rest, found.column("code").to_numpy().view(np.uint64))
            seen[at] = found.column("seen").to_numpy()
            counts[at] = np.stack([found.column(s).to_numpy() for s in SUMS], 1)
        ending = np.concatenate([self.endings[held], (rest & np.uint64(ENDINGS - 1)).astype(np.int64)])
        return Model(self.start, self.move, (counts + self.lent[ending]) / self.total), seen


def _first_weights(codes: np.ndarray) -> np.ndarray:
    """Uneven weights of each word in the states, from bits of its code; training starts from these."""
    return np.stack([(codes >> np.uint64(16 + 5 * s) & np.uint64(31)) + np.uint64(16) for s in range(STATES)], 1).astype(float)


def _learn(start: np.ndarray, moves: np.ndarray, seen: np.ndarray, counts: np.ndarray, endings: np.ndarray, others: np.ndarray, distinct: np.ndarray) -> Learned:
    """The model from expected counts. ``others`` has those of the words not at hand by ending, ``distinct`` the number of words of each ending."""
    by_ending = others.copy()
    np.add.at(by_ending, endings, counts)
    whole = by_ending.sum(0)
    lent = (by_ending + (whole + 1) / (whole + 1).sum()) / (by_ending.sum(1, keepdims=True) + 1)
    # each ending has one unseen word
    total = whole + ((distinct + 1)[:, None] * lent).sum(0)
    start, moves = start + 1, moves + 1
    return Learned(start / start.sum(), moves / moves.sum(1, keepdims=True), seen, counts.astype(np.float32), endings, lent, total)


def expected_in_texts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions in texts that stand one after the other in ``symbols``."""
    states = len(model.start)
    sums = np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape)
    begins = np.cumsum(lengths) - lengths
    # the text's begin and end, and the first word to count, of each span
    cuts = np.array([(b, b + n, i) for b, n in zip(begins, lengths) for i in range(b, b + n, SPAN)])
    low, high = np.maximum(cuts[:, 0], cuts[:, 2] - CONTEXT), np.minimum(cuts[:, 1], cuts[:, 2] + SPAN + CONTEXT)
    order = np.argsort(low - high, kind="stable")
    for at in range(0, len(order), 2_000):
        part = order[at : at + 2_000]
        place = low[part, None] + np.arange(high[part[0]] - low[part[0]])
        counted = cuts[part, 2, None]
        inner = (place >= counted) & (place < np.minimum(counted + SPAN, cuts[part, 1, None]))
        spans = symbols[np.minimum(place, len(symbols) - 1)]
        for total, more in zip(sums, expected_counts(model, spans, cuts[part, 2] == cuts[part, 0], high[part] - low[part], inner)):
            total += more
    return sums


def _expect(learned: Learned, own: int, each_word: bool):
    """Expected counts of the first ``own`` words, then of the endings of all others, starts and moves, summed over
    a partition; with ``each_word`` also those of each other word of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((own + ENDINGS + 1 + STATES, STATES))
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                lengths = np.array(block["lengths"])
                symbols = _unpack(block["symbols"], int(lengths.sum()))
                start, moves, emitted = expected_in_texts(learned.of_block(block)[0], symbols, lengths)
                start, moves, emitted = (np.round(x * STEPS) / STEPS for x in (start, moves, emitted))
                held, rest = np.array(block["held"], np.int64), np.array(block["rest"], np.int64)
                n = int(np.searchsorted(held, own))
                total[held[:n]] += emitted[:n]
                ending = np.concatenate([learned.endings[held[n:]], rest & (ENDINGS - 1)])
                np.add.at(total, own + ending, emitted[n:])
                total[-1 - STATES] += start
                total[-STATES:] += moves
                if each_word:
                    seen = np.bincount(symbols, minlength=len(emitted))[len(held) :]
                    yield _count_rows(np.full(len(rest), -1), rest, seen, emitted[len(held) :])
        place = np.flatnonzero(total.any(1))
        none = np.zeros(len(place), np.int64)
        yield _count_rows(place, none, none, total[place])

    return run


def _count_rows(place: np.ndarray, code: np.ndarray, seen: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, (place.astype(np.int32), code, seen, *sums.T.copy()))], ["place", "code", "seen", *SUMS])


def _round(learned: Learned, texts: DataFrame, distinct: np.ndarray, path: str, last: bool) -> tuple[Learned, DataFrame]:
    """The model after one Baum-Welch round and, after the last, the counts of the words not at hand."""
    at_hand = len(learned.seen)
    own = at_hand if last else min(at_hand, EARLY)
    schema = "place int, code long, seen long, " + ", ".join(f"{s} double" for s in SUMS)
    found = texts.mapInArrow(_expect(learned, own, last), schema).groupBy("place", "code")
    table = materialize(found.agg(F.sum("seen").alias("seen"), *(F.sum(s).alias(s) for s in SUMS)), path)
    few = table.filter("place >= 0").select("place", *SUMS).toPandas()
    rows = np.zeros((own + ENDINGS + 1 + STATES, STATES))
    rows[few["place"].to_numpy(np.int64)] = few[SUMS].to_numpy(float)
    counts, by_ending, (start, *moves) = np.split(rows, [own, own + ENDINGS])
    counts = np.concatenate([counts, np.zeros((at_hand - own, STATES))])
    return _learn(start, np.array(moves), learned.seen, counts, learned.endings, by_ending, distinct), table.filter("place < 0").drop("place")


def _with_counts(texts: DataFrame, others: DataFrame, run, schema: str) -> DataFrame:
    """``run`` on each block and the counts of its words that tasks do not hold."""
    found = texts.select(F.col("block").alias("of"), F.explode("rest").alias("code")).join(others, "code")
    return texts.groupBy("block").cogroup(found.groupBy("of")).applyInArrow(run, schema)


def log_likelihood(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The exact log10 probability of each sequence of symbols."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    symbols = np.concatenate([texts[i] for i in order]).astype(np.int64)
    logs = np.zeros(len(texts))
    state = np.tile(model.start, (len(texts), 1))
    for t in range(int(lengths[0])):
        k = int(np.searchsorted(-lengths, -t, "left"))
        state = (state[:k] if t == 0 else state[:k] @ model.move) * model.emit[symbols[begins[:k] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        logs[:k] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = logs
    return out


def _score(learned: Learned, train_tokens: int, distinct: int):
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        for block in texts.to_pylist():
            model, seen = learned.of_block(block, found)
            lengths = np.array(block["lengths"])
            symbols, begins = _unpack(block["symbols"], int(lengths.sum())), np.cumsum(lengths) - lengths
            known = np.add.reduceat((seen > 0)[symbols].astype(np.int64), begins)
            base = np.add.reduceat(np.log10(seen + 1.0)[symbols], begins) - lengths * np.log10(train_tokens + distinct + 1)
            score = log_likelihood(model, np.split(symbols, begins[1:]))
            columns = [pa.array(block["docs"], pa.int64()), pa.array([block["held_out"]] * len(lengths)), lengths, known, np.full(len(lengths), train_tokens), base, score]
            out.append(pa.table(columns, ["doc", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.concat_tables(out)

    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, fold: int = 2) -> DataFrame:
    """Learn a language model from ``docs`` and score all of them.

    Texts whose id has checksum remainder ``fold`` are held out from all
    learning. Words are separated by ASCII white space, with A-Z in lower case;
    an end follows each text and counts as a word, so a null or empty text has
    one. Words never seen take the place of one unseen word for each ending.

    Returns ``doc`` (the id), ``held_out``, ``n_tokens``, ``n_known`` (words
    seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word counts alone) and ``score`` (under the model). Ids may
    repeat or be null; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "hidden-markov")
    doc = F.col(id_col).cast("long")
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
    base = docs.select(doc.alias("doc"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    counts = materialize(
        base.filter("not held_out").select("text").mapInArrow(_count_words, "code long, count long").groupBy("code").agg(F.sum("count").alias("seen")), f"{folder}/counts"
    )
    top = counts.orderBy(F.desc("seen"), "code").limit(AT_HAND).toPandas()
    codes, seen = top["code"].to_numpy(np.int64).view(np.uint64), top["seen"].to_numpy(np.int64)
    endings = (codes & np.uint64(ENDINGS - 1)).astype(np.int64)
    by_ending, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS, np.int64)
    for row in counts.groupBy(F.col("code").bitwiseAND(F.lit(ENDINGS - 1)).cast("int")).agg(F.sum("seen"), F.count("*")).collect():
        by_ending[row[0]], distinct[row[0]] = row[1], row[2]
    total = int(by_ending.sum())
    texts = materialize(base.mapInArrow(_as_blocks(codes), BLOCK).withColumn("block", F.monotonically_increasing_id()), f"{folder}/texts")
    own = np.where(np.arange(len(seen)) < EARLY, seen, 0)
    shared = by_ending - np.bincount(endings, own, ENDINGS)
    spread = lambda n, codes: n[:, None] * (uneven := _first_weights(codes)) / uneven.sum(1, keepdims=True)
    stay = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    model = _learn(np.zeros(STATES), stay * 1e6, seen, spread(own, codes), endings, spread(shared, bt.mix(np.arange(ENDINGS, dtype=np.uint64))), distinct)
    learned = texts.filter("not held_out")
    for number in range(ROUNDS):
        model, rest = _round(model, learned, distinct, f"{folder}/round-{number}", number == ROUNDS - 1)
    return _with_counts(
        texts, rest, _score(model, total, int(distinct.sum())), "doc long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_score_table(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under a model learned from those not held out."""
    return score_texts(read_table(spark, root, "documents")).withColumnRenamed("doc", "doc_id")
