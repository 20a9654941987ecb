"""Find and remove byte strings that occur more than once in a corpus.

Every repeated string of the wanted length contains an anchor, its span with
the smallest hash, so runs of neighbouring windows are grouped by anchor. A
group whose runs are all alike is one repeat. In the other groups the runs
differ, as where a copied passage stands in other surroundings; there an
enhanced suffix array finds which parts are shared. Its stack scan walks the
tree of common-prefix intervals and outputs every interval whose occurrences
have different bytes to their left, that is every maximal repeat, with all of
its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm import bytetext as bt
from puckline.sources.tables import materialize, read_table, work_dir

LARGEST_GROUP = 2_000
"""Differing runs that one suffix array takes from a group; those of larger groups are told apart window by window."""


def suffix_array(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``data[start:stop]`` and the length of the prefix
    that each shares with the one before it."""
    raw = data.tobytes()
    order = np.array(sorted(range(len(starts)), key=lambda i: raw[starts[i] : stops[i]]), np.int64)
    sums = bt.running_hash(bt.BYTE_CODES[data])
    a, b = order[:-1], order[1:]
    low, high = np.zeros(len(a), np.int64), np.minimum(stops[a] - starts[a], stops[b] - starts[b])
    while (low < high).any():
        half = (low + high + 1) // 2
        same = bt.span_hash(sums, starts[a], starts[a] + half) == bt.span_hash(sums, starts[b], starts[b] + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return order, np.concatenate([[0], low])


def maximal_repeats(order: np.ndarray, shared: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and suffixes of every maximal repeat of ``least`` or more bytes.

    ``left`` has the byte before each suffix, or a number of its own below 0
    where there is none: an interval is maximal if these differ within it.
    """
    before = left[order]
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    open_at: list[tuple[int, int]] = []  # start and length of the intervals around the current suffix
    for i, length in enumerate([*shared.tolist()[1:], 0], 1):
        start = i - 1
        while open_at and open_at[-1][1] > length:
            start, found = open_at.pop()
            if changes[i - 1] > changes[start]:
                yield found, order[start:i]
        if length >= least and (not open_at or open_at[-1][1] < length):
            open_at.append((start, length))


def _repeated_parts(window: int):
    """The windows of each run that occur in another run of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bt.whole_groups(batches, "anchor", 5_000):
            texts = rows.column("piece").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            owner = bt.owners(offsets)
            at = np.flatnonzero(owner[: len(data) - window + 1] == owner[window - 1 :])
            heads = bt.gram_hash(bt.running_hash(bt.BYTE_CODES[data]), window)[at]
            left = np.where(at == offsets[owner[at]], -1 - at, data[at - 1].astype(np.int64))
            # suffixes that share a window with another one whose left byte differs; all other repeats start further left
            by = np.argsort(heads, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], heads[by][1:] != heads[by][:-1]]))
            lowest, highest = np.minimum.reduceat(left[by], first), np.maximum.reduceat(left[by], first)
            at = np.sort(at[by[np.repeat(lowest != highest, np.diff(np.append(first, len(by))))]])
            if not len(at):
                continue
            order, shared = suffix_array(data, at, offsets[owner[at] + 1])
            left = np.where(at == offsets[owner[at]], -1 - at, data[at - 1].astype(np.int64))
            change = np.zeros(len(data) + 1, np.int64)
            for length, suffixes in maximal_repeats(order, shared, left, window):
                np.add.at(change, at[suffixes], 1)
                np.add.at(change, at[suffixes] + length - window + 1, -1)
            inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            start, stop = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
            # a span can't cross into the next run: the last window of a run starts before its end
            run_of = pa.array(owner[start])
            yield pa.RecordBatch.from_arrays(
                [rows.column("anchor").take(run_of), rows.column("content").take(run_of), pa.array((start - offsets[owner[start]]).astype(np.int32)), pa.array((stop - start).astype(np.int32))],
                ["anchor", "content", "skip", "part"],
            )

    return run


def _runs(gram: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                text, start, windows, anchor, content = bt.anchored_segments(bt.BYTE_CODES[data], offsets, gram, window)
                keys = [rows.column(c).take(pa.array(text)) for c in ("doc", "mark")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bt.signed(anchor)), pa.array(bt.signed(content)), *keys, pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                    ["anchor", "content", "doc", "mark", "start", "windows"],
                )

    return run


def _pieces(window: int, single: bool):
    """The text of the wanted runs, or the hash of each of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                row, runs = bt.list_parts(rows.column("runs"))
                anchor, content, start, windows = runs.flatten()
                begin = offsets[row] + np.asarray(start, np.int64)
                windows = np.asarray(windows, np.int64)
                if single:
                    run_of = np.repeat(np.arange(len(row)), windows)
                    skip = np.arange(len(run_of)) - np.repeat(np.cumsum(windows) - windows, windows)
                    at = begin[run_of] + skip
                    heads = bt.span_hash(bt.running_hash(bt.BYTE_CODES[data]), at, at + window)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bt.signed(heads)), anchor.take(pa.array(run_of)), content.take(pa.array(run_of)), pa.array(skip.astype(np.int32))],
                        ["head", "anchor", "content", "skip"],
                    )
                else:
                    end = begin + windows + window - 1
                    at = np.concatenate([[0], np.cumsum(end - begin)])
                    yield pa.RecordBatch.from_arrays(
                        [anchor, content, bt.as_strings(bt.take_spans(data, begin, end), at, pa.binary())], ["anchor", "content", "piece"]
                    )

    return run


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                row, spans = bt.list_parts(rows.column("repeated"))
                start, windows = (np.asarray(x, np.int64) for x in spans.flatten())
                gone = bt.covered(offsets, row, start, start + windows + window - 1)
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                begin = offsets[:-1][np.diff(offsets) > 0]
                first[begin] = gone[begin]
                sums = np.concatenate([[0], np.cumsum(gone)])
                removed = sums[offsets[1:]] - sums[offsets[:-1]]
                spans = np.concatenate([[0], np.cumsum(first)])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc"),
                        rows.column("mark"),
                        pa.array(np.diff(offsets)),
                        pa.array(removed),
                        pa.array(spans[offsets[1:]] - spans[offsets[:-1]]),
                        bt.as_strings(data[~gone], offsets - sums[offsets], pa.binary()),
                    ],
                    ["doc", "mark", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200) -> DataFrame:
    """Each document without the bytes that lie in a repeated string.

    A byte goes if a string of ``window`` bytes over it also starts anywhere
    else, in the same document too; occurrences may overlap but never run
    across documents. Strings are judged on the texts as given, in UTF-8.

    Returns one row per document: ``doc`` (its id), ``mark`` (a checksum of
    its text), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the remaining bytes. These may begin or end inside a
    character. Null texts are empty. Documents that share an id, or have none,
    are compared like all others. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "suffix-dedup")
    base = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("doc"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text")
    )
    runs = base.mapInArrow(_runs(max(window // 3, 1), window), "anchor long, content long, doc long, mark int, start int, windows int")
    groups = materialize(
        runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("same")).filter("n > 1").drop("n"),
        f"{folder}/anchors",
    )
    found = materialize(runs.join(groups, "anchor"), f"{folder}/runs")
    differing = found.filter("not same").drop("same")
    kinds = materialize(
        differing.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "mark", "start", "windows")).alias("at")),
        f"{folder}/kinds",
    )
    large = materialize(kinds.groupBy("anchor").count().filter(F.col("count") > LARGEST_GROUP).select("anchor"), f"{folder}/large")

    def pieces(chosen: DataFrame, single: bool, schema: str) -> DataFrame:
        wanted = chosen.groupBy("at.doc", "at.mark").agg(F.collect_list(F.struct("anchor", "content", "at.start", "at.windows")).alias("runs"))
        return base.join(wanted, ["doc", "mark"]).mapInArrow(_pieces(window, single), schema)

    shared = (
        pieces(kinds.join(large, "anchor", "left_anti"), False, "anchor long, content long, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeated_parts(window), "anchor long, content long, skip int, part int")
    )
    if not large.isEmpty():
        heads = materialize(pieces(kinds.join(large, "anchor", "left_semi"), True, "head long, anchor long, content long, skip int"), f"{folder}/heads")
        again = materialize(heads.groupBy("head").count().filter("count > 1").select("head"), f"{folder}/again")
        shared = shared.unionByName(heads.join(again, "head").select("anchor", "content", "skip", F.lit(1).alias("part")))
    several = kinds.filter("copies > 1").select("anchor", "content", F.lit(0).alias("skip"), F.col("at.windows").alias("part"))
    parts = materialize(shared.unionByName(several), f"{folder}/parts")
    spans = found.filter("same").select("doc", "mark", "start", "windows").unionByName(
        differing.join(parts, ["anchor", "content"]).select("doc", "mark", (F.col("start") + F.col("skip")).alias("start"), F.col("part").alias("windows"))
    )
    per_document = spans.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "windows")).alias("repeated"))
    return (
        base.join(per_document, ["doc", "mark"], "left")
        .mapInArrow(_kept(window), "doc long, mark int, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc", F.nullif("doc", F.lit(-(2**63))))
    )


def repeated_string_table(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document are repeated somewhere, and a digest of the rest."""
    out = remove_repeated_strings(read_table(spark, root, "documents"))
    return out.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
