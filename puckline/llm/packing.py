"""Pack documents into as few training sequences as possible.

Only the number of pieces of each length reaches the driver, at most one
number per token of a sequence. From these it makes the plan:

1. Linear grouping: large lengths are dealt to groups of about equal numbers
   and count as the largest of their group, which leaves few sizes.
2. Configurations of these sizes that fill a sequence best are chosen, each
   for as many sequences as there are pieces for.
3. The actual pieces take the places of their group; what they leave free is
   filled by the small pieces, best fit first.

The pieces then find their places in the plan by their length and their number
among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckline.llm import bytetext as bt
from puckline.llm import tokens
from puckline.sources.tables import materialize, read_table, work_dir

GROUPS = 20_000
"""With sequences of 1,024 tokens nearly every length is then a size of its own."""
ROWS_A_BUCKET = 50_000


def _configuration(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The sizes, the largest one left included, that fill ``capacity`` best."""
    sizes = sorted(left, reverse=True)
    within = (1 << (capacity + 1)) - 1
    reach, steps = 1 << sizes[0], []
    for size in sizes:
        for _ in range(min(left[size] - (size == sizes[0]), (capacity - sizes[0]) // size)):
            steps.append((size, reach))
            reach |= (reach << size) & within
    total, used = reach.bit_length() - 1, defaultdict(int, {sizes[0]: 1})
    for size, before in reversed(steps):
        if not before >> total & 1:
            used[size] += 1
            total -= size
    return used


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Sequences for pieces of the given lengths, as (how many, the lengths in each)."""
    least = capacity // 16
    large = [(length, n) for length, n in sorted(counts.items(), reverse=True) if length > least]
    share = max(sum(n for _, n in large) / groups, 1)
    members: dict[int, list[list[int]]] = {}
    size, seen = 0, 0.0
    for length, n in large:
        if not members or seen >= share:
            size, seen = length, 0.0
            members[size] = []
        members[size].append([length, n])
        seen += n
    left = {size: sum(n for _, n in held) for size, held in members.items()}
    free: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    while left:
        used = _configuration(left, capacity)
        times = min(left[size] // k for size, k in used.items())
        for size, k in used.items():
            left[size] -= k * times
            if not left[size]:
                del left[size]
        while times:
            # the longest actual pieces of each size, for as many sequences as these last
            run = min(times, *(max(members[size][0][1] // k, 1) for size, k in used.items()))
            lengths = []
            for size, k in used.items():
                for _ in range(k):
                    longest = members[size][0]
                    lengths.append(longest[0])
                    longest[1] -= run
                    if not longest[1]:
                        members[size].pop(0)
            free[capacity - sum(lengths)].append((run, lengths))
            times -= run
    for length in sorted((x for x in counts if x <= least), reverse=True):
        n = counts[length]
        while n:
            gap = min((g for g, runs in free.items() if g >= length and runs), default=None)
            if gap is None:
                free[capacity].append((-(-n // (capacity // length)), []))
                continue
            times, lengths = free[gap].pop()
            k = min(gap // length, -(-n // times))
            now = min(times, n // k)
            if now < times:
                free[gap].append((times - now, lengths))
            free[gap - k * length].append((now, lengths + [length] * k))
            n -= k * now
    return [run for runs in free.values() for run in runs if run[1]]


def places(runs: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first number, one past the last, sequence of the first, offset)
    for pieces numbered within each length."""
    numbered: dict[int, int] = defaultdict(int)
    sequence = 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            yield length, numbered[length], numbered[length] + times, sequence, offset
            numbered[length] += times
            offset += length
        sequence += times


def _pieces(vocabulary: str, capacity: int, end: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                ids, begins = tokens.encode(vocabulary, data, offsets)
                ids = np.insert(ids, begins[1:], end).astype("<u4")
                begins = begins + np.arange(len(begins))
                lengths = np.diff(begins)
                count = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(rows)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                # the first piece is the short one
                stop = lengths[doc] - (count[doc] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                raw, at = memoryview(ids.tobytes()), begins[doc]
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at + start, at + stop)]
                columns = [rows.column("doc").take(pa.array(doc)), *map(pa.array, (piece.astype(np.int32), start, stop - start)), pa.array(crc, pa.int64())]
                names = ["doc", "piece", "start", "length", "crc"]
                if with_ids:
                    cuts = np.append(at + start, len(ids)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Cut documents to pieces of at most ``capacity`` tokens and give each a
    place in a training sequence.

    A document is its tokens and the token ``end``; a null text is empty, so
    it has that token alone. Only documents longer than a sequence are cut;
    their first piece is the short one. ``vocabulary`` is the tokenizer's rank
    file.

    Returns one row per piece: ``doc`` (the id), ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``crc`` (of the ids as
    little-endian 32-bit numbers), ``ids`` if wanted, ``sequence`` and
    ``offset``, the place in it. Ids may repeat or be null. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    schema = "doc long, piece int, start long, length long, crc long" + ", ids array<int>" * with_ids
    base = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    pieces = materialize(base.mapInArrow(_pieces(vocabulary or tokens.default_vocabulary(), capacity, end, with_ids), schema), work_dir(spark, "packing"))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(list(places(plan(counts, capacity))), "length long, low long, high long, first long, offset long")
    # pieces of one length are numbered in buckets, since a third of all may have it
    buckets = max(counts.values(), default=0) // ROWS_A_BUCKET + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc", "piece", "crc"), F.lit(buckets)))
    before = (
        dealt.groupBy("length", "bucket")
        .count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count"))
        .drop("count")
    )
    numbered = dealt.withColumn("number", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc", "piece", "crc")) - 1)
    numbered = numbered.join(before, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("before")).drop("before", "bucket")
    inside = (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    return (
        numbered.alias("p")
        .join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & inside)
        .select("p.*", (F.col("first") + F.col("number") - F.col("low")).alias("sequence"), "offset")
        .drop("number")
    )


def packing_table(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document."""
    out = pack_documents(read_table(spark, root, "documents"), with_ids=False)
    return out.select(F.col("doc").alias("doc_id"), "piece", "start", "length", F.col("crc").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset")
