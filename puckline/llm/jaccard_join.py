"""Join documents whose sets of word n-grams are alike.

Equal sets are joined by a hash first, and one of them stands for all. Two
others can only be alike if they share one of their rarest n-grams. Each
document is first compared with the earliest one that it shares such n-grams
with, so a large group of copies costs one comparison a copy; documents that
stay apart are then compared with the others that met the same earliest one,
since any two that share a rare n-gram have. No pair becomes a row before it is
known to be alike.

Sets are compared in a prefix tree: kept in one order of n-grams, those that
begin alike share their path, and with it the count of n-grams that the other
document has too. A path ends where what remains is too short to be alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckline.llm import bytetext as bt
from puckline.llm.components import components
from puckline.sources.tables import materialize, read_table, work_dir

SAMPLE, PASSED = 64, 12
"""Of longer sets, the n-grams with the 64 smallest hashes are looked at, and
all but the 12 most common of these must hold one of the other set. Of the 64
smallest hashes of two sets together, three quarters are expected in both if
the sets are alike. Only if 12 or fewer were would the two not meet: with a
chance under 1e-20, less than that of two 64-bit hashes being equal."""
COMMON = 20
"""Documents that share an n-gram, beyond which all n-grams of their sets are ranked."""
BLOCK = 2_000
CROWD = 300
"""Documents of a crowd that a task compares with as many others."""
STRIDE = 64


def _distinct_grams(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in order, one text after the other."""
    starts, stops, words = bt.word_spans(data, offsets)
    sums = bt.running_hash(bt.word_codes(data, starts, stops))
    counts = np.diff(words)
    number = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), number)
    at = words[text] + np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    grams = bt.span_hash(sums, at, np.minimum(at + length, words[text + 1]))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _sketches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                data = bt.LOWER[data]
                grams, at = _distinct_grams(data, offsets, length)
                n = np.diff(at)
                whole = bt.span_hash(bt.running_hash(grams), at[:-1], at[1:])
                taken = bt.take_spans(grams, at[:-1], np.minimum(at[1:], at[:-1] + SAMPLE))
                cuts = np.concatenate([[0], np.cumsum(np.minimum(n, SAMPLE))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), rows.column("mark"), pa.array(n), pa.array(bt.signed(whole)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(bt.signed(taken)))],
                    ["doc", "mark", "n", "whole", "grams"],
                )

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                grams, at = _distinct_grams(bt.LOWER[data], offsets, length)
                yield pa.RecordBatch.from_arrays([rows.column("doc"), bt.as_strings(grams.view(np.uint8), at * 8, pa.binary())], ["doc", "grams"])

    return run


def _single_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            sets = [np.frombuffer(x, np.int64) for x in part.column("grams").to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
            yield pa.RecordBatch.from_arrays([part.column("doc").take(owner), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)]))], ["doc", "gram"])


def _rarest(rows: DataFrame, sizes: DataFrame, folder: str) -> DataFrame:
    """Of each document's first ``prefix`` n-grams by rarity, those that other documents have too.

    ``rows`` has ``doc, gram``, ``sizes`` has ``doc, looked, prefix``: how many rows a document has and how many to take.
    """
    shared = materialize(rows.groupBy("gram").agg(F.count("*").alias("docs")).filter("docs > 1"), folder)
    common = rows.join(shared, "gram").groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("docs", "gram"))).alias("grams"))
    # n-grams that no other document has are the rarest
    left = (F.col("prefix") - (F.col("looked") - F.size("grams"))).cast("int")
    return common.join(sizes, "doc").filter(left > 0).select("doc", F.explode(F.slice("grams", F.lit(1), left)).alias("g")).select("doc", "g.gram", "g.docs")


def in_tree_order(sets: list[np.ndarray]) -> list[int]:
    return sorted(range(len(sets)), key=lambda i: sets[i][:4].astype(">u8").tobytes())


def alike_in_tree(probe: np.ndarray, members: list[np.ndarray], percent: int) -> list[bool]:
    """Which of the sets are alike to ``probe`` in ``percent`` or more.

    The n-grams of a set are in ascending order, as are the sets by
    ``in_tree_order``. Walking the sets in order visits their prefix tree depth first. ``path``
    has the number of common n-grams after each step of the current path.
    """
    found = [False] * len(members)
    path, last = np.zeros(1, np.int64), probe[:0]
    for i, own in enumerate(members):
        # 100 * common >= percent * (both sizes - common)
        need = -(-percent * (len(probe) + len(own)) // (100 + percent))
        most = min(len(last), len(own), len(path) - 1)
        differ = np.flatnonzero(last[:most] != own[:most])
        depth = int(differ[0]) if len(differ) else most
        path = path[: depth + 1]
        while depth < len(own):
            passed = int(np.searchsorted(probe, own[depth]))
            if path[-1] + min(len(own) - depth, len(probe) - passed) < need:
                break
            step = own[depth : depth + STRIDE]
            place = np.minimum(np.searchsorted(probe, step), len(probe) - 1)
            path = np.concatenate([path, path[-1] + np.cumsum(probe[place] == step)])
            depth += len(step)
        found[i] = depth == len(own) and int(path[-1]) >= need
        last = own
    return found


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bt.whole_groups(batches, "key", 500):
            key = rows.column("key").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("grams").to_pylist()]
            cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]), [True]]))
            links = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                # the first row of a block has the set that the others are compared with
                others = [start + 1 + i for i in in_tree_order(sets[start + 1 : stop])]
                links += [i for i, yes in zip(others, alike_in_tree(sets[start], [sets[i] for i in others], percent)) if yes]
            yield rows.select(["a", "b"]).take(pa.array(links, pa.int64()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are alike. Each ``a`` meets its partners in blocks."""
    count = pairs.groupBy("a").count()
    dealt = pairs.join(count, "a").withColumn("block", F.pmod(F.hash("b"), (F.col("count") / BLOCK).cast("int") + 1)).drop("count")
    dealt = dealt.withColumn("key", F.xxhash64("a", "block"))
    members = dealt.join(sets.withColumnRenamed("doc", "b"), "b").select("key", "a", F.col("b"), "grams")
    probes = dealt.select("key", "a").distinct().join(sets.withColumnRenamed("doc", "a"), "a").select("key", "a", F.lit(None).cast("long").alias("b"), "grams")
    return (
        members.unionByName(probes)
        .repartition("key")
        .sortWithinPartitions("key", F.asc_nulls_first("b"))
        .mapInArrow(_compare(percent), "a long, b long")
    )


def _compare_crowds(percent: int):
    """Links between documents of two blocks, or of one, that are in different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bt.whole_groups(batches, "key", 500):
            key, doc, component, side = (rows.column(c).to_numpy() for c in ("key", "doc", "component", "side"))
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("grams").to_pylist()]
            cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]), [True]]))
            links = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                order = np.array([start + i for i in in_tree_order(sets[start:stop])])
                joined = component.copy()
                alone = side[start] == side[stop - 1]
                for i in range(start, stop):
                    if side[i] == side[start]:
                        others = order[((order > i) if alone else (side[order] != side[i])) & (joined[order] != joined[i])]
                        for j, yes in zip(others, alike_in_tree(sets[i], [sets[j] for j in others], percent)):
                            if yes and joined[j] != joined[i]:
                                links.append((doc[i], doc[j]))
                                joined[joined == joined[j]] = joined[i]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _crowd_links(stars: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links across the components inside each star.

    ``stars`` has ``a``, the star's centre, ``doc`` and ``component``. A star
    is cut to blocks by hashes, so no task holds a whole star. Components too
    large for a block have blocks of their own, the others share some. Each two
    blocks meet in one task, unless all of their documents are in one component
    already.
    """
    ends = (F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stars.groupBy("a").agg(*ends).filter("low < high").select("a")
    parts = materialize(stars.join(mixed, "a").groupBy("a", "component").agg(F.count("*").alias("docs")), f"{folder}/crowd-parts")
    shared = parts.filter(F.col("docs") <= CROWD).groupBy("a").agg(F.sum("docs").alias("others"))
    own = F.xxhash64("component", F.pmod(F.xxhash64("doc"), F.ceil(F.col("docs") / CROWD)))
    common = F.pmod(F.xxhash64("component"), F.ceil(F.col("others") / CROWD))
    block = F.when(F.col("docs") > CROWD, own).otherwise(common)
    dealt = stars.join(parts, ["a", "component"]).join(shared, "a", "left").select("a", "doc", "component", block.alias("block"))
    dealt = materialize(dealt, f"{folder}/crowds")
    blocks = dealt.groupBy("a", "block").agg(*ends)
    x, y = blocks.alias("x"), blocks.alias("y")
    differ = F.least("x.low", "y.low") < F.greatest("x.high", "y.high")
    meetings = x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.block") <= F.col("y.block")) & differ)
    meetings = meetings.select("x.a", F.xxhash64("x.a", "x.block", "y.block").alias("key"), F.explode(F.array_distinct(F.array("x.block", "y.block"))).alias("block"))
    return (
        dealt.join(meetings, ["a", "block"])
        .join(sets, "doc")
        .select("key", "doc", "component", F.col("block").alias("side"), "grams")
        .repartition("key")
        .sortWithinPartitions("key", "side", "doc")
        .mapInArrow(_compare_crowds(percent), "a long, b long")
    )


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 75) -> DataFrame:
    """Group documents by links between those that are alike.

    A document's set are its distinct word n-grams of ``length`` words, with
    A-Z in lower case; a shorter text is one n-gram. Two documents are linked
    if their sets' intersection is at least ``percent`` hundredths of their
    union (75 or more: the rare n-grams are chosen for that).

    Returns one row per document: ``doc`` (the id), ``n_shingles`` and
    ``component``, the smallest id that links lead to, its own included. Null
    texts and texts without words are linked with nothing. Documents without
    an id have no component. Rows that share an id count as linked. Other
    columns are ignored.
    """
    if percent < 75:
        raise ValueError("similarities under 75 percent need more n-grams than are looked at")
    folder = work_dir(docs.sparkSession, "jaccard-join")
    base = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))
    sketches = materialize(
        base.mapInArrow(_sketches(length), "doc long, mark int, n long, whole long, grams array<long>"), f"{folder}/sketches"
    )
    known = sketches.filter("n > 0 and doc is not null")
    kinds = materialize(known.groupBy("whole", "n").agg(F.min("doc").alias("first")), f"{folder}/kinds")
    one = known.join(kinds, ["whole", "n"]).filter("doc = first").select("doc", "mark", "n", "grams")
    exact = F.floor(F.col("n") * (100 - percent) / 100) + 1
    # a set that can be alike to a longer one must allow for what is not looked at there
    meets_longer = F.col("n") * 100 > SAMPLE * percent
    looked = F.size("grams")
    sizes = one.select("doc", looked.alias("looked"), F.when(meets_longer, looked - PASSED).otherwise(exact).alias("prefix"))
    first = materialize(_rarest(one.select("doc", F.explode("grams").alias("gram")), sizes, f"{folder}/shared"), f"{folder}/first")
    met = one.select("doc", "mark").join(first.select("doc").distinct(), "doc")
    sets = materialize(base.join(met, ["doc", "mark"]).mapInArrow(_sets(length), "doc long, grams binary"), f"{folder}/sets")
    # where many share an n-gram, as in a common passage, a document's whole set decides which are its rarest
    crowded = materialize(first.filter(F.col("docs") > COMMON).select("doc").distinct(), f"{folder}/crowded")
    whole = sets.join(crowded, "doc")
    n = (F.octet_length("grams") / 8).cast("long").alias("n")
    sizes = whole.select("doc", n).select("doc", F.col("n").alias("looked"), exact.alias("prefix"))
    again = _rarest(whole.mapInArrow(_single_grams, "doc long, gram long"), sizes, f"{folder}/shared-again")
    rare = materialize(first.filter(F.col("docs") <= COMMON).unionByName(again).select("doc", "gram").distinct(), f"{folder}/rare")
    earliest = rare.groupBy("gram").agg(F.min("doc").alias("a"))
    met = materialize(rare.join(earliest, "gram").filter("doc != a").groupBy("a", F.col("doc").alias("b")).count(), f"{folder}/met")
    nearest = Window.partitionBy("b").orderBy(F.desc("count"), "a")
    pairs = met.withColumn("place", F.row_number().over(nearest)).filter("place = 1").select("a", "b")
    links = materialize(_links(pairs, sets, percent), f"{folder}/links-1")
    # two documents that share a rare n-gram have both met the earliest one with it
    groups = materialize(components(links, f"{folder}/groups"), f"{folder}/groups-1")
    stars = met.select("a", F.col("b").alias("doc")).unionByName(met.select("a", F.col("a").alias("doc")).distinct())
    stars = stars.join(groups, stars.doc == groups.node, "left").select("a", "doc", F.coalesce("component", "doc").alias("component"))
    links = links.unionByName(materialize(_crowd_links(stars, sets, percent, folder), f"{folder}/links-2"))
    equal = known.join(kinds, ["whole", "n"]).select(F.col("doc").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(equal), f"{folder}/components")
    return sketches.join(found, sketches.doc == found.node, "left").select("doc", F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component"))


def similar_group_table(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    out = link_similar(read_table(spark, root, "documents"))
    return out.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
