"""Align the tokens of two tokenizers and count how often each pair meets.

Tokens of both end together at some bytes of a text; there they are linked,
and these places cut the text into aligned groups. An inverted index holds for
every pair of linked tokens the documents that have it, as bitmaps over a
segment of documents: one bitmap of all that have the pair, and planes that
hold the binary digits of how many further links each document has. Counting
bits gives the documents and links of a pair in the whole corpus. The same
bitmaps then carry these counts back to the documents.

A segment is a few megabytes of text, so no bitmap grows with the corpus, and
segments hold different documents, so their counts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm import bytetext as bt
from puckline.llm import pieces, tokens
from puckline.sources.tables import materialize, read_table, work_dir

SEGMENT_DOCUMENTS = 1 << 16
"""Most documents of a segment, so that a place in it takes two bytes."""

DOCUMENTS = "array<struct<doc: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>>"
PLANES = "array<struct<a: int, b: int, plane: int, dense: boolean, bits: binary>>"


def aligned_tokens(first: str, second: str, data: np.ndarray, offsets: np.ndarray):
    """Tokens of both tokenizers, where each text's begin, and which tokens end
    together. Texts that the two don't give back alike have no tokens."""
    data, offsets = pieces.with_space(data, offsets)
    found = []
    for encode, load, path in ((tokens.encode, tokens.load, first), (pieces.encode, pieces.load, second)):
        ids, begins = encode(path, data, offsets)
        ends = np.concatenate([[0], np.cumsum(load(path)[1][ids])])
        found.append((ids, begins, ends))
    whole = np.all([np.diff(ends[begins]) == np.diff(offsets) for _, begins, ends in found], axis=0)
    out = []
    for ids, begins, ends in found:
        text = bt.owners(begins)
        kept = whole[text]
        end = ends[1:] - ends[begins[:-1]][text] + offsets[:-1][text]
        out.append((ids[kept], np.concatenate([[0], np.cumsum(np.diff(begins) * whole)]), end[kept]))
    (a, a_begins, a_end), (b, b_begins, b_end) = out
    return a, a_begins, np.isin(a_end, b_end, assume_unique=True), b, b_begins, np.isin(b_end, a_end, assume_unique=True)


@lru_cache(maxsize=1)
def _written(size: int) -> np.ndarray:
    """Every id followed by a comma, by the sign after the first tokenizer's part, and by that after the second's."""
    return np.array([f"{i}{sign}".encode() for i in range(size) for sign in ",|;"], object)


def group_digests(a, a_begins, a_last, b, b_begins, b_last) -> list[str]:
    """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    # the second tokenizer's part of a group comes after the first one's
    groups_before = lambda last: np.cumsum(last) - last
    a_at = np.arange(len(a)) + np.concatenate([[0], np.flatnonzero(b_last) + 1])[groups_before(a_last)]
    b_at = np.arange(len(b)) + (np.flatnonzero(a_last) + 1)[groups_before(b_last)]
    order = np.empty(len(a) + len(b), np.int64)
    order[a_at], order[b_at] = 3 * a + a_last, 3 * b + 2 * b_last
    written, begins = _written(1 << int(max(a.max(initial=1), b.max(initial=1))).bit_length()), a_begins + b_begins
    digests = []
    for start, stop in zip(begins[:-1], begins[1:]):
        digests.append(hashlib.sha256(b"".join(written[order[start:stop]])[:-1]).hexdigest() if stop > start else "")
    return digests


def bitmaps(pair: np.ndarray, place: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """One set of places below ``width`` for each distinct pair (rows sorted by
    both): the pairs, which sets are dense, and the sets. A dense set is a
    bitmap, any other a list of two-byte numbers, whichever is shorter."""
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(pair)))
    row_bytes = -(-width // 8)
    dense = 2 * count > row_bytes
    in_dense = np.repeat(dense, count)
    marked = np.zeros((int(dense.sum()), 8 * row_bytes), bool)
    marked[np.repeat(np.arange(len(marked)), count[dense]), place[in_dense]] = True
    data = np.concatenate([np.packbits(marked, axis=1, bitorder="little").ravel(), place[~in_dense].astype("<u2").view(np.uint8)])
    size = np.where(dense, row_bytes, 2 * count)
    order = np.argsort(~dense, kind="stable")
    start = np.empty(len(size), np.int64)
    start[order] = np.cumsum(size[order]) - size[order]
    return pair[first], dense, bt.as_strings(bt.take_spans(data, start, start + size), np.concatenate([[0], np.cumsum(size)]), pa.binary())


def places(dense: bool, bits: bytes) -> np.ndarray:
    """The places in a set made by ``bitmaps``."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) if dense else np.frombuffer(bits, "<u2")


def pair_planes(a: np.ndarray, b: np.ndarray, place: np.ndarray, width: int) -> pa.Array:
    """The bitmaps of all linked pairs. Plane -1 has the documents with a pair,
    plane ``k`` those whose number of further links has the binary digit ``k``."""
    key, count = np.unique((a << 40) | (b << 16) | place, return_counts=True)
    parts, more = [(-1, np.ones(len(key), bool))], count - 1
    parts += [(k, (more >> k & 1).astype(bool)) for k in range(int(more.max(initial=0)).bit_length())]
    out = []
    for plane, chosen in parts:
        pair, dense, bits = bitmaps(key[chosen] >> 16, key[chosen] & 0xFFFF, width)
        columns = [pa.array(pair >> 24, pa.int32()), pa.array(pair & 0xFFFFFF, pa.int32()), pa.array(np.full(len(pair), plane), pa.int32()), pa.array(dense), bits]
        out.append(pa.StructArray.from_arrays(columns, ["a", "b", "plane", "dense", "bits"]))
    return pa.concat_arrays(out)


def _segments(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_DOCUMENTS):
                for rows, data, offsets in bt.text_blocks(batch.slice(at, SEGMENT_DOCUMENTS)):
                    found = aligned_tokens(first, second, data, offsets)
                    a, a_begins, a_last, b, b_begins, b_last = found
                    place = bt.owners(a_begins)[a_last].astype(np.int64)
                    planes = pair_planes(a[a_last], b[b_last], place, len(rows))
                    counts = [np.diff(a_begins), np.diff(b_begins), np.bincount(place, minlength=len(rows))]
                    columns = [rows.column("doc"), *(pa.array(c, pa.int64()) for c in counts), pa.array(group_digests(*found), pa.string())]
                    docs = pa.StructArray.from_arrays(columns, ["doc", "n_a", "n_b", "n_groups", "groups_sha256"])
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (docs, planes)]
                    yield pa.RecordBatch.from_arrays([pa.array([segment]), *lists], ["segment", "documents", "planes"])
                    segment += 1

    return run


def pair_index(docs: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the inverted index of linked token pairs: one row per segment with
    its ``documents`` in order and the ``planes`` of its pairs.

    ``first`` is a byte-pair rank file, ``second`` a sentence-piece model. Both
    see a text with a space before it. Null and empty texts have no tokens, nor
    have texts that a tokenizer doesn't give back as they were.
    """
    base = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    paths = first or tokens.default_vocabulary(), second or pieces.default_vocabulary()
    index = base.mapInArrow(_segments(*paths), f"segment long, documents {DOCUMENTS}, planes {PLANES}")
    return materialize(index, work_dir(docs.sparkSession, "pair-index"))


def pair_counts(index: DataFrame) -> DataFrame:
    """In how many documents (``n_docs``) and links (``n_links``) of the corpus
    each pair of tokens ``a``, ``b`` meets."""
    ones = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(F.length("bits") / 2).cast("long")
    has = F.col("plane") == -1
    return (
        index.select(F.inline("planes"))
        .groupBy("a", "b")
        .agg(F.sum(F.when(has, ones)).alias("n_docs"), F.sum(F.when(has, ones).otherwise(ones * F.expr("shiftleft(1L, plane)"))).alias("n_links"))
    )


SCORES = "segment long, place int, n_best long, count_sum long"


def _document_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document of a segment, its links to a best partner and the sum of its links' counts."""
    for batch in bt.whole_groups(batches, "segment", 1):
        segments = np.asarray(batch.column("segment"))
        cuts = np.flatnonzero(np.append(True, segments[1:] != segments[:-1]))
        for start, stop in zip(cuts, np.append(cuts[1:], len(segments))):
            rows = batch.slice(start, stop - start)
            found = [places(d, b) for d, b in zip(rows.column("dense").to_pylist(), rows.column("bits").to_pylist())]
            place = np.concatenate(found).astype(np.int64)
            sizes = [len(f) for f in found]
            best, total = np.zeros(place.max() + 1, np.int64), np.zeros(place.max() + 1, np.int64)
            np.add.at(best, place, np.repeat(np.asarray(rows.column("best")), sizes))
            np.add.at(total, place, np.repeat(np.asarray(rows.column("total")), sizes))
            at = np.flatnonzero(total)
            columns = [np.full(len(at), segments[start]), at.astype(np.int32), best[at], total[at]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["segment", "place", "n_best", "count_sum"])


def align_documents(docs: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common
    its links are in the corpus.

    Returns one row per document: ``doc`` (the id), ``n_a`` and ``n_b`` (its
    tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the token of
    ``first`` that the one of ``second`` meets most often, ties included),
    ``count_sum`` (the corpus-wide counts of its links added up) and
    ``groups_sha256``. Documents without tokens have zeros and an empty digest.
    Ids may repeat or be null. Other columns are ignored.
    """
    index = pair_index(docs, first, second, id_col, text_col)
    counts = materialize(pair_counts(index), work_dir(docs.sparkSession, "pair-counts"))
    # one row for each token of the second vocabulary
    highest = counts.groupBy("b").agg(F.max("n_links").alias("highest"))
    counted = counts.join(F.broadcast(highest), "b").select("a", "b", "n_links", (F.col("n_links") == F.col("highest")).alias("best"))
    times = F.expr("shiftleft(1L, greatest(plane, 0))")
    scored = (
        index.select("segment", F.inline("planes"))
        .join(counted, ["a", "b"])
        .select("segment", "dense", "bits", (times * F.col("best").cast("long")).alias("best"), (times * F.col("n_links")).alias("total"))
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(_document_scores, SCORES)
    )
    listed = index.select("segment", F.posexplode("documents").alias("place", "document")).select("segment", "place", "document.*")
    return (
        listed.join(scored, ["segment", "place"], "left")
        .fillna(0, ["n_best", "count_sum"])
        .select("doc", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
    )


def alignment_table(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of every document's tokens."""
    return align_documents(read_table(spark, root, "documents")).withColumnRenamed("doc", "doc_id")
