"""Remove passages that an earlier document already has.

Level-wise doubling. Windows of the wanted length are first compared by a
span of half their length. Only those whose span occurs in another document
are compared again at twice that length, until no candidates are left: at the
full length a window either is repeated or is not. Each level ships one row
for every run of neighbouring windows, so few rows are shuffled and no text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from puckline.llm import bytetext as bt
from puckline.llm.columns import quoted
from puckline.sources.tables import materialize, read_table, work_dir

RUNS = "anchor long, content long, doc long, mark int, start int, windows int"


def _runs(gram: int, window: int):
    """Runs of windows that share an anchor; at later levels only those in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                starts, stops, words = bt.word_spans(data, offsets)
                allowed = None
                if "open" in rows.schema.names:
                    row, spans = bt.list_parts(rows.column("open"))
                    start, windows = (np.asarray(x, np.int64) for x in spans.flatten())
                    allowed = bt.covered(words, row, start, start + windows)
                text, start, windows, anchor, content = bt.anchored_segments(
                    bt.word_codes(data, starts, stops), words, gram, window, allowed
                )
                keys = [rows.column(c).take(pa.array(text)) for c in ("doc", "mark")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bt.signed(anchor)), pa.array(bt.signed(content)), *keys, pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                    ["anchor", "content", "doc", "mark", "start", "windows"],
                )

    return run


def _kept(window: int, spacing: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bt.text_blocks(batch):
                starts, stops, words = bt.word_spans(data, offsets)
                row, spans = bt.list_parts(rows.column("repeated"))
                start, windows = (np.asarray(x, np.int64) for x in spans.flatten())
                gone = bt.covered(words, row, start, start + windows + window - 1)
                text = bt.owners(words)
                kept = ~gone
                if spacing:
                    # every kept word is taken with all white space up to the next word or the text's end
                    ahead = np.minimum(np.append(starts[1:], len(data)), offsets[1:][text])
                    lengths = (ahead - starts)[kept]
                    out = bt.take_spans(data, starts[kept], starts[kept] + lengths)
                    ends = np.cumsum(lengths)
                else:
                    # every kept word is taken with the byte after it, which becomes a space, but for each text's last
                    last = np.ones(int(kept.sum()), bool)
                    last[:-1] = text[kept][1:] != text[kept][:-1]
                    lengths = stops[kept] - starts[kept] + ~last
                    padded = np.append(data, np.uint8(0x20))
                    out = bt.take_spans(padded, starts[kept], starts[kept] + lengths)
                    ends = np.cumsum(lengths)
                    out[ends[~last] - 1] = 0x20
                at = np.concatenate([[0], ends])[np.searchsorted(text[kept], np.arange(len(rows) + 1))]
                removed = np.bincount(text[gone], minlength=len(rows))
                kept_as_is = [c for c in rows.schema.names if c not in ("text", "repeated")]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept_as_is), pa.array(np.diff(words)), pa.array(removed.astype(np.int64)), bt.as_strings(out, at)],
                    [*kept_as_is, "n_words", "n_removed", "kept_text"],
                )

    return run


def _per_document(runs: DataFrame, name: str) -> DataFrame:
    return runs.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "windows")).alias(name))


def keep_first_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, carry: bool = False, spacing: bool = False) -> DataFrame:
    """Each document without the words that an earlier document has in a
    window of ``window`` words.

    A word goes if a window over it also starts in a document with a smaller
    id. Windows are judged on the texts as given. Words are separated by ASCII
    white space; kept words are joined by one space or, with ``spacing``, by the
    white space that followed them.

    Returns one row per document: ``doc`` (its id), ``mark`` (a checksum of
    its text), ``n_words``, ``n_removed``, ``kept_text``. Null and empty texts
    have no words. Documents that share an id aren't compared with each other.
    Documents without an id stay whole and no other document is compared with
    them. Other columns are ignored, unless ``carry`` asks for the whole input row
    in ``row``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "substring-dedup")
    base = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))
    source, gram, resolved = base.filter("doc is not null"), max(window // 2, 1), []
    while True:
        runs = source.mapInArrow(_runs(gram, window), RUNS)
        # written first: Spark can split a join's hot keys only if no aggregate stands between shuffle and join
        groups = materialize(
            runs.groupBy("anchor")
            .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("content") == F.max("content")).alias("same"))
            .filter("first < last"),
            f"{folder}/{gram}-anchors",
        )
        found = materialize(runs.join(groups, "anchor"), f"{folder}/{gram}")
        resolved.append(found.filter("same and doc > first").select("doc", "mark", "start", "windows"))
        if gram == window:
            break
        source = base.join(_per_document(found.filter("not same"), "open"), ["doc", "mark"])
        gram = min(2 * gram, window)
    repeated = resolved[0]
    for more in resolved[1:]:
        repeated = repeated.unionByName(more)
    schema = StructType.fromDDL("doc long, mark int, n_words long, n_removed long, kept_text string")
    if carry:
        row = F.struct(*(F.col(quoted(c)) for c in docs.columns))
        base = docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"), row.alias("row"))
        schema = StructType([*schema[:2], StructField("row", docs.schema), *schema[2:]])
    return base.join(_per_document(repeated, "repeated"), ["doc", "mark"], "left").mapInArrow(_kept(window, spacing), schema)


def first_occurrence_table(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of the rest."""
    out = keep_first_occurrences(read_table(spark, root, "documents"))
    return out.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
