"""Find benchmark passages inside training documents by winnowing.

Of every window of words, training and test texts keep the word span with the
smallest hash. Equal windows keep the same span, so joining the kept spans
finds every shared window. Each hit is then extended: the words around it are
compared one by one. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.llm.columns import LOWER, UPPER, gram, let, quoted, words
from puckline.sources.tables import read_table

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
BROADCAST_ROWS = 1_000_000
"""Test fingerprints (16 bytes each) up to which they are sent to every task; more are joined by a shuffle."""


def plain_words(text: Column) -> Column:
    """Words of letters and digits, with A-Z in lower case; none for null."""
    return F.coalesce(words(F.translate(text, UPPER, LOWER), SEPARATOR), F.array().cast("array<string>"))


def fingerprints(all_words: Column, window: int) -> Column:
    """The span kept for each window: its hash in the upper, its place in the lower 32 bits."""
    length = min(GRAM, window)

    def spans(w: Column) -> Column:
        return F.transform(w, lambda x, i: F.shiftleft(gram(w, x, i, length), 32).bitwiseOR(i.cast("long")))

    def smallest(s: Column) -> Column:
        count = F.greatest(F.size(s) - (window - 1), F.lit(0))
        if window == length:
            return F.slice(s, F.lit(1), count)
        return F.array_distinct(
            F.transform(F.slice(s, F.lit(1), count), lambda x, i: F.least(x, *[F.get(s, i + j) for j in range(1, window - length + 1)]))
        )

    return let(all_words, lambda w: let(spans(w), smallest))


def _place(span: str) -> Column:
    return F.col(span).bitwiseAND(F.lit(2**32 - 1)).cast("int")


def _hit_words(all_words: Column, hit: Column) -> Column:
    """Places of the document's words inside windows of one test text that is
    laid against the document at ``hit.shift``."""

    def places(same: Column) -> Column:
        begins = F.filter(
            F.sequence(F.lit(0), F.size(same) - hit.window),
            lambda j: F.forall(F.slice(same, j + 1, hit.window), lambda x: x),
        )
        return F.flatten(F.transform(begins, lambda j: F.sequence(hit.shift + j, hit.shift + j + hit.window - 1)))

    return let(F.transform(hit.words, lambda w, j: F.coalesce(F.get(all_words, hit.shift + j) == w, F.lit(False))), places)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", window: int = 10, carry: bool = False
) -> DataFrame:
    """The benchmark windows that each document contains.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window, one without words is none. Returns ``doc`` (the id),
    ``mark`` (a checksum of the text), ``n_words``, ``hit_words`` (places of
    the words inside any occurrence of a window, from 0) and ``items`` (ids of the items with such
    windows, as strings in order). Null texts have no words. Items without an
    id are ignored; repeated items count once. Documents may share an id or
    have none. Other columns are ignored, unless ``carry`` asks for the whole
    input row in ``row``.
    """
    items = (
        benchmark.filter(F.col(item_col).isNotNull())
        .select(F.col(item_col).cast("string").alias("item"), plain_words(F.col(text_col)).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("window", F.least(F.size("words"), F.lit(window)))
    )
    base = docs.select(F.col(id_col).alias("doc"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))
    found = None
    # at most ``window`` different lengths; nearly always one
    for row in items.select("window").distinct().sort("window").collect():
        marks = items.filter(F.col("window") == row.window).select(
            "item", "words", "window", F.explode(fingerprints(F.col("words"), row.window)).alias("mine")
        )
        marks = marks.select(F.shiftright("mine", 32).cast("int").alias("hash"), _place("mine").alias("begin"), "item", "words", "window")
        own = base.select("doc", "mark", F.explode(fingerprints(plain_words(F.col("text")), row.window)).alias("span"))
        own = own.select("doc", "mark", F.shiftright("span", 32).cast("int").alias("hash"), _place("span").alias("place"))
        few = marks.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
        hits = (
            own.join(F.broadcast(marks.select("hash", "begin", "item")) if few else marks.select("hash", "begin", "item"), "hash")
            .select("doc", "mark", "item", F.lit(row.window).alias("window"), (F.col("place") - F.col("begin")).alias("shift"))
            .distinct()
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = base.select("doc", "mark", F.lit("").alias("item"), F.lit(1).alias("window"), F.lit(0).alias("shift")).limit(0)
    per_document = (
        found.join(items.select("item", "window", "words"), ["item", "window"])
        .groupBy("doc", "mark")
        .agg(F.collect_list(F.struct("item", "window", "shift", "words")).alias("hits"))
    )
    same = F.col("a.doc").eqNullSafe(F.col("b.doc")) & (F.col("a.mark") == F.col("b.mark"))
    checked = F.filter(
        F.transform("hits", lambda h: F.struct(h.item.alias("item"), _hit_words(F.col("w"), h).alias("places"))), lambda h: F.size(h.places) > 0
    )
    kept = ["doc", "mark"]
    if carry:
        row = F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row")
        base = docs.select(F.col(id_col).alias("doc"), F.hash(text_col).alias("mark"), row)
        kept.append("row")
    text = F.col(f"a.row.{text_col}") if carry else F.col("a.text")
    return (
        base.alias("a")
        .join(per_document.alias("b"), same, "left")
        .select(*(f"a.{c}" for c in kept), "b.hits", plain_words(text).alias("w"))
        .select(*kept, F.size("w").alias("n_words"), F.when(F.col("hits").isNotNull(), checked).alias("found"))
        .select(
            *kept,
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce(F.array_distinct(F.flatten(F.col("found.places"))), F.array().cast("array<int>")).alias("hit_words"),
            F.coalesce(F.array_sort(F.array_distinct(F.col("found.item"))), F.array().cast("array<string>")).alias("items"),
        )
    )


def contamination_table(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    out = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.size("hit_words").cast("long")
    return out.select(
        F.col("doc").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
