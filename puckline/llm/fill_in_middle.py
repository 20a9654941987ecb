"""Rearrange documents so that a model learns to fill in their middle.

Cuts fall between lines. Where the k-th line ends is looked up in a learned
index: straight segments are fitted to all line ends so that none is further
off than ``ERROR`` bytes. A cut's place is predicted by its segment and made
exact by the stored difference, one byte for each line instead of eight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.sources.tables import read_table

ERROR = 127
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


class RankIndex(NamedTuple):
    """Where the first ``k`` units of a text end, for every ``k``."""

    first: np.ndarray
    """The first ``k`` of each segment."""
    start: np.ndarray
    slope: np.ndarray
    residual: np.ndarray
    """What the prediction lacks, one signed byte for each ``k``."""

    def offset(self, k: int) -> int:
        segment = int(np.searchsorted(self.first, k, "right")) - 1
        return int(self._predicted(segment, k)) + int(self.residual[k])

    def _predicted(self, segment, k):
        return self.start[segment] + np.rint(self.slope[segment] * (k - self.first[segment])).astype(np.int64)


def fit_index(offsets: np.ndarray, error: int = ERROR) -> RankIndex:
    """Fit the fewest segments, from the left, whose lines pass all ``offsets``
    (ascending) within ``error``, at most 127."""
    first, start, slope = [], [], []
    at, ahead = 0, 64
    while at < len(offsets):
        # slopes from the first point that stay within the error of all points so far
        rise = (offsets[at + 1 : at + 1 + ahead] - offsets[at]).astype(np.float64)
        run = np.arange(1, len(rise) + 1)
        most = np.minimum.accumulate((rise + error - 1) / run)
        least = np.maximum.accumulate((rise - error + 1) / run)
        good = int(np.searchsorted(least > most, True))
        if good == ahead and at + 1 + ahead < len(offsets):
            ahead *= 2
            continue
        first.append(at)
        start.append(int(offsets[at]))
        slope.append((most[good - 1] + least[good - 1]) / 2 if good else 0.0)
        at, ahead = at + 1 + good, 64
    index = RankIndex(np.array(first, np.int64), np.array(start, np.int64), np.array(slope), np.zeros(0, np.int8))
    ranks = np.arange(len(offsets))
    segment = np.searchsorted(index.first, ranks, "right") - 1
    return index._replace(residual=(offsets - index._predicted(segment, ranks)).astype(np.int8))


def line_ends(text: bytes) -> np.ndarray:
    """0 and the end of every line; the last one may lack its line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    last = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def draws(doc: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, doc: int | None, seed: int, percent: int, spm_percent: int) -> tuple[int, str, bytes, bytes, str]:
    """Lines of a text, its form, its first two parts and the rearranged text."""
    index = fit_index(line_ends(text))
    n = len(index.residual) - 1
    one, two, chosen, kind = draws(doc, seed)
    whole = text.decode()
    if not text or any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= percent:
        return n, PLAIN, b"", b"", whole
    low, high = (index.offset(k) for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    p, m, s = prefix.decode(), middle.decode(), suffix.decode()
    if kind % 100 < spm_percent:
        return n, SPM, prefix, middle, f"{SUFFIX}{s}{PREFIX}{p}{MIDDLE}{m}"
    return n, PSM, prefix, middle, f"{PREFIX}{p}{SUFFIX}{s}{MIDDLE}{m}"


def restore(output: str, form: str) -> str:
    """The text that was rearranged to ``output``."""
    if form == PLAIN:
        return output
    marks = (SUFFIX, PREFIX) if form == SPM else (PREFIX, SUFFIX)
    first, rest = output.removeprefix(marks[0]).split(marks[1], 1)
    second, middle = rest.split(MIDDLE, 1)
    return second + middle + first if form == SPM else first + middle + second


def _characters(text: bytes) -> int:
    return len(text.decode())


def _rearranged(seed: int, percent: int, spm_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a few rows at a time, since texts may be very long
            for at in range(0, batch.num_rows, 64):
                docs = batch.column("doc").slice(at, 64)
                found = [
                    rearrange((text or "").encode(), doc, seed, percent, spm_percent)
                    for doc, text in zip(docs.to_pylist(), batch.column("text").slice(at, 64).to_pylist())
                ]
                n, form, prefix, middle, output = zip(*found)
                sizes = [[None if f == PLAIN else _characters(p) for f, p in zip(form, part)] for part in (prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(n, pa.int64()), pa.array(form), *(pa.array(s, pa.int64()) for s in sizes), pa.array(output)],
                    ["doc", "n_lines", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut texts into prefix, middle and suffix and put the middle last.

    ``percent`` of the texts are cut, at two lines chosen by the seed and the
    id; ``spm_percent`` of these have the suffix first. The others stay as they
    are (form ``plain``), as do empty texts and those that hold a mark.

    Returns one row per text: ``doc`` (the id), ``n_lines``, ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``, from
    which ``restore`` makes the text again. A null text is empty. Ids may
    repeat; rows without one are all cut by the same numbers. Other columns are
    ignored.
    """
    base = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return base.mapInArrow(
        _rearranged(seed, percent, spm_percent),
        "doc long, n_lines long, form string, prefix_chars long, middle_chars long, output string",
    )


def middle_table(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged, and restored from what came out."""
    out = fill_in_middle(read_table(spark, root, "documents"))
    restored = F.udf(restore, "string", useArrow=True)
    return out.select(
        F.col("doc").alias("doc_id"), F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
