"""Per-group ranking with the tie rule of the published reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(
    df: DataFrame,
    ranks: dict[str, str],
    group: Sequence[str] = ("league", "position"),
    tiebreak: Sequence[str] = ("source_row", "skater_id"),
) -> DataFrame:
    """Add ``{rank_name: metric}`` columns numbered 1..n within ``group``.

    High values rank first, NULL metrics rank last, and equal values go to
    the earlier row by ``tiebreak``: a permutation of 1..n per group, never
    shared ranks. All ranks over one grouping share one exchange.
    """
    order_tail = [F.col(c).asc_nulls_last() for c in tiebreak]
    out = df
    for name, metric in ranks.items():
        w = Window.partitionBy(*group).orderBy(F.col(metric).desc_nulls_last(), *order_tail)
        out = out.withColumn(name, F.row_number().over(w).cast("bigint"))
    return out
