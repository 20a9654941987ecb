"""Numbering rows within a group in a fixed order, without sorting a whole
group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Rows per block of the order column: a block is numbered by one window
# partition, so this bounds what any task sorts for a group of any size.
DEFAULT_BLOCK = 1024


def number_within_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    name: str = "seq",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the rows of each ``group`` numbered 1..n by ``order``.

    The first ``order`` column must be integral; rows equal in every column
    take consecutive numbers, and other ties are broken by the remaining
    columns so the numbering is the same on every run.

    The work is split so that neither a large group nor many copies of one
    row meet in a single task:

    * copies are counted by an aggregate, which collapses them map-side;
    * the distinct rows are cut into blocks of ``block`` values of the first
      order column; a window numbers rows inside each (group, block);
    * block sizes, counted from these two columns alone, are summed per group
      into block offsets: a table of one row per block, broadcast back when its
      estimated size allows;
    * each distinct row finally expands into its copies with consecutive
      numbers.
    """
    cols = df.columns
    lead = order[0]
    tail = [c for c in cols if c not in (group, *order)]
    in_block = F.floor(F.col(lead) / F.lit(block)).alias("__block")
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")).select("*", in_block)
    before_row = (
        Window.partitionBy(group, "__block")
        .orderBy(*[F.col(c).asc_nulls_first() for c in (*order, *tail)])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = distinct.withColumn("__local", F.coalesce(F.sum("__copies").over(before_row), F.lit(0)))
    before_block = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, in_block)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(group, "__block", F.coalesce(F.sum("__rows").over(before_block), F.lit(0)).alias("__offset"))
    )
    first = F.col("__offset") + F.col("__local") + F.lit(1)
    return (
        local.join(offsets, [group, "__block"], "inner")
        .select(*cols, F.explode(F.sequence(first, first + F.col("__copies") - F.lit(1))).alias(name))
        .withColumn(name, F.col(name).cast("bigint"))
    )
