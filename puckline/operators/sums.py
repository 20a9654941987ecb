"""Aggregates with explicit missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Fixed-point scale of exact sums: each value is rounded (half to even) to a
# multiple of 2**-45, about 3e-14, before it is added.
EXACT_SUM_SCALE = float(2**45)


def exact_sum(value) -> Column:
    """Sum of a double column that is the same for every partitioning.

    Floating-point addition depends on order, so a distributed ``sum`` can
    differ in the last bits between runs and flip near-tied ranks. Each value
    is turned into an integer count of 2**-45 steps and the integers are
    added in a decimal, which is exact in any order, stays on the fast
    long-backed path while the total is below 10**18 steps (about 28,000),
    and cannot overflow. The total is returned as a double.
    """
    v = F.col(value) if isinstance(value, str) else value
    steps = F.rint(v * F.lit(EXACT_SUM_SCALE)).cast("long").cast("decimal(20,0)")
    return F.sum(steps).cast("double") / F.lit(EXACT_SUM_SCALE)


def strict_sum(value, condition: Column | None = None) -> Column:
    """Sum that is NULL as soon as one contributing value is NULL.

    Spark's ``sum`` skips NULLs; a total over games where one side never shot
    must instead stay unknown. ``condition`` restricts the contributing rows;
    with no contributing rows the result is NULL as well.
    """
    v = F.col(value) if isinstance(value, str) else value
    if condition is None:
        n_rows = F.count(F.lit(1))
        n_known = F.count(v)
        total = exact_sum(v)
    else:
        n_rows = F.count(F.when(condition, F.lit(1)))
        n_known = F.count(F.when(condition, v))
        total = exact_sum(F.when(condition, v))
    return F.when(n_known == n_rows, total)
