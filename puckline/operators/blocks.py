"""Joins and distinct rows inside games that keep neighbouring rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_BITS = 7
"""Events travel in runs of 128 event IDs, about a third of a game."""


def once_within_games(rows: DataFrame, number: str, bits: int = EVENT_BITS) -> DataFrame:
    """One of the ``rows`` for each ``game_id`` and ``number``, dealt to tasks in
    runs as in ``join_within_games``."""
    dealt = rows.withColumn("__run", F.shiftright(number, bits)).repartition("game_id", "__run")
    return dealt.dropDuplicates(["game_id", "__run", number]).drop("__run")


def join_within_games(rows: DataFrame, others: DataFrame, number: str, how: str = "inner", bits: int = EVENT_BITS) -> DataFrame:
    """``rows`` merged with ``others`` on ``game_id`` and the whole number in
    ``number``, both kept from ``rows``.

    Rows are dealt to tasks by their game and by runs of ``2**bits`` numbers, not
    by each number. What stands next to each other in a game is much alike (teams,
    date, skaters on the ice), so it takes less room in the shuffle when it travels
    together, and a large game is still spread over many tasks. The number
    itself is compared inside a run; as a range, since Spark would deal rows out
    by every column that is compared for equality.
    """
    run = F.shiftright(number, bits)
    own = rows.withColumn("__run", run).alias("own")
    other = others.withColumn("__run", run).alias("other").hint("merge")
    same = (
        (F.col("own.game_id") == F.col("other.game_id"))
        & (F.col("own.__run") == F.col("other.__run"))
        & F.col(f"own.{number}").between(F.col(f"other.{number}"), F.col(f"other.{number}"))
    )
    return own.join(other, same, how).drop(*(F.col(f"other.{c}") for c in ("game_id", number, "__run"))).drop("__run")
