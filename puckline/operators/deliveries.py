"""Latest-delivery selection for per-game data that arrives more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def superseded_before(df: DataFrame, game_key: str = "game_id", version: str = "loaded_at") -> DataFrame:
    """One row for each game delivered more than once, with ``newest``: what is
    older does not count."""
    return (
        df.groupBy(F.col(game_key).alias("again"))
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .where("oldest < newest")
        .drop("oldest")
    )


def latest_delivery(df: DataFrame, game_key: str = "game_id", version: str = "loaded_at") -> DataFrame:
    """Keep every row of each game's newest delivery, repeated rows included.

    A delivery is the set of a game's rows sharing one ``version`` value.
    The newest version per game is a plain aggregate, so map-side partial
    aggregation reduces even a game holding a large share of all rows to one
    row per task before anything is shuffled. Only games delivered again can
    lose rows. Their list is a small fraction of the rows and is broadcast,
    so the rows themselves are never shuffled.
    """
    again = F.broadcast(superseded_before(df, game_key, version))
    older = (F.col(game_key) == F.col("again")) & (F.col(version) < F.col("newest"))
    return df.where(F.col(game_key).isNotNull() & F.col(version).isNotNull()).join(again, older, "left_anti")
