"""Current season stores: the newest delivery of each game.

Play-by-play and line-up rows arrive per game, and a game may be delivered
again with corrections; the later delivery supersedes the earlier one in
full, even where the earlier one holds events the later one lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.operators import LINEUP_COUNTS, SLOT_COLUMNS, latest_delivery

PBP_COLUMNS = [
    "game_id", "event_id", "league", "season", "loaded_at", "date", "period", "game_time_s",
    "home_team", "away_team", "event_type", "event_team_home", "shooter_id", "x_coord",
    "y_coord", "shot_type", "description",
]
LINEUP_COLUMNS = ["game_id", "game_time_s", "league", "loaded_at", *SLOT_COLUMNS, *LINEUP_COUNTS]


def season_store(pbp_events: DataFrame) -> DataFrame:
    """Every row of each game's newest play-by-play delivery, columns unchanged."""
    return latest_delivery(pbp_events).select(*PBP_COLUMNS)


def lineup_store(lineups: DataFrame) -> DataFrame:
    """Every line-up row of each game's newest delivery; repeated and
    conflicting rows for one second stay as delivered."""
    return latest_delivery(lineups).select(*LINEUP_COLUMNS)


def lineup_duplicates(lineup_rows: DataFrame) -> DataFrame:
    """Game seconds with two or more line-up rows, which multiply joined shots.

    ``n_distinct`` counts distinct line-ups over the twelve slots, with an
    empty slot (0 or NULL) counted as one value. The rows are dealt out by
    second first, so that a task counts its own seconds only and does not keep
    a table of all line-ups that it has read.
    """
    slots = F.struct(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in SLOT_COLUMNS])
    return (
        lineup_rows.repartition("game_id", "game_time_s").groupBy("game_id", "game_time_s")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(slots).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
        .select("game_id", "game_time_s", "n_rows", "n_distinct")
    )


SEASON_STORE_SQL = """
SELECT * EXCLUDE (newest) FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY game_id) AS newest FROM pbp_events
) WHERE loaded_at = newest
"""

LINEUP_STORE_SQL = """
SELECT game_id, game_time_s, league, loaded_at,
       home_on_ice_1, home_on_ice_2, home_on_ice_3, home_on_ice_4, home_on_ice_5, home_on_ice_6,
       away_on_ice_1, away_on_ice_2, away_on_ice_3, away_on_ice_4, away_on_ice_5, away_on_ice_6,
       home_skaters_oi, home_goalies_oi, away_skaters_oi, away_goalies_oi
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY game_id) AS newest FROM lineups)
WHERE loaded_at = newest
"""

LINEUP_DUPLICATES_SQL = f"""
WITH lineup_store AS ({LINEUP_STORE_SQL})
SELECT game_id, game_time_s, count(*)::BIGINT AS n_rows,
       count(DISTINCT [coalesce(home_on_ice_1, 0), coalesce(home_on_ice_2, 0), coalesce(home_on_ice_3, 0),
                       coalesce(home_on_ice_4, 0), coalesce(home_on_ice_5, 0), coalesce(home_on_ice_6, 0),
                       coalesce(away_on_ice_1, 0), coalesce(away_on_ice_2, 0), coalesce(away_on_ice_3, 0),
                       coalesce(away_on_ice_4, 0), coalesce(away_on_ice_5, 0), coalesce(away_on_ice_6, 0)])::BIGINT
         AS n_distinct
FROM lineup_store
GROUP BY game_id, game_time_s
HAVING count(*) >= 2
"""
