"""Scored shots: the round trip to the caller's model and the shared shot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.operators import LINEUP_COUNTS, SLOT_COLUMNS, join_within_games, latest_delivery, number_within_group
from puckline.plans.store import LINEUP_STORE_SQL, SEASON_STORE_SQL

SCORED_COLUMNS = [
    "game_id", "event_id", "league", "date", "home_team", "away_team", "game_time_s",
    "event_team_home", "shooter_id", "xg",
]
SHOT_FACT_COLUMNS = [*SCORED_COLUMNS, "multiplier", "xg_adj", *SLOT_COLUMNS, *LINEUP_COUNTS]


KEYED_BY = ["game_id", "event_id", "game_time_s"]
SECONDS_BITS = 11
"""Line-ups travel in runs of 2,048 seconds, about half a game."""


def keyed_events(store: DataFrame) -> DataFrame:
    """Store rows with the round-trip key: ``key_game`` is the game and
    ``key_seq`` numbers the game's rows 1..n by ``event_id`` then
    ``game_time_s``, repeated rows taking consecutive numbers."""
    return number_within_group(store, "game_id", ["event_id", "game_time_s"], "key_seq").withColumn(
        "key_game", F.col("game_id")
    )


def event_key(store: DataFrame) -> DataFrame:
    """A key unique within the store for each row, repeated rows included."""
    return keyed_events(store.select(*KEYED_BY)).select(
        "key_game", "key_seq", "event_id", "game_time_s"
    )


def positive_scores(scores: DataFrame) -> DataFrame:
    return scores.where((F.col("xg") > 0) & ~F.isnan("xg")).select("game_id", "event_id", "xg")


def score_deliveries(deliveries: DataFrame, scores: DataFrame, *extra: str) -> DataFrame:
    """``attach_scores`` for each game's newest delivery, straight from all
    deliveries."""
    return attach_scores(latest_delivery(deliveries), scores, *extra)


def attach_scores(store: DataFrame, scores: DataFrame, *extra: str) -> DataFrame:
    """Store rows whose event has a positive goal probability, with ``xg`` and
    any ``extra`` columns of the store.

    NULL, NaN, zero and missing scores drop the event; the filter on ``xg`` is
    pushed into the score scan before the join. Events and scores both grow
    with the games, so they are merged and neither is sent whole to every task.
    """
    events = store.select(*[c for c in SCORED_COLUMNS if c != "xg"], *extra)
    return join_within_games(events, positive_scores(scores), "event_id").select(*SCORED_COLUMNS, *extra)


def shooter_multiplier(scored: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Attach ``multiplier``: the shooter's adjustment, 1 when the shooter is
    NULL, has no row, or the value is missing. The adjustments, one short row
    per shooter, are broadcast: shots are not shuffled by shooter."""
    m = multipliers.select(
        F.col("shooter_id").alias("__mult_shooter"),
        F.col("xg_adjustment_500").alias("__mult"),
    )
    joined = scored.join(F.broadcast(m), scored["shooter_id"] == m["__mult_shooter"], "left")
    return joined.withColumn(
        "multiplier", F.coalesce(F.nanvl(F.col("__mult"), F.lit(None).cast("double")), F.lit(1.0))
    ).drop("__mult_shooter", "__mult")


def shot_facts(
    scored: DataFrame, lineup_rows: DataFrame, multipliers: DataFrame, *extra: str, all_deliveries: bool = False
) -> DataFrame:
    """Scored shots with the line-up at their exact game second, ``xg_adj`` and
    any ``extra`` columns of ``scored``.

    Each matching line-up row yields one output row (two rows for one second
    duplicate the shot); a shot without a line-up keeps NULL slots and counts.
    With ``all_deliveries``, ``lineup_rows`` has every delivery and each game's
    newest counts.
    """
    if all_deliveries:
        lineup_rows = latest_delivery(lineup_rows)
    lineup = lineup_rows.select("game_id", "game_time_s", *SLOT_COLUMNS, *LINEUP_COUNTS)
    # both sides grow with the games: merged, as neither fits in every task
    with_lineup = join_within_games(scored, lineup, "game_time_s", "left", SECONDS_BITS)
    return (
        shooter_multiplier(with_lineup, multipliers)
        .withColumn("xg_adj", F.col("xg") * F.col("multiplier"))
        .select(*SHOT_FACT_COLUMNS, *extra)
    )


def shots_without_lineup(scored: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Scored rows with no line-up row at their game second: they credit the
    shooter but no on-ice skater."""
    seconds = lineup_rows.select("game_id", "game_time_s").hint("merge")
    return scored.join(seconds, ["game_id", "game_time_s"], "left_anti").select(
        "game_id", "event_id", "league", "game_time_s", "shooter_id", "xg"
    )


STORES_CTE = f"season_store AS ({SEASON_STORE_SQL}), lineup_store AS ({LINEUP_STORE_SQL})"

EVENT_KEY_SQL = f"""
WITH {STORES_CTE}
SELECT game_id AS key_game,
       row_number() OVER (PARTITION BY game_id ORDER BY event_id, game_time_s)::BIGINT AS key_seq,
       event_id, game_time_s
FROM season_store
"""

SCORED_CTE = f"""{STORES_CTE},
scored AS (
  SELECT e.game_id, e.event_id, e.league, e.date, e.home_team, e.away_team, e.game_time_s,
         e.event_team_home, e.shooter_id, s.xg
  FROM season_store e JOIN shot_scores s ON e.game_id = s.game_id AND e.event_id = s.event_id
  WHERE s.xg > 0
)"""

ATTACH_SCORES_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored"

SHOT_FACTS_CTE = f"""{SCORED_CTE},
shot_facts AS (
  SELECT sc.*,
         CASE WHEN m.xg_adjustment_500 IS NULL OR isnan(m.xg_adjustment_500) THEN 1.0
              ELSE m.xg_adjustment_500 END AS multiplier,
         sc.xg * (CASE WHEN m.xg_adjustment_500 IS NULL OR isnan(m.xg_adjustment_500) THEN 1.0
                       ELSE m.xg_adjustment_500 END) AS xg_adj,
         l.home_on_ice_1, l.home_on_ice_2, l.home_on_ice_3, l.home_on_ice_4, l.home_on_ice_5, l.home_on_ice_6,
         l.away_on_ice_1, l.away_on_ice_2, l.away_on_ice_3, l.away_on_ice_4, l.away_on_ice_5, l.away_on_ice_6,
         l.home_skaters_oi, l.home_goalies_oi, l.away_skaters_oi, l.away_goalies_oi
  FROM scored sc
  LEFT JOIN lineup_store l ON sc.game_id = l.game_id AND sc.game_time_s = l.game_time_s
  LEFT JOIN shooter_multipliers m ON sc.shooter_id = m.shooter_id
)"""

SHOT_FACTS_SQL = f"WITH {SHOT_FACTS_CTE} SELECT * FROM shot_facts"

SHOTS_WITHOUT_LINEUP_SQL = f"""
WITH {SCORED_CTE}
SELECT game_id, event_id, league, game_time_s, shooter_id, xg
FROM scored sc
WHERE NOT EXISTS (SELECT 1 FROM lineup_store l
                  WHERE l.game_id = sc.game_id AND l.game_time_s = sc.game_time_s)
"""
