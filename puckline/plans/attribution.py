"""Crediting shots to shooters and to the skaters on the ice for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.operators import exact_sum, shooting_side_slots
from puckline.plans.shots import SHOT_FACTS_CTE


def individual_xg(shots: DataFrame) -> DataFrame:
    """Each shooter's season xG, with the multiplier applied to the sum.

    NULL shooters form one row. A shot duplicated by two line-up rows counts
    twice. Every row of a shooter carries the same multiplier, so it is
    carried through the aggregate instead of joined again.
    """
    return (
        shots.groupBy("shooter_id")
        .agg(exact_sum("xg").alias("i_xg_raw"), F.max("multiplier").alias("xg_adjustment_500"))
        .withColumn("xg_adjustment_500", F.coalesce("xg_adjustment_500", F.lit(1.0)))
        .withColumn("i_xg_adjusted", F.col("i_xg_raw") * F.col("xg_adjustment_500"))
        .select("shooter_id", "xg_adjustment_500", "i_xg_raw", "i_xg_adjusted")
    )


def on_ice_credits(shots: DataFrame, *measures: str) -> DataFrame:
    """One row per shot row and credited skater: the shooting side's filled
    slots, repeats kept. The slot array is built and exploded in one
    projection, so the six-fold row growth is aggregated straight away."""
    return shots.select(
        "game_id",
        F.explode(shooting_side_slots()).alias("skater_id"),
        *measures,
    )


def on_ice_xg(shots: DataFrame) -> DataFrame:
    """Every shot credited in full to each skater on the ice for the shooting
    side, at all strengths, with the shooter's multiplier per shot."""
    return (
        on_ice_credits(shots, "xg", "xg_adj")
        .groupBy("skater_id")
        .agg(exact_sum("xg").alias("oi_xg_raw"), exact_sum("xg_adj").alias("oi_xg_adjusted"))
    )


def skater_game_xg(shots: DataFrame) -> DataFrame:
    """Per skater and game: adjusted xG shot by the skater and adjusted xG of
    the skater's side while on the ice.

    Each shot row becomes one shooter credit plus one credit per filled slot,
    so both measures come from a single explode and a single aggregate.
    """
    xg_adj = F.col("xg_adj")
    zero = F.lit(0.0)
    shooter = F.array(F.struct(F.col("shooter_id").alias("skater_id"), xg_adj.alias("i"), zero.alias("oi")))
    shooter = F.when(F.col("shooter_id").isNotNull(), shooter).otherwise(F.array().cast(shooter_type()))
    slots = F.transform(
        shooting_side_slots(), lambda s: F.struct(s.alias("skater_id"), zero.alias("i"), xg_adj.alias("oi"))
    )
    return (
        shots.select("game_id", F.inline(F.concat(shooter, slots)))
        .groupBy("skater_id", "game_id")
        .agg(exact_sum("i").alias("i_xg_adjusted"), exact_sum("oi").alias("oi_xg_adjusted"))
    )


def shooter_type() -> str:
    return "array<struct<skater_id:bigint,i:double,oi:double>>"


INDIVIDUAL_XG_BODY = """
SELECT shooter_id, coalesce(max(multiplier), 1.0) AS xg_adjustment_500, (sum(CAST(round_even(((xg)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS i_xg_raw,
       (sum(CAST(round_even(((xg)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) * coalesce(max(multiplier), 1.0) AS i_xg_adjusted
FROM shot_facts GROUP BY shooter_id
"""

ON_ICE_CREDITS_CTE = f"""{SHOT_FACTS_CTE},
credits AS (
  SELECT game_id, xg, xg_adj, unnest(
           CASE WHEN event_team_home = 1 THEN [home_on_ice_1, home_on_ice_2, home_on_ice_3,
                                               home_on_ice_4, home_on_ice_5, home_on_ice_6]
                WHEN event_team_home = 0 THEN [away_on_ice_1, away_on_ice_2, away_on_ice_3,
                                               away_on_ice_4, away_on_ice_5, away_on_ice_6]
                ELSE []::BIGINT[] END) AS skater_id
  FROM shot_facts
)"""

ON_ICE_XG_BODY = """
SELECT skater_id, (sum(CAST(round_even(((xg)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS oi_xg_raw, (sum(CAST(round_even(((xg_adj)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS oi_xg_adjusted
FROM credits WHERE skater_id > 0 GROUP BY skater_id
"""

SKATER_GAME_XG_BODY = """
SELECT skater_id, game_id, (sum(CAST(round_even(((i)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS i_xg_adjusted, (sum(CAST(round_even(((oi)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS oi_xg_adjusted FROM (
  SELECT shooter_id AS skater_id, game_id, xg_adj AS i, 0.0 AS oi FROM shot_facts
  WHERE shooter_id IS NOT NULL
  UNION ALL
  SELECT skater_id, game_id, 0.0 AS i, xg_adj AS oi FROM credits WHERE skater_id > 0
) GROUP BY skater_id, game_id
"""

ATTRIBUTION_CTE = f"""{ON_ICE_CREDITS_CTE},
individual_xg AS ({INDIVIDUAL_XG_BODY}),
on_ice_xg AS ({ON_ICE_XG_BODY}),
skater_game_xg AS ({SKATER_GAME_XG_BODY})"""

INDIVIDUAL_XG_SQL = f"WITH {ATTRIBUTION_CTE} SELECT * FROM individual_xg"
ON_ICE_XG_SQL = f"WITH {ATTRIBUTION_CTE} SELECT * FROM on_ice_xg"
SKATER_GAME_XG_SQL = f"WITH {ATTRIBUTION_CTE} SELECT * FROM skater_game_xg"
