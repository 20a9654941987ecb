"""Goals against expected goals: by shooter, and from the least to the most
dangerous shots of a league."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.operators import exact_sum
from puckline.plans.shots import SCORED_CTE, attach_scores, shooter_multiplier
from puckline.sources.tables import materialize

TENTHS = 10


def scored_events(store: DataFrame, scores: DataFrame) -> DataFrame:
    """Each scored event once, with ``is_goal``."""
    scored = attach_scores(store, scores, "event_type")
    return scored.select(
        "game_id", "event_id", "league", "shooter_id", "xg", (F.col("event_type") == "GOAL").cast("long").alias("is_goal")
    ).dropDuplicates(["game_id", "event_id"])


def goals_above_expected(events: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Each shooter's goals beside the raw and adjusted xG of the same shots."""
    totals = events.where(F.col("shooter_id").isNotNull()).groupBy("shooter_id").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("is_goal").alias("goals"), exact_sum("xg").alias("xg")
    )
    adjusted = shooter_multiplier(totals, multipliers).withColumn("xg_adjusted", F.col("xg") * F.col("multiplier"))
    return adjusted.select(
        "shooter_id", "shots", "goals", "xg", "xg_adjusted",
        (F.col("goals") - F.col("xg")).alias("goals_above_xg"),
        (F.col("goals") - F.col("xg_adjusted")).alias("goals_above_xg_adjusted"),
    )


def xg_calibration(events: DataFrame, work: str) -> DataFrame:
    """Predicted and actual goals of ten equal groups of each league's shots,
    ordered by xG; larger groups come first, and a league with fewer shots has
    one group per shot.

    The shots are range-sorted and written under ``work``, each with the number
    of its range, so a league of any size is numbered range by range.
    """
    order = ["league", "xg", "game_id", "event_id"]
    ranged = events.select(*order, "is_goal").repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, work)
    sizes = ranged.groupBy("league", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("league").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "league", "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
        F.sum("rows").over(Window.partitionBy("league")).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("league", "part").orderBy(*order[1:])) - 1
    numbered = ranged.withColumn("place", place).join(offsets, ["league", "part"]).withColumn("place", F.col("place") + F.col("offset"))
    # the first `larger` groups have one shot more than the others
    tenth = F.expr(f"""
        CASE WHEN place < (total % {TENTHS}) * (total div {TENTHS} + 1) OR total < {TENTHS}
             THEN place div (IF(total < {TENTHS}, 0, total div {TENTHS}) + 1)
             ELSE (place - total % {TENTHS}) div (total div {TENTHS}) END + 1""")
    return numbered.groupBy("league", tenth.cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("shots"), F.sum("is_goal").alias("goals"),
        F.min("xg").alias("min_xg"), F.max("xg").alias("max_xg"), exact_sum("xg").alias("expected_goals"),
        (F.sum("is_goal") / F.count(F.lit(1))).alias("goal_rate"),
    )


EVENTS_CTE = f"""{SCORED_CTE},
events AS (
  SELECT DISTINCT s.game_id, s.event_id, s.league, s.shooter_id, s.xg, (e.event_type = 'GOAL')::BIGINT AS is_goal
  FROM scored s JOIN season_store e ON e.game_id = s.game_id AND e.event_id = s.event_id
  WHERE NOT isnan(s.xg)
)"""

GOALS_ABOVE_EXPECTED_SQL = f"""
WITH {EVENTS_CTE},
totals AS (
  SELECT shooter_id, count(*)::BIGINT AS shots, sum(is_goal)::BIGINT AS goals, sum(xg) AS xg
  FROM events WHERE shooter_id IS NOT NULL GROUP BY shooter_id
),
adjusted AS (
  SELECT t.*, t.xg * CASE WHEN m.xg_adjustment_500 IS NULL OR isnan(m.xg_adjustment_500) THEN 1.0
                          ELSE m.xg_adjustment_500 END AS xg_adjusted
  FROM totals t LEFT JOIN shooter_multipliers m ON m.shooter_id = t.shooter_id
)
SELECT *, goals - xg AS goals_above_xg, goals - xg_adjusted AS goals_above_xg_adjusted FROM adjusted
"""

XG_CALIBRATION_SQL = f"""
WITH {EVENTS_CTE},
cut AS (SELECT *, ntile({TENTHS}) OVER (PARTITION BY league ORDER BY xg, game_id, event_id)::INTEGER AS tenth FROM events)
SELECT league, tenth, count(*)::BIGINT AS shots, sum(is_goal)::BIGINT AS goals, min(xg) AS min_xg, max(xg) AS max_xg,
       sum(xg) AS expected_goals, sum(is_goal) / count(*) AS goal_rate
FROM cut GROUP BY league, tenth
"""
