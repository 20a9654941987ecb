"""Fit the per-shooter multipliers that adjusted xG rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.operators import exact_sum
from puckline.plans.finishing import EVENTS_CTE
from puckline.sources.tables import materialize

PRIOR_SHOTS = 500
"""Average shots that every shooter is credited with, so that few shots move a multiplier little."""


def fit_multipliers(events: DataFrame, work: str) -> DataFrame:
    """Each shooter's goals against what the same shots are worth, drawn
    towards 1 by ``PRIOR_SHOTS`` average shots.

    ``events`` are scored shots, each once, with ``is_goal``. A league's xG is
    first scaled to its goals. Totals by league and shooter are written under
    ``work``, since every later step reads them.
    """
    totals = materialize(
        events.where("shooter_id is not null").groupBy("league", "shooter_id").agg(
            F.count(F.lit(1)).alias("shots"), F.sum("is_goal").alias("goals"), exact_sum("xg").alias("xg")
        ),
        work,
    )
    leagues = totals.groupBy("league").agg((F.sum("goals") / exact_sum("xg")).alias("scale"))
    shots, goals = (x or 0 for x in totals.agg(F.sum("shots"), F.sum("goals")).first())
    prior = PRIOR_SHOTS * goals / shots if shots else 0.0
    shooters = totals.join(leagues, "league").groupBy("shooter_id").agg(
        F.sum("shots").alias("shots"), F.sum("goals").alias("goals"), exact_sum(F.col("xg") * F.col("scale")).alias("expected_goals")
    )
    value = F.try_divide(F.col("goals") + F.lit(prior), F.col("expected_goals") + F.lit(prior))
    return shooters.withColumn("xg_adjustment_500", F.coalesce(value, F.lit(1.0)))


def save_multipliers(fitted: DataFrame, folder: str) -> str:
    """Write the multipliers as the table ``shooter_multipliers`` of ``folder``,
    which must not have one yet, and return its path."""
    path = f"{folder.rstrip('/')}/shooter_multipliers.parquet"
    fitted.select("shooter_id", "xg_adjustment_500").write.parquet(path)
    return path


MULTIPLIER_FIT_SQL = f"""
WITH {EVENTS_CTE},
shots AS (SELECT * FROM events WHERE shooter_id IS NOT NULL),
leagues AS (SELECT league, sum(is_goal) / sum(xg) AS scale FROM shots GROUP BY league),
prior AS (SELECT {PRIOR_SHOTS} * sum(is_goal) / count(*) AS b FROM shots),
shooters AS (
  SELECT shooter_id, count(*)::BIGINT AS shots, sum(is_goal)::BIGINT AS goals, sum(xg * scale) AS expected_goals
  FROM shots JOIN leagues USING (league) GROUP BY shooter_id
)
SELECT shooter_id, shots, goals, expected_goals,
       CASE WHEN goals + b + expected_goals = 0 THEN 1.0 ELSE (goals + b) / (expected_goals + b) END AS xg_adjustment_500
FROM shooters, prior
"""
