"""Feed-quality figures: how much of the scored xG the line-up feed and the
multiplier table actually cover. On-ice credit exists only for shots with a
line-up row at their exact second, and the adjustment only for shooters with
a multiplier, so these figures say how far the reports can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import share
from puckline.operators import exact_sum
from puckline.plans.shots import SCORED_CTE


def lineup_coverage(scored: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Per league and game: scored shot rows, those with a line-up row at
    their exact game second, their xG, and both shares."""
    seconds = lineup_rows.select("game_id", "game_time_s").distinct().withColumn("__covered", F.lit(1))
    flagged = scored.join(seconds.hint("merge"), ["game_id", "game_time_s"], "left")
    covered = F.col("__covered").isNotNull()
    t = flagged.groupBy("league", "game_id").agg(
        F.count(F.lit(1)).alias("n_shots"),
        F.count(F.when(covered, F.lit(1))).alias("n_with_lineup"),
        exact_sum("xg").alias("xg"),
        exact_sum(F.when(covered, F.col("xg")).otherwise(F.lit(0.0))).alias("xg_with_lineup"),
    )
    return t.select(
        "league", "game_id", "n_shots", "n_with_lineup", "xg", "xg_with_lineup",
        share("n_with_lineup", "n_shots").alias("shot_share"),
        share("xg_with_lineup", "xg").alias("xg_share"),
    )


def multiplier_coverage(scored: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Per league: scored shot rows by what adjusts them (a multiplier, a
    NULL multiplier, no row for the shooter, no shooter), with raw xG and
    the xG of shots that carry a multiplier."""
    m = multipliers.select(
        F.col("shooter_id").alias("__shooter"), F.col("xg_adjustment_500").alias("__mult"), F.lit(1).alias("__row")
    )
    j = scored.join(m, scored["shooter_id"] == m["__shooter"], "left")
    has_mult = F.col("__mult").isNotNull() & ~F.isnan("__mult")
    return j.groupBy("league").agg(
        F.count(F.lit(1)).alias("n_shots"),
        F.count(F.when(has_mult, F.lit(1))).alias("n_with_multiplier"),
        F.count(F.when(F.col("__row").isNotNull() & ~has_mult, F.lit(1))).alias("n_null_multiplier"),
        F.count(F.when(F.col("shooter_id").isNotNull() & F.col("__row").isNull(), F.lit(1))).alias("n_without_row"),
        F.count(F.when(F.col("shooter_id").isNull(), F.lit(1))).alias("n_without_shooter"),
        exact_sum("xg").alias("xg"),
        exact_sum(F.when(has_mult, F.col("xg")).otherwise(F.lit(0.0))).alias("xg_with_multiplier"),
    )


LINEUP_COVERAGE_SQL = f"""
WITH {SCORED_CTE},
seconds AS (SELECT DISTINCT game_id, game_time_s FROM lineup_store),
flagged AS (
  SELECT sc.*, s.game_id IS NOT NULL AS covered
  FROM scored sc LEFT JOIN seconds s ON s.game_id = sc.game_id AND s.game_time_s = sc.game_time_s
),
t AS (
  SELECT league, game_id, count(*)::BIGINT AS n_shots, count(*) FILTER (WHERE covered)::BIGINT AS n_with_lineup,
         (sum(CAST(round_even((xg) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg,
         (sum(CAST(round_even(((CASE WHEN covered THEN xg ELSE 0.0 END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_with_lineup
  FROM flagged GROUP BY league, game_id
)
SELECT league, game_id, n_shots, n_with_lineup, xg, xg_with_lineup,
       n_with_lineup / nullif(n_shots, 0) AS shot_share, xg_with_lineup / nullif(xg, 0) AS xg_share
FROM t
"""

MULTIPLIER_COVERAGE_SQL = f"""
WITH {SCORED_CTE},
j AS (
  SELECT sc.*, m.shooter_id IS NOT NULL AS has_row,
         m.xg_adjustment_500 IS NOT NULL AND NOT isnan(m.xg_adjustment_500) AS has_mult
  FROM scored sc LEFT JOIN shooter_multipliers m ON m.shooter_id = sc.shooter_id
)
SELECT league, count(*)::BIGINT AS n_shots,
       count(*) FILTER (WHERE has_mult)::BIGINT AS n_with_multiplier,
       count(*) FILTER (WHERE has_row AND NOT has_mult)::BIGINT AS n_null_multiplier,
       count(*) FILTER (WHERE shooter_id IS NOT NULL AND NOT has_row)::BIGINT AS n_without_row,
       count(*) FILTER (WHERE shooter_id IS NULL)::BIGINT AS n_without_shooter,
       (sum(CAST(round_even((xg) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg,
       (sum(CAST(round_even(((CASE WHEN has_mult THEN xg ELSE 0.0 END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_with_multiplier
FROM j GROUP BY league
"""
