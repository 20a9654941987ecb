"""What a goal model's values make of the skaters in a run's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.operators import exact_sum
from puckline.plans.attribution import on_ice_credits
from puckline.plans.daily import landed_tables, published_skaters
from puckline.plans.profiles import recent_individual_profile
from puckline.plans.recent import recent_games

SUMS = ["shots", "shot_goals", "i_xg_raw", "i_xg_adjusted", "oi_xg_adjusted"]


def skater_game_values(shots: DataFrame) -> DataFrame:
    """Per skater and game: shots, goals among them, their raw and adjusted xG,
    and the adjusted xG of the skater's side while on the ice. A shot that two
    line-up rows repeat counts twice, as in the reports."""
    goal = (F.col("event_type") == "GOAL").cast("long")
    shot = shots.where("shooter_id is not null").groupBy("game_id", F.col("shooter_id").alias("skater_id")).agg(
        F.count(F.lit(1)).alias("shots"), F.sum(goal).alias("shot_goals"), exact_sum("xg").alias("i_xg_raw"),
        (exact_sum("xg") * F.max("multiplier")).alias("i_xg_adjusted"),
    )
    on_ice = on_ice_credits(shots, "xg_adj").groupBy("game_id", "skater_id").agg(exact_sum("xg_adj").alias("oi_xg_adjusted"))
    return shot.join(on_ice, ["game_id", "skater_id"], "full").fillna(0, SUMS)


def skater_model_values(spark: SparkSession, out_root: str, shots: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """For every skater in both published reports of a run on landed responses:
    ice time, shots and xG over the report's games, and the published ranks.

    ``shots`` is the shot table that the run wrote; its log has the path. The season report
    covers all stored games, the recent one each skater's own latest games.
    """
    values = skater_game_values(shots)
    tables = landed_tables(spark, out_root, cfg)
    own = recent_games(tables["skater_games"], recent_individual_profile(tables["individual_rates"], cfg), cfg)
    recent = values.join(own.select("skater_id", "game_id"), ["skater_id", "game_id"], "left_semi")
    totals = values.withColumn("report", F.lit("full_season")).unionByName(recent.withColumn("report", F.lit("five_gp")))
    totals = totals.groupBy("report", "skater_id").agg(
        *(F.sum(c).alias(c) for c in SUMS[:2]), *(exact_sum(c).alias(c) for c in SUMS[2:])
    )
    span = F.when(F.col("span") == "season", "full_season").otherwise("five_gp").alias("report")
    minutes = tables["individual_rates"].select(span, "skater_id", "toi").distinct()
    return (
        published_skaters(spark, out_root, cfg)
        .join(minutes, ["report", "skater_id"])
        .join(totals, ["report", "skater_id"], "left")
        .fillna(0, SUMS)
        .select("report", "league", "skater_id", "toi", *SUMS, "i_xg_adjusted_60_rank", "oi_xg_adjusted_60_rank")
    )
