"""The place of every row in the published reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.sources.tables import materialize


def _placed(report: str, df: DataFrame, *order: F.Column) -> DataFrame:
    """Rows numbered within their league: one row per skater or team, bounded by rosters."""
    return df.select(
        F.lit(report).alias("report"), "league",
        F.row_number().over(Window.partitionBy("league").orderBy(*order)).cast("long").alias("place"),
        (F.col("skater_id") if "skater_id" in df.columns else F.lit(None).cast("long")).alias("skater_id"),
        (F.lit(None).cast("string") if "skater_id" in df.columns else F.col("team")).alias("team"),
    )


def report_order(
    season_profile: DataFrame,
    recent_profile: DataFrame,
    season_leaders: DataFrame,
    recent_ranks: DataFrame,
    directory: DataFrame,
    team_table: DataFrame,
    shares: DataFrame,
    work: str,
) -> DataFrame:
    """Each league's rows of the five published reports, numbered in published
    order: skater reports by adjusted-xG rank then position, the directory by
    name (namesakes as in the skater reports), teams by code, and five-on-five
    shares from the highest. The two skater reports' places, which order the
    directory too, are written once under ``work``."""
    by_rank = (F.col("i_xg_adjusted_60_rank").asc_nulls_last(), F.col("position").asc_nulls_last(), F.col("skater_id"))
    rank = ("skater_id", "i_xg_adjusted_60_rank")
    columns = ("league", "position", "skater_id")
    season = _placed("full_season", season_profile.select(*columns).join(season_leaders.select(*rank), "skater_id"), *by_rank)
    recent = _placed("five_gp", recent_profile.select(*columns).join(recent_ranks.select(*rank), "skater_id"), *by_rank)
    season, recent = materialize(season, f"{work}/full_season"), materialize(recent, f"{work}/five_gp")
    place = lambda df, name: df.select("skater_id", F.col("league").alias(f"{name}_league"), F.col("place").alias(f"{name}_place"))
    names = (
        directory.select("skater_id", "skater")
        .join(place(season, "season"), "skater_id", "left")
        .join(place(recent, "recent"), "skater_id", "left")
        .withColumn("league", F.coalesce("season_league", "recent_league"))
    )
    shared = shares.select("skater_id", F.round("oi_xg_perc", 9).alias("part")).join(
        recent_profile.select("skater_id", "league", "source_row"), "skater_id"
    )
    return reduce(DataFrame.unionByName, [
        season,
        recent,
        _placed("data_validation", names, *[F.col(c).asc_nulls_last() for c in ("skater", "season_place", "recent_place")]),
        _placed("team_xg_data", team_table.select("league", "team"), F.col("team")),
        _placed("five_game_oi_xg_perc", shared, F.col("part").desc_nulls_last(), F.col("source_row")),
    ])
