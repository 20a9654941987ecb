"""The published team table as it stood on every run date of the season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.plans import teams
from puckline.plans.shots import attach_scores, shooter_multiplier
from puckline.sources.tables import game_batch, materialize


def _last_of_day(rows: DataFrame, name: str) -> DataFrame:
    """The delivery of a game that stands at the end of each day one landed."""
    return rows.groupBy("game_id", F.to_date("loaded_at").alias("day")).agg(F.max("loaded_at").alias(name))


def game_states(pbp_events: DataFrame, lineups: DataFrame, listed: DataFrame, last_run: dt.date) -> DataFrame:
    """Which deliveries count for a game on which run dates: one row per game
    and span ``first_run`` to ``last_run`` without a change. ``listed`` has
    the games and the first run date that may include each."""
    days = _last_of_day(pbp_events, "pbp_at").join(_last_of_day(lineups, "lineup_at"), ["game_id", "day"], "full")
    by_day = Window.partitionBy("game_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.select(
            "game_id", "day",
            F.last("pbp_at", ignorenulls=True).over(so_far).alias("pbp_at"),
            F.last("lineup_at", ignorenulls=True).over(so_far).alias("lineup_at"),
            F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_run)).alias("until"),
        )
        .where("pbp_at is not null")
        .join(listed.select("game_id", "first_listed"), "game_id")
        .select(
            "game_id", "pbp_at", "lineup_at",
            F.greatest("day", "first_listed").alias("first_run"), F.least("until", F.lit(last_run)).alias("last_run"),
        )
        .where("first_run <= last_run")
    )


def team_xg_history(
    pbp_events: DataFrame,
    lineups: DataFrame,
    scores: DataFrame,
    multipliers: DataFrame,
    game_schedule: DataFrame,
    first_run: dt.date,
    work: str,
    cfg: RunConfig = RunConfig(),
) -> DataFrame:
    """The team table's figures for every run date from ``first_run`` to the
    configured one, each from the deliveries landed by the end of that day.

    A game's figures change only when a delivery lands, so they are computed
    once per state of the game (and written under ``work``). Only these totals,
    one small row per game, are repeated for the run dates they hold on.
    """
    listed = (
        game_schedule.where((F.col("game_type") == cfg.regular_season_type) & (F.col("date") < F.lit(cfg.as_of)))
        .groupBy("league", "game_id")
        .agg(F.greatest(F.date_add(F.min("date"), 1), F.lit(first_run)).alias("first_listed"))
    )
    events, on_ice = game_batch(pbp_events, lineups, listed)
    states = game_states(events, on_ice, listed, cfg.as_of)
    scored = attach_scores(events, scores, "loaded_at").withColumnRenamed("loaded_at", "pbp_at")
    # a line-up adds nothing to a side's total, but two of them at one second count a shot twice
    seconds = on_ice.select("game_id", "game_time_s", F.col("loaded_at").alias("lineup_at"))
    shots = scored.join(states, ["game_id", "pbp_at"]).join(seconds.hint("merge"), ["game_id", "game_time_s", "lineup_at"], "left")
    shots = shooter_multiplier(shots, multipliers).withColumn("xg_adj", F.col("xg") * F.col("multiplier"))
    games = materialize(teams.games_xg(shots, "first_run", "last_run"), work)

    dated = games.withColumn("run_date", F.explode(F.sequence("first_run", "last_run")))
    # every run date of a league is a league of its own for the team figures
    dated = dated.withColumn("league", F.struct("run_date", "league"))
    season = teams.team_season_xg(dated.where("home_xg is not null"))
    table = teams.team_report(season, teams.team_recent_from_games(dated, cfg.recent_games), cfg)
    return table.select(
        "league.run_date", "league.league", "team", "xg_season", "opp_xg_season", "xg_perc_season",
        "xg_five_gp", "opp_xg_five_gp", "xg_perc_five_gp",
    )
