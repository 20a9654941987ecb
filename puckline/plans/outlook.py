"""The xG to expect of skaters in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.functions import latest_team
from puckline.operators import exact_sum, rank_in_group
from puckline.plans.season import SEASON_CTE
from puckline.plans.teams import team_games

DAYS_AHEAD = 7


def coming_games(game_schedule: DataFrame, as_of: dt.date, days: int = DAYS_AHEAD, game_type: int = 2) -> DataFrame:
    """One row per club and regular-season game of the days from ``as_of`` on,
    with the opponent. A game listed under several dates is played on the last."""
    until = as_of + dt.timedelta(days=days)
    games = game_schedule.where(F.col("game_type") == game_type).groupBy("league", "game_id").agg(
        F.max(F.struct("date", "home_team", "away_team")).alias("listed")
    )
    games = games.select("league", "game_id", "listed.*").where((F.col("date") >= F.lit(as_of)) & (F.col("date") < F.lit(until)))
    clubs = [F.struct(F.col(a).alias("team"), F.col(b).alias("opponent")) for a, b in (("home_team", "away_team"), ("away_team", "home_team"))]
    return games.select("league", F.inline(F.array(*clubs)))


def defence_weights(games: DataFrame) -> DataFrame:
    """The xG each club allows a game, against what its league's clubs allow.

    ``games`` has one row per game with a shot (see ``teams.games_xg``); a side
    without shots counts as 0."""
    rows = team_games(games.fillna(0.0, ["home_xg", "away_xg"]))
    clubs = rows.groupBy("league", "team").agg(exact_sum("xg_against").alias("allowed"), F.count_distinct("game_id").alias("played"))
    leagues = clubs.groupBy("league").agg((exact_sum("allowed") / F.sum("played")).alias("usual"))
    weight = F.coalesce(F.try_divide(F.col("allowed") / F.col("played"), F.col("usual")), F.lit(1.0))
    return clubs.join(leagues, "league").select("league", F.col("team").alias("opponent"), weight.alias("weight"))


def week_ahead(
    profile: DataFrame, leaders: DataFrame, bio: DataFrame, game_schedule: DataFrame, games: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Season skaters ranked by the xG to expect of them in the coming week:
    their xG per 60 minutes, for their usual ice time, in every coming game of
    their club, weighted by what the opponent allows."""
    fixtures = coming_games(game_schedule, cfg.as_of).join(defence_weights(games), ["league", "opponent"], "left")
    fixtures = fixtures.groupBy("league", "team").agg(F.count(F.lit(1)).alias("games"), exact_sum(F.coalesce("weight", F.lit(1.0))).alias("weights"))
    df = (
        profile.select("league", "position", "skater_id", "source_row", "toi_gp")
        .join(bio.select("skater_id", latest_team("teams").alias("team")), "skater_id", "left")
        .join(leaders.select("skater_id", "i_xg_adjusted_60"), "skater_id", "left")
        .join(fixtures, ["league", "team"], "left")
        .withColumn("expected_xg", F.coalesce(F.col("i_xg_adjusted_60") * F.col("toi_gp") / 60 * F.col("weights"), F.lit(0.0)))
        .fillna(0, ["games"])
    )
    ranked = rank_in_group(df, {"place": "expected_xg"})
    return ranked.select("league", "position", "skater_id", "team", "games", "expected_xg", "place")


_DEFAULT = RunConfig()

WEEK_AHEAD_SQL = f"""
WITH {SEASON_CTE},
listed AS (
  SELECT league, game_id, max(date) AS date, arg_max(home_team, date) AS home_team, arg_max(away_team, date) AS away_team
  FROM game_schedule WHERE game_type = 2 GROUP BY league, game_id
),
coming AS (
  SELECT * FROM listed WHERE date >= DATE '{_DEFAULT.as_of}' AND date < DATE '{_DEFAULT.as_of}' + INTERVAL {DAYS_AHEAD} DAY
),
fixtures AS (
  SELECT league, home_team AS team, away_team AS opponent FROM coming
  UNION ALL SELECT league, away_team, home_team FROM coming
),
allowed AS (
  SELECT league, home_team AS team, game_id, coalesce(sum(xg_adj) FILTER (WHERE event_team_home = 0), 0.0) AS xg FROM shot_facts GROUP BY ALL
  UNION ALL
  SELECT league, away_team, game_id, coalesce(sum(xg_adj) FILTER (WHERE event_team_home = 1), 0.0) FROM shot_facts GROUP BY ALL
),
clubs AS (SELECT league, team, sum(xg) AS xg, count(DISTINCT game_id) AS n FROM allowed GROUP BY league, team),
leagues AS (SELECT league, sum(xg) / sum(n) AS usual FROM clubs GROUP BY league),
weights AS (SELECT league, team AS opponent, coalesce(xg / n / nullif(usual, 0), 1.0) AS weight FROM clubs JOIN leagues USING (league)),
weeks AS (
  SELECT league, team, count(*)::BIGINT AS games, sum(coalesce(weight, 1.0)) AS weights
  FROM fixtures LEFT JOIN weights USING (league, opponent) GROUP BY league, team
),
skaters AS (
  SELECT p.league, p.position, p.skater_id, p.source_row, right(b.teams, 3) AS team, coalesce(w.games, 0) AS games,
         coalesce(x.i_xg_adjusted / nullif(p.toi / 60, 0) * p.toi_gp / 60 * w.weights, 0.0) AS expected_xg
  FROM season_profile p LEFT JOIN skater_bio b ON b.skater_id = p.skater_id
  LEFT JOIN individual_xg x ON x.shooter_id = p.skater_id
  LEFT JOIN weeks w ON w.league = p.league AND w.team = right(b.teams, 3)
)
SELECT league, position, skater_id, team, games, expected_xg,
       row_number() OVER (PARTITION BY league, position ORDER BY expected_xg DESC, source_row, skater_id)::BIGINT AS place
FROM skaters
"""
