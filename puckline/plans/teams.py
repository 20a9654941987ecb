"""Team expected-goals figures: per game, per season and over recent games.

Two rules for a side that never shot in a game are offered. ``propagate``
keeps the published behaviour: such a game is dropped from the season when
the home side never shot, and otherwise makes every venue total that uses
it unknown. ``zero`` counts the side as 0, so no xG is lost and a league's
xG for equals its xG against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.config import LOGO_SUFFIX, RunConfig
from puckline.functions import share, url_template
from puckline.operators import exact_sum, strict_sum
from puckline.plans.shots import SHOT_FACTS_CTE

TEAM_COLUMNS = ["league", "team", "xg_for", "xg_against", "xg_share"]


def games_xg(shots: DataFrame, *keys: str) -> DataFrame:
    """Home and away adjusted xG of every game with a shot row; a side
    without rows is NULL. Rows with an unknown side count for neither.
    Further ``keys`` keep versions of a game apart."""
    side = F.col("event_team_home")
    return shots.groupBy("game_id", "league", "date", "home_team", "away_team", *keys).agg(
        exact_sum(F.when(side == 1, F.col("xg_adj"))).alias("home_xg"),
        exact_sum(F.when(side == 0, F.col("xg_adj"))).alias("away_xg"),
    )


def game_xg(shots: DataFrame) -> DataFrame:
    """Per-game home and away adjusted xG for games with at least one home shot."""
    return games_xg(shots).where(F.col("home_xg").isNotNull()).select(
        "game_id", "league", "date", "home_team", "away_team", "home_xg", "away_xg"
    )


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per game, one per team, with its venue and its for and against."""
    home = F.struct(
        F.col("home_team").alias("team"), F.lit(True).alias("is_home"),
        F.col("home_xg").alias("xg_for"), F.col("away_xg").alias("xg_against"),
    )
    away = F.struct(
        F.col("away_team").alias("team"), F.lit(False).alias("is_home"),
        F.col("away_xg").alias("xg_for"), F.col("home_xg").alias("xg_against"),
    )
    return games.select("league", "game_id", F.inline(F.array(home, away)))


def _with_share(df: DataFrame) -> DataFrame:
    return df.withColumn("xg_share", share("xg_for", F.col("xg_for") + F.col("xg_against"))).select(*TEAM_COLUMNS)


def _venue_totals(rows: DataFrame) -> DataFrame:
    home, away = F.col("is_home"), ~F.col("is_home")
    return rows.groupBy("league", "team").agg(
        F.count(F.when(home, F.lit(1))).alias("n_home"),
        F.count(F.when(away, F.lit(1))).alias("n_away"),
        strict_sum("xg_for", home).alias("home_for"),
        strict_sum("xg_against", home).alias("home_against"),
        strict_sum("xg_for", away).alias("away_for"),
        strict_sum("xg_against", away).alias("away_against"),
    )


def team_season_xg(games: DataFrame) -> DataFrame:
    """Season xG for, against and share per team from ``game_xg`` rows.

    A venue total is unknown when one of its games lacks that figure; the
    season totals are unknown when either venue total is, or when the team
    has no away game. A team without a home game has no row.
    """
    t = _venue_totals(team_games(games)).where(F.col("n_home") > 0)
    t = t.select(
        "league", "team",
        (F.col("home_for") + F.col("away_for")).alias("xg_for"),
        (F.col("home_against") + F.col("away_against")).alias("xg_against"),
    )
    return _with_share(t)


def last_team_games(rows: DataFrame, n: int) -> DataFrame:
    """Each team's ``n`` highest-numbered games (all of a game's rows, should
    a team be listed on both sides of one game). The per-team window has a
    literal bound, so Spark keeps at most ``n`` games per team in each task
    before the shuffle."""
    w = Window.partitionBy("league", "team").orderBy(F.col("game_id").desc())
    return rows.withColumn("__n", F.dense_rank().over(w)).where(F.col("__n") <= n).drop("__n")


def team_recent_xg(shots: DataFrame, n: int = 5) -> DataFrame:
    """Recent xG for, against and share over each team's ``n`` highest-numbered
    games with a scored shot."""
    return team_recent_from_games(games_xg(shots), n)


def team_recent_from_games(games: DataFrame, n: int = 5) -> DataFrame:
    """``team_recent_xg`` from ``games_xg`` rows. A game without home shots
    still takes a place. An unknown venue total counts as 0 as a whole."""
    rows = last_team_games(team_games(games), n)
    t = _venue_totals(rows).fillna(0.0, subset=["home_for", "home_against", "away_for", "away_against"])
    t = t.select(
        "league", "team",
        (F.col("home_for") + F.col("away_for")).alias("xg_for"),
        (F.col("home_against") + F.col("away_against")).alias("xg_against"),
    )
    return _with_share(t)


def _zero_rows(shots: DataFrame) -> DataFrame:
    g = games_xg(shots).fillna(0.0, subset=["home_xg", "away_xg"])
    return team_games(g)


def _zero_totals(rows: DataFrame) -> DataFrame:
    t = rows.groupBy("league", "team").agg(exact_sum("xg_for").alias("xg_for"), exact_sum("xg_against").alias("xg_against"))
    return _with_share(t)


def team_season_xg_zero(shots: DataFrame) -> DataFrame:
    """Season xG per team with a shotless side counted as 0."""
    return _zero_totals(_zero_rows(shots))


def team_recent_xg_zero(shots: DataFrame, n: int = 5) -> DataFrame:
    """Recent xG per team over its ``n`` highest-numbered games with a shot,
    a shotless side counted as 0."""
    return _zero_totals(last_team_games(_zero_rows(shots), n))


def team_report(season: DataFrame, recent: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Season and recent team figures side by side, with a logo address."""
    r = recent.select(
        "league", "team",
        F.col("xg_for").alias("xg_five_gp"),
        F.col("xg_against").alias("opp_xg_five_gp"),
        F.col("xg_share").alias("xg_perc_five_gp"),
    )
    s = season.select(
        "league", "team",
        F.col("xg_for").alias("xg_season"),
        F.col("xg_against").alias("opp_xg_season"),
        F.col("xg_share").alias("xg_perc_season"),
    )
    return s.join(r, ["league", "team"], "left").select(
        "league", "team", "xg_season", "opp_xg_season", "xg_perc_season", "xg_five_gp", "opp_xg_five_gp",
        "xg_perc_five_gp", url_template(cfg.logo_prefix, F.col("team"), LOGO_SUFFIX).alias("logo"),
    )


_DEFAULT = RunConfig()

GAMES_CTE = f"""{SHOT_FACTS_CTE},
games_xg AS (
  SELECT game_id, league, date, home_team, away_team,
         (sum(CAST(round_even(((CASE WHEN event_team_home = 1 THEN xg_adj END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS home_xg,
         (sum(CAST(round_even(((CASE WHEN event_team_home = 0 THEN xg_adj END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS away_xg
  FROM shot_facts GROUP BY game_id, league, date, home_team, away_team
),
game_xg AS (SELECT * FROM games_xg WHERE home_xg IS NOT NULL)"""

GAME_XG_SQL = f"WITH {GAMES_CTE} SELECT * FROM game_xg"


def _team_rows_sql(source: str) -> str:
    return f"""
  SELECT league, game_id, home_team AS team, TRUE AS is_home, home_xg AS xg_for, away_xg AS xg_against FROM {source}
  UNION ALL
  SELECT league, game_id, away_team AS team, FALSE AS is_home, away_xg AS xg_for, home_xg AS xg_against FROM {source}"""


def _venue_sql(rows: str) -> str:
    def strict(col, venue):
        cond = "is_home" if venue == "home" else "NOT is_home"
        return (f"CASE WHEN count(CASE WHEN {cond} THEN {col} END) = count(CASE WHEN {cond} THEN 1 END) "
                f"THEN (sum(CAST(round_even(((CASE WHEN {cond} THEN {col} END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) END")
    return f"""
  SELECT league, team, count(CASE WHEN is_home THEN 1 END) AS n_home,
         {strict('xg_for', 'home')} AS home_for, {strict('xg_against', 'home')} AS home_against,
         {strict('xg_for', 'away')} AS away_for, {strict('xg_against', 'away')} AS away_against
  FROM {rows} GROUP BY league, team"""


TEAMS_CTE = f"""{GAMES_CTE},
season_rows AS ({_team_rows_sql('game_xg')}),
season_venues AS ({_venue_sql('season_rows')}),
team_season_xg AS (
  SELECT league, team, home_for + away_for AS xg_for, home_against + away_against AS xg_against,
         (home_for + away_for) / nullif(home_for + away_for + home_against + away_against, 0) AS xg_share
  FROM season_venues WHERE n_home > 0
),
all_rows AS ({_team_rows_sql('games_xg')}),
recent_rows AS (
  SELECT * FROM (SELECT *, dense_rank() OVER (PARTITION BY league, team ORDER BY game_id DESC) AS n FROM all_rows)
  WHERE n <= {_DEFAULT.recent_games}
),
recent_venues AS ({_venue_sql('recent_rows')}),
team_recent_xg AS (
  SELECT league, team,
         coalesce(home_for, 0.0) + coalesce(away_for, 0.0) AS xg_for,
         coalesce(home_against, 0.0) + coalesce(away_against, 0.0) AS xg_against,
         (coalesce(home_for, 0.0) + coalesce(away_for, 0.0))
           / nullif(coalesce(home_for, 0.0) + coalesce(away_for, 0.0)
                    + coalesce(home_against, 0.0) + coalesce(away_against, 0.0), 0) AS xg_share
  FROM recent_venues
),
zero_rows AS (
  SELECT league, game_id, team, coalesce(xg_for, 0.0) AS xg_for, coalesce(xg_against, 0.0) AS xg_against
  FROM all_rows
),
team_season_xg_zero AS (
  SELECT league, team, (sum(CAST(round_even(((xg_for)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_for, (sum(CAST(round_even(((xg_against)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_against,
         (sum(CAST(round_even(((xg_for)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) / nullif((sum(CAST(round_even(((xg_for)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) + (sum(CAST(round_even(((xg_against)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0), 0) AS xg_share
  FROM zero_rows GROUP BY league, team
),
team_recent_xg_zero AS (
  SELECT league, team, (sum(CAST(round_even(((xg_for)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_for, (sum(CAST(round_even(((xg_against)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_against,
         (sum(CAST(round_even(((xg_for)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) / nullif((sum(CAST(round_even(((xg_for)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) + (sum(CAST(round_even(((xg_against)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0), 0) AS xg_share
  FROM (SELECT *, dense_rank() OVER (PARTITION BY league, team ORDER BY game_id DESC) AS n FROM zero_rows)
  WHERE n <= {_DEFAULT.recent_games}
  GROUP BY league, team
)"""

TEAM_SEASON_XG_SQL = f"WITH {TEAMS_CTE} SELECT * FROM team_season_xg"
TEAM_RECENT_XG_SQL = f"WITH {TEAMS_CTE} SELECT * FROM team_recent_xg"
TEAM_SEASON_XG_ZERO_SQL = f"WITH {TEAMS_CTE} SELECT * FROM team_season_xg_zero"
TEAM_RECENT_XG_ZERO_SQL = f"WITH {TEAMS_CTE} SELECT * FROM team_recent_xg_zero"
TEAM_REPORT_SQL = f"""
WITH {TEAMS_CTE}
SELECT s.league, s.team, s.xg_for AS xg_season, s.xg_against AS opp_xg_season, s.xg_share AS xg_perc_season,
       r.xg_for AS xg_five_gp, r.xg_against AS opp_xg_five_gp, r.xg_share AS xg_perc_five_gp,
       '{_DEFAULT.logo_prefix}' || s.team || '{LOGO_SUFFIX}' AS logo
FROM team_season_xg s LEFT JOIN team_recent_xg r ON r.league = s.league AND r.team = s.team
"""
