"""Recent-form skater reports: each skater's own latest games, the xG in
them, five-on-five shares and the published recent table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.functions import per_sixty, share
from puckline.operators import AWAY_SLOTS, HOME_SLOTS, exact_sum, rank_in_group
from puckline.plans.attribution import ATTRIBUTION_CTE
from puckline.plans.names import fill_numeric_zero, override_names, with_names
from puckline.plans.profiles import PROFILES_CTE

_DEFAULT = RunConfig()

RECENT_REPORT_COLUMNS = [
    "skater_id", "skater", "position", "gp", "goals", "assists", "points", "toi_gp",
    "i_shots_60_rank", "i_cf_60_rank", "i_scf_60_rank", "i_xg_adjusted_60_rank", "oi_cf_60_rank",
    "oi_scf_60_rank", "oi_xg_adjusted_60_rank", "skt_xg_adjusted_percent", "ipp", "sh_percent",
    "oi_sh_percent", "updated", "toi_filter",
]


def recent_games(skater_games: DataFrame, recent_profile: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each recently qualified skater's latest logged games, as many as the
    skater's recent games played.

    Logs are regular-season games of the ``log_days`` before the run date.
    A repeated (skater, game) pair counts once, at its first source row; that
    is an aggregate, so repeated pairs collapse map-side before the shuffle.
    Games are numbered per skater by date, latest first. The numbering is
    first cut at the largest games-played value of any qualified skater, a
    literal bound that lets Spark keep only that many rows per skater in
    each task before shuffling; the per-skater bound is applied after.
    """
    as_of = cfg.as_of
    since = as_of - dt.timedelta(days=cfg.log_days)
    logs = skater_games.where(
        (F.col("game_type") == cfg.regular_season_type)
        & (F.col("date") >= F.lit(since))
        & (F.col("date") < F.lit(as_of))
    )
    qualified = recent_profile.select("skater_id", "gp")
    first = (
        logs.join(qualified.select("skater_id"), "skater_id", "left_semi")
        .groupBy("skater_id", "game_id")
        .agg(F.min(F.struct("source_row", "date", "home_away")).alias("__first"))
        .select("skater_id", "game_id", "__first.*")
    )
    bound = qualified.agg(F.max("gp")).first()[0] or 0
    latest = Window.partitionBy("skater_id").orderBy(F.col("date").desc(), F.col("source_row").asc())
    numbered = first.withColumn("game_count", F.row_number().over(latest).cast("bigint")).where(
        F.col("game_count") <= F.lit(int(bound))
    )
    return (
        numbered.join(qualified, "skater_id", "inner")
        .where(F.col("game_count") <= F.col("gp"))
        .select("skater_id", "game_id", "date", "home_away", "game_count")
    )


def shots_in_recent_games(rows: DataFrame, recent: DataFrame) -> DataFrame:
    """Rows (shots, events or line-ups) of the games in anyone's recent games.
    The list of games is broadcast: the rows are not shuffled for it."""
    return rows.join(F.broadcast(recent.select("game_id").distinct()), "game_id", "left_semi")


def recent_skater_xg(recent: DataFrame, sgx: DataFrame, recent_profile: DataFrame) -> DataFrame:
    """Adjusted individual and on-ice xG over each qualified skater's own
    recent games; 0 for a skater without games or credit."""
    per_skater = (
        sgx.join(recent.select("skater_id", "game_id"), ["skater_id", "game_id"], "inner")
        .groupBy("skater_id")
        .agg(exact_sum("i_xg_adjusted").alias("i_xg_adjusted"), exact_sum("oi_xg_adjusted").alias("oi_xg_adjusted"))
    )
    return (
        recent_profile.select("skater_id")
        .join(per_skater, "skater_id", "left")
        .fillna(0.0, subset=["i_xg_adjusted", "oi_xg_adjusted"])
    )


def _recent_ranked(df: DataFrame) -> DataFrame:
    df = df.withColumn("i_xg_adjusted_60", per_sixty("i_xg_adjusted", "toi")).withColumn(
        "oi_xg_adjusted_60", per_sixty("oi_xg_adjusted", "toi")
    )
    df = rank_in_group(df, {"i_xg_adjusted_60_rank": "i_xg_adjusted_60", "oi_xg_adjusted_60_rank": "oi_xg_adjusted_60"})
    return df.withColumn("skt_xg_adjusted_percent", share("i_xg_adjusted", "oi_xg_adjusted"))


def recent_on_ice_ranks(recent_profile: DataFrame, rsx: DataFrame) -> DataFrame:
    """Recent adjusted individual and on-ice xG per 60 ranks; missing xG is 0
    before ranking, and the share is NULL when the on-ice xG is 0."""
    df = recent_profile.select("league", "position", "skater_id", "source_row", "toi").join(rsx, "skater_id", "left")
    df = _recent_ranked(df.fillna(0.0, subset=["i_xg_adjusted", "oi_xg_adjusted"]))
    return df.select("skater_id", "i_xg_adjusted_60_rank", "oi_xg_adjusted_60_rank", "skt_xg_adjusted_percent")


def recent_report(
    recent_profile: DataFrame,
    recent_on_ice: DataFrame,
    rsx: DataFrame,
    bio: DataFrame,
    cfg: RunConfig = RunConfig(),
) -> DataFrame:
    """The published recent-form table of 21 columns. Missing cells are set
    to 0 before the per-60 xG ranks, and the share keeps NULL for a 0 divisor."""
    oi = recent_on_ice.select("skater_id", "oi_cf_60_rank", "oi_scf_60_rank", "oi_sh_percent")
    df = recent_profile.join(oi, "skater_id", "left").join(rsx, "skater_id", "left")
    fill = [
        "gp", "toi", "goals", "assists", "points", "toi_gp", "i_shots_60_rank", "i_cf_60_rank",
        "i_scf_60_rank", "ipp", "sh_percent", "oi_cf_60_rank", "oi_scf_60_rank", "oi_sh_percent",
        "i_xg_adjusted", "oi_xg_adjusted",
    ]
    df = _recent_ranked(fill_numeric_zero(df, fill))
    df = with_names(df, bio, cfg.name_overrides)
    df = df.withColumn("updated", F.lit(cfg.as_of)).withColumn("toi_filter", F.lit(cfg.recent_toi_floor))
    return df.select(*RECENT_REPORT_COLUMNS)


def is_five_on_five() -> F.Column:
    return (
        (F.col("home_skaters_oi") == 5)
        & (F.col("away_skaters_oi") == 5)
        & (F.col("home_goalies_oi") == 1)
        & (F.col("away_goalies_oi") == 1)
    )


def five_on_five_share(
    shots: DataFrame,
    recent: DataFrame,
    recent_profile: DataFrame,
    bio: DataFrame,
    overrides: dict | None = None,
) -> DataFrame:
    """Five-on-five adjusted xG for and against while each recently qualified
    skater was on the ice in the skater's own recent games.

    Every five-on-five shot row is credited once to each distinct skater in
    slots 1-5 of each side, pre-aggregated per game, skater and side, and
    only then joined to the recent games on (skater, game, side).
    """
    def side(slots, venue):
        ids = F.array_distinct(F.filter(F.array(*[F.col(c) for c in slots[:5]]), lambda x: x.isNotNull()))
        return F.transform(ids, lambda x: F.struct(x.alias("skater_id"), F.lit(venue).alias("home_away")))

    credits = shots.where(is_five_on_five()).select(
        "game_id", "event_team_home", "xg_adj",
        F.inline(F.concat(side(HOME_SLOTS, "H"), side(AWAY_SLOTS, "R"))),
    )
    own = F.when(F.col("home_away") == "H", 1).otherwise(0)
    per_game = credits.groupBy("game_id", "skater_id", "home_away").agg(
        exact_sum(F.when(F.col("event_team_home") == own, F.col("xg_adj"))).alias("xg_for"),
        exact_sum(F.when(F.col("event_team_home") == 1 - own, F.col("xg_adj"))).alias("xg_against"),
    )
    per_skater = (
        per_game.join(recent.select("skater_id", "game_id", "home_away"), ["skater_id", "game_id", "home_away"])
        .groupBy("skater_id")
        .agg(exact_sum("xg_for").alias("oi_xg_for"), exact_sum("xg_against").alias("oi_xg_against"))
    )
    df = (
        recent_profile.select("skater_id")
        .join(per_skater, "skater_id", "left")
        .fillna(0.0, subset=["oi_xg_for", "oi_xg_against"])
        .withColumn("oi_xg_perc", share("oi_xg_for", F.col("oi_xg_for") + F.col("oi_xg_against")))
    )
    df = with_names(df, bio, overrides)
    return df.select("skater_id", "oi_xg_for", "oi_xg_against", "oi_xg_perc", "skater")


_since = (_DEFAULT.as_of - dt.timedelta(days=_DEFAULT.log_days)).isoformat()

RECENT_CTE = f"""{ATTRIBUTION_CTE}, {PROFILES_CTE},
recent_games AS (
  SELECT skater_id, game_id, date, home_away, game_count FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.skater_id ORDER BY l.date DESC, l.source_row)::BIGINT AS game_count
    FROM (
      SELECT skater_id, game_id, date, home_away, source_row,
             row_number() OVER (PARTITION BY skater_id, game_id ORDER BY source_row) AS first_row
      FROM skater_games
      WHERE game_type = 2 AND date >= DATE '{_since}' AND date < DATE '{_DEFAULT.as_of.isoformat()}'
        AND skater_id IN (SELECT skater_id FROM recent_profile)
    ) l WHERE first_row = 1
  ) n JOIN recent_profile p USING (skater_id)
  WHERE n.game_count <= p.gp
),
recent_skater_xg AS (
  SELECT p.skater_id, coalesce(s.i_xg_adjusted, 0.0) AS i_xg_adjusted, coalesce(s.oi_xg_adjusted, 0.0) AS oi_xg_adjusted
  FROM recent_profile p LEFT JOIN (
    SELECT g.skater_id, (sum(CAST(round_even((g.i_xg_adjusted) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS i_xg_adjusted,
           (sum(CAST(round_even((g.oi_xg_adjusted) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS oi_xg_adjusted
    FROM skater_game_xg g JOIN recent_games r ON r.skater_id = g.skater_id AND r.game_id = g.game_id
    GROUP BY g.skater_id
  ) s ON s.skater_id = p.skater_id
)"""

RECENT_GAMES_SQL = f"WITH {RECENT_CTE} SELECT * FROM recent_games"
RECENT_SKATER_XG_SQL = f"WITH {RECENT_CTE} SELECT * FROM recent_skater_xg"

RECENT_ON_ICE_RANKS_SQL = f"""
WITH {RECENT_CTE},
x AS (
  SELECT p.league, p.position, p.skater_id, p.source_row,
         r.i_xg_adjusted / nullif(p.toi / 60, 0) AS i60, r.oi_xg_adjusted / nullif(p.toi / 60, 0) AS oi60,
         r.i_xg_adjusted / nullif(r.oi_xg_adjusted, 0) AS skt
  FROM recent_profile p JOIN recent_skater_xg r USING (skater_id)
)
SELECT skater_id,
  row_number() OVER (PARTITION BY league, position ORDER BY i60 DESC NULLS LAST, source_row, skater_id)::BIGINT
    AS i_xg_adjusted_60_rank,
  row_number() OVER (PARTITION BY league, position ORDER BY oi60 DESC NULLS LAST, source_row, skater_id)::BIGINT
    AS oi_xg_adjusted_60_rank,
  skt AS skt_xg_adjusted_percent
FROM x
"""

RECENT_REPORT_SQL = f"""
WITH {RECENT_CTE},
x AS (
  SELECT p.league, p.skater_id, p.source_row, p.position, p.gp, p.toi, p.goals, p.assists, p.points, p.toi_gp,
         p.i_shots_60_rank, p.i_cf_60_rank, p.i_scf_60_rank,
         coalesce(p.ipp, 0.0) AS ipp, coalesce(p.sh_percent, 0.0) AS sh_percent,
         coalesce(o.oi_cf_60_rank, 0) AS oi_cf_60_rank, coalesce(o.oi_scf_60_rank, 0) AS oi_scf_60_rank,
         coalesce(o.oi_sh_percent, 0.0) AS oi_sh_percent,
         r.i_xg_adjusted / nullif(p.toi / 60, 0) AS i60, r.oi_xg_adjusted / nullif(p.toi / 60, 0) AS oi60,
         r.i_xg_adjusted / nullif(r.oi_xg_adjusted, 0) AS skt
  FROM recent_profile p
  LEFT JOIN recent_on_ice o ON o.skater_id = p.skater_id
  JOIN recent_skater_xg r ON r.skater_id = p.skater_id
)
SELECT x.skater_id, b.skater, x.position, gp, goals, assists, points, toi_gp, i_shots_60_rank, i_cf_60_rank,
  i_scf_60_rank,
  row_number() OVER (PARTITION BY x.league, x.position ORDER BY i60 DESC NULLS LAST, source_row, x.skater_id)::BIGINT
    AS i_xg_adjusted_60_rank,
  oi_cf_60_rank, oi_scf_60_rank,
  row_number() OVER (PARTITION BY x.league, x.position ORDER BY oi60 DESC NULLS LAST, source_row, x.skater_id)::BIGINT
    AS oi_xg_adjusted_60_rank,
  skt AS skt_xg_adjusted_percent, ipp, sh_percent, oi_sh_percent,
  DATE '{_DEFAULT.as_of.isoformat()}' AS updated, {_DEFAULT.recent_toi_floor} AS toi_filter
FROM x LEFT JOIN skater_bio b ON b.skater_id = x.skater_id
"""

FIVE_ON_FIVE_SHARE_SQL = f"""
WITH {RECENT_CTE},
fives AS (
  SELECT * FROM shot_facts
  WHERE home_skaters_oi = 5 AND away_skaters_oi = 5 AND home_goalies_oi = 1 AND away_goalies_oi = 1
),
on_ice AS (
  SELECT r.skater_id, f.event_team_home, f.xg_adj, r.home_away
  FROM recent_games r JOIN fives f ON f.game_id = r.game_id
  WHERE (r.home_away = 'H' AND list_contains([f.home_on_ice_1, f.home_on_ice_2, f.home_on_ice_3,
                                              f.home_on_ice_4, f.home_on_ice_5], r.skater_id))
     OR (r.home_away = 'R' AND list_contains([f.away_on_ice_1, f.away_on_ice_2, f.away_on_ice_3,
                                              f.away_on_ice_4, f.away_on_ice_5], r.skater_id))
),
sums AS (
  SELECT skater_id,
    (sum(CAST(round_even(((CASE WHEN event_team_home = (CASE WHEN home_away = 'H' THEN 1 ELSE 0 END) THEN xg_adj END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_for,
    (sum(CAST(round_even(((CASE WHEN event_team_home = (CASE WHEN home_away = 'H' THEN 0 ELSE 1 END) THEN xg_adj END)) * 35184372088832.0, 0) AS BIGINT)::HUGEINT)::DOUBLE / 35184372088832.0) AS xg_against
  FROM on_ice GROUP BY skater_id
)
SELECT p.skater_id, coalesce(s.xg_for, 0.0) AS oi_xg_for, coalesce(s.xg_against, 0.0) AS oi_xg_against,
       coalesce(s.xg_for, 0.0) / nullif(coalesce(s.xg_for, 0.0) + coalesce(s.xg_against, 0.0), 0) AS oi_xg_perc,
       b.skater
FROM recent_profile p LEFT JOIN sums s ON s.skater_id = p.skater_id LEFT JOIN skater_bio b ON b.skater_id = p.skater_id
"""

__all__ = [
    "five_on_five_share", "override_names", "recent_games", "recent_on_ice_ranks", "recent_report",
    "recent_skater_xg",
]
