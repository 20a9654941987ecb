"""Season skater reports: adjusted-xG leaders, xG share and the published
season table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.functions import per_sixty, share
from puckline.operators import rank_in_group
from puckline.plans.attribution import ATTRIBUTION_CTE
from puckline.plans.names import fill_numeric_zero, with_names
from puckline.plans.profiles import PROFILES_CTE

_DEFAULT = RunConfig()

SEASON_REPORT_COLUMNS = [
    "skater_id", "skater", "position", "gp", "goals", "assists", "points", "goals_82", "points_82",
    "toi_gp", "i_shots_60_rank", "i_cf_60_rank", "i_scf_60_rank", "i_xg_adjusted_60_rank",
    "oi_cf_60_rank", "oi_scf_60_rank", "oi_xg_adjusted_60_rank", "skt_xg_adjusted_percent", "ipp",
    "sh_percent", "oi_sh_percent", "updated", "toi_filter",
]


def _individual(ind_xg: DataFrame) -> DataFrame:
    return ind_xg.where(F.col("shooter_id").isNotNull()).select(
        F.col("shooter_id").alias("skater_id"), "i_xg_adjusted"
    )


def season_xg_leaders(profile: DataFrame, ind_xg: DataFrame) -> DataFrame:
    """Season-qualified skaters ranked by adjusted individual xG per 60 within
    league and position group; skaters without a shot have NULL xG and rank last."""
    df = profile.select("league", "position", "skater_id", "source_row", "toi").join(
        _individual(ind_xg), "skater_id", "left"
    )
    df = df.withColumn("i_xg_adjusted_60", per_sixty("i_xg_adjusted", "toi"))
    df = rank_in_group(df, {"i_xg_adjusted_60_rank": "i_xg_adjusted_60"})
    return df.select("league", "position", "skater_id", "i_xg_adjusted", "i_xg_adjusted_60", "i_xg_adjusted_60_rank")


def skater_xg_share(profile: DataFrame, ind_xg: DataFrame, oi_xg: DataFrame) -> DataFrame:
    """The part of the on-ice adjusted xG each season-qualified skater shot.

    Shots without a line-up still count for the shooter, so the share can
    exceed 1; it is never clamped.
    """
    df = (
        profile.select("skater_id")
        .join(_individual(ind_xg), "skater_id", "left")
        .join(oi_xg.select("skater_id", "oi_xg_adjusted"), "skater_id", "left")
        .fillna(0.0, subset=["i_xg_adjusted", "oi_xg_adjusted"])
    )
    return df.select(
        "skater_id", "i_xg_adjusted", "oi_xg_adjusted",
        F.coalesce(share("i_xg_adjusted", "oi_xg_adjusted"), F.lit(0.0)).alias("skt_xg_adjusted_percent"),
    )


def season_report(
    profile: DataFrame,
    on_ice: DataFrame,
    ind_xg: DataFrame,
    oi_xg: DataFrame,
    bio: DataFrame,
    cfg: RunConfig = RunConfig(),
) -> DataFrame:
    """The published season table of 23 columns.

    On-ice ranks come from the on-ice page's own population and are joined
    afterwards. Per-60 xG values are ranked first and missing cells are set
    to 0 afterwards, so an unmatched skater gets 0 on-ice ranks. On-ice xG
    ties go to the better individual xG rank.
    """
    oi_profile = on_ice.select("skater_id", "oi_cf_60_rank", "oi_scf_60_rank", "oi_sh_percent")
    df = (
        profile.join(oi_profile, "skater_id", "left")
        .join(_individual(ind_xg), "skater_id", "left")
        .join(oi_xg.select("skater_id", "oi_xg_adjusted"), "skater_id", "left")
        .withColumn("i_xg_adjusted_60", per_sixty("i_xg_adjusted", "toi"))
        .withColumn("oi_xg_adjusted_60", per_sixty("oi_xg_adjusted", "toi"))
    )
    df = rank_in_group(df, {"i_xg_adjusted_60_rank": "i_xg_adjusted_60"})
    df = rank_in_group(
        df, {"oi_xg_adjusted_60_rank": "oi_xg_adjusted_60"},
        tiebreak=("i_xg_adjusted_60_rank", "source_row", "skater_id"),
    )
    df = df.withColumn("skt_xg_adjusted_percent", share("i_xg_adjusted", "oi_xg_adjusted"))
    numeric = [c for c in SEASON_REPORT_COLUMNS if c not in ("skater_id", "skater", "position", "updated", "toi_filter")]
    df = fill_numeric_zero(df, numeric)
    df = with_names(df, bio, cfg.name_overrides)
    df = df.withColumn("updated", F.lit(cfg.as_of)).withColumn("toi_filter", F.lit(cfg.season_toi_floor))
    return df.select(*SEASON_REPORT_COLUMNS)


SEASON_CTE = f"{ATTRIBUTION_CTE}, {PROFILES_CTE}"

SEASON_XG_LEADERS_SQL = f"""
WITH {SEASON_CTE}
SELECT league, position, skater_id, i_xg_adjusted, i_xg_adjusted_60,
  row_number() OVER (PARTITION BY league, position
                     ORDER BY i_xg_adjusted_60 DESC NULLS LAST, source_row, skater_id)::BIGINT AS i_xg_adjusted_60_rank
FROM (
  SELECT p.league, p.position, p.skater_id, p.source_row, x.i_xg_adjusted,
         x.i_xg_adjusted / nullif(p.toi / 60, 0) AS i_xg_adjusted_60
  FROM season_profile p LEFT JOIN individual_xg x ON x.shooter_id = p.skater_id
)
"""

SKATER_XG_SHARE_SQL = f"""
WITH {SEASON_CTE}
SELECT p.skater_id, coalesce(x.i_xg_adjusted, 0.0) AS i_xg_adjusted, coalesce(o.oi_xg_adjusted, 0.0) AS oi_xg_adjusted,
       coalesce(coalesce(x.i_xg_adjusted, 0.0) / nullif(coalesce(o.oi_xg_adjusted, 0.0), 0), 0.0)
         AS skt_xg_adjusted_percent
FROM season_profile p
LEFT JOIN individual_xg x ON x.shooter_id = p.skater_id
LEFT JOIN on_ice_xg o ON o.skater_id = p.skater_id
"""

SEASON_REPORT_SQL = f"""
WITH {SEASON_CTE},
joined AS (
  SELECT p.*, oi.oi_cf_60_rank, oi.oi_scf_60_rank, oi.oi_sh_percent, x.i_xg_adjusted, o.oi_xg_adjusted,
         x.i_xg_adjusted / nullif(p.toi / 60, 0) AS i_xg_adjusted_60,
         o.oi_xg_adjusted / nullif(p.toi / 60, 0) AS oi_xg_adjusted_60
  FROM season_profile p
  LEFT JOIN season_on_ice oi ON oi.skater_id = p.skater_id
  LEFT JOIN individual_xg x ON x.shooter_id = p.skater_id
  LEFT JOIN on_ice_xg o ON o.skater_id = p.skater_id
),
ranked_i AS (
  SELECT *, row_number() OVER (PARTITION BY league, position
            ORDER BY i_xg_adjusted_60 DESC NULLS LAST, source_row, skater_id)::BIGINT AS i_xg_adjusted_60_rank
  FROM joined
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, position
            ORDER BY oi_xg_adjusted_60 DESC NULLS LAST, i_xg_adjusted_60_rank, source_row, skater_id)::BIGINT
            AS oi_xg_adjusted_60_rank,
         i_xg_adjusted / nullif(oi_xg_adjusted, 0) AS skt
  FROM ranked_i
)
SELECT r.skater_id, b.skater, r.position, coalesce(r.gp, 0) AS gp, coalesce(r.goals, 0) AS goals,
       coalesce(r.assists, 0) AS assists, coalesce(r.points, 0) AS points,
       coalesce(r.goals_82, 0) AS goals_82, coalesce(r.points_82, 0) AS points_82,
       coalesce(r.toi_gp, 0) AS toi_gp, r.i_shots_60_rank, r.i_cf_60_rank, r.i_scf_60_rank,
       r.i_xg_adjusted_60_rank, coalesce(r.oi_cf_60_rank, 0) AS oi_cf_60_rank,
       coalesce(r.oi_scf_60_rank, 0) AS oi_scf_60_rank, r.oi_xg_adjusted_60_rank,
       coalesce(r.skt, 0.0) AS skt_xg_adjusted_percent, coalesce(r.ipp, 0.0) AS ipp,
       coalesce(r.sh_percent, 0.0) AS sh_percent, coalesce(r.oi_sh_percent, 0.0) AS oi_sh_percent,
       DATE '{_DEFAULT.as_of.isoformat()}' AS updated, {_DEFAULT.season_toi_floor} AS toi_filter
FROM ranked r LEFT JOIN skater_bio b ON b.skater_id = r.skater_id
"""
