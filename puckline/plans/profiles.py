"""Skater profiles from the rate pages: counts recovered from rates and
per-position ranks, for the season and for recent form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.functions import count_from_rate, position_group, season_pace
from puckline.operators import rank_in_group

INDIVIDUAL_RANKS = {"i_shots_60_rank": "shots_60", "i_cf_60_rank": "i_cf_60", "i_scf_60_rank": "i_scf_60"}
ON_ICE_RANKS = {"oi_cf_60_rank": "cf_60", "oi_scf_60_rank": "scf_60"}


def qualified_rates(rates: DataFrame, span: str, floor: float) -> DataFrame:
    """One span's rows meeting the ice-time floor, exact repeats removed and
    the position grouped into ``D`` and ``F``."""
    return (
        rates.where((F.col("span") == span) & (F.col("toi") >= floor))
        .distinct()
        .withColumn("position", position_group("position"))
    )


def _counts(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("goals", count_from_rate("toi", "goals_60"))
        .withColumn("assists", count_from_rate("toi", "first_assists_60", "second_assists_60"))
        .withColumn("points", F.col("goals") + F.col("assists"))
    )


def individual_profile(rates: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Season profile: counts, 82-game pace and shot, attempt and chance ranks
    within league and position group, over skaters meeting the season floor."""
    df = _counts(qualified_rates(rates, "season", cfg.season_toi_floor))
    df = (
        df.withColumn("goals_82", season_pace("goals", "gp", cfg.pace_games))
        .withColumn("points_82", season_pace("points", "gp", cfg.pace_games))
    )
    df = rank_in_group(df, INDIVIDUAL_RANKS)
    return df.select(
        "league", "skater_id", "source_row", "position", "gp", "toi", "goals", "assists", "points",
        "goals_82", "points_82", "toi_gp", *INDIVIDUAL_RANKS, "ipp", "sh_percent",
    )


def recent_individual_profile(rates: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Recent-form profile over each team's last five games, without pace."""
    df = _counts(qualified_rates(rates, "recent", cfg.recent_toi_floor))
    df = rank_in_group(df, INDIVIDUAL_RANKS)
    return df.select(
        "league", "skater_id", "source_row", "position", "gp", "toi", "goals", "assists", "points",
        "toi_gp", *INDIVIDUAL_RANKS, "ipp", "sh_percent",
    )


def on_ice_profile(on_ice_rates: DataFrame, span: str, floor: float) -> DataFrame:
    """On-ice attempt and chance ranks within the on-ice page's own qualifying
    population, before any join to the individual profile."""
    df = rank_in_group(qualified_rates(on_ice_rates, span, floor), ON_ICE_RANKS)
    return df.select(
        F.lit(span).alias("span"), "league", "skater_id", "position", *ON_ICE_RANKS,
        F.col("on_ice_sh_percent").alias("oi_sh_percent"),
    )


def on_ice_profiles(on_ice_rates: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Both spans' on-ice profiles, each ranked within its own population."""
    return on_ice_profile(on_ice_rates, "season", cfg.season_toi_floor).unionByName(
        on_ice_profile(on_ice_rates, "recent", cfg.recent_toi_floor)
    )


def _profile_sql(span: str, floor: int, pace: bool) -> str:
    pace_cols = (
        ", round_even(goals / nullif(gp, 0) * 82, 0)::BIGINT AS goals_82,"
        " round_even(points / nullif(gp, 0) * 82, 0)::BIGINT AS points_82" if pace else ""
    )
    return f"""
    SELECT league, skater_id, source_row, position, gp, toi, goals, assists, points{pace_cols}, toi_gp,
      row_number() OVER (PARTITION BY league, position ORDER BY shots_60 DESC NULLS LAST, source_row, skater_id)::BIGINT
        AS i_shots_60_rank,
      row_number() OVER (PARTITION BY league, position ORDER BY i_cf_60 DESC NULLS LAST, source_row, skater_id)::BIGINT
        AS i_cf_60_rank,
      row_number() OVER (PARTITION BY league, position ORDER BY i_scf_60 DESC NULLS LAST, source_row, skater_id)::BIGINT
        AS i_scf_60_rank,
      ipp, sh_percent
    FROM (
      SELECT *, goals + assists AS points FROM (
        SELECT skater_id, league, source_row, gp, toi, toi_gp, shots_60, i_cf_60, i_scf_60, ipp, sh_percent,
          CASE WHEN position = 'D' THEN 'D' WHEN position IS NOT NULL THEN 'F' END AS position,
          round_even(goals_60 * (toi / 60), 0)::BIGINT AS goals,
          round_even(first_assists_60 * (toi / 60) + second_assists_60 * (toi / 60), 0)::BIGINT AS assists
        FROM (SELECT DISTINCT * FROM individual_rates WHERE span = '{span}' AND toi >= {floor})
      )
    )"""


def _on_ice_sql(span: str, floor: int) -> str:
    return f"""
    SELECT '{span}' AS span, league, skater_id, position,
      row_number() OVER (PARTITION BY league, position ORDER BY cf_60 DESC NULLS LAST, source_row, skater_id)::BIGINT
        AS oi_cf_60_rank,
      row_number() OVER (PARTITION BY league, position ORDER BY scf_60 DESC NULLS LAST, source_row, skater_id)::BIGINT
        AS oi_scf_60_rank,
      on_ice_sh_percent AS oi_sh_percent
    FROM (
      SELECT skater_id, league, source_row, cf_60, scf_60, on_ice_sh_percent,
        CASE WHEN position = 'D' THEN 'D' WHEN position IS NOT NULL THEN 'F' END AS position
      FROM (SELECT DISTINCT * FROM on_ice_rates WHERE span = '{span}' AND toi >= {floor})
    )"""


_DEFAULT = RunConfig()
INDIVIDUAL_PROFILE_SQL = _profile_sql("season", _DEFAULT.season_toi_floor, pace=True)
RECENT_INDIVIDUAL_PROFILE_SQL = _profile_sql("recent", _DEFAULT.recent_toi_floor, pace=False)
SEASON_ON_ICE_PROFILE_SQL = _on_ice_sql("season", _DEFAULT.season_toi_floor)
RECENT_ON_ICE_PROFILE_SQL = _on_ice_sql("recent", _DEFAULT.recent_toi_floor)
ON_ICE_PROFILE_SQL = f"{SEASON_ON_ICE_PROFILE_SQL} UNION ALL {RECENT_ON_ICE_PROFILE_SQL}"
PROFILES_CTE = (
    f"season_profile AS ({INDIVIDUAL_PROFILE_SQL}), recent_profile AS ({RECENT_INDIVIDUAL_PROFILE_SQL}), "
    f"season_on_ice AS ({SEASON_ON_ICE_PROFILE_SQL}), recent_on_ice AS ({RECENT_ON_ICE_PROFILE_SQL})"
)
