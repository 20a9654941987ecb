"""Keeping the season stores current: daily refreshes, full rebuilds and a
replay of the season's daily runs.

A daily run reloads every game dated in the eight days before the run date
in full, on whatever day its newest delivery landed. Deletion follows that
work list, not the new rows: a listed game without any delivery leaves the
store. Both stores (play-by-play and line-ups) follow the same rule and change
in one step: a run that stops midway leaves both as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.operators import latest_delivery
from puckline.plans.schedule import refresh_worklist
from puckline.plans.store import LINEUP_COLUMNS, PBP_COLUMNS
from puckline.sources.tables import game_batch
from puckline.sources.stores import (
    LINEUP_STORE,
    PBP_STORE,
    replaced_games,
    switch_to,
    with_game_dates,
    write_partitions,
)


def _midnight(day: dt.date):
    return F.lit(day).cast("timestamp_ntz")


def write_stores(spark: SparkSession, store_root: str, pbp: DataFrame, lineups: DataFrame) -> None:
    """Replace both stores; they change together once all rows are written."""
    games = write_partitions(pbp, f"{store_root}/pbp", PBP_STORE)
    dated = with_game_dates(lineups, games)
    switch_to(spark, store_root, {"pbp": games, "lineups": write_partitions(dated, f"{store_root}/lineups", LINEUP_STORE)})


def refresh_stores(
    spark: SparkSession,
    store_root: str,
    new_pbp: DataFrame,
    new_lineups: DataFrame,
    worklist: DataFrame,
) -> None:
    """One refresh of both stores: each work-list game's rows are replaced by
    its newest delivery among the new rows, or removed when it has none.
    New rows of games outside the work list are ignored."""
    pbp = latest_delivery(new_pbp.select(*PBP_COLUMNS))
    lineups = with_game_dates(latest_delivery(new_lineups.select(*LINEUP_COLUMNS)), pbp)
    switch_to(spark, store_root, {
        "pbp": replaced_games(spark, f"{store_root}/pbp", PBP_STORE, pbp, worklist),
        "lineups": replaced_games(spark, f"{store_root}/lineups", LINEUP_STORE, lineups, worklist),
    })


def reload_listed_games(
    spark: SparkSession,
    store_root: str,
    pbp_events: DataFrame,
    lineups: DataFrame,
    worklist: DataFrame,
    as_of: dt.date,
) -> None:
    """One daily run's refresh: every work-list game is loaded again from all
    its deliveries landed by the end of ``as_of``."""
    landed = F.col("loaded_at") < _midnight(as_of + dt.timedelta(days=1))
    fresh = game_batch(pbp_events.where(landed), lineups.where(landed), worklist)
    refresh_stores(spark, store_root, *fresh, worklist)


def replace_games_run(
    spark: SparkSession,
    store_root: str,
    pbp_events: DataFrame,
    lineups: DataFrame,
    game_schedule: DataFrame,
    as_of: dt.date,
    days: int = 8,
) -> DataFrame:
    """Refresh a store built from the deliveries before ``as_of`` with the
    deliveries from ``as_of`` on, and return the resulting play-by-play store.

    The old store is written first, partitioned for per-game replacement;
    the refresh then rewrites only the partitions of work-list games.
    """
    cut = _midnight(as_of)
    old_pbp = latest_delivery(pbp_events.where(F.col("loaded_at") < cut).select(*PBP_COLUMNS))
    old_lineups = latest_delivery(lineups.where(F.col("loaded_at") < cut).select(*LINEUP_COLUMNS))
    write_stores(spark, store_root, old_pbp, old_lineups)
    refresh_stores(
        spark,
        store_root,
        pbp_events.where(F.col("loaded_at") >= cut),
        lineups.where(F.col("loaded_at") >= cut),
        refresh_worklist(game_schedule, as_of, days),
    )
    return PBP_STORE.read(spark, f"{store_root}/pbp")


def full_rebuild(
    spark: SparkSession,
    store_root: str,
    pbp_events: DataFrame,
    lineups: DataFrame,
    game_schedule: DataFrame,
    as_of: dt.date,
    game_type: int = 2,
) -> DataFrame:
    """Rebuild both stores from every regular-season game dated before
    ``as_of``: each game's newest delivery landed by the end of the run date."""
    games = (
        game_schedule.where((F.col("game_type") == game_type) & (F.col("date") < F.lit(as_of)))
        .select("league", "game_id")
        .distinct()
    )
    cut = _midnight(as_of + dt.timedelta(days=1))
    pbp_rows, lineup_rows = game_batch(
        pbp_events.where(F.col("loaded_at") < cut), lineups.where(F.col("loaded_at") < cut), games
    )
    pbp = latest_delivery(pbp_rows.select(*PBP_COLUMNS))
    lu = latest_delivery(lineup_rows.select(*LINEUP_COLUMNS))
    write_stores(spark, store_root, pbp, lu)
    return PBP_STORE.read(spark, f"{store_root}/pbp")


def replay_daily_runs(
    spark: SparkSession,
    store_root: str,
    pbp_events: DataFrame,
    lineups: DataFrame,
    game_schedule: DataFrame,
    first_day: dt.date,
    as_of: dt.date,
    days: int = 8,
) -> DataFrame:
    """Run the daily refresh for every day from ``first_day`` to ``as_of``
    against the stored tables and return the play-by-play store after the
    last run. Each run rewrites only the partitions it touches.
    """
    day = first_day
    while day <= as_of:
        worklist = refresh_worklist(game_schedule, day, days)
        reload_listed_games(spark, store_root, pbp_events, lineups, worklist, day)
        day += dt.timedelta(days=1)
    return PBP_STORE.read(spark, f"{store_root}/pbp")


def last_refresh_day(
    game_schedule: DataFrame, first_day: dt.date, as_of: dt.date, days: int = 8, game_type: int = 2
) -> DataFrame:
    """For each game, the last daily run between ``first_day`` and ``as_of``
    whose work list held it: a listing dated d is on the lists of runs
    d + 1 .. d + ``days``."""
    last = F.least(F.date_add("date", days), F.lit(as_of))
    first = F.greatest(F.date_add("date", 1), F.lit(first_day))
    return (
        game_schedule.where((F.col("game_type") == game_type) & (last >= first))
        .groupBy("league", "game_id")
        .agg(F.max(last).alias("last_run"))
    )


def replayed(rows: DataFrame, last_runs: DataFrame) -> DataFrame:
    """The rows a game holds after the replay: every run that lists a game
    replaces all its rows, so only its last listing run decides them, with
    the newest delivery landed by the end of that day (none leaves it absent).
    The last runs, one short row per game, are broadcast: rows are not shuffled."""
    day_end = F.date_add("last_run", 1).cast("timestamp_ntz")
    landed = rows.join(F.broadcast(last_runs), ["league", "game_id"], "inner").where(F.col("loaded_at") < day_end)
    return latest_delivery(landed.drop("last_run"))


def season_replay(
    spark: SparkSession,
    store_root: str,
    pbp_events: DataFrame,
    lineups: DataFrame,
    game_schedule: DataFrame,
    first_day: dt.date,
    as_of: dt.date,
    days: int = 8,
) -> DataFrame:
    """The stores after replaying the daily refresh for every day from
    ``first_day`` to ``as_of``, computed in one pass.

    Each daily run replaces all rows of the games on its work list, so a
    game's final rows depend only on the last run that listed it; one join
    of the deliveries to that day gives the same stores as running the days
    one after another (``replay_daily_runs``), without a job per day. A
    correction delivered after its game left the refresh window is missed,
    as in the daily job.
    """
    last_runs = last_refresh_day(game_schedule, first_day, as_of, days)
    pbp = replayed(pbp_events.select(*PBP_COLUMNS), last_runs)
    write_stores(spark, store_root, pbp, replayed(lineups.select(*LINEUP_COLUMNS), last_runs))
    return PBP_STORE.read(spark, f"{store_root}/pbp")


_AS_OF = dt.date(2026, 1, 15)
_FIRST_DAY = dt.date(2025, 10, 8)


def _latest_sql(rows: str) -> str:
    return f"""SELECT * EXCLUDE (newest) FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY game_id) AS newest FROM ({rows})) WHERE loaded_at = newest"""


REPLACE_GAMES_SQL = f"""
WITH old AS ({_latest_sql(f"SELECT * FROM pbp_events WHERE loaded_at < TIMESTAMP '{_AS_OF} 00:00:00'")}),
new AS ({_latest_sql(f"SELECT * FROM pbp_events WHERE loaded_at >= TIMESTAMP '{_AS_OF} 00:00:00'")}),
wl AS (
  SELECT DISTINCT league, game_id FROM game_schedule
  WHERE game_type = 2 AND date >= DATE '{_AS_OF}' - INTERVAL 8 DAY AND date < DATE '{_AS_OF}'
)
SELECT * FROM old o WHERE NOT EXISTS (SELECT 1 FROM wl WHERE wl.league = o.league AND wl.game_id = o.game_id)
UNION ALL
SELECT * FROM new n WHERE EXISTS (SELECT 1 FROM wl WHERE wl.league = n.league AND wl.game_id = n.game_id)
"""

FULL_REBUILD_SQL = f"""
WITH games AS (
  SELECT DISTINCT league, game_id FROM game_schedule WHERE game_type = 2 AND date < DATE '{_AS_OF}'
)
{_latest_sql(f'''SELECT p.* FROM pbp_events p
  WHERE p.loaded_at < TIMESTAMP '{_AS_OF}' + INTERVAL 1 DAY
    AND EXISTS (SELECT 1 FROM games g WHERE g.league = p.league AND g.game_id = p.game_id)''')}
"""

# The replay in closed form: a game's rows after the last run are decided by
# the last day it was on a work list, which is d + 8 for its latest listed
# date d (capped at the run date); on that day its rows became the newest
# delivery landed by then, or nothing.
SEASON_REPLAY_SQL = f"""
WITH last_day AS (
  SELECT league, game_id, max(least(date + 8, DATE '{_AS_OF}')) AS d
  FROM game_schedule
  WHERE game_type = 2 AND least(date + 8, DATE '{_AS_OF}') >= greatest(date + 1, DATE '{_FIRST_DAY}')
  GROUP BY league, game_id
),
landed AS (
  SELECT p.* FROM pbp_events p JOIN last_day l ON l.league = p.league AND l.game_id = p.game_id
  WHERE p.loaded_at < l.d::TIMESTAMP + INTERVAL 1 DAY
)
{_latest_sql("SELECT * FROM landed")}
"""
