"""Which forward lines and defence pairs play together at five-on-five."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import position_group, share
from puckline.operators import AWAY_SLOTS, HOME_SLOTS, exact_sum
from puckline.plans.recent import is_five_on_five
from puckline.plans.shots import SHOT_FACTS_CTE
from puckline.plans.teammates import present_skaters

UNIT = ["kind", "skater_1", "skater_2", "skater_3"]


def _sides(*columns) -> F.Column:
    """One row for each side of a line-up, with the skaters present."""
    return F.inline(F.array(*(
        F.struct(F.lit(home).alias("is_home"), present_skaters(slots).alias("skaters"), *columns) for home, slots in ((1, HOME_SLOTS), (0, AWAY_SLOTS))
    )))


def units(skaters: DataFrame, bio: DataFrame) -> DataFrame:
    """The line of exactly three forwards and the pair of exactly two defenders
    in each distinct set of ``skaters``; other numbers form none."""
    groups = bio.select("skater_id", position_group("position").alias("kind")).where("kind is not null")
    members = skaters.distinct().select("skaters", F.explode("skaters").alias("skater_id")).join(groups, "skater_id")
    # at most five skaters to a set
    sets = members.groupBy("skaters", "kind").agg(F.array_sort(F.collect_list("skater_id")).alias("unit"))
    size = F.when(F.col("kind") == "F", 3).otherwise(2)
    return sets.where(F.size("unit") == size).select(
        "skaters", "kind", *(F.get("unit", F.lit(n)).alias(f"skater_{n + 1}") for n in range(3))
    )


def line_combinations(store: DataFrame, lineups: DataFrame, shots: DataFrame, bio: DataFrame) -> DataFrame:
    """How long each unit of a club was on the ice at five-on-five, in distinct
    game seconds with a line-up, and the adjusted xG for and against it.

    Positions are looked up once per distinct set of skaters, not per second.
    Seconds are dealt out before repeated ones are dropped, so that no task
    keeps a table of all the seconds it has joined.
    Games without play-by-play rows have no clubs and are left out.
    """
    # one short row per game, so that the seconds aren't shuffled for their clubs
    games = F.broadcast(store.groupBy("game_id").agg(F.max("home_team").alias("home"), F.max("away_team").alias("away")))
    club = F.when(F.col("is_home") == 1, F.col("home")).otherwise(F.col("away")).alias("team")
    on_ice = lineups.where(is_five_on_five()).select("league", "game_id", "game_time_s", _sides())
    found = units(on_ice.select("skaters"), bio)
    seconds = (
        on_ice.join(found, "skaters").join(games, "game_id")
        .select("league", club, *UNIT, "game_id", "game_time_s")
        .repartition("game_id", "game_time_s").distinct()
        .groupBy("league", "team", *UNIT).agg(F.count(F.lit(1)).alias("moments"))
    )
    shot = F.struct(F.col("event_team_home").alias("shooting"), "xg_adj").alias("shot")
    own = F.col("shot.shooting") == F.col("is_home")
    by_set = shots.where(is_five_on_five()).select("league", "game_id", _sides(shot)).groupBy("league", "game_id", "is_home", "skaters").agg(
        exact_sum(F.when(own, F.col("shot.xg_adj"))).alias("made"), exact_sum(F.when(~own, F.col("shot.xg_adj"))).alias("let")
    )
    xg = (
        by_set.join(found, "skaters").join(games, "game_id")
        .select("league", club, *UNIT, "made", "let")
        .groupBy("league", "team", *UNIT).agg(exact_sum("made").alias("xg_for"), exact_sum("let").alias("xg_against"))
    )
    # NULL equals NULL: a pair has no third skater
    s, x = seconds.alias("s"), xg.alias("x")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"x.{c}")) for c in ("league", "team", *UNIT)]
    return (
        s.join(x, same, "left").select("s.*", "x.xg_for", "x.xg_against")
        .fillna(0.0, ["xg_for", "xg_against"])
        .withColumn("xg_share", share("xg_for", F.col("xg_for") + F.col("xg_against")))
    )


def _sides_sql(source: str, columns: str) -> str:
    fives = "home_skaters_oi = 5 AND away_skaters_oi = 5 AND home_goalies_oi = 1 AND away_goalies_oi = 1"
    return " UNION ALL ".join(
        f"SELECT {columns}, {home} AS is_home, list_sort(list_distinct(list_filter([{', '.join(slots[:5])}], lambda x: x > 0))) AS skaters "
        f"FROM {source} WHERE {fives}"
        for home, slots in ((1, HOME_SLOTS), (0, AWAY_SLOTS))
    )


LINE_COMBINATIONS_SQL = f"""
WITH {SHOT_FACTS_CTE},
on_ice AS ({_sides_sql('lineup_store', 'league, game_id, game_time_s')}),
shot_sides AS ({_sides_sql('shot_facts', 'league, game_id, event_team_home, xg_adj')}),
members AS (
  SELECT s.skaters, CASE WHEN b.position = 'D' THEN 'D' ELSE 'F' END AS kind, b.skater_id
  FROM (SELECT skaters, unnest(skaters) AS skater_id FROM (SELECT DISTINCT skaters FROM on_ice)) s
  JOIN skater_bio b ON b.skater_id = s.skater_id WHERE b.position IS NOT NULL
),
units AS (
  SELECT skaters, kind, list_sort(list(skater_id)) AS unit FROM members GROUP BY skaters, kind
  HAVING count(*) = CASE kind WHEN 'F' THEN 3 ELSE 2 END
),
games AS (SELECT DISTINCT game_id, home_team, away_team FROM season_store),
seconds AS (
  SELECT league, CASE is_home WHEN 1 THEN home_team ELSE away_team END AS team, kind, unit,
         count(DISTINCT (game_id, game_time_s))::BIGINT AS moments
  FROM on_ice JOIN units USING (skaters) JOIN games USING (game_id) GROUP BY ALL
),
xg AS (
  SELECT league, CASE is_home WHEN 1 THEN home_team ELSE away_team END AS team, kind, unit,
         sum(xg_adj) FILTER (WHERE event_team_home = is_home) AS xg_for,
         sum(xg_adj) FILTER (WHERE event_team_home <> is_home) AS xg_against
  FROM shot_sides JOIN units USING (skaters) JOIN games USING (game_id) GROUP BY ALL
)
SELECT league, team, kind, unit[1] AS skater_1, unit[2] AS skater_2, unit[3] AS skater_3, moments,
       coalesce(xg_for, 0.0) AS xg_for, coalesce(xg_against, 0.0) AS xg_against,
       coalesce(xg_for, 0.0) / nullif(coalesce(xg_for, 0.0) + coalesce(xg_against, 0.0), 0) AS xg_share
FROM seconds LEFT JOIN xg USING (league, team, kind, unit)
"""
