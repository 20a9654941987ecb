"""How a skater's side fares with and without each team-mate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import share
from puckline.operators import AWAY_SLOTS, HOME_SLOTS
from puckline.operators.sums import EXACT_SUM_SCALE
from puckline.plans.recent import is_five_on_five
from puckline.plans.shots import SHOT_FACTS_CTE


def present_skaters(slots) -> F.Column:
    return F.array_sort(F.array_distinct(F.filter(F.array(*[F.col(c) for c in slots[:5]]), lambda x: x > 0)))


def teammate_impact(shots: DataFrame) -> DataFrame:
    """Five-on-five adjusted xG for and against of every ordered pair of
    team-mates, together and with the skater on the ice without the mate.

    Shots are first added up by the skaters of a side, at most five, so pairs
    are made once per line-up and not per shot. Sums stay whole numbers of
    fixed-point steps until the end: what is left for "apart" is exact.
    """
    steps = F.rint(F.col("xg_adj") * F.lit(EXACT_SUM_SCALE)).cast("long").cast("decimal(20,0)")
    side = lambda slots, own: F.struct(present_skaters(slots).alias("skaters"), (F.col("event_team_home") == own).alias("is_for"))
    zero = F.lit(0).cast("decimal(20,0)")
    fives = (
        shots.where(is_five_on_five() & F.col("event_team_home").isNotNull())
        .select(steps.alias("steps"), F.inline(F.array(side(HOME_SLOTS, 1), side(AWAY_SLOTS, 0))))
        .groupBy("skaters")
        .agg(
            F.sum(F.when(F.col("is_for"), F.col("steps")).otherwise(zero)).alias("made"),
            F.sum(F.when(F.col("is_for"), zero).otherwise(F.col("steps"))).alias("let"),
        )
    )
    pairs = (
        fives.select("skaters", "made", "let", F.explode("skaters").alias("skater_id"))
        .select("skater_id", F.explode("skaters").alias("mate_id"), "made", "let")
        .groupBy("skater_id", "mate_id")
        .agg(F.sum("made").alias("made"), F.sum("let").alias("let"))
    )
    # a skater is always on the ice with themselves: that pair holds the skater's totals
    totals = pairs.where("skater_id = mate_id").select("skater_id", F.col("made").alias("all_made"), F.col("let").alias("all_let"))
    xg = lambda c: c.cast("double") / F.lit(EXACT_SUM_SCALE)
    out = pairs.where("skater_id <> mate_id").join(totals, "skater_id").select(
        "skater_id", "mate_id",
        xg(F.col("made")).alias("xg_for_together"), xg(F.col("let")).alias("xg_against_together"),
        xg(F.col("all_made") - F.col("made")).alias("xg_for_apart"), xg(F.col("all_let") - F.col("let")).alias("xg_against_apart"),
    )
    rate = lambda how: share(f"xg_for_{how}", F.col(f"xg_for_{how}") + F.col(f"xg_against_{how}")).alias(f"xg_share_{how}")
    return out.select(
        "skater_id", "mate_id", "xg_for_together", "xg_against_together", rate("together"),
        "xg_for_apart", "xg_against_apart", rate("apart"),
    )


def _side_sql(slots, own: int) -> str:
    return f"""SELECT shot, event_team_home = {own} AS is_for, xg_adj,
    list_distinct(list_filter([{', '.join(slots[:5])}], lambda x: x > 0)) AS skaters FROM fives"""


TEAMMATE_IMPACT_SQL = f"""
WITH {SHOT_FACTS_CTE},
fives AS (
  SELECT *, row_number() OVER () AS shot FROM shot_facts
  WHERE home_skaters_oi = 5 AND away_skaters_oi = 5 AND home_goalies_oi = 1 AND away_goalies_oi = 1
    AND event_team_home IS NOT NULL
),
sides AS ({_side_sql(HOME_SLOTS, 1)} UNION ALL {_side_sql(AWAY_SLOTS, 0)}),
present AS (SELECT *, unnest(skaters) AS skater_id FROM sides),
mates AS (SELECT DISTINCT skater_id, mate_id FROM (SELECT skater_id, unnest(skaters) AS mate_id FROM present) WHERE skater_id <> mate_id),
sums AS (
  SELECT m.skater_id, m.mate_id,
    coalesce(sum(xg_adj) FILTER (WHERE is_for AND list_contains(skaters, mate_id)), 0) AS ft,
    coalesce(sum(xg_adj) FILTER (WHERE NOT is_for AND list_contains(skaters, mate_id)), 0) AS gt,
    coalesce(sum(xg_adj) FILTER (WHERE is_for AND NOT list_contains(skaters, mate_id)), 0) AS fa,
    coalesce(sum(xg_adj) FILTER (WHERE NOT is_for AND NOT list_contains(skaters, mate_id)), 0) AS ga
  FROM mates m JOIN present p ON p.skater_id = m.skater_id GROUP BY m.skater_id, m.mate_id
)
SELECT skater_id, mate_id, ft AS xg_for_together, gt AS xg_against_together, ft / nullif(ft + gt, 0) AS xg_share_together,
       fa AS xg_for_apart, ga AS xg_against_apart, fa / nullif(fa + ga, 0) AS xg_share_apart
FROM sums
"""
