"""What each later delivery of a game changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckline.plans.store import PBP_COLUMNS

_KEY = ("game_id", "event_id", "loaded_at")


def _content() -> F.Column:
    """A checksum of an event's columns, so long texts aren't shuffled."""
    values = [c for c in PBP_COLUMNS if c not in _KEY]
    # adding 0 turns -0.0 into 0.0, which is the same value
    return F.sha2(F.to_json(F.struct(*[(F.col(c) + 0.0 if c.endswith("_coord") else F.col(c)).alias(c) for c in values])), 256)


def delivery_changes(pbp_events: DataFrame) -> DataFrame:
    """Events that differ between a game's delivery and the one just before it:
    added, removed or changed, with the shooters before and after.

    Each row of a game with several deliveries takes part twice, as the newer
    side of its own delivery and as the older side of the next. One aggregate
    then meets both sides; games delivered once drop out before it. The list of
    deliveries of the other games is small and is broadcast, so only their
    events are checked and shuffled.
    """
    in_time = Window.partitionBy("game_id").orderBy("loaded_at")
    deliveries = (
        pbp_events.select("game_id", "loaded_at").distinct()
        .withColumn("before", F.lag("loaded_at").over(in_time))
        .withColumn("after", F.lead("loaded_at").over(in_time))
        .where("before is not null or after is not null")
    )
    newer = F.struct(F.col("loaded_at").alias("at"), F.col("before").alias("previous"), F.lit(True).alias("is_new"))
    older = F.struct(F.col("after").alias("at"), F.col("loaded_at").alias("previous"), F.lit(False).alias("is_new"))
    sides = F.filter(F.array(newer, older), lambda s: s["at"].isNotNull() & s["previous"].isNotNull())
    rows = pbp_events.join(F.broadcast(deliveries), ["game_id", "loaded_at"])
    rows = rows.select("game_id", "event_id", "shooter_id", _content().alias("content"), F.inline(sides))
    new, old = F.col("is_new"), ~F.col("is_new")
    compared = rows.groupBy("game_id", F.col("at").alias("loaded_at"), "event_id", F.col("previous").alias("previous_loaded_at")).agg(
        F.max(F.when(new, F.col("content"))).alias("new"),
        F.max(F.when(old, F.col("content"))).alias("old"),
        F.max(F.when(old, F.col("shooter_id"))).alias("old_shooter_id"),
        F.max(F.when(new, F.col("shooter_id"))).alias("new_shooter_id"),
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return compared.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "game_id", "loaded_at", "event_id", "previous_loaded_at", change.alias("change"), "old_shooter_id", "new_shooter_id"
    )


DELIVERY_CHANGES_SQL = """
WITH deliveries AS (
  SELECT game_id, loaded_at, lag(loaded_at) OVER (PARTITION BY game_id ORDER BY loaded_at) AS previous_loaded_at
  FROM (SELECT DISTINCT game_id, loaded_at FROM pbp_events)
),
events AS (SELECT DISTINCT * FROM pbp_events),
newer AS (
  SELECT e.*, d.previous_loaded_at FROM events e JOIN deliveries d USING (game_id, loaded_at)
  WHERE d.previous_loaded_at IS NOT NULL
),
older AS (
  SELECT e.* REPLACE (d.loaded_at AS loaded_at), d.previous_loaded_at
  FROM events e JOIN deliveries d ON d.game_id = e.game_id AND d.previous_loaded_at = e.loaded_at
)
SELECT coalesce(n.game_id, o.game_id) AS game_id, coalesce(n.loaded_at, o.loaded_at) AS loaded_at,
       coalesce(n.event_id, o.event_id) AS event_id,
       coalesce(n.previous_loaded_at, o.previous_loaded_at) AS previous_loaded_at,
       CASE WHEN o.game_id IS NULL THEN 'added' WHEN n.game_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.shooter_id AS old_shooter_id, n.shooter_id AS new_shooter_id
FROM newer n FULL JOIN older o ON o.game_id = n.game_id AND o.loaded_at = n.loaded_at AND o.event_id = n.event_id
WHERE n IS DISTINCT FROM o
"""
