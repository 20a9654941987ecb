"""Distinct names for skaters who share one, for reports that are searched by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import latest_team, position_group

# white space of any kind around a name
_AROUND = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def display_names(bio: DataFrame) -> DataFrame:
    """Each skater's shortest name that no other skater of the league has.

    A name may be followed by the position group, then the current club, then
    the skater's ID. The first of these forms that equals no form of another
    skater is taken, or the last one; case doesn't matter, accents do.
    """
    parts = [F.regexp_replace("skater", _AROUND, ""), position_group("position"), latest_team("teams"), F.col("skater_id").cast("string")]
    forms = F.posexplode(F.array(*(F.concat_ws(" ", *parts[:n]) for n in range(1, 5)))).alias("place", "form")
    rows = bio.select("league", "skater_id", forms).withColumn("key", F.lower("form"))
    owners = rows.groupBy("league", "key").agg((F.min("skater_id") == F.max("skater_id")).alias("own"))
    chosen = F.coalesce(F.min_by("form", F.when(F.col("own"), F.col("place"))), F.max_by("form", "place"))
    return rows.join(owners, ["league", "key"]).groupBy("league", "skater_id").agg(chosen.alias("display_name"))


def named_apart(bio: DataFrame) -> DataFrame:
    """The skater directory with distinct names in place of the plain ones."""
    names = display_names(bio).select("skater_id", "display_name")
    return bio.join(names, "skater_id", "left").withColumn("skater", F.col("display_name")).select(*bio.columns)


DISPLAY_NAMES_SQL = r"""
WITH parts AS (
  SELECT league, skater_id, regexp_replace(skater, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name,
         CASE WHEN position = 'D' THEN 'D' ELSE 'F' END AS pos, right(teams, 3) AS club
  FROM skater_bio
),
forms AS (
  SELECT league, skater_id, 1 AS place, name AS form FROM parts
  UNION ALL SELECT league, skater_id, 2, concat_ws(' ', name, pos) FROM parts
  UNION ALL SELECT league, skater_id, 3, concat_ws(' ', name, pos, club) FROM parts
  UNION ALL SELECT league, skater_id, 4, concat_ws(' ', name, pos, club, skater_id) FROM parts
),
own AS (
  SELECT f.* FROM forms f
  WHERE f.place = 4 OR NOT EXISTS (
    SELECT 1 FROM forms o WHERE o.league = f.league AND o.skater_id <> f.skater_id AND lower(o.form) = lower(f.form))
)
SELECT league, skater_id, arg_min(form, place) AS display_name FROM own GROUP BY league, skater_id
"""
