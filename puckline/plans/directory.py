"""The skater directory published beside the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.functions import latest_team, position_group
from puckline.plans.names import override_names
from puckline.plans.profiles import PROFILES_CTE


def skater_directory(
    season_profile: DataFrame,
    recent_profile: DataFrame,
    bio: DataFrame,
    overrides: dict | None = None,
) -> DataFrame:
    """Every skater of either report once, with name, current club and
    position group. Namesakes keep separate rows; ``overrides`` maps IDs to
    display names that tell them apart."""
    ids = season_profile.select("skater_id").unionByName(recent_profile.select("skater_id")).distinct()
    b = bio.select("skater_id", "skater", "teams", F.col("position").alias("bio_position"))
    df = ids.join(b, "skater_id", "left")
    return df.select(
        override_names(F.col("skater"), F.col("skater_id"), overrides or {}).alias("skater"),
        "skater_id",
        latest_team("teams").alias("team"),
        position_group("bio_position").alias("pos"),
    )


SKATER_DIRECTORY_SQL = f"""
WITH {PROFILES_CTE}
SELECT b.skater, i.skater_id, right(b.teams, 3) AS team,
       CASE WHEN b.position = 'D' THEN 'D' WHEN b.position IS NOT NULL THEN 'F' END AS pos
FROM (SELECT skater_id FROM season_profile UNION SELECT skater_id FROM recent_profile) i
LEFT JOIN skater_bio b ON b.skater_id = i.skater_id
"""
