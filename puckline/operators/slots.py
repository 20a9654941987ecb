"""Line-up slot columns and the arrays built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_SLOTS = [f"home_on_ice_{i}" for i in range(1, 7)]
AWAY_SLOTS = [f"away_on_ice_{i}" for i in range(1, 7)]
SLOT_COLUMNS = HOME_SLOTS + AWAY_SLOTS
LINEUP_COUNTS = ["home_skaters_oi", "home_goalies_oi", "away_skaters_oi", "away_goalies_oi"]


def shooting_side_slots(side_col: str = "event_team_home", slots: int = 6) -> Column:
    """The shooting side's filled slots (values above 0) as an array.

    Home slots when the side flag is 1, away slots when 0, and an empty
    array when it is NULL. Repeated IDs stay repeated.
    """
    home = F.array(*[F.col(c) for c in HOME_SLOTS[:slots]])
    away = F.array(*[F.col(c) for c in AWAY_SLOTS[:slots]])
    side = F.col(side_col)
    chosen = F.when(side == 1, home).when(side == 0, away).otherwise(F.array().cast("array<bigint>"))
    return F.filter(chosen, lambda x: x > 0)
