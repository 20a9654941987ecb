"""Reusable table operators built from DataFrame calls."""

from puckline.operators.blocks import join_within_games, once_within_games
from puckline.operators.deliveries import latest_delivery
from puckline.operators.numbering import number_within_group
from puckline.operators.ranking import rank_in_group
from puckline.operators.slots import (
    AWAY_SLOTS,
    HOME_SLOTS,
    LINEUP_COUNTS,
    SLOT_COLUMNS,
    shooting_side_slots,
)
from puckline.operators.sums import exact_sum, strict_sum

__all__ = [
    "AWAY_SLOTS",
    "HOME_SLOTS",
    "LINEUP_COUNTS",
    "SLOT_COLUMNS",
    "exact_sum",
    "join_within_games",
    "latest_delivery",
    "number_within_group",
    "once_within_games",
    "rank_in_group",
    "shooting_side_slots",
    "strict_sum",
]
