"""Column expressions: all native Spark functions, no Python UDFs."""

from puckline.functions.scalar import (
    count_from_rate,
    date_offset,
    id_after_marker,
    latest_team,
    per_sixty,
    position_group,
    season_pace,
    share,
    toi_floor,
    url_template,
)

__all__ = [
    "count_from_rate",
    "date_offset",
    "id_after_marker",
    "latest_team",
    "per_sixty",
    "position_group",
    "season_pace",
    "share",
    "toi_floor",
    "url_template",
]
