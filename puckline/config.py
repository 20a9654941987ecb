"""Run configuration.

Every date-dependent threshold is derived from ``as_of`` here, so no transform
ever reads the wall clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Season ice-time floor in minutes by run date: the floor applies to runs
# strictly before each cut-off date; later runs use the final value.
TOI_FLOOR_STEPS: tuple[tuple[str, int], ...] = (
    ("2025-11-01", 20),
    ("2025-12-01", 50),
    ("2026-01-01", 100),
    ("2026-02-01", 150),
    ("2026-03-01", 200),
)
TOI_FLOOR_FINAL = 250

# Ice-time floor in minutes for the recent-form pages.
RECENT_TOI_FLOOR = 20

DEFAULT_SEASON = 20252026
DEFAULT_AS_OF = dt.date(2026, 1, 15)
DEFAULT_LOGO_PREFIX = "https://assets.example.test/logos/"
LOGO_SUFFIX = "_light.svg"


def season_toi_floor(as_of: dt.date, steps=TOI_FLOOR_STEPS, final=TOI_FLOOR_FINAL) -> int:
    """Season floor for a run date: the first step whose cut-off lies after it."""
    for cutoff, minutes in steps:
        if as_of < dt.date.fromisoformat(cutoff):
            return minutes
    return final


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one scheduled run.

    ``as_of`` is the run date. Refreshes cover games dated in the
    ``refresh_days`` before it (the run date excluded); game logs cover the
    ``log_days`` before it; recent team form uses ``recent_games`` games;
    season pace is per ``pace_games`` games.
    """

    as_of: dt.date = DEFAULT_AS_OF
    season: int = DEFAULT_SEASON
    refresh_days: int = 8
    log_days: int = 30
    recent_games: int = 5
    pace_games: int = 82
    recent_toi_floor: int = RECENT_TOI_FLOOR
    season_toi_floor_override: int | None = None
    name_overrides: dict = field(default_factory=dict)
    logo_prefix: str = DEFAULT_LOGO_PREFIX
    regular_season_type: int = 2

    @property
    def season_toi_floor(self) -> int:
        if self.season_toi_floor_override is not None:
            return self.season_toi_floor_override
        return season_toi_floor(self.as_of)

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        from dataclasses import replace

        return replace(self, as_of=as_of)
