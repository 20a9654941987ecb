"""Store upkeep, recent form and coverage on small made-up tables, with the
results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from puckline.plans import profiles, recent, season
from puckline.plans.shots import attach_scores, shot_facts

AS_OF = dt.date(2026, 1, 15)
MULTIPLIERS_DDL = "shooter_id BIGINT, xg_adjustment_500 DOUBLE"


def day(d: int) -> dt.date:
    return dt.date(2026, 1, d)


def event(game, number, loaded_day, game_day=9, league="XHL"):
    loaded = dt.datetime(2026, 1, loaded_day, 6)
    return (game, number, league, 20252026, loaded, day(game_day), 1, 10, "AAA", "BBB", "SHOT", 1, 7, 1.0, 2.0, "wrist", "d")


@pytest.fixture(scope="module")
def games(spark):
    rows = [
        (1, "AAA", 2, day(10)),
        (2, "AAA", 2, day(14)), (2, "BBB", 2, day(14)),  # listed by both clubs
        (3, "AAA", 2, day(1)),
        (4, "AAA", 2, day(15)),  # on the run date
        (5, "AAA", 1, day(12)),  # not a regular-season game
        (6, "AAA", 2, day(7)),  # eight days before
        (7, "AAA", 2, day(6)),  # nine days before
        (8, "AAA", 2, day(3)), (8, "BBB", 2, day(9)),  # postponed: either date counts
    ]
    full = [(g, club, "XHL", 20252026, kind, d, "BBB", "AAA") for g, club, kind, d in rows]
    return spark.createDataFrame(
        full, "game_id BIGINT, club STRING, league STRING, season INT, game_type INT, date DATE, away_team STRING, home_team STRING"
    )


def stored(df):
    return sorted((r.game_id, r.event_id, r.loaded_at.day) for r in df.collect())


def test_on_ice_ranks_use_their_own_page(spark):
    rows = [(1, "season", "C", 1, 200.0, 50.0), (2, "season", "L", 2, 200.0, 60.0), (2, "season", "L", 2, 200.0, 60.0),
            (3, "season", "D", 3, 200.0, 10.0), (4, "season", "R", 4, 149.0, 99.0), (5, "recent", "R", 5, 200.0, 99.0),
            (6, "season", "R", 6, 150.0, None)]
    full = [(i, span, "XHL", "AAA", row, pos, toi, cf, cf, 0.1) for i, span, pos, row, toi, cf in rows]
    rates = spark.createDataFrame(
        full, "skater_id BIGINT, span STRING, league STRING, team STRING, source_row BIGINT, position STRING, toi DOUBLE, "
        "cf_60 DOUBLE, scf_60 DOUBLE, on_ice_sh_percent DOUBLE"
    )
    got = sorted((r.skater_id, r.position, r.oi_cf_60_rank) for r in profiles.on_ice_profile(rates, "season", 150).collect())
    assert got == [(1, "F", 2), (2, "F", 1), (3, "D", 1), (6, "F", 3)]
