"""Rules of the reports on small hand-built tables, each with the odd rows
that decide the rule: ties, NULLs, halves, repeats and one-sided games."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from puckline.config import RunConfig, season_toi_floor
from puckline.operators import number_within_group, strict_sum
from puckline.plans import profiles, recent, teams
from puckline.plans.shots import shot_facts

RATES_DDL = (
    "skater_id BIGINT, span STRING, league STRING, team STRING, source_row BIGINT, position STRING, gp INT, "
    "toi DOUBLE, toi_gp DOUBLE, goals_60 DOUBLE, first_assists_60 DOUBLE, second_assists_60 DOUBLE, "
    "shots_60 DOUBLE, i_cf_60 DOUBLE, i_scf_60 DOUBLE, ipp DOUBLE, sh_percent DOUBLE"
)
SCORED_DDL = (
    "game_id BIGINT, event_id BIGINT, league STRING, date DATE, home_team STRING, away_team STRING, "
    "game_time_s INT, event_team_home INT, shooter_id BIGINT, xg DOUBLE"
)


def rate(skater_id, source_row, position="C", gp=10, toi=600.0, goals_60=1.0, a1=0.0, a2=0.0, shots=5.0,
         league="XHL", span="season"):
    return (skater_id, span, league, "AAA", source_row, position, gp, toi, toi / max(gp, 1), goals_60, a1, a2, shots,
            shots, shots, None, None)


def test_floor_steps():
    assert season_toi_floor(dt.date(2025, 10, 31)) == 20
    assert season_toi_floor(dt.date(2025, 11, 1)) == 50
    assert season_toi_floor(dt.date(2026, 1, 15)) == 150
    assert season_toi_floor(dt.date(2026, 3, 1)) == 250


def test_counts_round_half_to_even_and_assists_round_once(spark):
    rows = [
        # 2.5 goals rounds to 2, 3.5 to 4; 0.3 + 0.3 assists round once to 1, not 0 + 0.
        rate(1, 1, goals_60=2.5, a1=0.3, a2=0.3, toi=60.0, gp=1),
        rate(2, 2, goals_60=3.5, a1=0.2, a2=0.3, toi=60.0, gp=1),  # 0.5 assists round to 0
        # 1 goal in 4 games is a pace of 20.5 -> 20.
        rate(3, 3, goals_60=1.0, toi=60.0, gp=4),
        # No games: pace is NULL.
        rate(4, 4, goals_60=1.0, toi=60.0, gp=0),
    ]
    rates = spark.createDataFrame(rows, RATES_DDL)
    cfg = RunConfig(season_toi_floor_override=0)
    got = {r.skater_id: r for r in profiles.individual_profile(rates, cfg).collect()}
    assert (got[1].goals, got[1].assists) == (2, 1)
    assert (got[2].goals, got[2].assists) == (4, 0)
    assert got[3].goals_82 == 20
    assert got[4].goals_82 is None and got[4].points_82 is None


def test_ranks_break_ties_by_source_row_and_keep_null_position_apart(spark):
    rows = [
        rate(10, 3, position="C", shots=5.0),
        rate(11, 1, position="L", shots=5.0),
        rate(12, 2, position="R", shots=7.0),
        rate(13, 4, position="D", shots=1.0),
        rate(14, 5, position=None, shots=9.0),
        rate(15, 6, position="C", shots=None),
        rate(15, 6, position="C", shots=None),  # an exact repeat counts once
        rate(16, 7, position="C", toi=10.0),  # below the floor
    ]
    rates = spark.createDataFrame(rows, RATES_DDL).withColumn("i_cf_60", F.coalesce("shots_60", F.lit(0.0)))
    rates = rates.withColumn("i_scf_60", F.col("i_cf_60"))
    got = {r.skater_id: r for r in profiles.individual_profile(rates, RunConfig(season_toi_floor_override=50))
           .collect()}
    assert set(got) == {10, 11, 12, 13, 14, 15}
    assert got[12].i_shots_60_rank == 1 and got[11].i_shots_60_rank == 2 and got[10].i_shots_60_rank == 3
    assert got[15].i_shots_60_rank == 4  # NULL ranks last
    assert got[13].position == "D" and got[13].i_shots_60_rank == 1
    assert got[14].position is None and got[14].i_shots_60_rank == 1


def test_numbering_matches_a_sort_for_any_block_size(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        g = rng.choice([1, 2, 3])
        rows.append((g, rng.randint(1, 40), rng.randint(0, 3), rng.choice(["a", "b", None])))
    rows += [(9, 5, 1, "x")] * 30  # many copies of one row
    df = spark.createDataFrame(rows, "g BIGINT, e BIGINT, t INT, v STRING")
    for block in (1, 4, 1024):
        got = number_within_group(df, "g", ["e", "t"], "seq", block=block).collect()
        assert len(got) == len(rows)
        by_group = {}
        for r in got:
            by_group.setdefault(r.g, []).append(r)
        for g, rs in by_group.items():
            assert sorted(r.seq for r in rs) == list(range(1, len(rs) + 1))
            ordered = sorted(rs, key=lambda r: r.seq)
            keys = [(r.e, r.t) for r in ordered]
            assert keys == sorted(keys)


def _lineup(game, second, home, away, skaters=(5, 5), goalies=(1, 1)):
    loaded = dt.datetime(2026, 1, 10, 6)
    return (game, second, "XHL", loaded, *home, *away, skaters[0], goalies[0], skaters[1], goalies[1])


def _shot(game, event, second, side, shooter, xg, home="AAA", away="BBB"):
    return (game, event, "XHL", dt.date(2026, 1, 9), home, away, second, side, shooter, xg)


def test_strict_sum_is_null_when_any_value_is(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, 2.0), (2, 3.0)], "k INT, v DOUBLE")
    got = dict(df.groupBy("k").agg(strict_sum("v").alias("s")).collect())
    assert got == {1: None, 2: 5.0}


def test_directory_takes_the_current_club_and_applies_overrides(spark):
    from puckline.plans.directory import skater_directory

    season = spark.createDataFrame([(1,), (2,)], "skater_id BIGINT")
    recent = spark.createDataFrame([(2,), (3,), (4,)], "skater_id BIGINT")
    # Made-up skaters; 1 and 2 share a name.
    bio = spark.createDataFrame(
        [(1, "Sam Lee", "AAA,BBB", "D"), (2, "Sam Lee", "CCC", "L"), (3, "Ana Ö", "DDD", None)],
        "skater_id BIGINT, skater STRING, teams STRING, position STRING",
    )
    got = {r.skater_id: r for r in skater_directory(season, recent, bio, {2: "Sam Lee (CCC)"}).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].skater, got[1].team, got[1].pos) == ("Sam Lee", "BBB", "D")
    assert (got[2].skater, got[2].team, got[2].pos) == ("Sam Lee (CCC)", "CCC", "F")
    assert got[3].pos is None and got[3].skater == "Ana Ö"
    assert (got[4].skater, got[4].team, got[4].pos) == (None, None, None)


def test_recent_games_take_each_skaters_latest_logged_games(spark):
    d = dt.date
    logs = spark.createDataFrame([
        (1, 10, d(2026, 1, 14), "H", 2, 5),
        (1, 10, d(2026, 1, 14), "H", 2, 4),  # repeated pair: the lowest source row counts
        (1, 11, d(2026, 1, 12), "R", 2, 3),
        (1, 12, d(2026, 1, 12), "H", 2, 2),  # same date: the lower source row comes first
        (1, 13, d(2026, 1, 10), "R", 2, 1),
        (1, 14, d(2026, 1, 15), "H", 2, 6),  # the run date itself is excluded
        (1, 15, d(2025, 12, 15), "H", 2, 7),  # 31 days before: outside the window
        (1, 16, d(2026, 1, 13), "H", 1, 8),  # not a regular-season game
        (2, 10, d(2026, 1, 14), "R", 2, 9),
    ], "skater_id BIGINT, game_id BIGINT, date DATE, home_away STRING, game_type INT, source_row BIGINT")
    profile = spark.createDataFrame([(1, 3), (2, 5), (3, 2)], "skater_id BIGINT, gp INT")
    got = sorted((r.skater_id, r.game_id, r.game_count) for r in recent.recent_games(logs, profile).collect())
    assert got == [(1, 10, 1), (1, 11, 3), (1, 12, 2), (2, 10, 1)]


def test_team_report_joins_recent_figures_and_builds_the_logo(spark):
    ddl = "league STRING, team STRING, xg_for DOUBLE, xg_against DOUBLE, xg_share DOUBLE"
    season_rows = spark.createDataFrame([("XHL", "AAA", 3.0, 1.0, 0.75), ("XHL", "BBB", None, 2.0, None)], ddl)
    recent_rows = spark.createDataFrame([("XHL", "AAA", 1.0, 1.0, 0.5), ("YHL", "AAA", 9.0, 9.0, 0.5)], ddl)
    cfg = RunConfig(logo_prefix="https://logos.example.test/")  # a made-up address
    got = {r.team: r for r in teams.team_report(season_rows, recent_rows, cfg).collect()}
    assert set(got) == {"AAA", "BBB"}
    assert (got["AAA"].xg_season, got["AAA"].xg_five_gp, got["AAA"].xg_perc_five_gp) == (3.0, 1.0, 0.5)
    assert got["BBB"].xg_five_gp is None and got["BBB"].opp_xg_season == 2.0
    assert got["AAA"].logo == "https://logos.example.test/AAA_light.svg"


def test_season_report_ranks_before_filling_and_fills_unmatched_skaters(spark):
    from puckline.plans.season import season_report

    cfg = RunConfig(season_toi_floor_override=0)
    profile = profiles.individual_profile(spark.createDataFrame([
        rate(1, 1, toi=60.0), rate(2, 2, toi=60.0), rate(3, 3, toi=60.0),
    ], RATES_DDL), cfg)
    on_ice = spark.createDataFrame(
        [("season", "XHL", 1, "F", 1, 1, 0.5)],
        "span STRING, league STRING, skater_id BIGINT, position STRING, oi_cf_60_rank BIGINT, "
        "oi_scf_60_rank BIGINT, oi_sh_percent DOUBLE",
    )
    ind = spark.createDataFrame([(1, 1.0, 0.5, 0.5), (2, 1.0, 0.25, 0.25)],
                                "shooter_id BIGINT, xg_adjustment_500 DOUBLE, i_xg_raw DOUBLE, i_xg_adjusted DOUBLE")
    oi = spark.createDataFrame([(1, 1.0, 1.0)], "skater_id BIGINT, oi_xg_raw DOUBLE, oi_xg_adjusted DOUBLE")
    bio = spark.createDataFrame([(1, "One")], "skater_id BIGINT, skater STRING")
    got = {r.skater_id: r for r in season_report(profile, on_ice, ind, oi, bio, cfg).collect()}
    assert [got[k].i_xg_adjusted_60_rank for k in (1, 2, 3)] == [1, 2, 3]  # no shot ranks last
    assert got[2].oi_cf_60_rank == 0 and got[2].oi_sh_percent == 0.0  # unmatched on-ice row becomes 0
    assert got[1].skt_xg_adjusted_percent == 0.5 and got[2].skt_xg_adjusted_percent == 0.0
    assert got[3].oi_xg_adjusted_60_rank == 3 and got[1].oi_xg_adjusted_60_rank == 1
    assert got[1].skater == "One" and got[2].skater is None
    assert got[1].toi_filter == 0 and got[1].updated == cfg.as_of
