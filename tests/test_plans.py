"""Physical plans of the shot, attribution and report jobs: no cartesian
product or nested-loop join, no Python evaluation, and filters and column
selection reach the Parquet scans."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from puckline import jobs
from puckline.plans import history, recent, refresh
from puckline.sources.tables import game_batch
from puckline.streaming import stores as streamed

JOBS = {
    "attach_scores": jobs.attach_scores_table,
    "individual_xg": jobs.individual_xg_table,
    "on_ice_xg": jobs.on_ice_xg_table,
    "skater_game_xg": jobs.skater_game_xg_table,
    "recent_skater_xg": jobs.recent_skater_xg_table,
    "recent_report": jobs.recent_report_table,
    "five_on_five_share": jobs.five_on_five_share_table,
    "game_xg": jobs.game_xg_table,
    "team_season_xg": jobs.team_season_xg_table,
    "team_recent_xg": jobs.team_recent_xg_table,
    "skater_directory": jobs.skater_directory_table,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_product_and_no_python(spark, data_dir, name):
    df = JOBS[name](spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scores_filter_and_columns_reach_the_scan(spark, data_dir):
    text = plan_text(jobs.attach_scores_table(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(xg), GreaterThan(xg,0.0)" in text
    assert "description" not in text  # the long text column is never read


def test_team_recent_window_is_cut_before_the_shuffle(spark, data_dir):
    text = plan_text(jobs.team_recent_xg_table(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text


def moved_columns(df, exchange: str) -> list[set[str]]:
    """The columns that each exchange of the given kind moves in a plan."""
    found = []

    def walk(node):
        if node.nodeName() == exchange:
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def shuffled_columns(df) -> list[set[str]]:
    """The columns that each shuffle of a plan moves."""
    return moved_columns(df, "Exchange")


@pytest.fixture()
def static_plans(spark):
    """Sets the largest table that Spark broadcasts of its own accord, and keeps plans as first made."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {key: spark.conf.get(key) for key in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda threshold: spark.conf.set(keys[0], threshold)
    for key, value in before.items():
        spark.conf.set(key, value)


MERGED = {
    "game_xg": jobs.game_xg_table,
    "individual_xg": jobs.individual_xg_table,
    "lineup_coverage": jobs.lineup_coverage_table,
    "shots_without_lineup": jobs.shots_without_lineup_table,
}


@pytest.mark.parametrize("name", sorted(MERGED))
def test_no_table_of_events_or_seconds_is_broadcast(spark, data_dir, static_plans, name):
    static_plans("1g")  # every test table is smaller
    sent = moved_columns(MERGED[name](spark, os.path.join(data_dir, "sf0.001")), "BroadcastExchange")
    assert sent and not any({"event_id", "game_time_s"} & columns for columns in sent)


def test_the_newest_delivery_is_kept_without_a_shuffle_of_the_rows(spark, data_dir, static_plans):
    static_plans("-1")
    inputs = jobs.Inputs(spark, os.path.join(data_dir, "sf0.001"))
    for store in (inputs.season_store, inputs.lineup_store):
        assert not any("game_time_s" in columns for columns in shuffled_columns(store))


def test_only_events_of_games_delivered_again_are_compared(spark, data_dir, static_plans):
    static_plans("-1")
    moved = shuffled_columns(jobs.delivery_changes_table(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("event_id" in columns for columns in moved) == 1  # to compare them, not to find them


def test_repeated_seconds_are_counted_where_their_rows_are_dealt(spark, data_dir, static_plans):
    static_plans("-1")
    moved = shuffled_columns(jobs.lineup_duplicates_table(spark, os.path.join(data_dir, "sf0.001")))
    # whole line-ups are dealt out before they are counted, and not again after
    assert ["home_on_ice_1" in columns for columns in moved if "game_time_s" in columns] == [True]


def test_seconds_of_a_unit_are_dealt_out_before_repeats_are_dropped(spark, data_dir, static_plans):
    static_plans("-1")
    text = plan_text(jobs.line_combinations_table(spark, os.path.join(data_dir, "sf0.001")))
    assert re.search(r"hashpartitioning\(game_id#\d+L, game_time_s#\d+, \d+\), REPARTITION_BY_COL", text)


def test_a_replay_picks_its_games_without_a_shuffle_of_the_rows(spark, data_dir, static_plans):
    static_plans("-1")
    inputs = jobs.Inputs(spark, os.path.join(data_dir, "sf0.001"))
    last_runs = refresh.last_refresh_day(inputs.table("game_schedule"), dt.date(2025, 10, 8), dt.date(2026, 1, 15))
    for name in ("pbp_events", "lineups"):
        assert not any("game_time_s" in columns for columns in shuffled_columns(refresh.replayed(inputs.table(name), last_runs)))


def test_rows_of_listed_games_are_picked_without_a_shuffle(spark, data_dir, static_plans):
    static_plans("-1")
    inputs = jobs.Inputs(spark, os.path.join(data_dir, "sf0.001"))
    events, line_ups, listed = (inputs.table(name) for name in ("pbp_events", "lineups", "game_schedule"))
    for rows in (*game_batch(events, line_ups, listed), recent.shots_in_recent_games(events, listed)):
        assert not any("game_time_s" in columns for columns in shuffled_columns(rows))


def test_shots_get_their_multiplier_without_a_shuffle_by_shooter(spark, data_dir, static_plans):
    static_plans("-1")
    text = plan_text(jobs.game_xg_table(spark, os.path.join(data_dir, "sf0.001")))
    assert "hashpartitioning(shooter_id" not in text


def test_history_merges_shots_with_scores_and_seconds(spark, data_dir, static_plans, monkeypatch):
    static_plans("1g")
    written = []
    monkeypatch.setattr(history, "materialize", lambda df, path: written.append(df) or df)
    jobs.team_xg_history_table(spark, os.path.join(data_dir, "sf0.001"))
    sent = moved_columns(written[0], "BroadcastExchange")
    assert sent and not any({"event_id", "game_time_s"} & columns for columns in sent)


def test_streamed_figures_are_computed_once(spark, scratch_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(streamed, "replace_games", lambda *args: kept.append(args[3].storageLevel.useMemory))
    games = spark.createDataFrame([("A", 1)], "league string, game_id bigint")
    scores = spark.createDataFrame([(1, 1, 0.5)], "game_id bigint, event_id bigint, xg double")
    multipliers = spark.createDataFrame([(1, 1.0)], "shooter_id bigint, xg_adjustment_500 double")
    streamed.refresh_game_xg(spark, scratch_dir, games, scores, multipliers)
    assert kept == [True]


def test_event_and_lineup_rows_are_shuffled_once(spark, data_dir):
    # as for tables of which none is small
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        moved = shuffled_columns(jobs.Inputs(spark, os.path.join(data_dir, "sf0.001")).shot_facts)
        features = shuffled_columns(jobs.feature_transform_table(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum("away_team" in columns and "xg" not in columns for columns in moved) == 1
    assert sum("home_on_ice_1" in columns and "xg" not in columns for columns in moved) == 1
    assert features and not any("description" in columns for columns in features)


def test_numbering_moves_whole_rows_twice_at_most(spark, data_dir, static_plans):
    """Once to count copies and once to number them; the sizes of the blocks
    come from two columns."""
    static_plans("-1")
    moved = shuffled_columns(jobs.feature_transform_table(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("shot_type" in columns for columns in moved) == 2


@pytest.mark.parametrize("name", ["game_xg", "individual_xg"])
def test_neighbouring_events_of_a_game_travel_together(spark, data_dir, static_plans, name):
    static_plans("-1")
    dealt = re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan_text(MERGED[name](spark, os.path.join(data_dir, "sf0.001"))))
    assert sum("__run" in keys for keys in dealt) == 4  # events and scores, then shots and line-ups
    assert not any("event_id" in keys or "game_time_s" in keys for keys in dealt)
