"""The team table's history equals the table of a store rebuilt for that run date."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from puckline import jobs
from puckline.plans import refresh
from puckline.sources.tables import read_tables
from tests.helpers import assert_same_rows

DAYS = (dt.date(2025, 11, 20), dt.date(2026, 1, 3), dt.date(2026, 1, 15))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_rebuilt_tables(spark, data_dir, scratch_dir, folder):
    root = os.path.join(data_dir, folder)
    history = jobs.team_xg_history_table(spark, root).cache()
    tables = read_tables(spark, root)
    for day in DAYS:
        store = refresh.full_rebuild(
            spark, f"{scratch_dir}/{day}", tables["pbp_events"], tables["lineups"], tables["game_schedule"], day
        )
        landed = tables["lineups"].where(F.col("loaded_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))
        lineups = landed.join(store.select("game_id").distinct(), "game_id", "left_semi")
        inputs = jobs.Inputs(spark, None, tables={**tables, "season_store": store, "lineups": lineups})
        expected = inputs.reports()["team_report"].drop("logo")
        got = history.where(F.col("run_date") == F.lit(day)).drop("run_date")
        assert got.columns == expected.columns
        assert_same_rows(got.collect(), expected.collect(), f"{folder} on {day}")
    history.unpersist()


def test_every_report_row_has_one_place(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    placed = jobs.report_order_table(spark, root).cache()
    gaps = placed.groupBy("report", "league").agg(F.max("place").alias("last"), F.count("*").alias("rows"), F.countDistinct("place").alias("places"))
    assert gaps.where("last <> rows or places <> rows").count() == 0
    rows = {r.report: r["count"] for r in placed.groupBy("report").count().collect()}
    assert rows["full_season"] == jobs.individual_profile_table(spark, root).count()
    assert rows["five_gp"] == rows["five_game_oi_xg_perc"] == jobs.recent_individual_profile_table(spark, root).count()
    assert rows["data_validation"] == jobs.skater_directory_table(spark, root).count()
    names = {r.skater_id: r.skater for r in jobs.skater_directory_table(spark, root).collect()}
    for league in {r.league for r in gaps.collect()}:
        ids = placed.where((F.col("report") == "data_validation") & (F.col("league") == league)).orderBy("place").collect()
        listed = [names[r.skater_id] for r in ids if names[r.skater_id] is not None]
        assert listed == sorted(listed)
    placed.unpersist()
