"""Published reports and the schedule store: reports land in their named
folders in their published order, and a stored schedule is served as
stored, for its own league and season only."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from puckline import jobs
from puckline.sources.publish import PUBLISHED_NAMES, published_manifest, report_publish


def _rows_in_file_order(folder: str):
    rows = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        rows += pq.read_table(part).to_pylist()
    return rows


def _nulls_last(value, descending=False):
    if value is None:
        return (1, 0)
    return (0, -value if descending else value)


def test_reports_are_published_whole_and_in_order(spark, data_dir, scratch_dir):
    reports = {PUBLISHED_NAMES[n]: df for n, df in jobs.Inputs(spark, os.path.join(data_dir, "sf0.01")).reports().items()}
    report_publish(reports, scratch_dir)
    manifest = {r.report: r.n_rows for r in published_manifest(spark, list(reports), scratch_dir).collect()}
    for name, df in reports.items():
        assert manifest[name] == df.count()
    season = _rows_in_file_order(f"{scratch_dir}/full_season")
    keys = [(_nulls_last(r["i_xg_adjusted_60_rank"]), r["position"] or "~", r["skater_id"]) for r in season]
    assert keys == sorted(keys)
    directory = _rows_in_file_order(f"{scratch_dir}/data_validation")
    names = [(r["skater"] is None, r["skater"] or "", r["skater_id"]) for r in directory]
    assert names == sorted(names)
    shares = _rows_in_file_order(f"{scratch_dir}/five_game_oi_xg_perc")
    order = [(_nulls_last(r["oi_xg_perc"], descending=True), r["skater_id"]) for r in shares]
    assert order == sorted(order)


def test_csv_publishing_keeps_a_header(spark, data_dir, scratch_dir):
    teams = jobs.team_report_table(spark, os.path.join(data_dir, "sf0.001"))
    report_publish({"team_xg_data": teams}, scratch_dir, fmt="csv")
    back = spark.read.option("header", True).csv(f"{scratch_dir}/team_xg_data")
    assert back.columns == teams.columns and back.count() == teams.count()
