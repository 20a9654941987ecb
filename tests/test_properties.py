"""Properties over the regular tables: ranks are permutations, zero-filled
team totals balance, and results do not depend on the number of shuffle
partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from puckline import jobs
from tests.helpers import assert_same_rows


def test_ranks_are_permutations_within_league_and_position(spark, data_dir):
    profile = jobs.individual_profile_table(spark, os.path.join(data_dir, "sf0.01"))
    for rank in ("i_shots_60_rank", "i_cf_60_rank", "i_scf_60_rank"):
        bad = (
            profile.groupBy("league", "position")
            .agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("lo"), F.max(rank).alias("hi"),
                 F.count_distinct(rank).alias("d"))
            .where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
        )
        assert bad.count() == 0, rank


def test_zero_filled_league_totals_balance(spark, data_dir):
    teams = jobs.team_season_xg_zero_table(spark, os.path.join(data_dir, "odd"))
    for r in teams.groupBy("league").agg(F.sum("xg_for").alias("f"), F.sum("xg_against").alias("a")).collect():
        assert abs(r.f - r.a) < 1e-9


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = jobs.recent_report_table(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = jobs.recent_report_table(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, few, "recent report")
