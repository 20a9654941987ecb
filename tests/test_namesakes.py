"""Distinct names for namesakes, and multipliers on worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from puckline.plans.multipliers import fit_multipliers, save_multipliers
from puckline.plans.namesakes import display_names, named_apart

BIO_DDL = "skater_id BIGINT, skater STRING, teams STRING, position STRING, league STRING"


def test_the_first_form_that_nobody_else_has_is_shown(spark):
    # made-up skaters
    rows = [
        (1, " Ann Lee", "AAA", "C", "X"), (2, "ann lee", "BBB,CCC", "D", "X"), (3, "Ann Léé", "AAA", "C", "X"),
        (4, "Bo Ek", "AAA", "C", "X"), (5, "Bo Ek", "BBB", "L", "X"), (6, "Bo Ek F", "BBB", "R", "X"),
        (7, "Cy Oh", "AAA", "D", "X"), (8, "Cy Oh", "AAA", "D", "X"), (9, "Cy Oh", "AAA", "D", "Y"),
    ]
    bio = spark.createDataFrame(rows, BIO_DDL)
    expected = {1: "Ann Lee F", 2: "ann lee D", 3: "Ann Léé", 4: "Bo Ek F AAA", 5: "Bo Ek F BBB", 6: "Bo Ek F F", 7: "Cy Oh D AAA 7", 8: "Cy Oh D AAA 8", 9: "Cy Oh"}
    assert {r.skater_id: r.display_name for r in display_names(bio).collect()} == expected
    assert {r.skater_id: r.skater for r in named_apart(bio).collect()} == expected
    assert named_apart(bio).columns == bio.columns


def test_multipliers_keep_their_laws(spark, scratch_dir):
    shots = [(f"L{s % 2}", s % 7, 0.05 + s % 5 / 20, int(s % 11 == 0)) for s in range(700)]
    events = spark.createDataFrame([*shots, ("L0", None, 0.5, 1)], "league STRING, shooter_id BIGINT, xg DOUBLE, is_goal BIGINT")
    fitted = {r.shooter_id: r for r in fit_multipliers(events, f"{scratch_dir}/a").collect()}
    goals = sum(r.goals for r in fitted.values())
    assert sum(r.expected_goals for r in fitted.values()) == pytest.approx(goals) and goals == sum(s[3] for s in shots)
    prior = 500 * goals / len(shots)
    for r in fitted.values():
        assert r.xg_adjustment_500 == pytest.approx((r.goals + prior) / (r.expected_goals + prior)) and r.xg_adjustment_500 > 0
    # a league's xG on another scale changes nothing
    scaled = fit_multipliers(events.withColumn("xg", F.col("xg") * F.when(F.col("league") == "L0", 3).otherwise(1)), f"{scratch_dir}/b")
    assert all(r.xg_adjustment_500 == pytest.approx(fitted[r.shooter_id].xg_adjustment_500) for r in scaled.collect())
    none = fit_multipliers(events.withColumn("is_goal", F.lit(0)), f"{scratch_dir}/c")
    assert {r.xg_adjustment_500 for r in none.collect()} == {1.0}
    assert fit_multipliers(events.limit(0), f"{scratch_dir}/d").count() == 0
    assert spark.read.parquet(save_multipliers(none, scratch_dir)).columns == ["shooter_id", "xg_adjustment_500"]
