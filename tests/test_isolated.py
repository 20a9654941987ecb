"""Skater values from the xG balance, against a dense solution of the same fit."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from puckline import jobs
from puckline.operators import AWAY_SLOTS, HOME_SLOTS, LINEUP_COUNTS
from puckline.plans import isolated
from puckline.plans.isolated import isolated_impact

COLUMNS = ["league", "event_team_home", "xg_adj", *LINEUP_COUNTS, *HOME_SLOTS, *AWAY_SLOTS]
DDL = "league STRING, event_team_home BIGINT, xg_adj DOUBLE, " + ", ".join(f"{c} BIGINT" for c in COLUMNS[3:])


def dense(rows) -> dict[int, tuple[int, float]]:
    """Shots and value of each skater, with all equations in one matrix."""
    present = lambda r, slots: {r[s] for s in slots[:5] if r[s] and r[s] > 0}
    rows = [r for r in rows if [r[c] for c in LINEUP_COUNTS] == [5, 1, 5, 1] and r["event_team_home"] is not None]
    skaters = sorted(set().union(*(present(r, HOME_SLOTS) | present(r, AWAY_SLOTS) for r in rows)))
    leagues = sorted({str(r["league"]) for r in rows})
    x, y = np.zeros((len(rows), len(skaters) + len(leagues))), np.zeros(len(rows))
    shots = dict.fromkeys(skaters, 0)
    for i, r in enumerate(rows):
        home, away = present(r, HOME_SLOTS), present(r, AWAY_SLOTS)
        for s in home | away:
            x[i, skaters.index(s)] = (s in home) - (s in away)
            shots[s] += 1
        x[i, len(skaters) + leagues.index(str(r["league"]))] = 1
        y[i] = r["xg_adj"] if r["event_team_home"] else -r["xg_adj"]
    penalty = np.diag([100.0] * len(skaters) + [0.0] * len(leagues))
    values = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return {s: (shots[s], 100 * float(v)) for s, v in zip(skaters, values)}


def check(found, expected):
    found = {r.skater_id: (r.shots, r.impact_100) for r in found}
    assert found.keys() == expected.keys()
    for s, (shots, impact) in expected.items():
        assert found[s][0] == shots and found[s][1] == pytest.approx(impact, rel=1e-5, abs=1e-6)


def made_up_shots(n: int = 400):
    pick = random.Random(5)
    rows = []
    for i in range(n):
        league = ("X", "Y", None)[i % 3]
        # some skaters play in two leagues; slots may be empty, repeated, or name a skater of the other side
        ids = [pick.choice((0, None, *range(1 + 8 * (i % 3), 20 + 8 * (i % 3)))) for _ in range(12)]
        rows.append((league, pick.choice((0, 1, 1, None)), pick.random(), pick.choice((5, 5, 5, 4)), 1, 5, 1, *ids))
    return rows + rows[:20]


def test_values_equal_the_dense_solution(spark, scratch_dir):
    table = spark.createDataFrame(made_up_shots(), DDL)
    found = isolated_impact(table, f"{scratch_dir}/a").collect()
    check(found, dense(table.collect()))
    swapped = table.select("league", (1 - F.col("event_team_home")).alias("event_team_home"), "xg_adj", *LINEUP_COUNTS, *(
        F.col(a).alias(b) for a, b in zip(HOME_SLOTS + AWAY_SLOTS, AWAY_SLOTS + HOME_SLOTS)
    ))
    check(isolated_impact(swapped, f"{scratch_dir}/b").collect(), {r.skater_id: (r.shots, r.impact_100) for r in found})
    assert isolated_impact(table.limit(0), f"{scratch_dir}/c").count() == 0


def test_leagues_without_common_skaters_take_one_step(spark, scratch_dir):
    pick = random.Random(7)
    rows = [
        (f"L{i % 4}", i % 2, pick.random(), 5, 1, 5, 1, *(100 * (i % 4) + s for s in pick.sample(range(1, 60), 12)))
        for i in range(600)
    ]
    table = spark.createDataFrame(rows, DDL)
    check(isolated_impact(table, scratch_dir).collect(), dense(table.collect()))
    # the second step only finds that nothing is left
    assert len([name for name in os.listdir(scratch_dir) if name.startswith("step-")]) <= 2


def test_a_league_larger_than_a_block(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(isolated, "BLOCK", 8)
    table = spark.createDataFrame(made_up_shots(), DDL)
    check(isolated_impact(table, scratch_dir).collect(), dense(table.collect()))


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_stored_shots(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    check(jobs.isolated_impact_table(spark, root).collect(), dense(jobs.shot_facts_table(spark, root).collect()))
