"""The command line writes a query's result and runs the daily job."""

from __future__ import annotations

import os
from collections import defaultdict

from puckline import jobs
from puckline.__main__ import main, query_names
from puckline.plans.model_values import skater_model_values
from puckline.plans.scoring import ATTEMPT_TYPES
from puckline.plans.shots import SHOT_FACTS_CTE
from tests.helpers import assert_same_rows, duck


def test_every_job_is_a_query_name():
    names = query_names()
    assert "season_report" in names and "daily_run" in names and len(names) >= 40


def test_query_command_writes_the_result(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = f"{scratch_dir}/game_xg"
    assert main(["query", "game_xg", "--tables", tables, "--out", out]) == 0
    assert_same_rows(spark.read.parquet(out).collect(), jobs.game_xg_table(spark, tables).collect(), "game_xg")


def test_daily_command_reports_a_stopped_run(spark, data_dir, scratch_dir, capsys):
    code = main(["daily", "--tables", os.path.join(data_dir, "sf0.01"), "--out", f"{scratch_dir}/run"])
    assert code == 1
    assert "gate\t" in capsys.readouterr().out


def test_a_stored_model_scores_the_season_and_carries_both_reports(spark, data_dir, scratch_dir, capsys):
    tables, model, out = os.path.join(data_dir, "sf0.001"), f"{scratch_dir}/model", f"{scratch_dir}/run"
    assert main(["fit-model", "--tables", tables, "--out", model, "--before", "2025-12-15"]) == 0
    capsys.readouterr()
    assert main(["daily", "--tables", tables, "--out", out, "--landed", "run_attempts", "--model", model]) == 0
    log = {name: path for _, name, _, _, path in (line.split("\t") for line in capsys.readouterr().out.splitlines() if line.count("\t") == 4)}
    assert {"full_season", "five_gp", "data_validation", "team_xg_data"} <= log.keys()
    # the model's scores in place of the given ones, and the rest by SQL
    con = duck(tables)
    con.execute(f"CREATE OR REPLACE VIEW shot_scores AS SELECT * FROM read_parquet('{log['shot_scores']}/*.parquet')")
    scored = con.execute(f"""WITH {SHOT_FACTS_CTE} SELECT e.event_type IN {ATTEMPT_TYPES}, count(s.xg) = count(*), count(s.xg)
        FROM season_store e LEFT JOIN shot_scores s USING (game_id, event_id) GROUP BY 1""").fetchall()
    assert {(shot, whole, n > 0) for shot, whole, n in scored} == {(True, True, True), (False, False, False)}
    expected = con.execute(f"""WITH {SHOT_FACTS_CTE},
        kinds AS (SELECT DISTINCT game_id, event_id, event_type = 'GOAL' AS goal FROM season_store)
        SELECT shooter_id, count(*), sum(goal::INTEGER), sum(xg), sum(xg) * max(multiplier)
        FROM shot_facts JOIN kinds USING (game_id, event_id) WHERE shooter_id IS NOT NULL GROUP BY shooter_id""").fetchall()
    expected = {r[0]: r[1:] for r in expected}
    got = skater_model_values(spark, out, spark.read.parquet(log["shot_facts"])).collect()
    season = [r for r in got if r.report == "full_season"]
    assert season and len(season) < len(got)
    assert_same_rows(
        [(r.skater_id, r.shots, r.shot_goals, r.i_xg_raw, r.i_xg_adjusted) for r in season],
        [(r.skater_id, *expected.get(r.skater_id, (0, 0, 0.0, 0.0))) for r in season], "season values",
    )
    positions = {(name, r.skater_id): r.position for name in ("full_season", "five_gp") for r in spark.read.parquet(f"{out}/reports/{name}").collect()}
    groups = defaultdict(list)
    for r in got:
        groups[r.report, r.league, positions[r.report, r.skater_id]].append(r)
    for rows in groups.values():
        for rank, value in (("i_xg_adjusted_60_rank", "i_xg_adjusted"), ("oi_xg_adjusted_60_rank", "oi_xg_adjusted")):
            ranked = [r[value] / r.toi for r in sorted(rows, key=lambda r: r[rank])]
            assert all(a >= b - 1e-12 for a, b in zip(ranked, ranked[1:]))
