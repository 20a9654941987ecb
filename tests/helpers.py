"""Comparison helpers: results are compared as multisets of rows, with
floating-point values compared to a relative tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "pbp_events", "lineups", "shot_scores", "skater_games", "individual_rates", "on_ice_rates",
    "skater_bio", "shooter_multipliers", "game_schedule", "landed_attempts",
)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (1, v) for v in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected, context: str = ""):
    got = sorted((tuple(norm(v) for v in r) for r in got), key=sort_key)
    expected = sorted((tuple(norm(v) for v in r) for r in expected), key=sort_key)
    assert len(got) == len(expected), f"{context}: {len(got)} rows, expected {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)), (
            f"{context}: row {i} differs: {a} != {b}"
        )


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(con, sql: str):
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
