"""Rows dealt out by runs of numbers match as in a plain join."""

from __future__ import annotations

import pytest

from puckline.operators import join_within_games, once_within_games
from tests.helpers import assert_same_rows

NUMBERS = [None, -129, -1, 0, 1, 1, 127, 128, 2**40]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_match_as_in_a_plain_join(spark, how):
    rows = spark.createDataFrame([(g, n, i) for g in (1, 2, None) for i, n in enumerate(NUMBERS)], "game_id long, n long, a int")
    others = spark.createDataFrame([(g, n, i) for g in (1, None) for i, n in enumerate(NUMBERS[:-2] + [2])], "game_id long, n long, b int")
    got = join_within_games(rows, others, "n", how)
    plain = rows.join(others, ["game_id", "n"], how)
    assert got.columns == plain.columns
    assert_same_rows(got.collect(), plain.collect())


def test_one_row_is_kept_for_each_number(spark):
    rows = spark.createDataFrame([(g, n) for g in (1, 2, None) for n in NUMBERS], "game_id long, n long")
    assert_same_rows(once_within_games(rows, "n").collect(), rows.distinct().collect())
