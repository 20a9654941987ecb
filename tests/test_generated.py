"""Generated small tables checked against plain Python versions of the
same rules: newest delivery per game, and exact sums that do not depend
on how rows are split."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from puckline.operators import exact_sum, latest_delivery

BASE = dt.datetime(2026, 1, 10, 6)

deliveries = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 6), st.integers(0, 3)),  # game, event, delivery hour
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=deliveries)
def test_newest_delivery_matches_python(spark, rows):
    data = [(g, e, BASE + dt.timedelta(hours=h)) for g, e, h in rows]
    df = spark.createDataFrame(data, "game_id BIGINT, event_id BIGINT, loaded_at TIMESTAMP_NTZ")
    newest = defaultdict(lambda: BASE)
    for g, _, t in data:
        newest[g] = max(newest[g], t)
    expected = sorted(r for r in data if r[2] == newest[r[0]])
    got = sorted(tuple(r) for r in latest_delivery(df).collect())
    assert got == expected


values = st.lists(st.floats(min_value=0.0, max_value=5.0, allow_nan=False), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, parts=st.integers(1, 7))
def test_exact_sum_ignores_the_split(spark, xs, parts):
    df = spark.createDataFrame([(i % 3, x) for i, x in enumerate(xs)], "k INT, x DOUBLE")
    one = {r.k: r.s for r in df.coalesce(1).groupBy("k").agg(exact_sum("x").alias("s")).collect()}
    many = {r.k: r.s for r in df.repartition(parts).groupBy("k").agg(exact_sum("x").alias("s")).collect()}
    assert one == many  # equal to the last bit
    for k, s in one.items():
        assert abs(s - sum(x for i, x in enumerate(xs) if i % 3 == k)) <= 1e-12 * (1 + len(xs))
    assert df.where(F.lit(False)).agg(exact_sum("x")).first()[0] is None
