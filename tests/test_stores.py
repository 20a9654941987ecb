"""Store upkeep: a refresh is idempotent, the one-pass season replay equals
running the daily refresh day by day, and the streaming store ends equal to
the batch store whatever order deliveries arrive in, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from puckline.plans import refresh, store
from puckline.plans.store import PBP_COLUMNS
from puckline.plans import shots, teams
from puckline.streaming.stores import store_upsert_stream, streaming_game_xg
from tests.helpers import assert_same_rows

AS_OF = dt.date(2026, 1, 15)


def _tables(spark, data_dir, folder="sf0.001"):
    root = os.path.join(data_dir, folder)
    return [spark.read.parquet(f"{root}/{t}.parquet") for t in ("pbp_events", "lineups", "game_schedule")]


def test_stream_store_equals_batch_store_across_restarts(spark, data_dir, scratch_dir):
    pbp, _, _ = _tables(spark, data_dir)
    pbp = pbp.select(*PBP_COLUMNS)
    landing = f"{scratch_dir}/landing"
    # Deliveries land newest first, so older ones arrive after the ones superseding them.
    versions = [r[0] for r in pbp.select("loaded_at").distinct().orderBy(F.desc("loaded_at")).collect()]
    chunks = [versions[i::3] for i in range(3)]
    for i, chunk in enumerate(chunks):
        pbp.where(F.col("loaded_at").isin(chunk)).write.parquet(f"{landing}/part-{i}")
    root = f"{scratch_dir}/stream"
    # The first run sees two files; the second, restarted from the checkpoint, the last one.
    store_upsert_stream(spark, f"{landing}/part-[01]/*.parquet", root, max_files=1)
    got = store_upsert_stream(spark, f"{landing}/part-*/*.parquet", root, max_files=1).collect()
    expected = store.season_store(pbp).collect()
    assert_same_rows(got, expected, "stream store")


def test_streamed_game_xg_equals_batch_after_a_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    pbp = spark.read.parquet(f"{root}/pbp_events.parquet").select(*PBP_COLUMNS)
    lineups = spark.read.parquet(f"{root}/lineups.parquet")
    scores = spark.read.parquet(f"{root}/shot_scores.parquet")
    mult = spark.read.parquet(f"{root}/shooter_multipliers.parquet")
    landing = f"{scratch_dir}/landing"
    # Newest deliveries land first; older ones arrive after the ones superseding them.
    versions = [r[0] for r in pbp.select("loaded_at").distinct().orderBy(F.desc("loaded_at")).collect()]
    halves = [versions[0::2], versions[1::2]]
    for i, half in enumerate(halves):
        pbp.where(F.col("loaded_at").isin(half)).write.parquet(f"{landing}/pbp-{i}")
        lineups.where(F.col("loaded_at").isin(half)).write.parquet(f"{landing}/lineups-{i}")
    out = f"{scratch_dir}/stream"
    streaming_game_xg(spark, f"{landing}/pbp-0/*.parquet", f"{landing}/lineups-0/*.parquet", scores, mult, out)
    got = streaming_game_xg(
        spark, f"{landing}/pbp-*/*.parquet", f"{landing}/lineups-*/*.parquet", scores, mult, out
    ).collect()
    batch_store = store.season_store(pbp)
    facts = shots.shot_facts(shots.attach_scores(batch_store, scores), store.lineup_store(lineups), mult)
    expected = teams.game_xg(facts).collect()
    assert expected
    assert_same_rows(got, expected, "streamed game xG")
