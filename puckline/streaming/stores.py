"""Stores and per-game figures kept current from deliveries arriving as a stream.

Each micro-batch is merged into a partitioned store with ``foreachBatch``:
per game, the rows of the newest delivery seen so far are kept, whatever
order deliveries arrive in, and a delivery split over several batches is
kept whole. Stored rows carry the id of the batch that wrote them, so a
batch replayed after a failure first drops its own earlier rows and the
result is the same as running it once. The stream's checkpoint records
which input files were consumed, so a stopped query restarts where it left
off without losing or repeating deliveries. A batch is read once: it is kept
until its handler is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.operators import latest_delivery
from puckline.plans.shots import attach_scores, shot_facts
from puckline.plans.store import LINEUP_COLUMNS, PBP_COLUMNS
from puckline.plans.teams import game_xg
from puckline.sources.stores import (
    LINEUP_DDL,
    PBP_DDL,
    StoreLayout,
    read_games,
    read_index,
    replace_games,
    with_game_dates,
)

BATCH_COLUMN = "batch_id"
PBP_STREAM_STORE = StoreLayout((*PBP_COLUMNS, BATCH_COLUMN), PBP_DDL + f", {BATCH_COLUMN} BIGINT")
LINEUP_STREAM_STORE = StoreLayout((*LINEUP_COLUMNS, BATCH_COLUMN), LINEUP_DDL + f", {BATCH_COLUMN} BIGINT")
GAME_XG_COLUMNS = ("game_id", "league", "date", "home_team", "away_team", "home_xg", "away_xg")
GAME_XG_STORE = StoreLayout(
    GAME_XG_COLUMNS,
    "game_id BIGINT, league STRING, date DATE, home_team STRING, away_team STRING, home_xg DOUBLE, away_xg DOUBLE",
)


def merge_batch(
    spark: SparkSession,
    store_path: str,
    layout: StoreLayout,
    batch: DataFrame,
    batch_id: int,
    attach_dates=None,
) -> DataFrame:
    """Merge one micro-batch of deliveries into ``store_path``.

    Returns the (league, game_id) pairs whose stored rows may have changed.
    ``attach_dates`` adds the partition date to rows that lack one.
    """
    cols = [c for c in layout.columns if c != BATCH_COLUMN]
    incoming = batch.select(*cols).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    if attach_dates is not None:
        incoming = attach_dates(incoming)
    incoming = layout.with_partitions(incoming)
    games = incoming.select("league", "game_id").distinct()
    stored = read_games(spark, store_path, layout, games).where(F.col(BATCH_COLUMN) != F.lit(batch_id))
    candidates = stored.unionByName(incoming.select(*stored.columns))
    newest = latest_delivery(candidates)
    replace_games(spark, store_path, layout, newest, games)
    return games


FILES_PER_BATCH = 256
"""Delivery files in one micro-batch, so that a long backlog is worked off in bounded steps."""


def stream_source(spark: SparkSession, path: str, ddl: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", max_files).parquet(path)


def run_to_completion(df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, and stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            handler(kept, batch_id)
        finally:
            kept.unpersist()

    query = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


PBP_INPUT_DDL = PBP_DDL
LINEUP_INPUT_DDL = LINEUP_DDL.replace(", date DATE", "")


def store_upsert_stream(
    spark: SparkSession, source_path: str, root: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain the play-by-play store under ``root`` from the deliveries in
    ``source_path`` read as a stream; returns the store after the stream has
    consumed everything available. Re-running with the same ``root``
    resumes from its checkpoint."""
    store_path = f"{root}/pbp"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, store_path, PBP_STREAM_STORE, batch, batch_id)

    run_to_completion(stream_source(spark, source_path, PBP_INPUT_DDL, max_files), handle, f"{root}/_checkpoints/pbp")
    return PBP_STREAM_STORE.read(spark, store_path).select(*PBP_COLUMNS)


def refresh_game_xg(
    spark: SparkSession, root: str, games: DataFrame, scores: DataFrame, multipliers: DataFrame
) -> None:
    """Recompute the per-game figures of ``games`` from the current stores,
    reading only the store partitions that hold those games. The figures, one
    row per game, are kept while they are stored, so they are computed once."""
    pbp = read_games(spark, f"{root}/pbp", PBP_STREAM_STORE, games).select(*PBP_COLUMNS)
    lineups = read_games(spark, f"{root}/lineups", LINEUP_STREAM_STORE, games).select(*LINEUP_COLUMNS)
    figures = game_xg(shot_facts(attach_scores(pbp, scores), lineups, multipliers)).persist()
    try:
        replace_games(spark, f"{root}/game_xg", GAME_XG_STORE, figures, games)
    finally:
        figures.unpersist()


def streaming_game_xg(
    spark: SparkSession,
    pbp_path: str,
    lineups_path: str,
    scores: DataFrame,
    multipliers: DataFrame,
    root: str,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-game home and away adjusted xG kept current while play-by-play and
    line-up deliveries arrive as streams. After each micro-batch the games it
    touched are recomputed from the current stores, so a superseded delivery
    contributes nothing once its replacement has arrived."""

    def pbp_batch(batch: DataFrame, batch_id: int) -> None:
        games = merge_batch(spark, f"{root}/pbp", PBP_STREAM_STORE, batch, batch_id)
        refresh_game_xg(spark, root, games.cache(), scores, multipliers)
        games.unpersist()

    def lineup_dates(rows: DataFrame) -> DataFrame:
        return with_game_dates(rows, read_index(spark, f"{root}/pbp"))

    def lineup_batch(batch: DataFrame, batch_id: int) -> None:
        games = merge_batch(
            spark, f"{root}/lineups", LINEUP_STREAM_STORE, batch, batch_id, attach_dates=lineup_dates
        )
        refresh_game_xg(spark, root, games.cache(), scores, multipliers)
        games.unpersist()

    run_to_completion(stream_source(spark, pbp_path, PBP_INPUT_DDL, max_files), pbp_batch, f"{root}/_checkpoints/pbp")
    run_to_completion(
        stream_source(spark, lineups_path, LINEUP_INPUT_DDL, max_files), lineup_batch, f"{root}/_checkpoints/lineups"
    )
    return GAME_XG_STORE.read(spark, f"{root}/game_xg")
