"""Reading input tables and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "pbp_events",
    "lineups",
    "shot_scores",
    "skater_games",
    "individual_rates",
    "on_ice_rates",
    "skater_bio",
    "shooter_multipliers",
    "game_schedule",
    "landed_attempts",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def game_batch(pbp_events: DataFrame, lineups: DataFrame, games: DataFrame, keys=("league", "game_id")):
    """The play-by-play and line-up rows of the listed games. The list, one
    short row per game, is broadcast: the tables' rows are not shuffled."""
    listed = F.broadcast(games.select(*keys).distinct())
    return (
        pbp_events.join(listed, list(keys), "left_semi"),
        lineups.join(listed, list(keys), "left_semi"),
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder for this run's intermediate tables, under the cluster's
    shared ``spark.checkpoint.dir``.

    When no checkpoint folder is configured and Spark runs in local mode (as
    in tests), a temporary one is created and registered; on a cluster the
    setting is required, since executor-local folders do not survive the loss
    of an executor.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        base = tempfile.mkdtemp(prefix="puckline-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/puckline/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, cutting its lineage.

    Used for tables that several reports share: the shared folder survives
    executor loss, unlike cached blocks.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
