"""The scoring round trip: event keys, the caller's feature function, and a
fitted classifier whose goal-class probability becomes ``xg``.

Any ``DataFrame -> DataFrame`` function can serve as the feature function,
as long as it keeps the event key; it may drop events it cannot score. Any
fitted Spark ML model with a ``probability`` vector column can score, and
a model from outside Spark ML (a boosted-trees booster, an ONNX session)
can score through ``score_with_function``, which feeds it Arrow batches. A
default feature function and a logistic-regression pipeline are provided so
the round trip runs end to end on the stored events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from puckline.operators import once_within_games
from puckline.plans.shots import KEYED_BY, keyed_events

KEY_COLUMNS = ["key_game", "key_seq"]
ATTEMPT_TYPES = ("SHOT", "MISSED_SHOT", "BLOCKED_SHOT", "GOAL")
# Distance in feet from centre ice to the goal line the coordinates refer to.
GOAL_LINE_X = 89.0
FEATURE_COLUMNS = ["distance", "angle", "period", "event_team_home"]
SHOT_INPUTS = ["game_id", "event_id", "x_coord", "y_coord", "period", "event_team_home", "shot_type"]
"""Columns that tell about a shot before its outcome."""


def shot_features(events: DataFrame) -> DataFrame:
    """Default feature function: shot attempts with coordinates, their
    distance and angle to the goal, period, side and shot type, and the
    goal label. Attempts without coordinates cannot be scored and are dropped."""
    x = F.abs(F.col("x_coord"))
    dx = F.lit(GOAL_LINE_X) - x
    return events.where(
        F.col("event_type").isin(*ATTEMPT_TYPES) & F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull()
    ).select(
        *KEY_COLUMNS, "game_id", "event_id",
        F.sqrt(dx * dx + F.col("y_coord") * F.col("y_coord")).alias("distance"),
        F.degrees(F.atan2(F.abs(F.col("y_coord")), dx)).alias("angle"),
        F.col("period").cast("double").alias("period"),
        F.coalesce(F.col("event_team_home"), F.lit(0)).cast("double").alias("event_team_home"),
        F.coalesce(F.col("shot_type"), F.lit("unknown")).alias("shot_type"),
        (F.col("event_type") == "GOAL").cast("double").alias("is_goal"),
    )


def feature_transform(
    events: DataFrame, fn: Callable[[DataFrame], DataFrame] = shot_features, columns: Sequence[str] = (*SHOT_INPUTS, "event_type")
) -> DataFrame:
    """Apply the caller's feature function to keyed events and check that the
    key survives it.

    The function sees the key and ``columns``. Numbering a game's rows shuffles
    what it numbers, so long columns that no feature needs are left out.
    """
    if "key_seq" not in events.columns:
        events = keyed_events(events.select(*dict.fromkeys([*KEYED_BY, *columns])))
    out = fn(events)
    missing = [c for c in KEY_COLUMNS if c not in out.columns]
    if missing:
        raise ValueError(f"the feature function dropped the event key columns {missing}")
    return out


def goal_model_pipeline() -> Pipeline:
    """Logistic regression on distance, angle, period, side and shot type."""
    return Pipeline(stages=[
        StringIndexer(inputCol="shot_type", outputCol="shot_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="shot_type_idx", outputCol="shot_type_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[*FEATURE_COLUMNS, "shot_type_vec"], outputCol="features", handleInvalid="skip"),
        LogisticRegression(featuresCol="features", labelCol="is_goal", maxIter=50, regParam=0.001),
    ])


def fit_goal_model(features: DataFrame) -> PipelineModel:
    return goal_model_pipeline().fit(features)


def score_probability(features: DataFrame, model: PipelineModel) -> DataFrame:
    """The goal-class probability of each featured event as ``xg``."""
    return model.transform(features).select(
        *KEY_COLUMNS, "game_id", "event_id", vector_to_array("probability").getItem(1).alias("xg")
    )


def score_with_function(
    features: DataFrame,
    make_predict_fn: Callable,
    input_cols: list[str],
    batch_size: int = 8192,
) -> DataFrame:
    """Score featured events with a model from outside Spark ML.

    ``make_predict_fn()`` is called once per Python worker and returns a
    function that takes one NumPy array per input column (a batch of events)
    and returns their goal probabilities. Spark sends the columns to it in
    Arrow batches of ``batch_size`` rows, so the model is loaded once and
    applied to whole batches, never row by row.
    """
    predict = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=batch_size)
    cols = [F.col(c).cast("double") for c in input_cols]
    return features.select(*KEY_COLUMNS, "game_id", "event_id", predict(*cols).alias("xg"))


# Features of any shot attempt, known before its outcome. Missing places have a
# flag of their own, so every attempt can be scored.
SHOT_FEATURES_SQL = f"""
SELECT *, sqrt(dx * dx + dy * dy) AS distance, ln(1 + sqrt(dx * dx + dy * dy)) AS log_distance,
       degrees(atan2(dy, dx)) AS angle
FROM (
  SELECT *, IF(x_coord IS NULL OR y_coord IS NULL, 0D, {GOAL_LINE_X}D - abs(x_coord)) AS dx,
         IF(x_coord IS NULL OR y_coord IS NULL, 0D, abs(y_coord)) AS dy,
         IF(x_coord IS NULL OR y_coord IS NULL, 1D, 0D) AS no_place,
         CAST(period AS DOUBLE) AS period_number,
         CAST(coalesce(event_team_home, 0) AS DOUBLE) AS is_home,
         coalesce(shot_type, 'unknown') AS shot_kind
  FROM __THIS__
)
"""


def shot_attempts(store: DataFrame) -> DataFrame:
    """Each stored shot attempt once, with its date and whether it was a goal."""
    goal = (F.col("event_type") == "GOAL").cast("double").alias("is_goal")
    return once_within_games(store.where(F.col("event_type").isin(*ATTEMPT_TYPES)).select(*SHOT_INPUTS, "date", goal), "event_id")


def fit_shot_model(attempts: DataFrame) -> PipelineModel:
    """A goal model for every shot attempt. Its feature step is the first stage
    of the pipeline, so both are saved and loaded together."""
    numbers = ["distance", "log_distance", "angle", "no_place", "period_number", "is_home"]
    return Pipeline(stages=[
        SQLTransformer(statement=SHOT_FEATURES_SQL),
        StringIndexer(inputCol="shot_kind", outputCol="shot_kind_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="shot_kind_index", outputCol="shot_kind_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=[*numbers, "shot_kind_vector"], outputCol="features"),
        LogisticRegression(labelCol="is_goal", maxIter=50, regParam=0.001),
    ]).fit(attempts)


def score_shots(attempts: DataFrame, model: PipelineModel) -> DataFrame:
    """The probability of a goal, strictly between 0 and 1, of each attempt."""
    xg = vector_to_array("probability").getItem(1)
    return model.transform(attempts.select(*SHOT_INPUTS)).select(
        "game_id", "event_id", F.greatest(F.least(xg, F.lit(1 - 1e-9)), F.lit(1e-9)).alias("xg")
    )


def stored_shot_model(store: DataFrame, path: str, before: dt.date | None = None) -> PipelineModel:
    """Fit the goal model on the stored shots of games dated before ``before``
    (default: all), save it with its feature step under ``path`` and load it
    from there, as later runs do. The shots are kept on the workers' disks
    meanwhile, as every step of the fit reads them."""
    learned = store if before is None else store.where(F.col("date") < F.lit(before))
    attempts = shot_attempts(learned).persist(StorageLevel.DISK_ONLY)
    fit_shot_model(attempts).save(path)
    attempts.unpersist()
    return PipelineModel.load(path)


def score_store(store: DataFrame, model: PipelineModel, features: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``game_id``, ``event_id`` and ``xg`` of the stored events, each once.

    Without ``features`` the model makes its own, as ``fit_shot_model``'s does,
    and scores every shot and nothing else. With it, the model scores what the
    function returns.
    """
    if features is None:
        return score_shots(shot_attempts(store), model)
    scores = score_probability(feature_transform(store, features, store.columns), model)
    return scores.select("game_id", "event_id", "xg").dropDuplicates(["game_id", "event_id"])
