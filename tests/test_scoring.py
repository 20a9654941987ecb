"""The scoring round trip: the feature function keeps the key, a fitted
Spark ML model scores every featured event, and a model from outside Spark
ML, applied to Arrow batches, gives the same probabilities as the same
model inside Spark ML."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from puckline import jobs
from puckline.plans import scoring
from puckline.plans.shots import event_key


@pytest.fixture(scope="module")
def features(spark, data_dir):
    store = jobs.Inputs(spark, os.path.join(data_dir, "sf0.001")).season_store
    return scoring.feature_transform(store).cache()


def test_feature_function_must_keep_the_key(spark, features):
    store = features.select("game_id", "event_id")
    with pytest.raises(ValueError):
        scoring.feature_transform(store.withColumn("key_seq", F.lit(1)), lambda df: df.drop("key_seq"))


def test_features_keep_unique_store_keys(spark, data_dir, features):
    keys = event_key(jobs.Inputs(spark, os.path.join(data_dir, "sf0.001")).season_store)
    assert features.join(keys, ["key_game", "key_seq"], "left_anti").count() == 0
    assert features.select("key_game", "key_seq").distinct().count() == features.count()


def test_fitted_model_scores_every_featured_event(features):
    model = scoring.fit_goal_model(features)
    scores = scoring.score_probability(features, model)
    assert scores.count() == features.count()
    row = scores.agg(F.min("xg").alias("lo"), F.max("xg").alias("hi")).first()
    assert 0.0 < row.lo <= row.hi < 1.0


def test_outside_model_on_arrow_batches_matches_spark_ml(features):
    cols = ["distance", "angle"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(features)
    lr = LogisticRegression(featuresCol="features", labelCol="is_goal", maxIter=20).fit(assembled)
    inside = lr.transform(assembled).select(
        "key_game", "key_seq", vector_to_array("probability").getItem(1).alias("inside")
    )
    weights, intercept = [float(w) for w in lr.coefficients], float(lr.intercept)

    def make_predict_fn():
        w = np.array(weights)

        def predict(distance, angle):
            z = intercept + w[0] * distance + w[1] * angle
            return 1.0 / (1.0 + np.exp(-z))

        return predict

    outside = scoring.score_with_function(features, make_predict_fn, cols, batch_size=512)
    joined = outside.join(inside, ["key_game", "key_seq"])
    assert joined.count() == features.count()
    assert joined.where(F.abs(F.col("xg") - F.col("inside")) > 1e-9).count() == 0
