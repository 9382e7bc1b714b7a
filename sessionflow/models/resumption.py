"""Prediction of whether a ride resumes after its session closes without a dropoff."""

import json
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    exp,
    floor,
    from_json,
    lit,
    log2,
    unwrap_udt,
    when,
    zip_with,
)

from sessionflow.functions.geo import grid_cell, is_valid_position, position
from sessionflow.functions.times import HOUR, timestamp_literal, seconds_between, shift
from sessionflow.functions.values import finite_or_null, holds
from sessionflow.operators.measures import count, highest, latest
from sessionflow.rides.gaps import split_into_bursts
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, has_status
from sessionflow.schemas import DROPOFF, PICKUP, SESSION_GAP
from sessionflow.sources.storage import materialize

HASHED_FEATURES = 1 << 14

# Standard deviation of the Gaussian prior on each coefficient, in log odds.
PRIOR_STDDEV = 0.5


def predict_resumption(
    points: DataFrame,
    cutoff: datetime,
    within: timedelta = HOUR,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Predict the resumption probability of each unfinished session from ``cutoff`` onward.

    A ride has ``resumed`` if it reports again at most ``within`` after the session's last point.
    A logistic regression is trained on the sessions whose label was known by ``cutoff``.
    """
    sessions = materialize(_unfinished_sessions(points, within, gap))
    hasher = FeatureHasher(
        inputCols=list(_categorical_features()),
        outputCol="x",
        numFeatures=HASHED_FEATURES,
    )
    examples = hasher.transform(sessions).withColumn(
        "label", col("resumed").cast("double")
    )
    training_set = examples.filter(
        shift("last_time", within) < timestamp_literal(cutoff)
    )
    scoring_set = examples.filter(col("last_time") >= timestamp_literal(cutoff))

    training_size, positive_rate = training_set.agg(F.count("*"), avg("label")).first()
    if positive_rate in (None, 0, 1):
        probability = lit(positive_rate).cast("double")
    else:
        l2_penalty = 1 / (training_size * PRIOR_STDDEV**2)
        estimator = LogisticRegression(
            featuresCol="x", regParam=l2_penalty, standardization=False
        )
        probability = _predict_probability(estimator.fit(training_set), col("x"))
    return scoring_set.select(
        *RIDE_KEY, "last_time", "resumed", probability.alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """Score sparse ``features`` using only the model's coefficients and intercept.

    ``model.transform`` would serialize the training summary, including its SparkSession, into
    every task, which fails once that session has observed any metrics.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    sparse = unwrap_udt(features)
    terms = zip_with(
        sparse["indices"], sparse["values"], lambda idx, value: weights[idx] * value
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))


def _unfinished_sessions(
    points: DataFrame, within: timedelta, gap: timedelta
) -> DataFrame:
    measures = {
        "count": count(),
        "picked_up": highest(has_status(PICKUP)),
        "last_dropoff": highest(when(has_status(DROPOFF), col(TIME_COLUMN))),
        "fare": highest(finite_or_null(col("meter_reading"))),
        "last_fix": latest(
            TIME_COLUMN, "latitude", "longitude", among=is_valid_position(position())
        ),
    }
    is_unfinished = ~col("last_dropoff").eqNullSafe(col("last_time"))
    has_resumed = holds(col("next_time") <= shift("last_time", within))
    features = (
        feature.cast("string").alias(name)
        for name, feature in _categorical_features().items()
    )
    sessions = split_into_bursts(points, gap, measures).filter(is_unfinished)
    return sessions.select(
        *RIDE_KEY, "last_time", has_resumed.alias("resumed"), *features
    )


def _categorical_features() -> dict[str, Column]:
    """Build categorical features for a session's progress and last known location."""

    def log2_bucket(value: Column) -> Column:
        return floor(log2(1 + F.abs(value)))

    def last_fix_cell(cells_per_degree: int) -> Column:
        return array(*grid_cell(col("last_fix"), cells_per_degree))

    return {
        "began": col("picked_up"),
        "size": log2_bucket(col("count")),
        "length": log2_bucket(seconds_between("window_start", "last_time")),
        "fare_so_far": log2_bucket(col("fare")),
        "street": last_fix_cell(200),
        "quarter": last_fix_cell(100),
        "district": last_fix_cell(25),
    }
