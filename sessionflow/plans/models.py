"""Queries that fit models to the recorded rides."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sessionflow.models import (
    anomalies,
    duration,
    fares,
    gap_mixture,
    pickup_areas,
    resumption,
    routes,
)
from sessionflow.plans.inputs import read_recorded_points
from sessionflow.sources import datasets

# Train/test split: models train only on data before this time and predict from it onward.
CUTOFF = datetime(2023, 11, 6, tzinfo=timezone.utc)


def fit_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture of regular reporting intervals and irregular pauses."""
    return gap_mixture.fit_gap_mixture(read_recorded_points(spark, data_dir))


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare and per-kilometre and per-minute rates to the observed fares."""
    return fares.fit_fare_model(read_recorded_points(spark, data_dir))


def predict_ride_duration(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each trip from ``cutoff`` onward."""
    return duration.predict_durations(read_recorded_points(spark, data_dir), cutoff)


def predict_session_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the resume probability and outcome of each unfinished session from ``cutoff`` onward."""
    return resumption.predict_resumption(read_recorded_points(spark, data_dir), cutoff)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations into eight main areas."""
    return pickup_areas.pickup_areas(datasets.ride_points(spark, data_dir))


def score_session_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by an anomaly score based on duration, reporting rate, fare and track."""
    return anomalies.score_sessions(read_recorded_points(spark, data_dir))


def cluster_ride_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moving session with its route cluster and that cluster's representative track."""
    return routes.cluster_routes(read_recorded_points(spark, data_dir))
