"""Health metrics for the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sessionflow.functions.times import HOUR, floor_time, seconds_between
from sessionflow.operators.ranks import quantile_columns
from sessionflow.rides.lateness import is_late
from sessionflow.rides.points import TIME_COLUMN, assign_event_time
from sessionflow.schemas import SESSION_GAP
from sessionflow.sources.feed import DELIVERED, ENVELOPE_SCHEMA, PROGRESS, Feed
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import MicroBatchLog, create_empty_table
from sessionflow.streaming.runner import StreamJob, start_foreach_batch, upsert_to_table


def start_feed_health(
    feed: Feed, folder: Folder, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Append a metrics row per reported feed batch. Batches are never split, so this is stateless."""
    schema = compute_batch_health(
        create_empty_table(folder.spark, ENVELOPE_SCHEMA), gap
    ).schema
    metrics = MicroBatchLog(folder / "output", schema)

    def write_metrics(envelopes: DataFrame, batch_id: int) -> None:
        metrics.append(batch_id, compute_batch_health(envelopes, gap))

    input_columns = (
        "kind",
        "batch_no",
        "ride_id",
        "timestamp",
        "delivered_at",
        "arrival_watermark",
    )
    return StreamJob(
        start_foreach_batch(
            feed.stream().select(*input_columns), folder, write_metrics
        ),
        metrics.read,
    )


def compute_batch_health(
    envelopes: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute volume, invalid rows, late points and watermark lag per batch with a progress report."""
    is_delivery = col("kind") == DELIVERED
    is_progress = col("kind") == PROGRESS
    has_time = col(TIME_COLUMN).isNotNull()
    has_ride = col("ride_id").isNotNull()
    lag = seconds_between("arrival_watermark", "delivered_at")
    return (
        assign_event_time(envelopes)
        .groupBy("batch_no")
        .agg(
            F.max(is_progress).alias("reported"),
            count_if(is_delivery).alias("deliveries"),
            count_if(is_delivery & has_time).alias("correct_timestamps"),
            count_if(is_delivery & ~has_time).alias("wrong_timestamps"),
            count_if(is_delivery & ~has_ride).alias("missing_ride_ids"),
            count_if(has_ride & is_late(gap)).alias("late_points"),
            F.max(lag).alias("watermark_lag_seconds"),
        )
        .filter("reported")
        .drop("reported")
    )


def start_arrival_lag(feed: Feed, folder: Folder) -> StreamJob:
    """Maintain approximate quantiles of event-to-publish lag, in seconds, per hour of publish time.

    The state is one small quantile summary per hour, so it never needs to be evicted.
    """
    points = assign_event_time(feed.deliveries()).dropna(subset=TIME_COLUMN)
    lag = seconds_between(TIME_COLUMN, "publish_time")
    hourly_lag = points.groupBy(
        floor_time("publish_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("points"),
        *quantile_columns(lag, {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    )
    return upsert_to_table(hourly_lag, folder, "hour_start")
