"""Measure the impact of late data on a recording of the feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from sessionflow.functions.times import SECOND, shift
from sessionflow.functions.values import holds
from sessionflow.operators.measures import count, highest, min_measure
from sessionflow.operators.sessions import cell_spans, with_session_number
from sessionflow.rides.gaps import zero_fill_candidates
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, has_status
from sessionflow.schemas import DROPOFF, SESSION_GAP
from sessionflow.sources.feed import with_arrival_watermark

CANDIDATE_DELAYS = tuple(
    seconds * SECOND for seconds in (0, 60, 300, 900, 3600, 21600, 86400)
)


def is_late(gap: timedelta = SESSION_GAP) -> Column:
    """Return whether a point's session window ends at or before its ``arrival_watermark``.

    Lateness depends on the window end, so a point less than ``gap`` behind the watermark is on time.
    """
    return holds(shift(TIME_COLUMN, gap) <= col("arrival_watermark"))


def delay_sweep(
    points: DataFrame,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Count the dropped points and affected rides for each candidate watermark delay.

    The watermark uses event times capped at ``publish_time``, so a fast device clock cannot cause
    other points to be dropped.
    """
    max_event_time = F.max(least(TIME_COLUMN, "publish_time")).alias("watermark_time")
    watermarked = with_arrival_watermark(
        points, points.groupBy("batch_no").agg(max_event_time)
    )
    dropped_by_delay = (
        struct(
            lit(delay // SECOND).cast("long").alias("delay_seconds"),
            count_if(is_late(gap + delay)).alias("dropped"),
        )
        for delay in delays
    )
    per_ride = (
        watermarked.groupBy(*RIDE_KEY)
        .agg(F.count("*").alias("points"), array(*dropped_by_delay).alias("losses"))
        .select("points", inline("losses"))
    )
    return (
        per_ride.unionByName(zero_fill_candidates(per_ride, "delay_seconds", delays))
        .groupBy("delay_seconds")
        .agg(
            F.sum("points").alias("points"),
            F.sum("dropped").alias("dropped_points"),
            count_if(col("dropped") > 0).alias("affected_rides"),
        )
    )


def late_impact(
    points: DataFrame, progress: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count points and sessions with and without late data, for each ride with a late point."""
    is_on_time = ~is_late(gap)
    measures = {
        "points": count(),
        "kept_points": count(is_on_time),
        "kept_start": min_measure(when(is_on_time, col(TIME_COLUMN))),
        "kept_end": highest(when(is_on_time, shift(TIME_COLUMN, gap))),
        "dropoff_kept": highest(when(has_status(DROPOFF), is_on_time)),
    }
    cells = cell_spans(
        with_arrival_watermark(points, progress), RIDE_KEY, TIME_COLUMN, gap, measures
    )

    ride_window = Window.partitionBy(*RIDE_KEY).orderBy("window_start")
    previous_max_end = F.max("kept_end").over(
        ride_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_on_time_session = (col("kept_points") > 0) & ~holds(
        col("kept_start") < previous_max_end
    )
    return (
        with_session_number(
            cells.withColumn("opens_kept", starts_on_time_session), RIDE_KEY
        )
        .groupBy(*RIDE_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.max("session_no").alias("sessions"),
            F.sum("kept_points").alias("kept_points"),
            count_if("opens_kept").alias("kept_sessions"),
            holds(~F.max("dropoff_kept")).alias("dropoff_lost"),
        )
        .filter(col("kept_points") < col("points"))
    )
