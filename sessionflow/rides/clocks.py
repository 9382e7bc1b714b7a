"""Distinguish meter clock skew from late uploads by comparing event time with publish time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from sessionflow.functions.times import MINUTE, micros, micros_between, seconds_between
from sessionflow.operators.measures import count, highest, min_measure, spread
from sessionflow.operators.windows import Sessions
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN
from sessionflow.schemas import SESSION_GAP


def diagnose_clocks(
    points: DataFrame, tolerance: timedelta = 2 * MINUTE, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the minimum and maximum lag of each publish-time session, with a ``verdict`` on the cause.

    A slow clock and a late upload both produce late points, but waiting longer only helps with late
    uploads. The difference is that a meter with a slow clock still sends its points in real time.

    * ``fast_clock``: at least one point was published more than ``tolerance`` before its event time.
    * ``in_step``: no point's lag exceeds ``tolerance``.
    * ``slow_clock``: every point's lag exceeds ``tolerance``, and the publish-time range is at least
      half the (nonzero) event-time range.
    * ``late_upload``: any other session.
    """
    lag = seconds_between(TIME_COLUMN, "publish_time")
    measures = {
        "count": count(),
        "least_lag": min_measure(lag),
        "greatest_lag": highest(lag),
        "metered": spread(unix_micros(TIME_COLUMN)),
    }
    min_lag = col("least_lag")
    event_span = col("metered")
    tolerance_seconds = tolerance.total_seconds()
    publish_span = micros_between("window_start", "window_end") - micros(gap)
    verdict = (
        when(min_lag < -tolerance_seconds, "fast_clock")
        .when(col("greatest_lag") <= tolerance_seconds, "in_step")
        .when(
            (min_lag > tolerance_seconds)
            & (event_span > 0)
            & (2 * publish_span >= event_span),
            "slow_clock",
        )
        .otherwise("late_upload")
    )
    sessions = Sessions(gap).aggregate(points, RIDE_KEY, "publish_time", measures)
    return sessions.withColumn("verdict", verdict).drop("window_end", "metered")
