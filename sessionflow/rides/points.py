"""Column definitions and transforms for points: typed telemetry records with an event time."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from sessionflow.functions.times import (
    format_iso_offset,
    timestamp_literal,
    parse_timestamp,
    shift,
)
from sessionflow.operators.barriers import evaluate_once
from sessionflow.operators.counters import Counters
from sessionflow.operators.free_form_times import parse_free_form
from sessionflow.operators.measures import Measures
from sessionflow.operators.summary import EventLog
from sessionflow.operators.windows import Sessions
from sessionflow.schemas import FALLBACK_TIME, POINT_SCHEMA, SESSION_GAP

RIDE_KEY = ("ride_id",)
TIME_COLUMN = "event_time"

# Sort key for a ride's deliveries. Rows that match on all of these columns are duplicates.
POINT_ORDER = (TIME_COLUMN, "point_idx", "message_id", "batch_no")

RIDE_LOG = EventLog(
    RIDE_KEY,
    TIME_COLUMN,
    "ride_status",
    tie_break=("point_idx",),
    time_text="timestamp",
)
REPAIRED_LOG = replace(RIDE_LOG, repaired="repaired")

# Excludes the timestamp string from the shuffle, for jobs that do not output it.
STATUS_LOG = replace(RIDE_LOG, time_text=None)


def assign_event_time(records: DataFrame) -> DataFrame:
    """Parse the meter's ``timestamp`` into ``event_time``, which is null if parsing fails."""
    return evaluate_once(records, TIME_COLUMN, parse_timestamp(col("timestamp")))


def rewrite_timestamps(records: DataFrame) -> DataFrame:
    """Normalize each free-form ``timestamp`` that contains a complete date to an ISO string."""
    iso_timestamp = format_iso_offset(TIME_COLUMN, col("utc_offset"))
    normalized = when(col("time_form") != "iso", iso_timestamp).otherwise(
        col("timestamp")
    )
    parsed = parse_free_form(records, "timestamp")
    return evaluate_once(parsed, "timestamp", normalized).select(*records.columns)


def get_valid_points(records: DataFrame) -> DataFrame:
    """Return the records that can be sessionized: those with a ride ID and a parseable timestamp."""
    return assign_event_time(records).filter(
        col("ride_id").isNotNull() & col(TIME_COLUMN).isNotNull()
    )


def repair_event_time(
    records: DataFrame, fallback: datetime = FALLBACK_TIME
) -> DataFrame:
    """Add ``event_time``, using ``fallback`` and setting ``repaired`` where parsing fails."""
    return assign_event_time(records).withColumns(
        {
            TIME_COLUMN: coalesce(TIME_COLUMN, timestamp_literal(fallback)),
            "repaired": col(TIME_COLUMN).isNull(),
        }
    )


def repair_counters() -> Counters:
    """Create the timestamp counters for the output of :func:`repair_event_time`."""
    is_repaired = col("repaired")
    return Counters(
        "timestamps", correct_timestamps=~is_repaired, wrong_timestamps=is_repaired
    )


def key_by_ride(records: DataFrame) -> DataFrame:
    """Convert each record to the ``key`` and ``point`` columns that keyed sinks expect."""
    return records.select(
        col("ride_id").alias("key"), struct(*POINT_SCHEMA.names).alias("point")
    )


def has_status(status: str, point: Column | None = None) -> Column:
    """Return whether the row, or the ``point`` struct, has exactly this status. Never null."""
    return (col("ride_status") if point is None else point["ride_status"]).eqNullSafe(
        status
    )


def is_same_session(gap: timedelta = SESSION_GAP) -> Column:
    """Return whether a point is in the same session as the ``previous`` point of its ride."""
    return col(TIME_COLUMN) < shift(col("previous")[TIME_COLUMN], gap)


def ride_sessions(
    points: DataFrame, measures: Measures, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each session's ``ride_id``, window bounds, ``last_time`` and ``measures``."""
    sessions = Sessions(gap).aggregate(points, RIDE_KEY, TIME_COLUMN, measures)
    return sessions.withColumn("last_time", shift("window_end", -gap))
