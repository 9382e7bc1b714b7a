"""Queries that assign points to windows and aggregate them."""

from pyspark.sql import DataFrame, SparkSession

from sessionflow.functions.times import HOUR, MINUTE
from sessionflow.operators.chunks import session_chunks
from sessionflow.operators.sessions import tag_sessions
from sessionflow.operators.summary import EventLog, summarize, summary_records
from sessionflow.operators.thinning import downsample_sessions
from sessionflow.operators.window_counts import count_in_all_windows
from sessionflow.operators.windows import AllTime, Sessions, Tumbling
from sessionflow.plans import sql_parts as sql
from sessionflow.plans.inputs import read_recorded_points
from sessionflow.rides import trips
from sessionflow.rides.points import (
    POINT_ORDER,
    REPAIRED_LOG,
    RIDE_KEY,
    RIDE_LOG,
    TIME_COLUMN,
    repair_counters,
    repair_event_time,
)
from sessionflow.schemas import POINT_SCHEMA, SESSION_GAP
from sessionflow.sources import datasets
from sessionflow.sources.storage import materialize

USER_LOG = EventLog(
    keys=("user_id",), time="ts", status="event_type", tie_break=("event_id",)
)
VISIT_WINDOWING = Sessions(6 * HOUR)


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each point with its session number and window bounds."""
    points = read_recorded_points(spark, data_dir).select(
        "message_id", "batch_no", *RIDE_KEY, TIME_COLUMN
    )
    return tag_sessions(points, RIDE_KEY, TIME_COLUMN, SESSION_GAP)


TAGGED_POINTS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT message_id, batch_no, ride_id, make_timestamp(t) AS event_time, session_no,
    make_timestamp(min(t) OVER same) AS window_start,
    make_timestamp(max(t) OVER same + {sql.GAP_MICROS}) AS window_end
FROM tagged WINDOW same AS (PARTITION BY ride_id, session_no)
"""


def tumbling_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published summary for each ride and one-minute tumbling window."""
    return summary_records(
        read_recorded_points(spark, data_dir), RIDE_LOG, Tumbling(MINUTE)
    )


MINUTE_SUMMARIES_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT {sql.summary_columns("opens", f"opens + {sql.MINUTE_MICROS}")}
FROM (SELECT *, {sql.floor_to("t", sql.MINUTE_MICROS)} AS opens FROM points) GROUP BY ride_id, opens
"""


def global_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published summary for each ride over the global window."""
    return summary_records(read_recorded_points(spark, data_dir), RIDE_LOG, AllTime())


ALL_TIME_SUMMARIES_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT {sql.summary_columns("NULL::BIGINT", "NULL::BIGINT")} FROM points GROUP BY ride_id
"""


def two_clock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by publish time and compute statistics on event time, repaired where needed."""
    required_columns = (
        *RIDE_KEY,
        "publish_time",
        "timestamp",
        "point_idx",
        "ride_status",
    )
    deliveries = (
        datasets.ride_points(spark, data_dir)
        .dropna(subset=RIDE_KEY)
        .select(*required_columns)
    )
    counters = repair_counters()
    points = counters.watch(repair_event_time(deliveries))
    summaries = materialize(
        summary_records(
            points, REPAIRED_LOG, Sessions(SESSION_GAP), window_time="publish_time"
        )
    )
    counters.report()
    return summaries


TWO_CLOCK_SUMMARIES_SQL = f"""
WITH {sql.POINTS_CTE},
mended AS (
    SELECT * REPLACE (coalesce(t, {sql.FALLBACK_MICROS}) AS t), epoch_us(publish_time) AS published
    FROM timed WHERE ride_id IS NOT NULL)
SELECT {sql.summary_columns("min(published)", f"max(published) + {sql.GAP_MICROS}")}
FROM {sql.sessionize("mended", clock="published")} GROUP BY ride_id, session_no
"""


def count_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ride's points in session, tumbling and global windows."""
    points = read_recorded_points(spark, data_dir)
    return count_in_all_windows(
        points, RIDE_KEY, TIME_COLUMN, Sessions(SESSION_GAP), Tumbling(MINUTE)
    )


WINDOW_COUNTS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT 'session' AS window_kind, ride_id, {sql.SESSION_BOUNDS}, count(*) AS "count"
FROM tagged GROUP BY ride_id, session_no
UNION ALL
SELECT 'tumbling', ride_id, make_timestamp(opens), make_timestamp(opens + {sql.MINUTE_MICROS}), count(*)
FROM (SELECT *, {sql.floor_to("t", sql.MINUTE_MICROS)} AS opens FROM points) GROUP BY ride_id, opens
UNION ALL
SELECT 'global', ride_id, NULL, NULL, count(*) FROM points GROUP BY ride_id
"""


def group_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each session's records into ordered chunks of at most 1,000."""
    fields = [
        "message_id",
        *(name for name in POINT_SCHEMA.names if name not in RIDE_KEY),
    ]
    points = read_recorded_points(spark, data_dir)
    chunks = session_chunks(points, RIDE_KEY, POINT_ORDER, SESSION_GAP, fields)
    return chunks.withColumnRenamed("records", "points")


POINT_LISTS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT ride_id, window_start, window_end, chunk_no,
    list(struct_pack(message_id, point_idx, latitude, longitude, timestamp, meter_reading,
        meter_increment, ride_status, passenger_count) ORDER BY {sql.IN_ORDER}) AS points
FROM (
    SELECT *, make_timestamp(min(t) OVER same) AS window_start,
        make_timestamp(max(t) OVER same + {sql.GAP_MICROS}) AS window_end,
        (row_number() OVER (same ORDER BY {sql.IN_ORDER}) - 1) // 1000 + 1 AS chunk_no
    FROM tagged WINDOW same AS (PARTITION BY ride_id, session_no))
GROUP BY ride_id, window_start, window_end, chunk_no
"""


def session_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each session to at most one point per minute using custom Python logic."""
    points = read_recorded_points(spark, data_dir)
    return downsample_sessions(
        points, RIDE_KEY, POINT_ORDER, SESSION_GAP, MINUTE
    ).select(
        *RIDE_KEY,
        "window_start",
        "window_end",
        "kept_no",
        "message_id",
        TIME_COLUMN,
        "stands_for",
    )


def sessions_closed_by_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions that close on either a dropoff or an inactivity gap."""
    return trips.dropoff_sessions(read_recorded_points(spark, data_dir))


DROPOFF_SESSIONS_SQL = f"""
WITH {sql.POINTS_CTE},
instants AS (
    SELECT ride_id, t, count(*) AS points, count(*) FILTER (ride_status = 'dropoff') > 0 AS drops
    FROM points GROUP BY ride_id, t),
marked AS (
    SELECT *, coalesce(t - lag(t) OVER ride >= {sql.GAP_MICROS} OR lag(drops) OVER ride, true) AS opens
    FROM instants WINDOW ride AS (PARTITION BY ride_id ORDER BY t))
SELECT ride_id, make_timestamp(min(t)) AS first_time, make_timestamp(max(t)) AS last_time,
    sum(points)::BIGINT AS "count", {sql.DURATION} AS duration,
    CASE WHEN arg_max(drops, t) THEN 'dropoff' ELSE 'silence' END AS closed_by
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ride_id ORDER BY t) AS session_no FROM marked)
GROUP BY ride_id, session_no
"""


def length_limited_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into segments shorter than two hours."""
    return trips.split_sessions_by_duration(read_recorded_points(spark, data_dir))


SESSION_SEGMENTS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT ride_id, make_timestamp(began) AS session_start, (t - began) // {2 * sql.HOUR_MICROS} AS piece_no,
    make_timestamp(min(t)) AS first_time, make_timestamp(max(t)) AS last_time,
    count(*) AS "count", max(t) = max(ended) AS is_last
FROM (
    SELECT *, min(t) OVER same AS began, max(t) OVER same AS ended
    FROM tagged WINDOW same AS (PARTITION BY ride_id, session_no))
GROUP BY ride_id, began, piece_no
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a user event log into visits, using a six-hour inactivity gap."""
    return summarize(
        datasets.events(spark, data_dir).dropna(subset="user_id"),
        USER_LOG,
        VISIT_WINDOWING,
    )


USER_VISITS_SQL = f"""
WITH log AS (SELECT *, epoch_us(ts) AS t FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, make_timestamp(min(t)) AS window_start,
    make_timestamp(max(t) + {6 * sql.HOUR_MICROS}) AS window_end,
    {sql.first_of("event_type", "event_id DESC, event_type DESC NULLS LAST")} AS init_status,
    {sql.last_of("event_type", "event_id DESC, event_type DESC NULLS LAST")} AS end_status,
    count(*) AS "count", {sql.DURATION} AS duration
FROM {sql.sessionize("log", key="user_id", gap=6 * sql.HOUR_MICROS)} GROUP BY user_id, session_no
"""
