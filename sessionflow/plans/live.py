"""Queries that run the streaming jobs over a replay of the recorded feed."""

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sessionflow.functions.times import HOUR, MINUTE, SECOND, timestamp_literal
from sessionflow.plans import sql_parts as sql
from sessionflow.rides.points import get_valid_points
from sessionflow.rides.trips import usual_fares
from sessionflow.sources.datasets import feed_batches, ride_points
from sessionflow.sources.storage import create_scratch_folder
from sessionflow.sources.tables import create_empty_table, publish_table
from sessionflow.streaming import (
    alerts,
    changelog,
    deliveries,
    monitoring,
    panes,
    ride_state,
    sessions,
)
from sessionflow.streaming.replay import StepSize, replay
from sessionflow.streaming.runner import StreamJob, await_step

BATCH_INTERVAL = 15 * MINUTE
CUTOVER_TIME = datetime(2023, 11, 5, tzinfo=timezone.utc)

_STATUS_FIELDS = ("point_idx", "ride_status")


def _read_deliveries(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read batch, ride, timestamp and ``fields``. Replay copies the data, so prune other columns."""
    return ride_points(spark, data_dir).select(
        "batch_no", "ride_id", "timestamp", *fields
    )


def _read_deliveries_and_progress(
    spark: SparkSession, data_dir: str, *fields: str
) -> tuple[DataFrame, DataFrame]:
    return _read_deliveries(spark, data_dir, *fields), feed_batches(spark, data_dir)


def _closing_batch_sql(time: str) -> str:
    return f"""(SELECT min(feed.batch_no) FROM feed_batches AS feed
        WHERE epoch_us(feed.watermark_time) >= {time})"""


def ride_stats_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each session summary once on the feed's watermark, restarting the job midway."""
    return replay(
        sessions.start_live_summaries,
        *_read_deliveries_and_progress(spark, data_dir, *_STATUS_FIELDS),
        runs=2,
    )


def emit_on_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit counts per ride and one-minute window when the feed's watermark passes the window end."""
    return replay(
        panes.start_on_time_counts, *_read_deliveries_and_progress(spark, data_dir)
    )


ON_TIME_COUNTS_SQL = f"""
WITH {sql.POINTS_CTE},
windowed AS (SELECT *, {sql.floor_to("t", sql.MINUTE_MICROS)} + {sql.MINUTE_MICROS} AS closes FROM points)
SELECT ride_id, make_timestamp(closes - {sql.MINUTE_MICROS}) AS window_start,
    make_timestamp(closes) AS window_end, count(*) AS "count", fired_batch
FROM (SELECT *, {_closing_batch_sql("closes")} AS fired_batch FROM windowed)
WHERE batch_no <= fired_batch GROUP BY ride_id, closes, fired_batch
"""


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of points that arrive after their session window has expired."""
    inputs = ride_points(spark, data_dir), feed_batches(spark, data_dir)
    routed_df = replay(deliveries.start_late_routing, *inputs)
    return routed_df.filter(col("route") == deliveries.LATE_OUTPUT).select(
        "message_id",
        "batch_no",
        "ride_id",
        "event_time",
        col("arrival_watermark").alias("watermark_time"),
        "late_seconds",
    )


LATE_POINTS_SQL = f"""
WITH {sql.ARRIVED_CTE}
SELECT message_id, batch_no, ride_id, make_timestamp(t) AS event_time,
    make_timestamp(watermark) AS watermark_time, (watermark - t - {sql.GAP_MICROS}) / 1e6 AS late_seconds
FROM arrived WHERE late
"""


def late_panes_discarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per ride and minute, emitting extra panes for points up to an hour late."""
    return replay(
        panes.start_discarding_panes, *_read_deliveries_and_progress(spark, data_dir)
    )


DISCARDING_PANES_SQL = f"""
WITH {sql.ARRIVED_CTE},
windowed AS (
    SELECT *, {sql.floor_to("t", sql.MINUTE_MICROS)} AS opens, watermark - opens - {sql.MINUTE_MICROS} AS overdue,
        CASE WHEN overdue >= 0 THEN batch_no END AS pane
    FROM arrived)
SELECT ride_id, make_timestamp(opens) AS window_start,
    row_number() OVER (PARTITION BY ride_id, opens ORDER BY min(batch_no)) - 1 AS pane_index,
    CASE WHEN pane IS NULL THEN 'ON TIME' ELSE 'LATE' END AS "trigger", count(*) AS "count"
FROM windowed WHERE overdue IS NULL OR overdue < {sql.HOUR_MICROS} GROUP BY ride_id, opens, pane
"""


def early_late_panes_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit running counts per ride and hour on early, on-time and late triggers."""
    return replay(
        panes.start_accumulating_panes, *_read_deliveries_and_progress(spark, data_dir)
    )


ACCUMULATING_PANES_SQL = f"""
WITH {sql.POINTS_CTE},
windowed AS (
    SELECT *, {_closing_batch_sql(f"opens + {sql.HOUR_MICROS}")} AS closing
    FROM (SELECT ride_id, batch_no, {sql.floor_to("t", sql.HOUR_MICROS)} AS opens FROM points)),
firings AS (SELECT DISTINCT ride_id, opens, unnest([batch_no, closing]) AS firing FROM windowed)
SELECT ride_id, make_timestamp(opens) AS window_start, firing AS batch_no,
    CASE WHEN firing > closing THEN 'LATE' WHEN firing = closing THEN 'ON TIME'
        ELSE 'EARLY' END AS "trigger",
    count(*) AS "count"
FROM firings JOIN windowed USING (ride_id, opens)
WHERE windowed.batch_no <= firing GROUP BY ride_id, opens, firing, closing
"""


def wall_clock_progress_panes(
    spark: SparkSession, data_dir: str, every: timedelta = 30 * SECOND
) -> DataFrame:
    """Emit provisional summaries of open sessions for a live display.

    ``every`` is the processing-time trigger interval. The replay is throttled as needed to one
    step per pane.
    """
    folder, display_job, step_count = create_scratch_folder(spark, "display"), None, 0

    def refresh_display(job: StreamJob) -> None:
        nonlocal display_job, step_count
        display_job = display_job or panes.start_progress_panes(
            job.open_windows, folder, every
        )
        await_step(display_job.query, step_count)
        step_count += 1

    inputs = _read_deliveries_and_progress(spark, data_dir, *_STATUS_FIELDS)
    try:
        replay(sessions.start_live_summaries, *inputs, between_steps=refresh_display)
    finally:
        if display_job:
            display_job.query.stop()
    return (
        display_job.result()
        if display_job
        else create_empty_table(spark, panes.PROGRESS_PANE_SCHEMA)
    )


def stream_session_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of the sessions added and retracted by each batch."""
    return replay(changelog.start_session_changelog, _read_deliveries(spark, data_dir))


SESSION_CHANGES_SQL = f"""
WITH {sql.POINTS_CTE},
turns AS (
    SELECT *, lead(turn) OVER (PARTITION BY ride_id ORDER BY turn) AS next_turn
    FROM (SELECT DISTINCT ride_id, batch_no AS turn FROM points)),
so_far AS (SELECT turns.*, t FROM turns JOIN points USING (ride_id) WHERE batch_no <= turn),
states AS MATERIALIZED (
    SELECT turn, next_turn, ride_id, {sql.SESSION_BOUNDS}, count(*) AS "count"
    FROM {sql.sessionize("so_far", key="ride_id, turn")}
    GROUP BY turn, next_turn, ride_id, session_no),
newer AS (SELECT turn AS batch_no, * EXCLUDE (turn, next_turn) FROM states),
older AS (
    SELECT next_turn AS batch_no, * EXCLUDE (turn, next_turn) FROM states
    WHERE next_turn IS NOT NULL)
SELECT batch_no, 'add' AS change, * EXCLUDE (batch_no) FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT batch_no, 'retract', * EXCLUDE (batch_no) FROM (FROM older EXCEPT FROM newer)
"""


def stream_silent_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a ride is inactive for eight minutes without a dropoff."""
    return replay(
        alerts.start_silence_alerts,
        *_read_deliveries_and_progress(spark, data_dir, "ride_status"),
    )


INACTIVITY_ALERTS_SQL = f"""
WITH {sql.POINTS_CTE},
turns AS (
    SELECT batch_no AS turn, (SELECT epoch_us(max(watermark_time)) FROM feed_batches AS feed
        WHERE feed.batch_no <= known.batch_no) AS watermark
    FROM (SELECT batch_no FROM ride_points UNION SELECT batch_no FROM feed_batches) AS known),
states AS (
    SELECT ride_id, turn, watermark, max(t) AS newest,
        max(t) FILTER (ride_status = 'dropoff') AS dropped_off
    FROM points JOIN turns ON batch_no <= turn GROUP BY ride_id, turn, watermark)
SELECT ride_id, make_timestamp(newest) AS last_time, min(turn) AS alert_batch
FROM states WHERE newest + {sql.GAP_MICROS} <= watermark AND dropped_off IS DISTINCT FROM newest
GROUP BY ride_id, newest
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by message ID, restarting the job midway."""
    return replay(deliveries.start_deduplication, ride_points(spark, data_dir), runs=2)


FIRST_DELIVERIES_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(publish_time)) AS publish_time) FROM ride_points
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_no) = 1
"""


def stream_sessions_with_delay(
    spark: SparkSession, data_dir: str, delay: timedelta = HOUR, least_rows: int = 2_000
) -> DataFrame:
    """Sessionize the stream with bounded state, using ``delay`` as the watermark delay.

    The watermark advances once per step, so each step is limited to twice the delay in feed time,
    unless it takes longer to accumulate ``least_rows`` rows.
    """
    start_job = partial(sessions.start_delayed_sessions, delay=delay)
    step_size = StepSize(
        batches=max(2 * delay // BATCH_INTERVAL, 1), least_rows=least_rows
    )
    return replay(
        start_job, _read_deliveries(spark, data_dir, "publish_time"), step=step_size
    )


def stream_deduplicated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream, deduplicating redelivered and resent points."""
    return replay(
        sessions.start_distinct_sessions, _read_deliveries(spark, data_dir, "point_idx")
    )


DISTINCT_SESSIONS_SQL = f"""
WITH {sql.POINTS_CTE}, once AS (SELECT DISTINCT ride_id, point_idx, t FROM points)
SELECT ride_id, {sql.SESSION_BOUNDS}, count(*) AS "count", {sql.DURATION} AS duration
FROM {sql.sessionize("once")} GROUP BY ride_id, session_no
"""


def stream_ride_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ride's current state into a table, restarting the job midway."""
    return replay(ride_state.start_current_state, ride_points(spark, data_dir), runs=2)


CURRENT_STATE_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT ride_id, make_timestamp(head.t) AS first_time, make_timestamp(tail.t) AS last_time,
    tail.ride_status, tail.latitude, tail.longitude, tail.meter_reading, "count"
FROM (SELECT ride_id, {sql.ENDPOINTS}, count(*) AS "count" FROM points GROUP BY ride_id)
"""


def stream_pickup_dropoff_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pickup to the next dropoff within two hours, keeping unmatched pickups."""
    return replay(
        ride_state.start_trip_matching, _read_deliveries(spark, data_dir, "ride_status")
    )


TRIP_MATCHES_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT pickup.ride_id, make_timestamp(pickup.t) AS pickup_time,
    make_timestamp(min(dropoff.t)) AS dropoff_time, (min(dropoff.t) - pickup.t) / 1e6 AS duration
FROM (FROM points WHERE ride_status = 'pickup') AS pickup
LEFT JOIN (FROM points WHERE ride_status = 'dropoff') AS dropoff
    ON pickup.ride_id = dropoff.ride_id AND dropoff.t - pickup.t BETWEEN 0 AND {2 * sql.HOUR_MICROS}
GROUP BY pickup.ride_id, pickup.t
"""


def stream_revenue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet revenue per minute over five-minute windows that slide every minute."""
    deliveries_df = _read_deliveries(spark, data_dir, "message_id", "meter_increment")
    return replay(deliveries.start_revenue_rate, deliveries_df)


REVENUE_RATE_SQL = f"""
WITH {sql.POINTS_CTE},
once AS (FROM timed QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_no) = 1)
SELECT make_timestamp(opens) AS window_start,
    make_timestamp(opens + {5 * sql.MINUTE_MICROS}) AS window_end,
    count(*) AS messages, sum(meter_increment) / 5 AS revenue_per_minute
FROM (
    SELECT {sql.floor_to("t", sql.MINUTE_MICROS)} - unnest(range(5)) * {sql.MINUTE_MICROS} AS opens,
        meter_increment
    FROM once WHERE t IS NOT NULL AND isfinite(meter_increment))
GROUP BY opens
"""


def stream_hourly_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate closed sessions by hour within the same streaming query."""
    return replay(
        sessions.start_hourly_totals, _read_deliveries(spark, data_dir, *_STATUS_FIELDS)
    )


HOURLY_TOTALS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT make_timestamp({sql.floor_to(f"tail.t + {sql.GAP_MICROS} - 1", sql.HOUR_MICROS)}) AS hour_start,
    count(*) AS sessions, sum(size)::BIGINT AS points,
    count(*) FILTER (head.ride_status = 'pickup' AND tail.ride_status = 'dropoff')
        AS complete_sessions,
    sum(tail.t - head.t) / 1e6 AS total_duration
FROM (SELECT {sql.ENDPOINTS}, count(*) AS size FROM tagged GROUP BY ride_id, session_no)
GROUP BY hour_start
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed metrics per batch: volume, invalid rows, late points and watermark lag."""
    return replay(
        monitoring.start_feed_health, *_read_deliveries_and_progress(spark, data_dir)
    )


FEED_HEALTH_SQL = f"""
WITH {sql.POINTS_CTE},
batches AS (
    SELECT batch_no, epoch_us(delivered_at) AS delivered, epoch_us(max(watermark_time) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS watermark
    FROM feed_batches)
SELECT batch_no, count(message_id) AS deliveries, count(t) AS correct_timestamps,
    count(message_id) - count(t) AS wrong_timestamps,
    count(message_id) - count(ride_id) AS missing_ride_ids,
    count(ride_id) FILTER (t + {sql.GAP_MICROS} <= watermark) AS late_points,
    (delivered - watermark) / 1e6 AS watermark_lag_seconds
FROM batches LEFT JOIN timed USING (batch_no) GROUP BY batch_no, delivered, watermark
"""


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the lag from event time to publish time per feed hour."""
    return replay(
        monitoring.start_arrival_lag, _read_deliveries(spark, data_dir, "publish_time")
    )


def bootstrap_stream_from_history(
    spark: SparkSession, data_dir: str, handover: datetime = CUTOVER_TIME
) -> DataFrame:
    """Build the session table with a batch run up to ``handover``, then cut over to streaming."""
    deliveries_df = _read_deliveries(spark, data_dir, "publish_time")
    start_job = partial(
        sessions.start_from_history, history=deliveries_df, handover=handover
    )
    return replay(
        start_job,
        deliveries_df.filter(col("publish_time") >= timestamp_literal(handover)),
    )


BOOTSTRAPPED_SESSIONS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT ride_id, {sql.SESSION_BOUNDS},
    count(*) FILTER (epoch_us(publish_time) < epoch_us(TIMESTAMP '2023-11-05')) AS history_points,
    count(*) - history_points AS stream_points
FROM tagged GROUP BY ride_id, session_no
"""


def stream_fare_check(
    spark: SparkSession, data_dir: str, handover: datetime = CUTOVER_TIME
) -> DataFrame:
    """Enrich each trip streamed from ``handover`` onward with its route's median fare before then."""
    points_df = ride_points(spark, data_dir)
    is_history = col("publish_time") < timestamp_literal(handover)
    fares_df = usual_fares(get_valid_points(points_df.filter(is_history)))
    published_fares = publish_table(
        fares_df, create_scratch_folder(spark, "usual-fares")
    )
    start_job = partial(ride_state.start_fare_check, usual_fares=published_fares)
    return replay(start_job, points_df.filter(~is_history))


FARE_CHECKS_SQL = f"""
WITH {sql.POINTS_CTE},
sided AS (
    SELECT *, epoch_us(publish_time) < epoch_us(TIMESTAMP '2023-11-05') AS past FROM points),
trips AS MATERIALIZED (
    SELECT past, ride_id, make_timestamp(head.t) AS pickup_time, tail.meter_reading AS fare,
        [floor(degrees * 100)::INT
         FOR degrees IN [head.latitude, head.longitude, tail.latitude, tail.longitude]] AS route
    FROM (
        SELECT past, ride_id, {sql.ENDPOINTS} FROM {sql.sessionize("sided", key="past, ride_id")}
        GROUP BY past, ride_id, session_no)
    WHERE head.ride_status = 'pickup' AND tail.ride_status = 'dropoff'
        AND head.usable AND tail.usable AND isfinite(tail.meter_reading))
SELECT ride_id, pickup_time, fare, coalesce(past_trips, 0) AS past_trips, usual_fare
FROM trips LEFT JOIN (
    SELECT route, count(*) AS past_trips, median(fare) AS usual_fare
    FROM trips WHERE past GROUP BY route) USING (route)
WHERE NOT past
"""
