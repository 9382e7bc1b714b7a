"""Queries that measure the impact of late data and failures, and recover stored sessions."""

from contextlib import suppress
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sessionflow.functions.times import timestamp_literal
from sessionflow.operators.measures import count
from sessionflow.plans import sql_parts as sql
from sessionflow.plans.inputs import read_recorded_points
from sessionflow.rides import lateness
from sessionflow.rides.points import ride_sessions
from sessionflow.rides.publishing import DailySessionTable, SessionsByDate
from sessionflow.rides.recovery import SessionsWithQuarantine
from sessionflow.sources import datasets
from sessionflow.sources.feed import with_arrival_watermark
from sessionflow.sources.storage import Folder, create_scratch_folder
from sessionflow.sources.tables import SnapshotTable

BACKFILL_DAY = date(2023, 11, 4)
FIRST_PUBLICATION = datetime(2023, 11, 5, tzinfo=timezone.utc)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped points and affected rides for each candidate watermark delay."""
    return lateness.delay_sweep(read_recorded_points(spark, data_dir))


DELAY_LOSSES_SQL = f"""
WITH {sql.POINTS_CTE},
progress AS (
    SELECT batch_no, max(max(least(t, epoch_us(publish_time)))) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM points GROUP BY batch_no),
behind AS (
    SELECT ride_id, reached - t - {sql.GAP_MICROS} AS overdue FROM points JOIN progress USING (batch_no))
SELECT delay_seconds, (SELECT count(*) FROM points) AS points, count(ride_id) AS dropped_points,
    count(DISTINCT ride_id) AS affected_rides
FROM (SELECT unnest([0, 60, 300, 900, 3600, 21600, 86400])::BIGINT AS delay_seconds)
LEFT JOIN behind ON overdue >= delay_seconds * 1000000
GROUP BY delay_seconds
"""


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-ride results under zero allowed lateness with a batch run over all points."""
    progress_df = datasets.feed_batches(spark, data_dir)
    return lateness.late_impact(read_recorded_points(spark, data_dir), progress_df)


LATE_IMPACT_SQL = f"""
WITH {sql.ARRIVED_CTE},
in_time AS (FROM arrived WHERE NOT late),
whole AS (
    SELECT ride_id, count(*) AS points, max(session_no) AS sessions,
        coalesce(bool_and(late) FILTER (ride_status = 'dropoff'), false) AS dropoff_lost
    FROM {sql.sessionize("arrived")} GROUP BY ride_id HAVING bool_or(late)),
kept AS (
    SELECT ride_id, count(*) AS points, max(session_no) AS sessions
    FROM {sql.sessionize("in_time")} GROUP BY ride_id)
SELECT ride_id, whole.points, whole.sessions, coalesce(kept.points, 0) AS kept_points,
    coalesce(kept.sessions, 0) AS kept_sessions, dropoff_lost
FROM whole LEFT JOIN kept USING (ride_id)
"""


def upsert_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded feed into the session table one day at a time and return the result."""
    table = DailySessionTable(create_scratch_folder(spark, "daily-sessions"))
    table.load(datasets.ride_points(spark, data_dir))
    return table.sessions()


UPSERTED_SESSIONS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT ride_id, {sql.SESSION_BOUNDS},
    {sql.first_of("ride_status", sql.STATUS_TIE_BREAK)} AS init_status,
    {sql.last_of("ride_status", sql.STATUS_TIE_BREAK)} AS end_status,
    count(*) AS "count", {sql.DURATION} AS duration,
    make_timestamp(epoch_us(max(publish_time)))::DATE AS last_load
FROM tagged GROUP BY ride_id, session_no
"""


def backfill_session_day(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_DAY
) -> DataFrame:
    """Build a session table from on-time points, then backfill ``day`` to include late points."""
    points_df = read_recorded_points(spark, data_dir)
    progress_df = datasets.feed_batches(spark, data_dir)
    table = SessionsByDate(create_scratch_folder(spark, "sessions-by-date"))
    table.store(
        with_arrival_watermark(points_df, progress_df).filter(~lateness.is_late())
    )
    table.backfill(day, points_df)
    return table.sessions()


BACKFILLED_SESSIONS_SQL = f"""
WITH {sql.ARRIVED_CTE}, in_time AS (FROM arrived WHERE NOT late)
SELECT make_timestamp(min(t))::DATE AS session_date, ride_id, {sql.SESSION_BOUNDS},
    count(*) AS "count"
FROM {sql.sessionize("in_time")}
GROUP BY ride_id, session_no HAVING session_date <> '{BACKFILL_DAY}'
UNION ALL
SELECT make_timestamp(min(t))::DATE AS session_date, ride_id, {sql.SESSION_BOUNDS}, count(*)
FROM {sql.sessionize("arrived")}
GROUP BY ride_id, session_no HAVING session_date = '{BACKFILL_DAY}'
"""


def replay_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sessions after merging in the recoverable quarantined lines."""
    table = SessionsWithQuarantine(create_scratch_folder(spark, "recovered-sessions"))
    table.load("captures", datasets.ride_lines(spark, data_dir))
    table.replay_quarantine()
    return table.sessions()


RECOVERED_SESSIONS_SQL = f"""
WITH {sql.LINES_CTE},
named AS (FROM members WHERE field_name = 'ride_id' AND json_type = 'string'),
placed AS (FROM checked SEMI JOIN named USING (file_name, line_no) WHERE t IS NOT NULL)
SELECT ride_id, {sql.SESSION_BOUNDS}, count(*) AS "count", count(reason) AS recovered
FROM {sql.sessionize("placed")} GROUP BY ride_id, session_no
"""


def publish_all_or_nothing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test atomic publishing at ``output``, returning the visible snapshot after each of three runs.

    The first run publishes the sessions as of ``FIRST_PUBLICATION``. The second simulates an
    overwrite with all sessions that is interrupted after a partial write. The third retries it.
    """
    points_df = read_recorded_points(spark, data_dir)
    cutoff = timestamp_literal(FIRST_PUBLICATION)
    initial_df, full_df = (
        ride_sessions(df, {"count": count()}).drop("last_time")
        for df in (points_df.filter(col("publish_time") < cutoff), points_df)
    )
    folder = (
        Folder(spark, output) if output else create_scratch_folder(spark, "published")
    )
    table = SnapshotTable(folder, full_df.schema)
    snapshots = []
    partial_df = full_df.filter(col("window_start") >= cutoff)
    for run_name, sessions_df in {
        "first": initial_df,
        "interrupted": partial_df,
        "retry": full_df,
    }.items():
        with suppress(InterruptedError), table.replacing(run_name) as write:
            write(sessions_df)
            if run_name == "interrupted":
                raise InterruptedError
        snapshots.append(table.read().select(lit(run_name).alias("after_run"), "*"))
    return reduce(DataFrame.union, snapshots)


PUBLISHED_SESSIONS_SQL = f"""
WITH {sql.TAGGED_CTE},
early AS (FROM points WHERE epoch_us(publish_time) < epoch_us(TIMESTAMP '2023-11-05'))
SELECT unnest(['first', 'interrupted']) AS after_run, *
FROM (
    SELECT ride_id, {sql.SESSION_BOUNDS}, count(*) AS "count"
    FROM {sql.sessionize("early")} GROUP BY ride_id, session_no)
UNION ALL
SELECT 'retry', ride_id, {sql.SESSION_BOUNDS}, count(*) FROM tagged GROUP BY ride_id, session_no
"""
