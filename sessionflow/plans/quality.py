"""Telemetry data quality queries: reporting gaps, missing points, duplicates and invalid sequences."""

from pyspark.sql import DataFrame, SparkSession

from sessionflow.plans import sql_parts as sql
from sessionflow.plans.inputs import read_recorded_points
from sessionflow.rides import clocks, connections, fleet, gaps, tracks
from sessionflow.sources import datasets


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and split rides for candidate session gaps around the eight-minute default."""
    return gaps.gap_sweep(read_recorded_points(spark, data_dir))


GAP_SWEEP_SQL = f"""
WITH {sql.POINTS_CTE},
gaps AS (SELECT unnest([30, 60, 120, 240, 480, 960, 1920])::BIGINT AS gap_seconds),
tried AS (
    SELECT ride_id, t, unnest((SELECT list(gap_seconds) FROM gaps)) AS gap_seconds FROM points),
sessions AS (
    SELECT gap_seconds, session_no, count(*) AS size, {sql.DURATION} AS duration
    FROM {sql.sessionize("tried", key="gap_seconds, ride_id", gap="gap_seconds * 1000000")}
    GROUP BY gap_seconds, ride_id, session_no)
SELECT gap_seconds, count(size) AS sessions, count(*) FILTER (session_no = 2) AS split_rides,
    count(*) FILTER (size = 1) AS single_point_sessions, avg(duration) AS mean_duration
FROM gaps LEFT JOIN sessions USING (gap_seconds) GROUP BY gap_seconds
"""


def ride_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps of at least one minute within each ride."""
    return gaps.silences(read_recorded_points(spark, data_dir))


SILENCES_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT ride_id, make_timestamp(t) AS silent_from, make_timestamp(heard) AS silent_to,
    (heard - t) / 1e6 AS seconds, heard - t >= {sql.GAP_MICROS} AS splits_session, after_dropoff
FROM (
    SELECT ride_id, t, lead(t) OVER (PARTITION BY ride_id ORDER BY t) AS heard,
        count(*) FILTER (ride_status = 'dropoff') > 0 AS after_dropoff
    FROM points GROUP BY ride_id, t)
WHERE heard - t >= {sql.MINUTE_MICROS}
"""


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by initial and final status. Complete sessions run from pickup to dropoff."""
    return fleet.count_sessions_by_status(read_recorded_points(spark, data_dir))


COMPLETENESS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT head.ride_status AS init_status, tail.ride_status AS end_status, count(*) AS sessions,
    sum(size)::BIGINT AS points, avg(tail.t - head.t) / 1e6 AS mean_duration,
    count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {sql.ENDPOINTS}, count(*) AS size FROM tagged GROUP BY ride_id, session_no)
GROUP BY init_status, end_status
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate status transitions between consecutive points within sessions."""
    return tracks.status_transitions(read_recorded_points(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH {sql.TAGGED_CTE}
SELECT from_status, ride_status AS to_status, count(*) AS transitions,
    count(DISTINCT ride_id) AS rides, avg(elapsed) / 1e6 AS mean_seconds
FROM (
    SELECT *, lag(ride_status) OVER track AS from_status, t - lag(t) OVER track AS elapsed
    FROM tagged WINDOW track AS (PARTITION BY ride_id, session_no ORDER BY {sql.IN_ORDER}))
WHERE elapsed IS NOT NULL GROUP BY from_status, to_status
"""


def missing_point_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing point indexes within each ride."""
    return gaps.find_missing_ranges(datasets.ride_points(spark, data_dir))


MISSING_RANGES_SQL = """
SELECT ride_id, earlier + 1 AS first_missing, point_idx - 1 AS last_missing,
    point_idx - 1 - earlier AS missing
FROM (
    SELECT *, lag(point_idx, 1, -1) OVER (PARTITION BY ride_id ORDER BY point_idx) AS earlier
    FROM ride_points WHERE ride_id IS NOT NULL AND point_idx >= 0)
WHERE point_idx - 1 > earlier
"""


def repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate points and classify each as a conflict, resend or redelivery."""
    return gaps.find_duplicate_points(read_recorded_points(spark, data_dir))


REPEATED_POINTS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT ride_id, point_idx, make_timestamp(t) AS event_time, count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT (latitude, longitude, meter_reading, meter_increment, ride_status,
        passenger_count)) AS versions,
    CASE WHEN versions > 1 THEN 'conflict' WHEN messages > 1 THEN 'resend'
        ELSE 'redelivery' END AS cause
FROM points WHERE point_idx IS NOT NULL GROUP BY ride_id, point_idx, t HAVING count(*) > 1
"""


def point_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions where the point index or meter reading decreases, or the position jumps."""
    return tracks.find_sequence_anomalies(read_recorded_points(spark, data_dir))


SEQUENCE_FAULTS_SQL = f"""
WITH {sql.TAGGED_CTE},
steps AS (
    SELECT ride_id, session_no, here,
        lag(here) OVER (PARTITION BY ride_id, session_no ORDER BY {sql.IN_ORDER}) AS former
    FROM (
        SELECT *, struct_pack(t, point_idx, latitude, longitude, usable := {sql.HAS_VALID_POSITION},
            meter := CASE WHEN isfinite(meter_reading) THEN meter_reading END) AS here
        FROM tagged))
SELECT ride_id, make_timestamp(min(here.t)) AS window_start,
    count(*) FILTER (here.point_idx < former.point_idx) AS index_falls,
    count(*) FILTER (here.meter < former.meter) AS meter_falls,
    count(*) FILTER (CASE WHEN here.usable AND former.usable
        THEN {sql.distance_metres("former", "here")} > 100 + 50 * ((here.t - former.t) / 1e6) END) AS jumps
FROM steps GROUP BY ride_id, session_no HAVING index_falls + meter_falls + jumps > 0
"""


def diagnose_meter_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session's meter clock skew against the feed: in sync, fast, slow or late upload."""
    return clocks.diagnose_clocks(read_recorded_points(spark, data_dir))


CLOCK_DIAGNOSTICS_SQL = f"""
WITH {sql.POINTS_CTE}, both_clocks AS (SELECT *, epoch_us(publish_time) AS published FROM points)
SELECT ride_id, make_timestamp(min(published)) AS window_start, count(*) AS "count",
    min(published - t) / 1e6 AS least_lag, max(published - t) / 1e6 AS greatest_lag,
    CASE WHEN least_lag < -120 THEN 'fast_clock' WHEN greatest_lag <= 120 THEN 'in_step'
        WHEN least_lag > 120 AND max(t) > min(t)
            AND 2 * (max(published) - min(published)) >= max(t) - min(t) THEN 'slow_clock'
        ELSE 'late_upload' END AS verdict
FROM {sql.sessionize("both_clocks", clock="published")} GROUP BY ride_id, session_no
"""


def stitch_ride_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ride ID to the group of IDs that are fragments of the same ride."""
    return connections.stitch_fragments(read_recorded_points(spark, data_dir))


FRAGMENT_GROUPS_SQL = f"""
WITH RECURSIVE {sql.POINTS_CTE},
rides AS MATERIALIZED (SELECT ride_id, {sql.ENDPOINTS} FROM points GROUP BY ride_id),
ended AS MATERIALIZED (
    SELECT ride_id, tail.* FROM rides
    WHERE tail.usable AND tail.ride_status IS DISTINCT FROM 'dropoff'),
began AS MATERIALIZED (
    SELECT ride_id, head.* FROM rides
    WHERE head.usable AND head.ride_status IS DISTINCT FROM 'pickup'),
links AS MATERIALIZED (
    SELECT unnest([ended.ride_id, began.ride_id]) AS one,
        unnest([began.ride_id, ended.ride_id]) AS other
    FROM ended JOIN began ON began.t BETWEEN ended.t AND ended.t + {sql.MINUTE_MICROS}
    WHERE {sql.distance_metres("ended", "began")} <= 300),
connected(ride_id, reached) AS (
    SELECT ride_id, ride_id FROM rides
    UNION SELECT ride_id, other FROM connected JOIN links ON reached = one)
SELECT ride_id, min(reached) AS group_id, count(*) AS group_size FROM connected GROUP BY ride_id
"""


def dead_zone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where cabs lose connectivity and group adjacent cells into regions."""
    return connections.find_dead_zones(read_recorded_points(spark, data_dir))


DEAD_ZONES_SQL = f"""
WITH RECURSIVE {sql.POINTS_CTE},
followed AS (
    SELECT ride_id, t, lead(t) OVER (PARTITION BY ride_id ORDER BY t) - t AS silence
    FROM points GROUP BY ride_id, t),
weak AS MATERIALIZED (
    SELECT floor(latitude * 500)::INT AS cell_lat, floor(longitude * 500)::INT AS cell_lon,
        count(*) AS points, count(*) FILTER (silence >= {2 * sql.MINUTE_MICROS}) AS losses
    FROM points JOIN followed USING (ride_id, t) WHERE {sql.HAS_VALID_POSITION} AND silence IS NOT NULL
    GROUP BY cell_lat, cell_lon HAVING losses * 10 >= count(*)),
connected(from_lat, from_lon, to_lat, to_lon) AS (
    SELECT cell_lat, cell_lon, cell_lat, cell_lon FROM weak
    UNION
    SELECT from_lat, from_lon, cell_lat, cell_lon FROM connected JOIN weak
        ON cell_lat BETWEEN to_lat - 1 AND to_lat + 1
        AND cell_lon BETWEEN to_lon - 1 AND to_lon + 1)
SELECT weak.*, min([to_lat, to_lon])[1] AS region_lat, min([to_lat, to_lon])[2] AS region_lon,
    count(*) AS region_cells
FROM weak JOIN connected ON cell_lat = from_lat AND cell_lon = from_lon GROUP BY ALL
"""
