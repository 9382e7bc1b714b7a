"""Fleet activity queries: trips, tracks, stops and load."""

from pyspark.sql import DataFrame, SparkSession

from sessionflow.plans import sql_parts as sql
from sessionflow.plans.inputs import read_recorded_points
from sessionflow.rides import fleet, tracks, trips
from sessionflow.sources import datasets
from sessionflow.sources.storage import create_scratch_folder
from sessionflow.sources.tables import publish_table


def session_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare, passenger count and distance driven for each session."""
    return tracks.trip_measures(read_recorded_points(spark, data_dir))


TRIP_MEASURES_SQL = f"""
WITH {sql.TAGGED_CTE},
legs AS (
    SELECT ride_id, session_no, struct_pack(latitude, longitude) AS here,
        lag(here) OVER (PARTITION BY ride_id, session_no ORDER BY {sql.IN_ORDER}) AS former
    FROM tagged WHERE {sql.HAS_VALID_POSITION}),
driven AS (
    SELECT ride_id, session_no, sum({sql.distance_metres("former", "here")}) AS metres
    FROM legs WHERE former IS NOT NULL GROUP BY ride_id, session_no)
SELECT ride_id, make_timestamp(min(t)) AS window_start, count(*) AS "count",
    {sql.DURATION} AS duration,
    max(meter_reading) FILTER (isfinite(meter_reading))
        - min(meter_reading) FILTER (isfinite(meter_reading)) AS meter_span,
    max(passenger_count) AS max_passengers, coalesce(max(metres), 0) AS distance_m
FROM tagged LEFT JOIN driven USING (ride_id, session_no) GROUP BY ride_id, session_no
"""


def open_sessions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions at each minute, a measure of fleet load and streaming state size."""
    return fleet.open_sessions(read_recorded_points(spark, data_dir))


OPEN_SESSIONS_SQL = f"""
WITH {sql.TAGGED_CTE},
sessions AS (SELECT min(t) AS began, max(t) AS ended FROM tagged GROUP BY ride_id, session_no),
minutes AS (
    SELECT *,
        unnest(range({sql.floor_to("began", sql.MINUTE_MICROS)}, ended + {sql.GAP_MICROS}, {sql.MINUTE_MICROS})) AS t
    FROM sessions)
SELECT make_timestamp(t) AS at_minute, count(*) AS open_sessions,
    count(*) FILTER (ended < t) AS closing_sessions
FROM minutes WHERE t >= began GROUP BY t
"""


def longest_sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest sessions of each day."""
    return fleet.longest_sessions(read_recorded_points(spark, data_dir))


LONGEST_SESSIONS_SQL = f"""
WITH {sql.TAGGED_CTE},
sessions AS (
    SELECT ride_id, make_timestamp(min(t)) AS window_start, count(*) AS "count",
        {sql.DURATION} AS duration
    FROM tagged GROUP BY ride_id, session_no)
SELECT window_start::DATE AS session_date, (row_number() OVER (
    PARTITION BY session_date ORDER BY duration DESC, ride_id, window_start))::INT AS "rank", *
FROM sessions QUALIFY "rank" <= 10
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete trips between grid cells, with their median duration and mean fare."""
    return trips.aggregate_flows(read_recorded_points(spark, data_dir))


FLOWS_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT floor(head.latitude * 100)::INT AS from_lat, floor(head.longitude * 100)::INT AS from_lon,
    floor(tail.latitude * 100)::INT AS to_lat, floor(tail.longitude * 100)::INT AS to_lon,
    count(*) AS trips, median(seconds) AS median_duration,
    avg(tail.meter_reading) FILTER (isfinite(tail.meter_reading)) AS mean_fare
FROM trips GROUP BY from_lat, from_lon, to_lat, to_lon
"""


def ride_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each stop lasting at least one minute."""
    return tracks.detect_stops(read_recorded_points(spark, data_dir))


STOPS_SQL = f"""
WITH {sql.TAGGED_CTE},
fixes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ride_id, session_no ORDER BY {sql.IN_ORDER}) AS place
    FROM tagged WHERE {sql.HAS_VALID_POSITION}),
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY ride_id, session_no, latitude, longitude ORDER BY place) AS run
    FROM fixes)
SELECT ride_id, make_timestamp(min(t)) AS stop_start, make_timestamp(max(t)) AS stop_end,
    {sql.DURATION} AS seconds, latitude, longitude, count(*) AS "count"
FROM runs GROUP BY ride_id, session_no, latitude, longitude, run HAVING seconds >= 60
"""


def resample_ride_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each session's position at every minute boundary."""
    return tracks.resample_tracks(read_recorded_points(spark, data_dir))


RESAMPLED_TRACKS_SQL = f"""
WITH {sql.TAGGED_CTE},
fixes AS MATERIALIZED (
    FROM tagged WHERE {sql.HAS_VALID_POSITION} QUALIFY row_number() OVER (PARTITION BY ride_id, t
        ORDER BY point_idx DESC NULLS LAST, message_id DESC, batch_no DESC) = 1),
grid AS (
    SELECT ride_id, unnest(generate_series(
        {sql.floor_to(f"min(t) + {sql.MINUTE_MICROS - 1}", sql.MINUTE_MICROS)}, max(t), {sql.MINUTE_MICROS})) AS tick
    FROM fixes GROUP BY ride_id, session_no),
between_fixes AS (
    SELECT grid.ride_id, tick, former, later,
        coalesce((tick - former.t) / nullif(later.t - former.t, 0), 0) AS way
    FROM grid
    ASOF JOIN fixes AS former ON former.ride_id = grid.ride_id AND former.t <= tick
    ASOF JOIN fixes AS later ON later.ride_id = grid.ride_id AND later.t >= tick)
SELECT ride_id, make_timestamp(tick) AS at_minute,
    former.latitude + (later.latitude - former.latitude) * way AS latitude,
    former.longitude + (later.longitude - former.longitude) * way AS longitude,
    (later.t - former.t) / 1e6 AS gap_seconds
FROM between_fixes
"""


def approx_active_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides per hour, per day and overall from stored hourly sketches."""
    sketches = fleet.hourly_ride_sketches(read_recorded_points(spark, data_dir))
    return fleet.estimate_active_rides(
        publish_table(sketches, create_scratch_folder(spark, "sketches") / "hourly")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration for each day."""
    return fleet.duration_quantiles(read_recorded_points(spark, data_dir))


def approx_hot_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ride IDs that account for at least 2% of an hour's rows."""
    return fleet.find_hot_rides(datasets.ride_points(spark, data_dir))


HOT_RIDES_SQL = f"""
SELECT make_timestamp({sql.floor_to("epoch_us(publish_time)", sql.HOUR_MICROS)}) AS hour_start, ride_id,
    count(*) AS ride_rows, (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_rows
FROM ride_points WHERE ride_id IS NOT NULL
GROUP BY hour_start, ride_id QUALIFY ride_rows * 50 >= hour_rows
"""
