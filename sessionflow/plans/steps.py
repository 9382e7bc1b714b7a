"""Individual steps of the ride summary job, exposed as queries for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from sessionflow.functions import times
from sessionflow.operators.records import explode_json_fields
from sessionflow.operators.sessions import BOUND_COLUMNS
from sessionflow.operators.summary import summary_records
from sessionflow.operators.windows import AllTime, Sessions, Tumbling
from sessionflow.plans import sql_parts as sql
from sessionflow.plans.inputs import write_capture_files, read_recorded_points
from sessionflow.rides import points
from sessionflow.rides.lines import validate_lines, is_valid
from sessionflow.rides.points import RIDE_KEY, RIDE_LOG, TIME_COLUMN
from sessionflow.schemas import POINT_SCHEMA, SESSION_GAP, SUMMARY_SCHEMA
from sessionflow.sources import datasets, text_files
from sessionflow.sources.feed import Feed
from sessionflow.sources.storage import Folder, create_scratch_folder
from sessionflow.streaming.replay import replay
from sessionflow.streaming.runner import (
    StreamJob,
    append_to_table,
    run_until_idle,
    start,
)
from sessionflow.streaming.sessions import start_live_summaries

_DELIVERY_KEY = ("message_id", "batch_no")


def _per_point_sql(columns: str) -> str:
    return f"WITH {sql.POINTS_CTE} SELECT message_id, batch_no, {columns} FROM points"


def _per_session_sql(columns: str) -> str:
    return f"""WITH {sql.TAGGED_CTE} SELECT ride_id, make_timestamp(min(t)) AS window_start, {columns}
        FROM tagged GROUP BY ride_id, session_no"""


def _aggregate_sessions(
    spark: SparkSession, data_dir: str, *measure_names: str
) -> DataFrame:
    measures = {
        name: measure
        for name, measure in RIDE_LOG.measures().items()
        if name in measure_names
    }
    return points.ride_sessions(read_recorded_points(spark, data_dir), measures)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the capture files with their file names and line numbers."""
    capture_files = write_capture_files(datasets.ride_lines(spark, data_dir))
    return text_files.read_numbered_lines(spark, capture_files)


NUMBERED_LINES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line_text
FROM ride_lines
"""


def scan_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the capture files through the streaming source."""
    lines = text_files.stream_lines(
        spark, write_capture_files(datasets.ride_lines(spark, data_dir))
    )
    job = append_to_table(lines, create_scratch_folder(spark, "scanned-lines"))
    run_until_idle(job.query)
    return job.result()


CAPTURED_LINES_SQL = "SELECT file_name, line_text FROM ride_lines"


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each JSON object line into one row per field, without applying a schema."""
    return explode_json_fields(datasets.ride_lines(spark, data_dir), "line_text").drop(
        "line_text"
    )


JSON_MEMBERS_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT file_name, line_no, field_name, json_type,
    CASE WHEN json_type = 'string' THEN text END AS string_value,
    CASE WHEN json_type IN ('integer', 'decimal') THEN try_cast(text AS DOUBLE) END AS number_value
FROM members
"""


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed ``point`` for each valid line and a rejection ``reason`` for each invalid one."""
    point = when(is_valid(), struct(*POINT_SCHEMA.names)).alias("point")
    validated_lines = validate_lines(datasets.ride_lines(spark, data_dir))
    return validated_lines.select("file_name", "line_no", point, "reason")


TYPED_LINES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT file_name, line_no,
    CASE WHEN reason IS NULL THEN struct_pack({sql.POINT_FIELDS}) END AS point, reason
FROM checked
"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable event time to each delivered record, leaving its fields unchanged."""
    with_event_time = points.assign_event_time(datasets.ride_points(spark, data_dir))
    return with_event_time.select(*_DELIVERY_KEY, *POINT_SCHEMA.names, TIME_COLUMN)


TIMED_RECORDS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT message_id, batch_no, {sql.POINT_FIELDS}, make_timestamp(t) AS event_time FROM timed
"""


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each delivered record with its grouping key."""
    return points.key_by_ride(datasets.ride_points(spark, data_dir))


KEYED_RECORDS_SQL = f"""
SELECT ride_id AS "key", struct_pack({sql.POINT_FIELDS}) AS point FROM ride_points
"""


def epoch_micros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's event time in microseconds since the Unix epoch."""
    micros = times.epoch_micros(TIME_COLUMN).alias("epoch_micros")
    return read_recorded_points(spark, data_dir).select(*_DELIVERY_KEY, micros)


EPOCH_MICROS_SQL = _per_point_sql("t AS epoch_micros")


def format_iso_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each point's event time as ISO 8601 in the meter's UTC offset, as used in summaries."""
    iso_text = times.format_iso_offset(
        TIME_COLUMN, times.extract_utc_offset(col("timestamp"))
    )
    return read_recorded_points(spark, data_dir).select(
        *_DELIVERY_KEY, iso_text.alias("iso_offset")
    )


OFFSET_TEXTS_SQL = _per_point_sql(f"{sql.ISO_TEXT} AS iso_offset")


def format_rfc3339(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each point's event time as RFC 3339 in UTC, as used for window bounds."""
    utc_text = times.format_rfc3339(TIME_COLUMN).alias("utc_text")
    return read_recorded_points(spark, data_dir).select(*_DELIVERY_KEY, utc_text)


UTC_TEXTS_SQL = _per_point_sql(f"{sql.utc_text('t')} AS utc_text")


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a one-minute tumbling window."""
    bounds = Tumbling(times.MINUTE).bounds(TIME_COLUMN)
    return read_recorded_points(spark, data_dir).select(
        *_DELIVERY_KEY, *RIDE_KEY, TIME_COLUMN, *bounds
    )


MINUTE_WINDOWS_SQL = _per_point_sql(f"""ride_id, make_timestamp(t) AS event_time,
    make_timestamp({sql.floor_to("t", sql.MINUTE_MICROS)}) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end""")


def global_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ride's points in a single unbounded window."""
    measures = {"count": RIDE_LOG.measures()["count"]}
    return AllTime().aggregate(
        read_recorded_points(spark, data_dir), RIDE_KEY, TIME_COLUMN, measures
    )


RIDE_WINDOWS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT ride_id, NULL::TIMESTAMP AS window_start, NULL::TIMESTAMP AS window_end, count(*) AS "count"
FROM points GROUP BY ride_id
"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's window bounds as timestamps and in the published string format."""
    formatted_bounds = (
        times.format_rfc3339(bound).alias(f"{bound}_text") for bound in BOUND_COLUMNS
    )
    return _aggregate_sessions(spark, data_dir).select(
        *RIDE_KEY, *BOUND_COLUMNS, *formatted_bounds
    )


SESSION_WINDOWS_SQL = _per_session_sql(
    f"""make_timestamp(max(t) + {sql.GAP_MICROS}) AS window_end,
    {sql.utc_text("min(t)")} AS window_start_text,
    {sql.utc_text(f"max(t) + {sql.GAP_MICROS}")} AS window_end_text"""
)


def window_last_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time at which a point would still have joined each session."""
    last_instant = times.last_instant("window_end").alias("last_instant")
    return _aggregate_sessions(spark, data_dir).select(
        *RIDE_KEY, "window_start", last_instant
    )


LAST_INSTANTS_SQL = _per_session_sql(
    f"make_timestamp(max(t) + {sql.GAP_MICROS} - 1) AS last_instant"
)


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's earliest and latest timestamps in their original UTC offsets."""
    sessions = RIDE_LOG.with_written_times(
        _aggregate_sessions(spark, data_dir, "first", "last")
    )
    return sessions.select(*RIDE_KEY, "window_start", "min_timestamp", "max_timestamp")


TIME_BOUNDS_SQL = _per_session_sql(
    f"""{sql.first_of(sql.ISO_TEXT, sql.TEXT_TIE_BREAK)} AS min_timestamp,
    {sql.last_of(sql.ISO_TEXT, sql.TEXT_TIE_BREAK)} AS max_timestamp"""
)


def first_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial ride status of each session."""
    status = col("first.ride_status").alias("init_status")
    return _aggregate_sessions(spark, data_dir, "first").select(
        *RIDE_KEY, "window_start", status
    )


FIRST_STATUSES_SQL = _per_session_sql(
    f"{sql.first_of('ride_status', sql.TEXT_TIE_BREAK)} AS init_status"
)


def last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ride status of each session."""
    status = col("last.ride_status").alias("end_status")
    return _aggregate_sessions(spark, data_dir, "last").select(
        *RIDE_KEY, "window_start", status
    )


LAST_STATUSES_SQL = _per_session_sql(
    f"{sql.last_of('ride_status', sql.TEXT_TIE_BREAK)} AS end_status"
)


def point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each session, including duplicates."""
    return _aggregate_sessions(spark, data_dir, "count").select(
        *RIDE_KEY, "window_start", "count"
    )


SESSION_SIZES_SQL = _per_session_sql('count(*) AS "count"')


def duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in seconds between each session's earliest and latest points."""
    duration_seconds = times.seconds_between("window_start", "last_time").alias(
        "duration"
    )
    return _aggregate_sessions(spark, data_dir).select(
        *RIDE_KEY, "window_start", duration_seconds
    )


SESSION_DURATIONS_SQL = _per_session_sql(f"{sql.DURATION} AS duration")


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published summary of each session in the recorded feed, treating no points as late."""
    return summary_records(
        read_recorded_points(spark, data_dir), RIDE_LOG, Sessions(SESSION_GAP)
    )


FEED_SUMMARIES_SQL = f"""
WITH {sql.TAGGED_CTE} SELECT {sql.summary_columns()} FROM tagged GROUP BY ride_id, session_no
"""


def discard_after_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the point counts per ride across the summaries of a streaming job that is restarted twice.

    Nothing is re-emitted, so each total equals the number of the ride's points that were not late.
    """
    recording = datasets.ride_points(spark, data_dir), datasets.feed_batches(
        spark, data_dir
    )
    summaries = replay(start_live_summaries, *recording, runs=3)
    return summaries.groupBy(*RIDE_KEY).agg(F.sum("count").alias("emitted_points"))


EMITTED_POINTS_SQL = f"""
WITH {sql.ARRIVED_CTE}
SELECT ride_id, count(*) AS emitted_points FROM arrived WHERE NOT late GROUP BY ride_id
"""


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each summary as a JSON line."""
    return text_files.to_json_lines(window_summary(spark, data_dir))


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summaries to the batch sink and read them back."""
    output_path = (create_scratch_folder(spark, "summaries") / "lines").path
    text_files.write_json_lines(window_summary(spark, data_dir), output_path)
    return text_files.read_json_lines(spark, output_path, SUMMARY_SCHEMA)


def write_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summaries to the streaming sink and read them back."""

    def start_write_job(feed: Feed, folder: Folder) -> StreamJob:
        watermarked_points = feed.wait_for_end().attach(
            points.get_valid_points(feed.deliveries()), TIME_COLUMN
        )
        summaries = summary_records(watermarked_points, RIDE_LOG, Sessions(SESSION_GAP))
        output_path = (folder / "output").path
        query = start(
            spark,
            text_files.json_lines_sink(summaries, output_path),
            folder / "checkpoint",
        )
        return StreamJob(
            query,
            lambda: text_files.read_json_lines(spark, output_path, SUMMARY_SCHEMA),
        )

    return replay(start_write_job, datasets.ride_points(spark, data_dir))
