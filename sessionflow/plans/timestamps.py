"""Queries that parse, repair and count meter timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from sessionflow.functions import times
from sessionflow.functions.time_formats import (
    ISO,
    TimeFormat,
    epoch_format,
    parse_with_formats,
    pattern_format,
)
from sessionflow.operators.free_form_times import parse_free_form
from sessionflow.plans import sql_parts as sql
from sessionflow.rides.points import (
    TIME_COLUMN,
    assign_event_time,
    repair_counters,
    repair_event_time,
)
from sessionflow.sources import datasets
from sessionflow.sources.storage import materialize

METER_FORMATS = (
    ISO,
    pattern_format("month_first", "MM/dd/yyyy HH:mm:ss"),
    pattern_format("day_first", "dd.MM.yyyy HH:mm:ss"),
    epoch_format("epoch_millis", 13, 1000 * times.MICROSECOND),
)

_DELIVERY_KEY = ("message_id", "batch_no")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each parseable timestamp to an event time, epoch microseconds, and offset and UTC strings."""
    parsed = assign_event_time(datasets.ride_points(spark, data_dir)).dropna(
        subset=TIME_COLUMN
    )
    return parsed.select(
        *_DELIVERY_KEY,
        TIME_COLUMN,
        times.epoch_micros(TIME_COLUMN).alias("epoch_micros"),
        times.format_iso_offset(
            TIME_COLUMN, times.extract_utc_offset(col("timestamp"))
        ).alias("iso_offset"),
        times.format_rfc3339(TIME_COLUMN).alias("utc_text"),
    )


NORMALIZED_TIMESTAMPS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT message_id, batch_no, make_timestamp(t) AS event_time, t AS epoch_micros,
    {sql.ISO_TEXT} AS iso_offset, {sql.utc_text("t")} AS utc_text
FROM timed WHERE t IS NOT NULL
"""


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every delivery an event time. Unparseable timestamps get the fallback and are flagged."""
    repaired = repair_event_time(datasets.ride_points(spark, data_dir))
    return repaired.select(*_DELIVERY_KEY, TIME_COLUMN, "repaired")


REPAIRED_TIMESTAMPS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT message_id, batch_no, make_timestamp(coalesce(t, {sql.FALLBACK_MICROS})) AS event_time,
    t IS NULL AS repaired
FROM timed
"""


def timestamp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid and invalid timestamp counts as one row and report them as named run metrics."""
    raw_timestamps = datasets.ride_points(spark, data_dir).select("timestamp")
    counters = repair_counters()
    parsed = counters.watch(repair_event_time(raw_timestamps))
    totals = materialize(parsed.agg(*counters.columns()))
    counters.report()
    return totals


TIMESTAMP_COUNTS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT count(t) AS correct_timestamps, count(*) - count(t) AS wrong_timestamps FROM timed
"""


def parse_listed_time_formats(
    spark: SparkSession, data_dir: str, formats: Sequence[TimeFormat] = METER_FORMATS
) -> DataFrame:
    """Parse each delivery's timestamp using the first matching format in ``formats``."""
    parsed = inline(array(parse_with_formats(col("timestamp"), formats)))
    return datasets.ride_points(spark, data_dir).select(*_DELIVERY_KEY, parsed)


LISTED_FORMATS_SQL = rf"""
WITH {sql.POINTS_CTE},
attempts AS (
    SELECT message_id, batch_no, t AS iso,
        regexp_matches(timestamp, '^.{{10}} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS has_clock,
        CASE WHEN has_clock AND regexp_matches(timestamp, '^\d\d/\d\d/\d{{4}}')
            THEN epoch_us(try_strptime(timestamp, '%m/%d/%Y %H:%M:%S')) END AS month_first,
        CASE WHEN has_clock AND regexp_matches(timestamp, '^\d\d\.\d\d\.\d{{4}}')
            THEN epoch_us(try_strptime(timestamp, '%d.%m.%Y %H:%M:%S')) END AS day_first,
        CASE WHEN regexp_full_match(timestamp, '\d{{13}}')
            THEN try_cast(timestamp AS BIGINT) * 1000 END AS epoch_millis
    FROM timed)
SELECT message_id, batch_no,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN month_first IS NOT NULL THEN 'month_first'
        WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN epoch_millis IS NOT NULL THEN 'epoch_millis' END AS time_format,
    make_timestamp(coalesce(iso, month_first, day_first, epoch_millis)) AS event_time
FROM attempts
"""


def parse_free_form_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form timestamps, inferring the date of time-only values from the publish time."""
    deliveries = datasets.ride_points(spark, data_dir)
    parsed = parse_free_form(deliveries, "timestamp", near="publish_time")
    return parsed.select(
        *_DELIVERY_KEY, "timestamp", "time_form", TIME_COLUMN, "utc_offset"
    )
