"""Queries that audit the event times, windows and trigger firings of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sessionflow.functions.panes import timing_label
from sessionflow.functions.times import format_rfc3339, parse_timestamp
from sessionflow.operators import audit
from sessionflow.operators.audit import ExpectedRange
from sessionflow.plans import sql_parts as sql
from sessionflow.rides.publishing import publish_audited
from sessionflow.schemas import EXPECTED_FROM, EXPECTED_UNTIL
from sessionflow.sources import datasets
from sessionflow.sources.storage import create_scratch_folder

EXPECTED_RANGE = ExpectedRange(EXPECTED_FROM, EXPECTED_UNTIL)

_FLAGGED_CTE = f"""
flagged AS (
    SELECT *, epoch_us(assigned_time) AS t,
        epoch_us(assigned_window.starts_at) AS opens, epoch_us(assigned_window.ends_at) AS closes,
        CASE WHEN t IS NULL THEN 'missing'
            WHEN t NOT BETWEEN {sql.LOW} AND {sql.HIGH} THEN 'suspicious'
            ELSE 'ok' END AS time_flag,
        CASE WHEN opens IS NULL OR closes IS NULL THEN 'missing'
            WHEN opens < {sql.LOW} OR closes > {sql.HIGH} THEN 'suspicious'
            ELSE 'ok' END AS window_flag
    FROM stage_elements)"""


def audit_timestamps(
    spark: SparkSession, data_dir: str, expected_range: ExpectedRange = EXPECTED_RANGE
) -> DataFrame:
    """Flag each stage record's event time as missing, suspicious (out of range) or ok."""
    audited_df = audit.audit_times(
        datasets.stage_elements(spark, data_dir), "assigned_time", expected_range
    )
    return audited_df.select(
        "element_id", "stage_name", "time_flag", "epoch_micros", "utc_text"
    )


TIME_AUDIT_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT element_id, stage_name, time_flag, t AS epoch_micros,
    CASE WHEN time_flag = 'ok' THEN {sql.utc_text("t")} END AS utc_text
FROM flagged
"""


def audit_windows(
    spark: SparkSession, data_dir: str, expected_range: ExpectedRange = EXPECTED_RANGE
) -> DataFrame:
    """Flag each stage record's window as missing, suspicious or ok, with its in-range timestamps."""
    elements = datasets.stage_elements(spark, data_dir)
    return audit.audit_windows(elements, "assigned_window", expected_range).select(
        "element_id",
        "stage_name",
        "window_flag",
        "window_start",
        "window_end",
        "last_instant",
    )


def _plausible_timestamp_sql(time: str) -> str:
    return f"""CASE WHEN window_flag <> 'missing' AND {time} > {sql.LOW} AND {time} < {sql.HIGH}
        THEN make_timestamp({time}) END"""


WINDOW_AUDIT_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT element_id, stage_name, window_flag, {_plausible_timestamp_sql("opens")} AS window_start,
    {_plausible_timestamp_sql("closes")} AS window_end, {_plausible_timestamp_sql("closes - 1")} AS last_instant
FROM flagged
"""


def describe_records(
    spark: SparkSession, data_dir: str, expected_range: ExpectedRange = EXPECTED_RANGE
) -> DataFrame:
    """Build a readable report of each stage record's value, type, event time and window."""
    elements = datasets.stage_elements(spark, data_dir)
    return audit.describe_records(
        elements, "taxi_point", "assigned_time", "assigned_window", expected_range
    ).select(
        "element_id",
        "element_json",
        "element_type",
        "time_flag",
        "window_flag",
        "report",
    )


def audit_stage_report(
    spark: SparkSession, data_dir: str, expected_range: ExpectedRange = EXPECTED_RANGE
) -> DataFrame:
    """Count audit findings per stage to show where a job introduces bad timestamps or windows."""
    elements = datasets.stage_elements(spark, data_dir)
    payload_time = parse_timestamp(col("taxi_point.timestamp"))
    return audit.count_findings(
        elements,
        "stage_name",
        "assigned_time",
        "assigned_window",
        payload_time,
        expected_range,
    )


STAGE_FINDINGS_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT stage_name, count(*) AS elements,
    count(*) FILTER (time_flag = 'missing') AS missing_times,
    count(*) FILTER (time_flag = 'suspicious') AS suspicious_times,
    count(*) FILTER (window_flag = 'missing') AS missing_windows,
    count(*) FILTER (window_flag = 'suspicious') AS suspicious_windows,
    count(*) FILTER (t <> {sql.time_of("taxi_point.timestamp")}) AS clock_mismatches,
    count(*) FILTER (window_flag <> 'missing' AND (t < opens OR t >= closes)) AS outside_window
FROM flagged GROUP BY stage_name
"""


def pane_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fired record's window and pane timing: early, on time, late or unknown."""
    fired_df = datasets.stage_elements(spark, data_dir).filter(
        col("stage_name") == "fired"
    )
    start, end = audit.window_bounds(fired_df, "assigned_window")
    return fired_df.select(
        "element_id",
        format_rfc3339(start).alias("window_start"),
        format_rfc3339(end).alias("window_end"),
        timing_label(col("timing_code")).alias("trigger"),
    )


PANE_LABELS_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT element_id, {sql.utc_text("opens")} AS window_start, {sql.utc_text("closes")} AS window_end,
    CASE timing_code WHEN 0 THEN 'EARLY' WHEN 1 THEN 'ON TIME' WHEN 2 THEN 'LATE'
        ELSE 'UNKNOWN' END AS "trigger"
FROM flagged WHERE stage_name = 'fired'
"""


def publish_audited_sessions(
    spark: SparkSession, data_dir: str, expected_range: ExpectedRange = EXPECTED_RANGE
) -> DataFrame:
    """Publish sessions that pass the window audit, quarantine the rest, and return both."""
    output_dir = create_scratch_folder(spark, "audited-sessions")
    deliveries = datasets.ride_points(spark, data_dir)
    return publish_audited(
        deliveries, expected_range, output_dir / "published", output_dir / "held_back"
    )


AUDITED_SESSIONS_SQL = f"""
WITH {sql.POINTS_CTE},
mended AS (
    SELECT ride_id, timed.t IS NULL AS repaired, coalesce(timed.t, {sql.FALLBACK_MICROS}) AS t
    FROM timed WHERE ride_id IS NOT NULL)
SELECT ride_id, {sql.SESSION_BOUNDS}, count(*) AS "count", count(*) FILTER (repaired) AS repaired,
    min(t) >= {sql.LOW} AND max(t) + {sql.GAP_MICROS} <= {sql.HIGH} AS published
FROM {sql.sessionize("mended")} GROUP BY ride_id, session_no
"""
