"""Data quality checks for a record's event time and window.

A record whose event time was never assigned, or came from a faulty clock, is aggregated like any
other and silently lands in the wrong window. The checks return columns, so findings can be
filtered and counted over a whole table or stream. They work with any schema.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    length,
    lit,
    map_from_arrays,
    try_element_at,
    typeof,
    when,
)

from sessionflow.functions.json_text import encode_json
from sessionflow.functions.times import (
    epoch_micros,
    format_rfc3339,
    timestamp_literal,
    last_instant,
)

OK = "ok"
MISSING = "missing"
SUSPICIOUS = "suspicious"

# Report messages for missing and suspicious timestamps and windows. Alerts match on these strings.
TIME_FINDINGS = {
    MISSING: "no timestamp found",
    SUSPICIOUS: "timestamps on elements look incorrect",
}
WINDOW_FINDINGS = {
    MISSING: "no window found",
    SUSPICIOUS: "windows on elements look incorrect",
}


@dataclass(frozen=True)
class ExpectedRange:
    """The inclusive range of timestamps a job expects. Naive datetimes are treated as UTC."""

    low: datetime
    high: datetime

    def time_flag(self, time: Column) -> Column:
        """Flag an event time as ``missing``, ``suspicious`` or ``ok``."""
        return self.window_flag(time, time)

    def window_flag(self, start: Column, end: Column) -> Column:
        """Return ``missing`` if a bound is null, ``suspicious`` if out of range, else ``ok``."""
        return (
            when(start.isNull() | end.isNull(), MISSING)
            .when(
                (start < timestamp_literal(self.low))
                | (end > timestamp_literal(self.high)),
                SUSPICIOUS,
            )
            .otherwise(OK)
        )

    def if_inside(self, time: Column) -> Column:
        """Return ``time`` if it is strictly between the bounds, otherwise null."""
        return when(
            (time > timestamp_literal(self.low))
            & (time < timestamp_literal(self.high)),
            time,
        )


def window_bounds(df: DataFrame, window: str) -> tuple[Column, Column]:
    """Return the start and end of the two-field struct ``window``, regardless of field names."""
    start_field, end_field = df.schema[window].dataType.names
    return col(window)[start_field], col(window)[end_field]


def audit_times(df: DataFrame, time: str, expected_range: ExpectedRange) -> DataFrame:
    """Add ``time_flag``, ``epoch_micros`` and ``utc_text`` (null unless the flag is ``ok``)."""
    flag = expected_range.time_flag(col(time))
    return df.withColumns(
        {
            "time_flag": flag,
            "epoch_micros": epoch_micros(time),
            "utc_text": when(flag == OK, format_rfc3339(time)),
        }
    )


def audit_windows(
    df: DataFrame, window: str, expected_range: ExpectedRange
) -> DataFrame:
    """Add ``window_flag``, ``window_start``, ``window_end`` and ``last_instant``.

    Each timestamp is null unless the window is present and that timestamp is strictly in range.
    """
    start, end = window_bounds(df, window)
    flag = expected_range.window_flag(start, end)
    timestamps = {
        "window_start": start,
        "window_end": end,
        "last_instant": last_instant(end),
    }
    valid_timestamps = {
        name: when(flag != MISSING, expected_range.if_inside(ts))
        for name, ts in timestamps.items()
    }
    return df.withColumns({"window_flag": flag, **valid_timestamps})


def describe_records(
    df: DataFrame, value: str, time: str, window: str, expected_range: ExpectedRange
) -> DataFrame:
    """Add ``element_json``, ``element_type``, both audit flags and a human-readable ``report``."""
    start, end = window_bounds(df, window)

    # Only structs, arrays and maps can be encoded directly, so wrap the value in an array.
    array_json = encode_json(array(value))
    element_json = when(
        col(value).isNotNull(), array_json.substr(lit(2), length(array_json) - 2)
    )
    audited_df = df.withColumns(
        {
            "element_json": element_json,
            "element_type": typeof(value),
            "time_flag": expected_range.time_flag(col(time)),
            "window_flag": expected_range.window_flag(start, end),
        }
    )
    report_fields = {
        "value": coalesce("element_json", lit("null")),
        "type": col("element_type"),
        "event time": _format_audit_time(col(time)),
        "time finding": _finding_message("time_flag", TIME_FINDINGS),
        "window start": _format_audit_time(start),
        "window end": _format_audit_time(end),
        "last instant": _format_audit_time(last_instant(end)),
        "window finding": _finding_message("window_flag", WINDOW_FINDINGS),
    }
    report_lines = (
        concat(lit(f"{label}: "), text) for label, text in report_fields.items()
    )
    return audited_df.withColumn("report", concat_ws("\n", *report_lines))


def count_findings(
    df: DataFrame,
    group_key: str,
    time: str,
    window: str,
    payload_time: Column,
    expected_range: ExpectedRange,
) -> DataFrame:
    """Count audit findings per ``group_key``, comparing ``time`` with ``payload_time`` as well."""
    assigned_time, (start, end) = col(time), window_bounds(df, window)
    time_flag = expected_range.time_flag(assigned_time)
    window_flag = expected_range.window_flag(start, end)
    checks = {
        "missing_times": time_flag == MISSING,
        "suspicious_times": time_flag == SUSPICIOUS,
        "missing_windows": window_flag == MISSING,
        "suspicious_windows": window_flag == SUSPICIOUS,
        "clock_mismatches": assigned_time != payload_time,
        "outside_window": (window_flag != MISSING)
        & ((assigned_time < start) | (assigned_time >= end)),
    }
    counts = (count_if(condition).alias(name) for name, condition in checks.items())
    return df.groupBy(group_key).agg(count("*").alias("elements"), *counts)


def _format_audit_time(time: Column) -> Column:
    return concat(format_rfc3339(time), format_string(" (%d us)", epoch_micros(time)))


def _finding_message(flag_col: str, messages: dict[str, str]) -> Column:
    message_map = map_from_arrays(lit(list(messages)), lit(list(messages.values())))
    return try_element_at(message_map, col(flag_col))
