"""Parse and validate raw telemetry lines from the ``line_text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when

from sessionflow.operators.records import decode_records
from sessionflow.rides.points import TIME_COLUMN, assign_event_time, rewrite_timestamps
from sessionflow.schemas import POINT_SCHEMA

POINT_COLUMNS = (*POINT_SCHEMA.names, TIME_COLUMN)


def validate_lines(lines: DataFrame, free_form_times: bool = False) -> DataFrame:
    """Add the nine point fields, ``event_time`` and a rejection ``reason`` (null for valid lines).

    In addition to the reasons from :func:`~sessionflow.operators.records.decode_records`, a line can
    be rejected with ``no_ride_id`` or ``bad_timestamp``. Only ISO timestamps are accepted unless
    ``free_form_times`` is set.
    """
    rejection_reason = when(col("ride_id").isNull(), "no_ride_id").when(
        col(TIME_COLUMN).isNull(), "bad_timestamp"
    )
    decoded = decode_records(lines, "line_text", POINT_SCHEMA)
    timestamped = assign_event_time(
        rewrite_timestamps(decoded) if free_form_times else decoded
    )
    return timestamped.withColumn("reason", coalesce("reason", rejection_reason))


def is_valid() -> Column:
    """Return whether a line passed validation."""
    return col("reason").isNull()


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid lines as points."""
    return validated.filter(is_valid()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location, ``reason`` and raw ``line_text``."""
    location_columns = validated.drop(*POINT_COLUMNS, "reason", "line_text").columns
    return validated.filter(~is_valid()).select(
        *location_columns, "reason", "line_text"
    )


def clear_valid_line_text(validated: DataFrame) -> DataFrame:
    """Null out ``line_text`` for valid lines before persisting, as it accounts for most of the size."""
    return validated.withColumn("line_text", when(~is_valid(), col("line_text")))


def format_error_message(validated: DataFrame) -> Column:
    """Build the error message for an invalid line, including its source location if available."""
    location_columns = [
        name for name in ("file_name", "line_no") if name in validated.columns
    ]
    return concat_ws(
        ": ", lit("bad telemetry line"), *location_columns, "reason", "line_text"
    )


def require_valid(validated: DataFrame) -> DataFrame:
    """Return all lines as points, failing the job when an invalid line is evaluated.

    The check is applied to the rows and to each point field, so neither column pruning nor a
    downstream filter on a field can bypass it.
    """

    def raise_if_invalid(value: Column) -> Column:
        return when(is_valid(), value).otherwise(
            raise_error(format_error_message(validated))
        )

    fields = {name: raise_if_invalid(col(name)) for name in POINT_COLUMNS}
    return (
        validated.filter(raise_if_invalid(lit(True))).withColumns(fields).drop("reason")
    )
