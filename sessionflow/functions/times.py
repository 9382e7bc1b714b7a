"""Timestamp parsing, formatting and arithmetic with microsecond precision.

Spark's casts, ``date_format`` and interval arithmetic follow ``spark.sql.session.timeZone``. These
functions use epoch microseconds and ``TIMESTAMP_NTZ`` instead, so a job produces the same result
in every session and never has to change the caller's configuration.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    instr,
    lit,
    pmod,
    replace,
    rpad,
    sequence,
    substring,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

UTC_OFFSET = "+00:00"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A date, a time with up to nine fractional digits, and an optional time zone.
_ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive ``dt`` as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(micros(dt - _EPOCH)))


def epoch_micros(time: Column | str) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return unix_micros(time)


def shift(time: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``time``."""
    return timestamp_micros(unix_micros(time) + micros(duration))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` since the epoch."""
    time_micros = unix_micros(time)
    return timestamp_micros(time_micros - pmod(time_micros, lit(micros(interval))))


def ceil_time(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` up to a multiple of ``interval`` since the epoch."""
    return floor_time(shift(time, interval - MICROSECOND), interval)


def last_instant(window_end: Column | str) -> Column:
    """Return the last timestamp in a window, given its exclusive end."""
    return shift(window_end, -MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / 1e6


def aligned_time_sequence(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return the timestamps in ``[start, end]`` aligned to ``interval``, or null if none."""
    start_micros = unix_micros(ceil_time(start, interval))
    end_micros = unix_micros(end)
    aligned_micros = when(
        start_micros <= end_micros,
        sequence(start_micros, end_micros, lit(micros(interval))),
    )
    return transform(aligned_micros, lambda x: timestamp_micros(x))


def to_utc_ntz(time: Column | str) -> Column:
    """Convert ``time`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    elapsed = expr("INTERVAL '0.000001' SECOND") * unix_micros(time)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def from_utc_ntz(time_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    elapsed = time_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(elapsed.cast("decimal(18,6)"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601 ``text``, truncating to microseconds; return null if it is invalid.

    The time zone defaults to UTC. The format is validated first because Spark's cast is lenient: it
    trims whitespace, accepts a bare year and adds today's date to a bare time. The cast does reject
    nonexistent dates and times, and offsets beyond 18 hours.
    """
    has_zone = _has_offset(text) | text.endswith("Z")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_ISO_TIMESTAMP), text_with_zone.try_cast("timestamp_ltz"))


def extract_utc_offset(text: Column) -> Column:
    """Extract the UTC offset of the valid timestamp ``text`` as ``+hh:mm`` or ``-hh:mm``."""
    suffix = _byte_substring(text, -6, 6)
    return when(_has_offset(text) & (suffix != "-00:00"), suffix).otherwise(UTC_OFFSET)


def format_rfc3339(time: Column | str) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss[.ffffff]Z`` in UTC, omitting a zero fraction."""
    return concat(_format_timestamp_ntz(time), lit("Z"))


def format_iso_offset(time: Column | str, offset: Column) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss[.ffffff]+hh:mm`` in ``offset``, omitting a zero fraction."""
    minutes = substring(offset, 2, 2).cast("long") * 60 + substring(offset, 5, 2).cast(
        "long"
    )
    offset_micros = (
        when(offset.startswith("-"), -1).otherwise(1) * minutes * micros(MINUTE)
    )
    return concat(
        _format_timestamp_ntz(timestamp_micros(unix_micros(time) + offset_micros)),
        offset,
    )


def _has_offset(text: Column) -> Column:
    return _byte_substring(text, -6, 1).isin("+", "-")


def _byte_substring(text: Column, start: int, length: int) -> Column:
    """Take a substring by byte offset to avoid scanning every character of the text."""
    return substring(text.cast("binary"), start, length).cast("string")


def _format_timestamp_ntz(time: Column | str) -> Column:
    """Format ``time`` in UTC without a zone, restoring the trailing zeros that Spark trims."""
    trimmed = replace(to_utc_ntz(time).cast("string"), lit(" "), lit("T"))
    dot_pos = instr(trimmed, ".")
    return when(dot_pos > 0, rpad(trimmed, dot_pos + 6, "0")).otherwise(trimmed)
