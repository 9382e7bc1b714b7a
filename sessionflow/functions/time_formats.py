"""Parse timestamps from devices that do not use ISO 8601 by trying a list of formats."""

import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    struct,
    timestamp_micros,
    try_multiply,
    try_to_timestamp,
    when,
)

from sessionflow.functions.times import micros, parse_timestamp

_PATTERN_TOKEN = re.compile(r"'(?P<quoted>[^']*)'|(?P<letter>[A-Za-z])(?P=letter)*|.")
_NUMBER_LETTERS = "yMdHhKkms"
_ZONE_LETTERS = "VzOXxZ"


class TimeFormat(NamedTuple):
    """A named timestamp parser that returns null for non-matching text."""

    name: str
    parse: Callable[[Column], Column]


ISO = TimeFormat("iso", parse_timestamp)


def pattern_format(name: str, pattern: str) -> TimeFormat:
    """Build a format from a Spark datetime ``pattern``, assuming UTC if it has no time zone.

    A two- or four-letter numeric field requires exactly that many ASCII digits.
    """
    tokens = list(_PATTERN_TOKEN.finditer(pattern))
    regex = r"\A" + "".join(map(_token_to_regex, tokens)) + r"\z"
    has_zone = any(
        token["letter"] and token["letter"] in _ZONE_LETTERS for token in tokens
    )
    zone_suffix, zone_pattern = ("", "") if has_zone else (" Z", " X")

    def parse(text: Column) -> Column:
        parsed = try_to_timestamp(
            concat(text, lit(zone_suffix)), lit(pattern + zone_pattern)
        )
        return when(text.rlike(regex), parsed)

    return TimeFormat(name, parse)


def epoch_format(name: str, digits: int, unit: timedelta) -> TimeFormat:
    """Build a format for Unix timestamps measured in ``unit`` with exactly ``digits`` digits."""

    def parse(text: Column) -> Column:
        epoch_value = when(text.rlike(rf"\A[0-9]{{{digits}}}\z"), text.try_cast("long"))
        return timestamp_micros(try_multiply(epoch_value, lit(micros(unit))))

    return TimeFormat(name, parse)


def parse_with_formats(text: Column, formats: Sequence[TimeFormat]) -> Column:
    """Return ``struct<time_format, event_time>`` for the first matching format, or null."""

    def try_parse(time_format: TimeFormat) -> Column:
        event_time = time_format.parse(text)
        result = struct(
            lit(time_format.name).alias("time_format"), event_time.alias("event_time")
        )
        return when(event_time.isNotNull(), result)

    return coalesce(*map(try_parse, formats))


def _token_to_regex(token: re.Match) -> str:
    text = token[0]
    if token["quoted"] is not None:
        return re.escape(token["quoted"] or "'")
    if not token["letter"]:
        return {"[": "(?:", "]": ")?"}.get(text, re.escape(text))
    if text == "yyyy" or (token["letter"] in _NUMBER_LETTERS and len(text) == 2):
        return f"[0-9]{{{len(text)}}}"
    return ".+"
