"""Parse free-form English timestamps without an explicit list of formats.

The time of day and time zone are extracted first. The remainder must be a complete date or empty.
Text containing anything else is left unparsed: a guessed event time would put a record in the
wrong window, which is worse than rejecting it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    size,
    split,
    timestamp_micros,
    transform,
    trim,
    try_make_timestamp_ltz,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from sessionflow.functions.time_formats import epoch_format
from sessionflow.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    UTC_OFFSET,
    micros,
    parse_timestamp,
    utc_date,
    extract_utc_offset,
)
from sessionflow.functions.values import long_array, integer_divide
from sessionflow.operators.barriers import evaluate_once

# Month names in calendar order, and supported time zone abbreviations with UTC offsets in hours.
MONTHS = (
    "january february march april may june july august september october november december"
).split()
ZONE_HOURS = {
    "z": 0,
    "utc": 0,
    "gmt": 0,
    "bst": 1,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "eest": 3,
    "msk": 3,
    "hkt": 8,
    "sgt": 8,
    "jst": 9,
    "kst": 9,
    "aest": 10,
    "aedt": 11,
    "nzst": 12,
    "nzdt": 13,
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
    "akst": -9,
    "akdt": -8,
    "hst": -10,
}

_EPOCHS = (
    epoch_format("seconds", 10, SECOND),
    epoch_format("milliseconds", 13, 1000 * MICROSECOND),
    epoch_format("microseconds", 16, MICROSECOND),
)

# Regex normalization rules, applied in this order before parsing.
_REWRITES = (
    (r"\A(\d{4})(\d\d)(\d\d)t?(\d\d)(\d\d)(\d\d)(?!\d)", "$1-$2-$3 $4:$5:$6"),
    (r"\A(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3"),
    (r"(?<=\d)t(?=\d)|(?<=/\d{4}):(?=\d)", " "),
    (rf"(?<=\d)((?:{'|'.join(name[:3] for name in MONTHS)})[a-z]*)", " $1 "),
    (r"(?<!\d)(\d\d?)h(\d\d)m(\d\d)s?\b", "$1:$2:$3"),
    (r"(?<!\d)(\d\d?)h(\d\d)m?\b", "$1:$2"),
    (r"(?<!\d)(\d\d?)h\b", "$1:00"),
    (r"(?<=[+-]\d{4})\s*\([a-z ]+ time\)", ""),
    (r"\(([a-z]+)\)", " $1 "),
    (r"(?<![a-z])([ap])\.m\.?", "$1m"),
    (r"\bnoon\b", "12pm"),
    (r"\bmidnight\b", "12am"),
    (r"(?<=\d)(?:st|nd|rd|th)\b", ""),
    (
        r"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?|at|on|of|the)\b",
        " ",
    ),
    (r"\s+", " "),
)

# An IANA time zone ID such as America/New_York, optionally in square brackets.
_AREAS = (
    "Africa America Antarctica Arctic Asia Atlantic Australia Europe Indian Pacific"
)
_REGION = rf"\[?\b((?:{'|'.join(_AREAS.split())})(?:/[A-Za-z_-]+)+)\]?"

_ZONE_NAME = rf"(?<![a-z])(?:{'|'.join(ZONE_HOURS)})\b"
_CLOCK_PARTS = (
    "hour",
    "minute",
    "second",
    "fraction",
    "half",
    "sign",
    "zone_hour",
    "zone_minute",
)
_CLOCK = (
    r"(?<![\d:])(\d\d?)(?=:\d\d|\s?[ap]m\b)(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?(?![\d:])"
    r"(?:\s?([ap])m\b)?(?:\s?(?:utc|gmt)?([+-])(\d\d?)(?::?([0-5]\d))?(?![\d:]))?"
)


def parse_free_form(
    df: DataFrame, text_col: str, *, near: str | None = None, day_first: bool = False
) -> DataFrame:
    """Parse ``text_col`` and add ``event_time``, ``time_form`` and ``utc_offset``.

    The form is ``iso``, ``epoch`` (10, 13 or 16 digits), ``date_and_time``, ``date_only`` (parsed
    as midnight) or ``time_only``. All three columns are null for unparseable text. A time without a
    date resolves to the occurrence closest to the ``near`` column, if given. Text without a time
    zone is treated as UTC, and text with conflicting zones is unparseable. A numeric date that ends
    with the year is parsed month-first, unless it is dot-separated, cannot start with a month, or
    ``day_first`` is set.
    """
    raw_text = col(text_col)
    normalized_text = col("_words")
    date_text = col("_date")
    normalize_expr = lower(trim(regexp_replace(raw_text, _REGION, " ")))
    for pattern, replacement in _REWRITES:
        normalize_expr = regexp_replace(normalize_expr, pattern, replacement)
    epoch_ts = coalesce(*(fmt.parse(trim(raw_text)) for fmt in _EPOCHS))

    # Nearly all input is ISO 8601. For those rows the later steps see only nulls and are very cheap.
    parsed_df = evaluate_once(df, "_iso", parse_timestamp(raw_text))
    parsed_df = evaluate_once(parsed_df, "_epoch", when(col("_iso").isNull(), epoch_ts))
    parsed_df = evaluate_once(
        parsed_df, "_words", when(coalesce("_iso", "_epoch").isNull(), normalize_expr)
    )
    text_without_time = regexp_replace(normalized_text, f"{_CLOCK}|{_ZONE_NAME}", " ")
    parsed_df = evaluate_once(parsed_df, "_date", btrim(text_without_time, lit(" ,.")))
    parsed_df = evaluate_once(
        parsed_df,
        "_clock",
        when(normalized_text.isNotNull(), _time_of_day(normalized_text)),
    )
    parsed_df = _with_day(parsed_df, date_text, day_first)
    day = coalesce("_day", utc_date(near)) if near else col("_day")
    offsets = concat(
        _parse_zone_offsets(normalized_text),
        _parse_region_offsets(df.sparkSession, raw_text, day),
    )
    parsed_df = evaluate_once(
        parsed_df, "_zones", when(normalized_text.isNotNull(), array_distinct(offsets))
    )
    resolved_offset = when(size("_zones") == 0, 0).when(
        size("_zones") == 1, get("_zones", 0)
    )
    parsed_df = evaluate_once(parsed_df, "_ahead", resolved_offset)

    offset_minutes = col("_ahead")
    utc_time_micros = col("_clock") - offset_minutes * micros(MINUTE)
    datetime_micros = unix_date("_day").cast("long") * micros(DAY) + utc_time_micros
    earliest_micros = (unix_micros(near) if near else lit(None).cast("long")) - micros(
        DAY / 2
    )
    nearest_micros = earliest_micros + pmod(
        utc_time_micros - earliest_micros, lit(micros(DAY))
    )
    has_time = normalized_text.rlike(_CLOCK)
    free_form_ts = timestamp_micros(
        when(date_text != "", datetime_micros).when(has_time, nearest_micros)
    )
    parsed_df = evaluate_once(
        parsed_df, "event_time", coalesce("_iso", "_epoch", free_form_ts)
    )
    time_form = (
        when(col("_iso").isNotNull(), "iso")
        .when(col("_epoch").isNotNull(), "epoch")
        .when(date_text == "", "time_only")
        .when(has_time, "date_and_time")
        .otherwise("date_only")
    )
    offset_parts = (
        when(offset_minutes < 0, "-").otherwise("+"),
        integer_divide(F.abs(offset_minutes), 60),
        F.abs(offset_minutes) % 60,
    )
    utc_offset = (
        when(col("_iso").isNotNull(), extract_utc_offset(raw_text))
        .when(offset_minutes.isNotNull(), format_string("%s%02d:%02d", *offset_parts))
        .otherwise(UTC_OFFSET)
    )
    is_parsed = col("event_time").isNotNull()
    return parsed_df.select(
        *df.columns,
        when(is_parsed, time_form).alias("time_form"),
        "event_time",
        when(is_parsed, utc_offset).alias("utc_offset"),
    )


def _clock_part(text: Column, part: str) -> Column:
    return regexp_extract(text, _CLOCK, 1 + _CLOCK_PARTS.index(part))


def _clock_number(text: Column, part: str) -> Column:
    return concat(lit("0"), _clock_part(text, part)).cast("long")


def _parse_zone_offsets(text: Column) -> Column:
    """Parse numeric offsets and zone abbreviations into UTC offsets in minutes; null if invalid."""
    known_zones = split(lit(" ".join(ZONE_HOURS)), " ")
    hours_by_zone = map_from_arrays(known_zones, long_array(ZONE_HOURS.values()))
    zone_names = regexp_extract_all(
        regexp_replace(text, _CLOCK, " "), lit(_ZONE_NAME), 0
    )
    named_offsets = transform(zone_names, lambda name: hours_by_zone[name] * 60)
    sign = _clock_part(text, "sign")
    abs_offset = _clock_number(text, "zone_hour") * 60 + _clock_number(
        text, "zone_minute"
    )
    numeric_offset = when(
        abs_offset <= 18 * 60, when(sign == "-", -abs_offset).otherwise(abs_offset)
    )
    return when(sign == "", named_offsets).otherwise(
        array_append(named_offsets, numeric_offset)
    )


def _parse_region_offsets(spark: SparkSession, raw_text: Column, day: Column) -> Column:
    """Like :func:`_parse_zone_offsets`, for IANA zones, resolved at ``day`` and ``_clock``."""
    zone_ids = regexp_extract_all(raw_text, lit(_REGION), 1)
    # Spark raises an error for a zone ID that its JVM does not recognize.
    java = spark._jvm.java
    known_zone_ids = split(
        lit(java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds())), " "
    )
    zone_id = when(array_contains(known_zone_ids, get(zone_ids, 0)), get(zone_ids, 0))

    minutes = integer_divide(col("_clock"), micros(MINUTE))
    local_parts = (
        F.year(day),
        F.month(day),
        F.day(day),
        integer_divide(minutes, 60),
        minutes % 60,
        lit(0),
    )
    epoch_seconds = unix_seconds(try_make_timestamp_ltz(*local_parts, zone_id))
    offset_minutes = (
        unix_date(day).cast("long") * (DAY // MINUTE)
        + minutes
        - integer_divide(epoch_seconds, 60)
    )
    return array_repeat(when(size(zone_ids) == 1, offset_minutes), size(zone_ids))


def _time_of_day(text: Column) -> Column:
    """Parse the local time of day as microseconds since midnight, or null if it is invalid."""
    hour, minute, second = (
        _clock_number(text, part) for part in ("hour", "minute", "second")
    )
    am_pm = _clock_part(text, "half")
    hour_24 = when(am_pm == "", when(hour < 24, hour)).when(
        hour.between(1, 12), hour % 12 + when(am_pm == "p", 12).otherwise(0)
    )
    microsecond = rpad(_clock_part(text, "fraction"), 6, "0").cast("long")
    return when(
        (minute < 60) & (second < 60) & (regexp_count(text, lit(_CLOCK)) <= 1),
        (hour_24 * 60 + minute) * micros(MINUTE)
        + second * micros(SECOND)
        + microsecond,
    )


def _with_day(df: DataFrame, date_text: Column, day_first: bool) -> DataFrame:
    """Add ``_day`` by parsing the three fields of ``date_text`` in the first valid field order."""
    df = evaluate_once(df, "_fields", split(date_text, r"[\s,./-]+"))
    first, second, third = (get("_fields", i) for i in range(3))
    day_first_date = _parse_date_fields(third, second, first)
    preferred_date = when(lit(day_first) | date_text.rlike(r"\A\d+\."), day_first_date)
    year_first_date = when(length(first) == 4, _parse_date_fields(first, second, third))
    df = df.withColumn("_day", lit(None).cast("date"))
    for candidate in (
        year_first_date,
        preferred_date,
        _parse_date_fields(third, first, second),
        day_first_date,
    ):
        parsed_date = when(size("_fields") == 3, candidate)
        df = evaluate_once(df, "_day", coalesce("_day", parsed_date))
    return df


def _parse_date_fields(year: Column, month: Column, day: Column) -> Column:
    """Parse year, month and day strings into a date. Two-digit years map to 1970-2069."""
    century = when(year.rlike(r"\A\d{4}\z"), "").when(
        year.rlike(r"\A\d\d\z"), when(year < "70", "20").otherwise("19")
    )
    month_names = [
        *MONTHS,
        *(name[:3] for name in MONTHS),
        *(name[:4] for name in MONTHS),
    ]
    position = array_position(split(lit(" ".join(month_names)), " "), month)
    month_number = when(
        position > 0, ((position - 1) % 12 + 1).cast("string")
    ).otherwise(month)
    date_text = concat(century, year, lit("-"), month_number, lit("-"), day)
    return when(date_text.rlike(r"\A\d{4}-\d\d?-\d\d?\z"), date_text.try_cast("date"))
