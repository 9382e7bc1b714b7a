"""SQL fragments shared by the queries. Times are epoch microseconds, with event time named ``t``."""

from sessionflow.schemas import POINT_SCHEMA

GAP_MICROS = 480_000_000
MINUTE_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000

IN_ORDER = "t, point_idx NULLS FIRST, message_id, batch_no"
STATUS_TIE_BREAK = "point_idx DESC NULLS LAST, ride_status DESC NULLS LAST"
TEXT_TIE_BREAK = f"{STATUS_TIE_BREAK}, timestamp DESC NULLS LAST"
DELIVERY_TIE_BREAK = f"{STATUS_TIE_BREAK}, message_id DESC, batch_no DESC"

POINT_FIELDS = ", ".join(POINT_SCHEMA.names)
FALLBACK_MICROS = "epoch_us(TIMESTAMP '1979-02-04')"
LOW = "epoch_us(TIMESTAMP '2023-01-01')"
HIGH = "epoch_us(TIMESTAMP '2023-12-31')"

HAS_VALID_POSITION = """coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
    AND NOT (latitude = 0 AND longitude = 0), false)"""

SESSION_BOUNDS = f"""
    make_timestamp(min(t)) AS window_start, make_timestamp(max(t) + {GAP_MICROS}) AS window_end"""
DURATION = "(max(t) - min(t)) / 1e6"


def floor_to(time: str, size: int) -> str:
    """Return SQL for the start of the tumbling window of ``size`` that contains ``time``."""
    return f"(({time}) - ((({time}) % {size}) + {size}) % {size})"


def offset_minutes(text: str) -> str:
    """Return SQL for the UTC offset, in minutes, of a valid timestamp string."""
    return rf"""coalesce(
        try_cast(regexp_extract({text}, '([+-]\d\d):\d\d$', 1) AS BIGINT) * 60
        + try_cast({text}[-6] || right({text}, 2) AS BIGINT), 0)"""


def time_of(text: str) -> str:
    """Return SQL that parses a timestamp string to epoch microseconds, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?"
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}')
        AND abs({offset_minutes(text)}) <= 18 * 60
        THEN epoch_us(try_cast(left({text}, 19) AS TIMESTAMP))
            + rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0')::BIGINT
            - {offset_minutes(text)} * {MINUTE_MICROS} END"""


def format_naive_timestamp(time: str) -> str:
    """Return SQL that formats ``time`` without a time zone, omitting fractional seconds if zero."""
    return f"replace(strftime(make_timestamp({time}), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def utc_text(time: str) -> str:
    """Return SQL that formats ``time`` as an ISO 8601 UTC string."""
    return f"({format_naive_timestamp(time)} || 'Z')"


def first_of(value: str, tie_break: str) -> str:
    """Return a SQL aggregate that selects ``value`` from the earliest point."""
    return f"first({value} ORDER BY t, {tie_break})"


def last_of(value: str, tie_break: str) -> str:
    """Return a SQL aggregate that selects ``value`` from the latest point."""
    return f"first({value} ORDER BY t DESC, {tie_break})"


def distance_metres(start: str, end: str) -> str:
    """Return SQL for the great-circle (haversine) distance between two rows or structs."""
    return f"""(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2)
        + cos(radians({start}.latitude)) * cos(radians({end}.latitude))
        * pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2)))))"""


def sessionize(
    relation: str, key: str = "ride_id", clock: str = "t", gap: int | str = GAP_MICROS
) -> str:
    """Return a subquery that adds ``session_no`` to each row of ``relation``."""
    return f"""(
        SELECT *, (sum(opens) OVER (PARTITION BY {key} ORDER BY {clock}))::BIGINT AS session_no
        FROM (
            SELECT *, CASE WHEN {clock} - lag({clock}) OVER (PARTITION BY {key} ORDER BY {clock})
                < {gap} THEN 0 ELSE 1 END AS opens
            FROM {relation}))"""


ISO_TEXT = f"""({format_naive_timestamp(f"t + ahead * {MINUTE_MICROS}")} || CASE WHEN ahead < 0 THEN '-' ELSE '+' END
    || printf('%02d:%02d', abs(ahead) // 60, abs(ahead) % 60))"""


def summary_columns(start: str = "min(t)", end: str = f"max(t) + {GAP_MICROS}") -> str:
    """Return the SELECT list for the published summary of a group of points."""
    return f"""ride_id,
        {first_of(ISO_TEXT, TEXT_TIE_BREAK)} AS min_timestamp,
        {last_of(ISO_TEXT, TEXT_TIE_BREAK)} AS max_timestamp,
        {first_of("ride_status", TEXT_TIE_BREAK)} AS init_status,
        {last_of("ride_status", TEXT_TIE_BREAK)} AS end_status,
        count(*) AS "count", {DURATION} AS duration,
        {utc_text(start)} AS window_start, {utc_text(end)} AS window_end, 'ON TIME' AS "trigger"
    """


# `timed` adds event time and UTC offset to each delivery; `points` drops null ride IDs and times.
POINTS_CTE = f"""
timed AS MATERIALIZED (
    SELECT *, {time_of("timestamp")} AS t,
        CASE WHEN t IS NULL THEN 0 ELSE {offset_minutes("timestamp")} END AS ahead
    FROM ride_points),
points AS (SELECT * FROM timed WHERE ride_id IS NOT NULL AND t IS NOT NULL)"""

# `tagged` adds `session_no` to each point.
TAGGED_CTE = f"{POINTS_CTE}, tagged AS MATERIALIZED {sessionize('points')}"

# `arrived` adds the `watermark` at arrival and a `late` flag to each point.
ARRIVED_CTE = f"""{POINTS_CTE},
arrived AS MATERIALIZED (
    SELECT *, coalesce(t + {GAP_MICROS} <= watermark, false) AS late
    FROM (
        SELECT *, (SELECT epoch_us(max(watermark_time)) FROM feed_batches AS feed
                   WHERE feed.batch_no < points.batch_no) AS watermark
        FROM points))"""

_ENDPOINT_STRUCT = f"struct_pack(t, ride_status, latitude, longitude, meter_reading, usable := {HAS_VALID_POSITION})"

# The first and last points of a group, as the structs `head` and `tail`.
ENDPOINTS = f"{first_of(_ENDPOINT_STRUCT, DELIVERY_TIE_BREAK)} AS head, {last_of(_ENDPOINT_STRUCT, DELIVERY_TIE_BREAK)} AS tail"

# `trips` contains the sessions that run from a pickup to a dropoff, with their endpoints.
TRIPS_CTE = f"""{TAGGED_CTE},
trips AS MATERIALIZED (
    SELECT *, (tail.t - head.t) / 1e6 AS seconds
    FROM (SELECT ride_id, {ENDPOINTS} FROM tagged GROUP BY ride_id, session_no)
    WHERE head.ride_status = 'pickup' AND tail.ride_status = 'dropoff'
        AND head.usable AND tail.usable)"""

_DECLARED_FIELDS = ", ".join(
    f"('{field.name}', '{field.dataType.simpleString()}')" for field in POINT_SCHEMA
)
_FIELD_CASTS = ", ".join(
    f"try_cast(max(text) FILTER (field_name = '{field.name}') AS {field.dataType.simpleString()})"
    f" AS {field.name}"
    for field in POINT_SCHEMA
)

# `objects` contains lines that parse as a single JSON object, and `members` their top-level
# fields. DuckDB accepts trailing commas, NaN and Infinity, so these are rejected separately.
MEMBERS_CTE = rf"""
declared(field_name, field_type) AS (VALUES {_DECLARED_FIELDS}),
objects AS MATERIALIZED (
    SELECT * FROM ride_lines
    WHERE json_valid(line_text) AND regexp_matches(line_text, '^[ \t]*\{{')
        AND NOT regexp_matches(
            regexp_replace(line_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')),
members AS MATERIALIZED (
    SELECT file_name, line_no, field_name, text, CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        WHEN regexp_full_match(text, '-?\d+') THEN 'integer' ELSE 'decimal' END AS json_type
    FROM (
        SELECT file_name, line_no, unnest(json_keys(line_text)) AS field_name,
            unnest(json_type(line_text, '$.*')) AS kind,
            unnest(json_extract_string(line_text, '$.*')) AS text,
            generate_subscripts(json_keys(line_text), 1) AS place
        FROM objects)
    QUALIFY place = max(place) OVER (PARTITION BY file_name, line_no, field_name))"""

# `checked` adds parsed fields and a rejection `reason` to each line; `valid` drops rejected lines.
LINES_CTE = f"""{MEMBERS_CTE},
decoded AS (
    SELECT file_name, line_no, count(field_name) AS present, count(field_type) AS known, {_FIELD_CASTS},
        bool_and(json_type = 'null' OR CASE field_type
            WHEN 'string' THEN json_type = 'string'
            WHEN 'double' THEN json_type IN ('integer', 'decimal')
            ELSE json_type = 'integer' AND try_cast(text AS BIGINT) IS NOT NULL END) AS well_typed
    FROM objects LEFT JOIN members USING (file_name, line_no) LEFT JOIN declared USING (field_name)
    GROUP BY file_name, line_no),
checked AS MATERIALIZED (
    SELECT *, {time_of("timestamp")} AS t, {offset_minutes("timestamp")} AS ahead, CASE
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN present IS NULL THEN 'malformed'
        WHEN known < 9 THEN 'missing_field'
        WHEN present > 9 THEN 'extra_field'
        WHEN NOT well_typed THEN 'wrong_type'
        WHEN ride_id IS NULL THEN 'no_ride_id'
        WHEN t IS NULL THEN 'bad_timestamp' END AS reason
    FROM ride_lines LEFT JOIN decoded USING (file_name, line_no)),
valid AS (SELECT * FROM checked WHERE reason IS NULL)"""
