"""Small edge-case tables. Every row, including the corrupted text, is synthetic test data.

Timestamps lie on a coarse grid with up to a microsecond of jitter, so that points, window bounds
and watermarks often coincide exactly.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sessionflow import schemas

SECOND = 1_000_000
MINUTE = 60 * SECOND
GAP = 480 * SECOND
HOUR = 3600 * SECOND

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

ARROW_SCHEMAS = {
    "ride_lines": to_arrow_schema(schemas.CAPTURED_LINE_SCHEMA),
    "ride_points": to_arrow_schema(schemas.DELIVERY_SCHEMA),
    "feed_batches": to_arrow_schema(schemas.FEED_PROGRESS_SCHEMA),
    "stage_elements": to_arrow_schema(schemas.TAPPED_ELEMENT_SCHEMA),
    "events": pa.schema(
        {
            "event_id": "int64",
            "ts": pa.timestamp("us"),
            "user_id": "int64",
            "event_type": "string",
        }
    ),
}

INVALID_TIMESTAMPS = (
    None,
    "",
    "no clock",
    "16:17:00",
    "2023-11-04",
    "2023-11-04T10:00",
    "2023-11-31T10:00:00-04:00",
    "2023-02-29T10:00:00Z",
    "2023-11-04T24:00:00Z",
    "2023-11-04T10:60:00Z",
    "2023-11-04T10:00:60Z",
    "2023-11-04T10:00:00.Z",
    "2023-11-04T10:00:00.1234567890Z",
    "2023-11-04T10:00:00+18:01",
    "2023-11-04T10:00:00+05:60",
    "2023-11-04T10:00:00+0500",
    "2023-11-04t10:00:00z",
    " 2023-11-04T10:00:00Z",
    "2023-11-04T10:00:00Z\n",
    "٢٠٢٣-11-04T10:00:00Z",
    "11/04/2023 22:42:52",
    "13/06/2023 21:49:27",
    "03/12/2023 02:30:00",
    "1/04/2023 22:42:52",
    "04.11.2023 22:16:10",
    "31.11.2023 22:16:10",
    "04.11.2023 24:00:00",
    "1699304492183",
    "169930449218",
)

STATUSES = (
    "pickup",
    "dropoff",
    "enroute",
    "enroute",
    "enroute",
    None,
    "dropoff ",
    "",
    "🚕",
    "ｚ",
)
RIDE_IDS = ("", " ", "a", "A", "a ", "véh", "véh", "🚕", "ｚ", 'q"\\', "x" * 300)
EDGE_CASE_COORDINATES = (
    (0.0, 0.0),
    (None, 1.0),
    (999.0, 1.0),
    (math.nan, 1.0),
    (-90.0, 180.0),
    (39.0, 0.0),
)
FILE_NAMES = (
    "a_60min.txt",
    "b c+d%20e=é_60min.txt",
    ".[h]*{i}?:#\\'_60min.txt",
    "_f_60MIN.txt",
    "007",
    "g_05min.txt.gz",
)


def at(text: str) -> int:
    """Parse an ISO timestamp to epoch microseconds, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.replace(tzinfo=parsed.tzinfo or timezone.utc) - EPOCH
    ) // timedelta.resolution


def written(time: int, offset_minutes: int = 0) -> str:
    """Format epoch microseconds as an ISO timestamp with the given UTC offset."""
    zone = timezone(timedelta(minutes=offset_minutes))
    return (EPOCH + timedelta(microseconds=time)).astimezone(zone).isoformat()


START = at("2023-11-04T22:00:00")


def point(ride_id: str | None = "ride", time: int = START, **overrides) -> dict:
    """Build a point with valid defaults for all nine fields."""
    return {
        "ride_id": ride_id,
        "point_idx": 0,
        "latitude": 38.6,
        "longitude": -69.8,
        "timestamp": written(time),
        "meter_reading": 1.5,
        "meter_increment": 0.5,
        "ride_status": "enroute",
        "passenger_count": 1,
        **overrides,
    }


def to_deliveries(points: list[dict]) -> list[dict]:
    """Convert points to deliveries, defaulting to batch 1."""
    envelope = {"batch_no": 1, "publish_time": START}
    return [
        {"message_id": index, **envelope, **fields}
        for index, fields in enumerate(points)
    ]


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all five tables as Parquet; omitted tables are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), schema=schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of all five tables."""
    rng = random.Random(seed)
    deliveries = _generate_deliveries(rng)
    return {
        "ride_points": deliveries,
        "feed_batches": _generate_progress_reports(rng),
        "ride_lines": _generate_lines(rng, deliveries),
        "stage_elements": _generate_elements(rng, deliveries),
        "events": _generate_events(rng),
    }


def _random_jitter(rng: random.Random) -> int:
    return rng.choice((0, 0, 0, 0, 1, -1))


def _random_timestamp_text(rng: random.Random, time: int) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(INVALID_TIMESTAMPS)
    text = written(time, rng.choice((0, 0, -240, -300, 765, -30, 1080)))
    if "." in text and rng.random() < 0.5:
        text = f"{text[:-6]}999{text[-6:]}"
    text = text.replace("+00:00", rng.choice(("+00:00", "-00:00", "Z", "")))
    return text.replace("T", rng.choice("TT "))


def _generate_ride(
    rng: random.Random,
    ride_id: str | None,
    time: int,
    num_points: int,
    intervals: tuple,
) -> list:
    latitude = 38.6 + rng.randrange(4) * 0.002
    longitude = -69.8
    points = []
    for index in range(num_points):
        time += rng.choice(intervals) * SECOND
        if rng.random() < 0.4:
            latitude += rng.choice((-0.001, 0.001))
            longitude += rng.choice((-0.001, 0.0, 0.001))
        coords = (
            rng.choice(EDGE_CASE_COORDINATES)
            if rng.random() < 0.15
            else (latitude, longitude)
        )
        default_status = {0: "pickup", num_points - 1: "dropoff"}.get(index, "enroute")
        event_time = time + _random_jitter(rng)
        fields = point(
            ride_id,
            point_idx=rng.choice((index, index, index, index // 2, None, -1)),
            latitude=coords[0],
            longitude=coords[1],
            timestamp=_random_timestamp_text(rng, event_time),
            meter_reading=rng.choice(
                (*[index * 0.5] * 6, None, math.nan, math.inf, 0.0, -0.0)
            ),
            meter_increment=rng.choice(
                (0.5, 0.5, 0.25, -0.5, None, math.nan, -math.inf)
            ),
            ride_status=rng.choice(STATUSES) if rng.random() < 0.35 else default_status,
            passenger_count=rng.choice((1, 2, 0, None)),
        )
        points.append((event_time, fields))
    return points


def _generate_deliveries(rng: random.Random) -> list[dict]:
    intervals = (0, 0, 30, 30, 60, 60, 120, 240, 450, 480, 480, 3600, 7200)
    points = _generate_ride(
        rng, "flood", START - 2 * HOUR, 1300, (0, 0, 0, 30, 30, 60, 120)
    )
    for ride_id in (*RIDE_IDS, None, *(f"ride-{index}" for index in range(70))):
        start_time = (
            START + rng.randrange(30) * 8 * MINUTE + rng.choice((0, 0, 24)) * HOUR
        )
        points += _generate_ride(
            rng, ride_id, start_time, rng.choice((1, 2, 3, 6, 12, 25)), intervals
        )
    for skewed_start in (
        "1969-12-31T23:50:00",
        "1582-10-10T00:00:00",
        "2023-03-12T02:20:00",
    ):
        points += _generate_ride(
            rng, "wrong clock", at(skewed_start), 8, intervals[:-2]
        )
    points += _generate_ride(
        rng, "far future", at("9999-12-30T00:00:00"), 4, intervals[:-2]
    )
    points += [(START, point("last index", point_idx=2**63 - 1))]

    deliveries = []
    for message_id, (time, fields) in enumerate(points):
        publish_time = (
            time if abs(time - START) < 48 * HOUR else START + message_id * SECOND
        )
        publish_time += (
            rng.choice((0, 0, 0, 0, 0, 4, 8, 16, 64, 72, 600, -10, -11)) * MINUTE
        )
        row = {
            "message_id": message_id,
            "batch_no": (publish_time - START) // (8 * MINUTE),
            "publish_time": publish_time,
            **fields,
        }
        redelivery = {"batch_no": row["batch_no"] + rng.choice((1, 150))}
        modified_redelivery = {"batch_no": row["batch_no"] + 2, "meter_increment": 9.0}
        duplicates = (
            {},
            redelivery,
            modified_redelivery,
            {"message_id": -1 - message_id},
        )
        deliveries += [
            row,
            *({**row, **overrides} for overrides in duplicates if rng.random() < 0.04),
        ]
    rng.shuffle(deliveries)
    return deliveries


def _generate_progress_reports(rng: random.Random) -> list[dict]:
    reports = []
    for batch_no in range(-10, 200):
        now = START + (batch_no + 1) * 8 * MINUTE
        candidate_watermark = (
            now - rng.choice((0, 0, 0, 1, 2, 4, 8, 60)) * MINUTE + _random_jitter(rng)
        )
        watermark = None if rng.random() < 0.1 else candidate_watermark
        if rng.random() < 0.85:
            reports.append(
                {"batch_no": batch_no, "delivered_at": now, "watermark_time": watermark}
            )
    return reports


def make_edge_case_lines() -> dict[str, str | None]:
    """Map each edge-case line to its rejection reason, or to None if it is valid."""
    valid_line = json.dumps(point())

    def with_raw_field(name: str, raw_json: str) -> str:
        return json.dumps(point(**{name: "?"})).replace('"?"', raw_json)

    return {
        valid_line: None,
        f" \t{valid_line}\t ": None,
        json.dumps(point(), separators=(",", ":")): None,
        json.dumps(point(), sort_keys=True): None,
        valid_line.replace("ride_id", "ride\\u005fid"): None,
        '{"point_idx": "overruled", ' + valid_line[1:]: None,
        with_raw_field("ride_id", '""'): None,
        with_raw_field("ride_id", '"null"'): None,
        with_raw_field("ride_status", '"a, \\"b\\": \\\\ }"'): None,
        with_raw_field("ride_status", "null"): None,
        with_raw_field("point_idx", "-9223372036854775808"): None,
        with_raw_field("point_idx", "-0"): None,
        with_raw_field("latitude", "4E+1"): None,
        with_raw_field("latitude", "1e999"): None,
        with_raw_field("latitude", "123456789012345678901234567890"): None,
        "": "blank",
        " \t ": "blank",
        "null": "malformed",
        '"text"': "malformed",
        valid_line[:-1]: "malformed",
        valid_line[:20]: "malformed",
        f"[{valid_line}]": "malformed",
        valid_line + valid_line: "malformed",
        f"{valid_line},{valid_line}": "malformed",
        f"{valid_line} and more": "malformed",
        valid_line + ',{"end":0}]}': "malformed",
        valid_line[:-1] + ",}": "malformed",
        valid_line.replace('"', "'"): "malformed",
        with_raw_field("latitude", "NaN"): "malformed",
        with_raw_field("latitude", "1."): "malformed",
        with_raw_field("point_idx", "01"): "malformed",
        with_raw_field("point_idx", "+1"): "malformed",
        with_raw_field("ride_status", '"a\tb"'): "malformed",
        with_raw_field("ride_status", '"\\x"'): "malformed",
        "{}": "missing_field",
        valid_line.replace("ride_id", "Ride_ID"): "missing_field",
        valid_line.replace("latitude", "longitude"): "missing_field",
        with_raw_field("tariff", "null"): "extra_field",
        with_raw_field("", '{"ride_id": [1, {"a": true}]}'): "extra_field",
        valid_line[:-1] + ', "point_idx": "overrules"}': "wrong_type",
        with_raw_field("ride_id", "7"): "wrong_type",
        with_raw_field("ride_status", "false"): "wrong_type",
        with_raw_field("point_idx", "1.0"): "wrong_type",
        with_raw_field("point_idx", "1e2"): "wrong_type",
        with_raw_field("point_idx", '"1"'): "wrong_type",
        with_raw_field("point_idx", "9223372036854775808"): "wrong_type",
        with_raw_field("passenger_count", "true"): "wrong_type",
        with_raw_field("latitude", '"NaN"'): "wrong_type",
        with_raw_field("latitude", "[1]"): "wrong_type",
        with_raw_field("ride_id", "null"): "no_ride_id",
        with_raw_field("timestamp", "null"): "bad_timestamp",
        with_raw_field("timestamp", '"2023-11-31T10:00:00Z"'): "bad_timestamp",
    }


def _extract_point_fields(delivery: dict) -> dict:
    return {name: delivery[name] for name in schemas.POINT_SCHEMA.names}


def _generate_lines(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    texts = [
        json.dumps(_extract_point_fields(row), ensure_ascii=rng.random() < 0.5)
        for row in deliveries
    ]
    file_lines = [
        (rng.choice(FILE_NAMES), text) for text in (*texts, *make_edge_case_lines())
    ]
    file_lines += [
        ("clean_60min.txt", json.dumps(point(time=START + n * GAP)))
        for n in (0, 0, 1, 3)
    ]
    file_lines += [("clean 1%+.txt", json.dumps(point())), ("blank_60min.txt", "")]
    return [
        {"file_name": name, "line_no": index * 1000, "line_text": text}
        for index, (name, text) in enumerate(file_lines)
    ]


def _generate_elements(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    boundaries = (
        at("2023-01-01T00:00:00"),
        at("2023-12-31T00:00:00"),
        START,
        START + GAP,
        0,
    )
    times = (
        None,
        *(boundary + offset for boundary in boundaries for offset in (-1, 0, 1)),
    )
    return [
        {
            "element_id": index,
            "stage_name": rng.choice(("typed", "fired", "fired", "Fired", "")),
            "taxi_point": rng.choice((_extract_point_fields(row), point(), None, {})),
            "assigned_time": rng.choice(times),
            "assigned_window": rng.choice(
                (
                    None,
                    *[{"starts_at": rng.choice(times), "ends_at": rng.choice(times)}]
                    * 9,
                )
            ),
            "timing_code": rng.choice((0, 1, 2, 3, -1, None)),
        }
        for index, row in enumerate(deliveries[:600])
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    start_time = at("2023-03-11T20:30:00")
    return [
        {
            "event_id": rng.randrange(4),
            "ts": rng.choice(
                (
                    None,
                    *[start_time + rng.randrange(12) * 3 * HOUR + _random_jitter(rng)]
                    * 20,
                )
            ),
            "user_id": rng.choice((None, *range(30))),
            "event_type": rng.choice(STATUSES),
        }
        for _ in range(400)
    ]
