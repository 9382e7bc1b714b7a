"""Row-by-row Python reference implementations for results that SQL cannot express."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq

from sessionflow.schemas import POINT_SCHEMA
from tests.awkward import GAP, at, written
from tests.compare import collect_records

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?",
    re.ASCII,
)


def parse_timestamp(text: str | None) -> int | None:
    """Parse a timestamp to epoch microseconds, or return None if it is invalid."""
    try:
        return at(text) if _TIMESTAMP_PATTERN.fullmatch(text or "") else None
    except ValueError:
        return None


def parse_record(line: str) -> dict | None:
    """Parse a JSON line into the nine point fields, or return None if it is invalid."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(record, dict) or record.keys() != set(POINT_SCHEMA.names):
        return None
    allowed_types = {"string": (str,), "bigint": (int,), "double": (int, float)}
    has_valid_types = all(
        type(record[field.name])
        in (*allowed_types[field.dataType.simpleString()], type(None))
        for field in POINT_SCHEMA
    )
    is_valid = has_valid_types and None not in (
        record["ride_id"],
        parse_timestamp(record["timestamp"]),
    )
    return record if is_valid else None


@cache
def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return collect_records(pq.read_table(f"{data_dir}/{name}.parquet"))


@cache
def deliveries(data_dir: str) -> list[dict]:
    """Read all deliveries, adding the parsed event time as ``t``."""
    return [
        {**row, "t": parse_timestamp(row["timestamp"])}
        for row in table(data_dir, "ride_points")
    ]


def points(data_dir: str) -> list[dict]:
    """Return the deliveries with a non-null ride ID and event time."""
    return [
        row for row in deliveries(data_dir) if None not in (row["ride_id"], row["t"])
    ]


def group_rows(rows: Iterable, key: str | Callable) -> dict[object, list]:
    """Group rows by a column name or key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def nulls_first_key(row: dict, *columns: str) -> list[tuple]:
    """Build a sort key from ``columns`` that orders nulls first."""
    return [(row[name] is not None, row[name]) for name in columns]


def sessions(rows: Iterable[dict], gap: int = GAP) -> list[list[dict]]:
    """Sessionize each ride, returning every session as a sorted list of points."""
    all_sessions = []
    for ride in group_rows(rows, "ride_id").values():
        ride.sort(
            key=lambda row: nulls_first_key(
                row, "t", "point_idx", "message_id", "batch_no"
            )
        )
        all_sessions.append(ride[:1])
        for previous, current in pairwise(ride):
            if current["t"] - previous["t"] >= gap:
                all_sessions.append([])
            all_sessions[-1].append(current)
    return all_sessions


def ends(session: list[dict], *tiebreakers: str) -> tuple[dict, dict]:
    """Return the first and last points, breaking ties by highest index, status and ``tiebreakers``."""
    first, last = (
        max(
            (row for row in session if row["t"] == endpoint["t"]),
            key=lambda row: nulls_first_key(
                row, "point_idx", "ride_status", *tiebreakers
            ),
        )
        for endpoint in (session[0], session[-1])
    )
    return first, last


def summary(session: list[dict], trigger: str = "ON TIME") -> tuple:
    """Build the expected summary record for a session."""
    first, last = ends(session, "timestamp")

    def format_with_source_offset(row: dict) -> str:
        offset = datetime.fromisoformat(row["timestamp"]).utcoffset()
        return written(row["t"], int(offset.total_seconds()) // 60 if offset else 0)

    return (
        first["ride_id"],
        format_with_source_offset(first),
        format_with_source_offset(last),
        first["ride_status"],
        last["ride_status"],
        len(session),
        (last["t"] - first["t"]) / 1e6,
        written(first["t"]).replace("+00:00", "Z"),
        written(last["t"] + GAP).replace("+00:00", "Z"),
        trigger,
    )


def simulate_live_sessions(data_dir: str) -> tuple[list[list[dict]], int]:
    """Replay the feed's batches and watermarks; return emitted sessions and the dropped point count."""
    arrivals = group_rows(points(data_dir), "batch_no")
    batch_watermarks = {
        row["batch_no"]: row["watermark_time"]
        for row in table(data_dir, "feed_batches")
    }
    watermark, buffered, emitted, num_dropped = -math.inf, [], [], 0
    for batch_no in sorted({*arrivals, *batch_watermarks}):
        on_time = [row for row in arrivals[batch_no] if row["t"] + GAP > watermark]
        num_dropped += len(arrivals[batch_no]) - len(on_time)
        if batch_watermarks.get(batch_no) is not None:
            watermark = max(watermark, batch_watermarks[batch_no])
        current_sessions = sessions(buffered + on_time)
        buffered = []
        for session in current_sessions:
            if session[-1]["t"] + GAP <= watermark:
                emitted.append(session)
            else:
                buffered += session
    return emitted + sessions(buffered), num_dropped


def usable(row: dict) -> bool:
    """Return whether a row's coordinates are non-null, in range and not (0, 0)."""
    coords = row["latitude"], row["longitude"]
    return (
        None not in coords
        and abs(coords[0]) <= 90
        and abs(coords[1]) <= 180
        and coords != (0, 0)
    )


def great_circle_metres(start: dict, end: dict) -> float:
    """Compute the great-circle distance in metres from the chord length."""

    def to_unit_vector(row: dict) -> tuple:
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(start), to_unit_vector(end))
    return 2 * 6_371_000 * math.asin(min(1, chord / 2))


def trips(data_dir: str) -> list[tuple[dict, dict]]:
    """Return the pickup and dropoff of each complete trip lasting at most two hours."""
    endpoints = (
        ends(session, "message_id", "batch_no")
        for session in sessions(points(data_dir))
    )
    return [
        (first, last)
        for first, last in endpoints
        if (first["ride_status"], last["ride_status"]) == ("pickup", "dropoff")
        and usable(first)
        and usable(last)
        and last["t"] - first["t"] <= 7200e6
    ]
