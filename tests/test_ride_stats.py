"""Tests for the core ride_stats transform and its input validation, using synthetic rides."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, LongType, StringType

from sessionflow import Sessions, Tumbling, measures, ride_stats, summary_records
from sessionflow.functions.times import MINUTE
from sessionflow.operators.records import decode_records
from sessionflow.rides.lines import accepted, validate_lines, require_valid
from sessionflow.rides.points import RIDE_KEY, RIDE_LOG, TIME_COLUMN, key_by_ride
from sessionflow.schemas import POINT_SCHEMA, SESSION_GAP, SUMMARY_SCHEMA, struct_of
from tests import brute_force
from tests.awkward import GAP, SECOND, START, make_edge_case_lines, point
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.frames import make_df, make_lines_df, make_points_df


def test_parses_line_into_typed_record(spark):
    payload = point(
        timestamp="2023-04-21T16:17:09.7316-04:00", meter_reading=0, latitude=40.73362
    )
    for line in (
        json.dumps(payload),
        json.dumps(payload, sort_keys=True, indent=1).replace("\n", ""),
    ):
        (record,) = collect_records(
            accepted(validate_lines(make_lines_df(spark, [line])))
        )
        assert record == {**payload, "line_text": line, "event_time": 1682108229731600}


def test_records_are_keyed_by_ride(spark):
    points = [point("1"), point("2")]
    assert collect_rows(key_by_ride(make_points_df(spark, points))) == [
        ("1", points[0]),
        ("2", points[1]),
    ]


def test_edge_case_lines_get_expected_rejection_reason(spark):
    validated_df = validate_lines(make_lines_df(spark, list(make_edge_case_lines())))
    assert (
        dict(collect_rows(validated_df.select("line_text", "reason")))
        == make_edge_case_lines()
    )


def test_fuzzed_lines_match_strict_json_parser(spark):
    # Generate corrupted lines by randomly changing one or two characters of a valid line.
    rng, lines = random.Random(10), set()
    for _ in range(6000):
        line = json.dumps(point(), separators=rng.choice([(", ", ": "), (",", ":")]))
        for _ in range(rng.choice((1, 1, 2))):
            pos = rng.randrange(len(line) + 1)
            char = rng.choice(["", *'"\\,:{}[] \t-+.0019eEn/é'])
            line = line[:pos] + char + line[pos + rng.randrange(2) :]
        lines.add(line)

    valid_rows = collect_records(
        accepted(validate_lines(make_lines_df(spark, list(lines))))
    )
    actual = {
        row["line_text"]: {name: row[name] for name in POINT_SCHEMA.names}
        for row in valid_rows
    }
    assert actual == {
        line: record for line in lines if (record := brute_force.parse_record(line))
    }


def test_validation_is_independent_of_token_length_and_nesting_depth(spark):
    line = json.dumps(point(meter_reading=7))
    digits = "1" * 1_200

    def with_extra_field(name: str, value: str) -> str:
        return f'{line[:-1]}, "{name}": {value}}}'

    # Synthetic oversized lines, some of them invalid.
    expected = {
        line.replace(": 7", f": 0.{digits}"): (None, 1 / 9),
        line.replace(": 7", f":  0.{digits}"): (None, 1 / 9),
        line.replace(": 7", f": {digits}"): (None, float("inf")),
        line.replace(": 7", f":  {digits}"): (None, float("inf")),
        line.replace(": 7", f": {digits}e-1200"): (None, 1 / 9),
        line.replace(": 7", f": 0{digits}"): ("malformed", None),
        line.replace(": 0,", f": {digits},"): ("wrong_type", 7.0),
        with_extra_field("n" * 50_001, "1"): ("extra_field", 7.0),
        with_extra_field("n" * 50_001 + "\\x", "1"): ("malformed", None),
        with_extra_field("deep", '[{"]": 1, "a":' * 550 + "null" + "}]" * 550): (
            "extra_field",
            7.0,
        ),
        with_extra_field("deep", "[" * 1_100 + "1,]" + "]" * 1_099): (
            "malformed",
            None,
        ),
        line.replace(": 7", ": " + "[" * 1_100 + "]" * 1_100): ("wrong_type", None),
    }
    validated_df = validate_lines(make_lines_df(spark, list(expected))).select(
        "reason", "meter_reading"
    )
    assert collect_rows(validated_df) == list(expected.values())


def test_long_strings_are_not_truncated(spark):
    statuses = ["🚕" * 50_000, '\\"' * 50_000, "x" * 1_000_000]
    validated_df = validate_lines(
        make_lines_df(spark, [point(ride_status=status) for status in statuses])
    )
    assert collect_rows(validated_df.select("reason", "ride_status")) == [
        (None, s) for s in statuses
    ]


def test_decodes_records_with_custom_schema(spark):
    lines_df = make_df(
        spark, "raw string", [('{"n": 1, "s": "a"}',), ('{"s": "b", "n": 2}',), (None,)]
    )
    decoded_df = decode_records(
        lines_df, "raw", struct_of(n=LongType(), s=StringType())
    )
    assert collect_rows(decoded_df.drop("raw")) == [
        (None, 1, "a"),
        (None, 2, "b"),
        ("blank", None, None),
    ]
    with pytest.raises(TypeError, match="flag"):
        decode_records(lines_df, "raw", struct_of(flag=BooleanType()))


def test_session_windows_are_computed_per_ride(spark):
    points_df = make_points_df(spark, [point("1", 0), point("2", SECOND)])
    windows_df = Sessions(SESSION_GAP).aggregate(
        points_df, RIDE_KEY, TIME_COLUMN, {"count": measures.count()}
    )
    assert_same_rows(
        windows_df, [("1", 0, 480 * SECOND, 1), ("2", SECOND, 481 * SECOND, 1)]
    )


def test_aggregates_three_lines_into_one_session(spark):
    points = [
        point("1", point_idx=1, timestamp="2023-04-21T16:17:00Z", ride_status="pickup"),
        point("1", point_idx=2, timestamp="2023-04-21T16:17:30Z"),
        point(
            "1", point_idx=3, timestamp="2023-04-21T16:18:00Z", ride_status="dropoff"
        ),
    ]
    summaries_df = make_lines_df(spark, points).transform(ride_stats)
    assert summaries_df.schema.toNullable() == SUMMARY_SCHEMA
    assert collect_records(summaries_df) == [
        {
            "ride_id": "1",
            "min_timestamp": "2023-04-21T16:17:00+00:00",
            "max_timestamp": "2023-04-21T16:18:00+00:00",
            "init_status": "pickup",
            "end_status": "dropoff",
            "count": 3,
            "duration": 60.0,
            "window_start": "2023-04-21T16:17:00Z",
            "window_end": "2023-04-21T16:26:00Z",
            "trigger": "ON TIME",
        }
    ]


def test_inactivity_just_over_session_gap_splits_complete_ride(spark):
    statuses = {
        "16:17:09.7316": "pickup",
        "16:24:22.41146": "enroute",
        "16:32:23.16685": "enroute",
        "16:37:24.7316": "dropoff",
    }
    points = [
        point(timestamp=f"2023-04-21T{t}-04:00", ride_status=status)
        for t, status in statuses.items()
    ]
    first, second = sorted(
        collect_rows(
            ride_stats(make_lines_df(spark, points)).drop("ride_id", "trigger")
        )
    )
    assert first == (
        *("2023-04-21T16:17:09.731600-04:00", "2023-04-21T16:24:22.411460-04:00"),
        *("pickup", "enroute", 2, 432.67986),
        *("2023-04-21T20:17:09.731600Z", "2023-04-21T20:32:22.411460Z"),
    )
    assert second == (
        *("2023-04-21T16:32:23.166850-04:00", "2023-04-21T16:37:24.731600-04:00"),
        *("enroute", "dropoff", 2, 301.56475),
        *("2023-04-21T20:32:23.166850Z", "2023-04-21T20:45:24.731600Z"),
    )


def test_windows_and_statistics_can_use_different_time_columns(spark):
    points = [
        point(
            timestamp="2023-04-21T16:17:09.7316-04:00",
            ride_status="pickup",
            publish_time=0,
        ),
        point(timestamp="2023-04-21T16:21:23.22081-04:00", publish_time=0),
        point(
            timestamp="2023-04-21T16:37:24.7316-04:00",
            ride_status="dropoff",
            publish_time=0,
        ),
    ]
    points_df = make_points_df(spark, points)
    summaries_df = summary_records(
        points_df, RIDE_LOG, Tumbling(MINUTE), window_time="publish_time"
    )
    assert collect_rows(summaries_df) == [
        (
            *(
                "ride",
                "2023-04-21T16:17:09.731600-04:00",
                "2023-04-21T16:37:24.731600-04:00",
            ),
            *("pickup", "dropoff", 3, 1215.0),
            *("1970-01-01T00:00:00Z", "1970-01-01T00:01:00Z", "ON TIME"),
        )
    ]


def test_inactivity_equal_to_session_gap_splits_session(spark):
    gaps = {"under": GAP - 1, "exact": GAP, "over": GAP + 1}
    points = [
        point(ride_id, START + offset)
        for ride_id in gaps
        for offset in (0, gaps[ride_id])
    ]
    counts_df = ride_stats(make_lines_df(spark, points)).select("ride_id", "count")
    assert_same_rows(
        counts_df, [("under", 2), ("exact", 1), ("exact", 1), ("over", 1), ("over", 1)]
    )
    longer_gap_df = ride_stats(make_lines_df(spark, points), gap=timedelta(seconds=481))
    assert collect_rows(longer_gap_df.select("count")) == [(2,)] * 3


def test_highest_point_index_breaks_ties_for_init_and_end_status(spark):
    statuses = {None: "unnumbered", 1: "lower", 2: "higher"}
    points = [
        point(time=START + offset, point_idx=index, ride_status=status)
        for offset in (0, SECOND)
        for index, status in statuses.items()
    ]
    for ordering in (points, points[::-1]):
        result_df = ride_stats(make_lines_df(spark, ordering)).select(
            "init_status", "end_status", "count"
        )
        assert collect_rows(result_df) == [("higher", "higher", 6)]


@pytest.mark.parametrize(
    "use",
    [
        lambda df: ride_stats(df).count(),
        lambda df: require_valid(validate_lines(df)).count(),
        lambda df: require_valid(validate_lines(df))
        .filter(col("ride_id") == "ride")
        .count(),
    ],
    ids=["summarized", "counted", "filtered"],
)
def test_invalid_line_fails_job_by_default(spark, use):
    with pytest.raises(PySparkException, match="bad telemetry line: missing_field: {}"):
        use(make_lines_df(spark, [point(), "{}"]))


def test_invalid_lines_can_be_quarantined(spark):
    quarantined = []
    summaries_df = ride_stats(
        make_lines_df(spark, [point(), "{}", "", ""]), quarantine=quarantined.append
    )
    assert collect_rows(summaries_df.select("count")) == [(1,)]
    assert_same_rows(
        quarantined[0], [("missing_field", "{}"), ("blank", ""), ("blank", "")]
    )


def test_free_form_timestamps_are_sessionized_and_keep_utc_offset(spark):
    timestamps = (
        "November 4 2023 6pm EDT",
        "2023-11-04T22:01:00Z",
        "5 Nov 2023 03:32 +0530",
        "22:03",
    )
    quarantined = []
    lines_df = make_lines_df(spark, [point(timestamp=text) for text in timestamps])
    summaries_df = ride_stats(
        lines_df, quarantine=quarantined.append, free_form_times=True
    )
    assert collect_rows(
        summaries_df.select("min_timestamp", "max_timestamp", "count")
    ) == [("2023-11-04T18:00:00-04:00", "2023-11-05T03:32:00+05:30", 3)]
    assert collect_rows(quarantined[0].select("reason")) == [("bad_timestamp",)]


def test_validation_preserves_declared_schema(spark):
    validated_df = validate_lines(make_lines_df(spark, []))
    assert validated_df.select(*POINT_SCHEMA.names).schema == POINT_SCHEMA
