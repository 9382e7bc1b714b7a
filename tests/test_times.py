"""Tests for timestamp parsing and formatting."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from sessionflow.functions import times
from sessionflow.functions.time_formats import (
    ISO,
    epoch_format,
    parse_with_formats,
    pattern_format,
)
from sessionflow.operators.free_form_times import parse_free_form
from sessionflow.plans.timestamps import parse_free_form_timestamps, timestamp_metrics
from tests import brute_force
from tests.awkward import INVALID_TIMESTAMPS, at
from tests.compare import collect_records, collect_rows
from tests.frames import make_df, setting


def texts(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Chatham"])
def test_utc_offset_is_preserved_in_any_session_time_zone(spark, zone):
    expected = {
        "2023-04-21T16:17:09.7316-04:00": "2023-04-21T16:17:09.731600-04:00",
        "2023-04-21T16:17:00Z": "2023-04-21T16:17:00+00:00",
        "2023-04-21T16:17:00.000000999-00:00": "2023-04-21T16:17:00+00:00",
        "2023-03-12 02:30:00": "2023-03-12T02:30:00+00:00",
        "2023-11-05T01:30:00.1-00:30": "2023-11-05T01:30:00.100000-00:30",
        "1969-12-31T23:59:59.9999999+18:00": "1969-12-31T23:59:59.999999+18:00",
        "1582-10-10T00:00:00Z": "1582-10-10T00:00:00+00:00",
        "0001-01-01T00:00:00-01:00": "0001-01-01T00:00:00-01:00",
    }
    with setting(spark, "spark.sql.session.timeZone", zone):
        timestamp_col = times.parse_timestamp(col("text"))
        iso_col = times.format_iso_offset(
            timestamp_col, times.extract_utc_offset(col("text"))
        )
        actual = collect_rows(
            texts(spark, expected).select(iso_col, times.epoch_micros(timestamp_col))
        )
    assert actual == [(text, at(text)) for text in expected.values()]
    assert actual[0][1] == 1682108229731600


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_timestamps_parse_to_null(spark, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        parsed_df = texts(spark, INVALID_TIMESTAMPS).filter(
            times.parse_timestamp(col("text")).isNotNull()
        )
        assert collect_rows(parsed_df) == []


def test_periods_are_epoch_aligned_before_and_after_epoch(spark):
    timestamps_df = make_df(spark, "t timestamp", [(-1,), (0,), (1,)])
    result_df = timestamps_df.select(
        times.floor_time("t", times.MINUTE),
        times.ceil_time("t", times.MINUTE),
        times.utc_date("t").cast("string"),
        times.format_rfc3339("t"),
    )
    assert collect_rows(result_df) == [
        (-60_000_000, 0, "1969-12-31", "1969-12-31T23:59:59.999999Z"),
        (0, 0, "1970-01-01", "1970-01-01T00:00:00Z"),
        (0, 60_000_000, "1970-01-01", "1970-01-01T00:00:00.000001Z"),
    ]


def test_uses_first_matching_format(spark):
    formats = [
        pattern_format("day_first", "dd/MM/yyyy HH:mm"),
        pattern_format("month_first", "MM/dd/yyyy HH:mm"),
        pattern_format("spelled", "d MMM yyyy 'at' HH:mm[:ss] XXX"),
        epoch_format("seconds", 10, times.SECOND),
        ISO,
    ]
    expected = {
        "03/04/2023 10:00": ("day_first", at("2023-04-03T10:00")),
        "03/14/2023 10:00": ("month_first", at("2023-03-14T10:00")),
        "4 Nov 2023 at 10:00 +02:00": ("spelled", at("2023-11-04T08:00")),
        "4 Nov 2023 at 10:00:05 Z": ("spelled", at("2023-11-04T10:00:05")),
        "1699304492": ("seconds", 1699304492_000_000),
        "3/04/2023 10:00": (None, None),
        "03/04/-2023 10:00": (None, None),
    }
    parsed_df = texts(spark, expected).select(
        parse_with_formats(col("text"), formats).alias("it")
    )
    assert collect_rows(parsed_df.select("it.*")) == list(expected.values())


def test_parses_free_form_timestamps(spark):
    valid_cases = {
        "2023-11-04T10:00:00Z": "2023-11-04T10:00",
        "November 4 2023 1pm": "2023-11-04T13:00",
        "November 4 2023 12am": "2023-11-04T00:00",
        "Nov. 4th, 2023 at 1:05 p.m. EST": "2023-11-04T18:05",
        "Saturday the 4th of November 2023, noon": "2023-11-04T12:00",
        "midnight on 1 Sept 2023": "2023-09-01T00:00",
        "Sat, 04 Nov 2023 22:42:52 +0530": "2023-11-04T17:12:52",
        "Sat Nov  4 22:42:52 PDT 2023": "2023-11-05T05:42:52",
        "04/Nov/2023:22:42:52 -0400": "2023-11-05T02:42:52",
        "4-Nov-23 7:00 GMT+2": "2023-11-04T05:00",
        "2023/11/4 7:05:01,25": "2023-11-04T07:05:01.25",
        "2023-11-04t10:00z": "2023-11-04T10:00",
        "20231104T100001Z": "2023-11-04T10:00:01",
        "20231104": "2023-11-04T00:00",
        " August 1st 1999 ": "1999-08-01T00:00",
        "11/04/2023 22:42:52": "2023-11-04T22:42:52",
        "13/06/2023 21:49:27": "2023-06-13T21:49:27",
        "04.11.2023 22:16:10": "2023-11-04T22:16:10",
        "Sat Nov 04 2023 10:00:00 GMT-0400 (EDT)": "2023-11-04T14:00",
        "Sat Nov 04 2023 10:00:00 GMT-0400 (Eastern Daylight Time)": "2023-11-04T14:00",
        "04Nov2023 10:00": "2023-11-04T10:00",
        "4 Nov 2023 10h30": "2023-11-04T10:30",
        "4 Nov 2023 10h": "2023-11-04T10:00",
        "2023-11-04T10:00:00.1234567890Z": "2023-11-04T10:00:00.123456",
        "2023-11-04 10:00:00  +02:00": "2023-11-04T08:00",
        "4 July 2023 10:00 BST": "2023-07-04T09:00",
        "2023/11/04 10:00 JST": "2023-11-04T01:00",
        "2023-11-04 10:00 America/New_York": "2023-11-04T14:00",
        "Nov 5 2023 10am America/New_York": "2023-11-05T15:00",
        "2023-11-04T10:00+05:30[Asia/Kolkata]": "2023-11-04T04:30",
        "1699304492": "2023-11-06T21:01:32",
        "1699304492183": "2023-11-06T21:01:32.183",
    }
    # Synthetic invalid timestamps.
    invalid_cases = [
        *(
            None,
            "",
            "no clock",
            "16:17:00",
            "November 2023",
            "November 31 2023",
            "13/13/2023",
        ),
        *(
            "Nov 4 2023 13pm",
            "Nov 4 2023 25:00",
            "Nov 4 2023 1pm or so",
            "Nov 4 2023 1pm 2pm",
        ),
        *(
            "Nov 4 2023 10:00 +19:00",
            "Nov 4 2023 10:00 XYZ",
            "12345",
            "Nov 4 2023 1pm EST PST",
        ),
        *("Nov 4 2023 10:00 -0400 (PST)", "Nov 4 2023 1pm Europe/Nowhere"),
        *("Nov 4 2023 1pm UTC Asia/Tokyo", "Nov 4 2023 1pm Asia/Tokyo Europe/Paris"),
    ]
    parsed_df = parse_free_form(texts(spark, [*valid_cases, *invalid_cases]), "text")
    expected = {text: at(time) for text, time in valid_cases.items()} | dict.fromkeys(
        invalid_cases
    )
    assert dict(collect_rows(parsed_df.select("text", "event_time"))) == expected


def test_free_form_parsing_supports_reference_time_and_day_first(spark):
    input_df = texts(spark, ["23:58:00", "12:03 am", "03/04/2023"]).withColumn(
        "near", timestamp_micros(lit(at("2023-11-05T00:01")))
    )
    parsed_df = parse_free_form(input_df, "text", near="near", day_first=True)
    assert collect_rows(parsed_df.select("time_form", "event_time")) == [
        ("time_only", at("2023-11-04T23:58")),
        ("time_only", at("2023-11-05T00:03")),
        ("date_only", at("2023-04-03T00:00")),
    ]


def test_free_form_parsing_recovers_all_valid_timestamps_in_dataset(spark, data):
    parsed_rows = collect_records(parse_free_form_timestamps(spark, data["medium"]))
    assert len(parsed_rows) == len(brute_force.deliveries(data["medium"]))
    for row in parsed_rows:
        text = row["timestamp"]
        if (expected_time := brute_force.parse_timestamp(text)) is not None:
            assert (row["time_form"], row["event_time"]) == ("iso", expected_time)
        else:
            is_unparseable = (
                text in (None, "", "no clock") or "-11-31T" in text or "T25:" in text
            )
            assert (row["event_time"] is None) == is_unparseable, text


def test_timestamp_counters_are_reported_by_name(spark, data, caplog):
    with caplog.at_level("INFO", "sessionflow"):
        (counts,) = collect_records(timestamp_metrics(spark, data["awkward"]))
    assert counts["wrong_timestamps"] > 0
    assert f"timestamps: {counts}" in caplog.messages
