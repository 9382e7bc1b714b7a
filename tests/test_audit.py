"""Tests for per-record reports and the pre-publish audit."""

import json
from datetime import datetime

from sessionflow import ExpectedRange, describe_records
from sessionflow.operators.audit import TIME_FINDINGS, WINDOW_FINDINGS
from sessionflow.plans import audits, steps
from sessionflow.rides.publishing import publish_audited
from tests import brute_force
from tests.awkward import START, at, point
from tests.compare import collect_records, collect_rows, run_sql
from tests.frames import make_deliveries_df, make_df


def test_reports_list_exactly_the_applicable_findings(spark, data):
    def index_by_id(rows):
        return {row["element_id"]: row for row in rows}

    tables = data["medium"]
    elements = index_by_id(brute_force.table(tables, "stage_elements"))
    time_audit = index_by_id(collect_records(run_sql(audits.TIME_AUDIT_SQL, tables)))
    window_audit = index_by_id(
        collect_records(run_sql(audits.WINDOW_AUDIT_SQL, tables))
    )
    reports = index_by_id(collect_records(audits.describe_records(spark, tables)))
    assert reports.keys() == elements.keys()
    assert len({row["element_type"] for row in reports.values()}) == 1
    for key, row in reports.items():
        assert json.loads(row["element_json"] or "null") == elements[key]["taxi_point"]
        assert (row["element_json"] or "null") in row["report"]
        assert row["time_flag"] == time_audit[key]["time_flag"]
        assert row["window_flag"] == window_audit[key]["window_flag"]
        for flag, findings in (
            ("time_flag", TIME_FINDINGS),
            ("window_flag", WINDOW_FINDINGS),
        ):
            for finding, phrase in findings.items():
                assert (phrase in row["report"]) == (row[flag] == finding)


def test_describe_records_supports_custom_schema_and_range(spark):
    event_time = at("1999-06-01T12:00:00.5")
    schema = (
        "word string, seen timestamp, during struct<start: timestamp, end: timestamp>"
    )
    records_df = make_df(
        spark,
        schema,
        [("hi", event_time, {"start": event_time, "end": event_time + 500_000})],
    )
    expected_range = ExpectedRange(datetime(1999, 1, 1), datetime(2000, 1, 1))
    (row,) = collect_records(
        describe_records(records_df, "word", "seen", "during", expected_range)
    )
    assert row["report"].splitlines() == [
        'value: "hi"',
        "type: string",
        "event time: 1999-06-01T12:00:00.500000Z (928238400500000 us)",
        "window start: 1999-06-01T12:00:00.500000Z (928238400500000 us)",
        "window end: 1999-06-01T12:00:01Z (928238401000000 us)",
        "last instant: 1999-06-01T12:00:00.999999Z (928238400999999 us)",
    ]


def test_sessions_with_invalid_timestamps_are_quarantined(spark, folder, caplog):
    points = [point("sound", START), point("reset", 0), point("mute", timestamp=None)]
    tables = folder / "published", folder / "held"
    with caplog.at_level("INFO", "sessionflow"):
        publish_audited(
            make_deliveries_df(spark, points), audits.EXPECTED_RANGE, *tables
        )
    written_ids = [
        sorted(collect_rows(spark.read.parquet(table.path).select("ride_id")))
        for table in tables
    ]
    assert written_ids == [[("sound",)], [("mute",), ("reset",)]]
    assert (
        "timestamps: {'correct_timestamps': 2, 'wrong_timestamps': 1}"
        in caplog.messages
    )


def test_summaries_round_trip_through_json_lines(spark, data):
    lines = collect_rows(steps.encode_json(spark, data["awkward"]))
    summaries = collect_records(run_sql(steps.FEED_SUMMARIES_SQL, data["awkward"]))
    assert sorted(repr(json.loads(line)) for (line,) in lines) == sorted(
        map(repr, summaries)
    )
