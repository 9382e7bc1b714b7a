"""Streaming jobs: when they emit, what they forget, and how they take stops and retried steps."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col

from sessionflow import AllTime, Feed, Folder, Sessions, Watermark, measures
from sessionflow.plans import live
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, get_valid_points
from sessionflow.schemas import SESSION_GAP
from sessionflow.sources.datasets import feed_batches, ride_points
from sessionflow.streaming import (
    alerts,
    changelog,
    deliveries,
    monitoring,
    panes,
    ride_state,
    sessions,
)
from sessionflow.streaming.replay import StepSize, replay
from sessionflow.streaming.runner import await_step, run_until_idle
from tests import awkward, brute_force
from tests.awkward import GAP, HOUR, MINUTE, SECOND, START, point
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.frames import make_deliveries_df, make_progress_df, setting


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    """Each partition of a state costs some files per step."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@contextmanager
def running(start, folder):
    """Start a job on an empty feed. Yields it and a function that delivers the next batch."""
    spark = folder.spark
    feed = Feed(folder / "feed")
    numbers = iter(range(1, 100))
    job = start(feed, folder / "job")

    def deliver(
        *points: dict,
        watermark: int | None = None,
        end: bool = False,
        wait: bool = True,
    ):
        batch_no = next(numbers)
        batch = make_deliveries_df(
            spark, [{**each, "batch_no": batch_no} for each in points]
        )
        feed.deliver(batch, make_progress_df(spark, {batch_no: watermark}), end=end)
        if wait:
            job.query.processAllAvailable()

    try:
        yield job, deliver
    finally:
        job.query.stop()


def count_state_rows(job) -> int:
    return sum(
        operator.numRowsTotal for operator in job.query.lastProgress.stateOperators
    )


def test_a_session_fires_once_when_the_watermark_reaches_its_end(folder):
    with running(sessions.start_live_summaries, folder) as (job, deliver):
        deliver(point(), watermark=START + GAP - 1)
        assert (job.result().count(), count_state_rows(job)) == (0, 1)
        deliver(watermark=START + GAP)
        assert (job.result().count(), count_state_rows(job)) == (1, 0)
        deliver(point(), point(time=START + 1), point(time=START + 2), end=True)
        assert_same_rows(job.result().select("count"), [(1,), (2,)])
        assert job.counters.report(job.query) == {"dropped_points": 1}


@pytest.mark.parametrize(
    "tables, batches, runs", [("awkward", 99, 1), ("awkward", 2, 2), ("medium", 96, 2)]
)
def test_live_summaries_and_counters_do_not_depend_on_steps_or_restarts(
    spark, data, caplog, tables, batches, runs
):
    recording = ride_points(spark, data[tables]), feed_batches(spark, data[tables])
    step = StepSize(batches=batches)
    short_memory = setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "4")
    with short_memory, caplog.at_level("INFO", "sessionflow"):
        found = replay(sessions.start_live_summaries, *recording, step=step, runs=runs)
    fired, dropped = brute_force.simulate_live_sessions(data[tables])
    assert_same_rows(found, map(brute_force.summary, fired))
    reports = [
        record.args[1]
        for record in caplog.records
        if record.name.startswith("sessionflow")
    ]
    assert len(reports) == runs and reports[-1] == {"dropped_points": dropped}


def test_steps_are_bounded_by_rows_and_by_batches():
    sizes = {1: 40, 2: 40, 3: 40, 7: 500, 8: 1, 9: 1, 10: 1, 11: 1}
    assert StepSize(rows=100, batches=3).first_batches(sizes, 1) == [1, 3, 7, 8, 11]
    assert StepSize(batches=1, least_rows=50).first_batches(sizes, 1) == [1, 3, 8]
    assert StepSize().first_batches(sizes, 2) == [1, 8]


def test_starting_a_job_leaves_the_sessions_settings_alone(spark, folder):
    before = spark.conf.getAll
    with running(sessions.start_live_summaries, folder):
        assert spark.conf.getAll == before


def test_a_delivery_that_is_repeated_adds_nothing(spark, folder):
    feed = Feed(folder)
    for claims in ({1: START}, {1: START}, {2: None, 3: START}, {}):
        feed.deliver(progress=make_progress_df(spark, claims))
    assert_same_rows(feed.progress().select("batch_no"), [(1,), (2,), (3,)])


def test_late_panes_follow_their_batch_and_their_window_is_then_forgotten(folder):
    with running(panes.start_discarding_panes, folder) as (job, deliver):

        def emitted():
            return sorted(
                collect_rows(job.result().select("pane_index", "trigger", "count"))
            )

        deliver(point(), watermark=START + MINUTE - 1)
        assert emitted() == []
        deliver(point(), watermark=START + MINUTE)
        deliver(point(), watermark=START + MINUTE + HOUR)
        assert emitted() == [(0, "ON TIME", 2), (1, "LATE", 1)]
        deliver(point())
        assert (len(emitted()), count_state_rows(job)) == (2, 0)


def test_an_alert_comes_when_its_timer_is_due_and_each_ride_takes_one_row(folder):
    with running(alerts.start_silence_alerts, folder) as (job, deliver):
        deliver(
            point(), point("done", ride_status="dropoff"), watermark=START + GAP - 1
        )
        deliver(point(time=START - HOUR))
        assert job.result().isEmpty()
        deliver(watermark=START + GAP)
        assert (collect_rows(job.result()), count_state_rows(job)) == (
            [("ride", START, 3)],
            2,
        )


STATE_FUNCTION_JOBS = [alerts.start_silence_alerts, changelog.start_session_changelog]


@pytest.mark.parametrize("start", STATE_FUNCTION_JOBS)
def test_a_state_function_gets_one_column_of_values_beside_its_key(
    folder, monkeypatch, start
):
    types = []
    apply = GroupedData.applyInPandasWithState

    def noting_types(groups, *arguments):
        types.extend(kind for _, kind in groups._df.dtypes if kind != "void")
        return apply(groups, *arguments)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", noting_types)
    with running(start, folder):
        assert types == ["string", "array<bigint>"]


@pytest.mark.parametrize(
    "start", [*STATE_FUNCTION_JOBS, sessions.start_distinct_sessions]
)
def test_nulls_repeats_and_far_off_times_pass_through_the_state_exactly(
    spark, tmp_path, start
):
    # These rows, broken clocks included, are made up for the test.
    odd = [
        point(None),
        point("no time", timestamp=None),
        point("no time", timestamp=""),
        point("", point_idx=None, ride_status=None),
        point("ancient", awkward.at("1601-01-01T00:00:00.000001")),
        point("distant", awkward.at("9999-01-01T00:00:00.000001")),
        point("done", START + 1),
        point("done", START + 1, ride_status="dropoff"),
    ]
    again = [each | {"batch_no": 3} for each in [*odd, point("", START + GAP - 1)]]
    claims = [
        {"batch_no": batch_no, "delivered_at": START, "watermark_time": claim}
        for batch_no, claim in {
            1: None,
            2: START + GAP,
            3: START,
            4: START + HOUR,
        }.items()
    ]
    sent = awkward.to_deliveries(odd + again) * 2
    tables = awkward.write_tables(tmp_path, ride_points=sent, feed_batches=claims)
    found = replay(start, ride_points(spark, tables), feed_batches(spark, tables))
    assert not found.isEmpty()
    assert_matches_sql(found, RESTARTABLE_JOBS[start], tables)


def test_a_match_is_listed_at_once_and_revised(folder):
    with running(ride_state.start_trip_matching, folder) as (job, deliver):
        durations = []
        for status, after in (
            ("pickup", 0),
            ("dropoff", 7200),
            ("dropoff", 60),
            ("dropoff", 90),
        ):
            deliver(point(time=START + after * SECOND, ride_status=status))
            durations += collect_rows(job.result().select("duration"))
        assert durations == [(None,), (7200.0,), (60.0,), (60.0,)]


def test_every_point_takes_exactly_one_route(folder):
    with running(deliveries.start_late_routing, folder) as (job, deliver):
        deliver(point("before any watermark"), watermark=START + GAP)
        deliver(point("expired"), point("just in time", START + 1))
        expected = [
            ("before any watermark", "main"),
            ("expired", "late"),
            ("just in time", "main"),
        ]
        assert_same_rows(job.result().select("ride_id", "route"), expected)


def test_a_delay_bounds_the_state_and_a_fast_clock_cannot_move_it(folder):
    later = START + GAP + HOUR
    with running(sessions.start_delayed_sessions, folder) as (job, deliver):
        deliver(point(), point("fast clock", START + 24 * HOUR))
        assert job.result().isEmpty()
        deliver(point("next", later, publish_time=later))
        assert (
            collect_rows(job.result().select("ride_id")),
            count_state_rows(job),
        ) == ([("ride",)], 1)
        assert job.counters.report(job.query) == {"points_set_aside": 1}


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_a_delay_loses_only_overdue_points_and_bounds_the_state(
    spark, data, monkeypatch, tables
):
    held = []
    watched = partial(
        replay, between_steps=lambda job: held.append(count_state_rows(job))
    )
    monkeypatch.setattr(live, "replay", watched)
    points = brute_force.points(data[tables])
    points = [
        dict(row) for row in points if row["t"] <= row["publish_time"] + 10 * MINUTE
    ]
    newest = float("-inf")
    for _, batch in sorted(brute_force.group_rows(points, "batch_no").items()):
        for row in batch:
            row["overdue"] = row["t"] <= newest - HOUR
        newest = max(newest, *(row["t"] for row in batch))

    result = collect_rows(live.stream_sessions_with_delay(spark, data[tables]))
    found = brute_force.group_rows(result, lambda row: row[0])
    for ride_id, ride in brute_force.group_rows(points, "ride_id").items():
        emitted = sorted(row[1:] for row in found.pop(ride_id, []))
        if not any(row["overdue"] for row in ride):
            exact = brute_force.sessions(ride)
            assert emitted == [
                (each[0]["t"], each[-1]["t"] + GAP, len(each)) for each in exact
            ]
        covered = 0
        for start, end, size in emitted:
            overdue = [row["overdue"] for row in ride if start <= row["t"] <= end - GAP]
            assert overdue.count(False) <= size <= len(overdue)
            covered += overdue.count(False)
        assert covered == sum(not row["overdue"] for row in ride)
    assert not found
    if tables == "medium":
        sessions_per_hour = len(result) / 72
        assert sum(held) / len(held) <= 2 * sessions_per_hour


def test_totals_appear_while_the_feed_runs_if_its_watermark_is_trusted(folder):
    def start(feed, place):
        return sessions.start_hourly_totals(feed, place, feed.own_watermark())

    with running(start, folder) as (job, deliver):
        closing = START + HOUR - GAP
        deliver(
            point("in", closing),
            point("next hour", closing + 1),
            watermark=START + HOUR,
        )
        assert collect_rows(job.result().select("hour_start", "sessions")) == [
            (START, 1)
        ]


def test_distinct_sessions_close_while_the_feed_runs_if_lateness_is_limited(folder):
    start = partial(sessions.start_distinct_sessions, lateness=timedelta(hours=1))
    with running(start, folder) as (job, deliver):
        deliver(point(), point("open", START + 1), watermark=START + HOUR)
        deliver(point(), point(point_idx=None), watermark=START + GAP + HOUR)
        assert collect_rows(job.result().select("ride_id", "count")) == [("ride", 2)]
        deliver(point(time=START + GAP - 1), end=True)
        assert_same_rows(
            job.result().select("ride_id", "count"), [("ride", 2), ("open", 1)]
        )


@pytest.mark.parametrize("lateness, forgotten", [(None, 0), (timedelta(hours=1), 2)])
def test_distinct_points_are_expired_only_if_lateness_is_limited(
    folder, lateness, forgotten
):
    start = partial(sessions.start_distinct_sessions, lateness=lateness)
    with running(start, folder) as (job, deliver):
        deliver(
            point(), point(), point(point_idx=None), point(point_idx=None), end=True
        )
        assert collect_rows(job.result().select("count")) == [(2,)]
        stores = [
            store for step in job.query.recentProgress for store in step.stateOperators
        ]
        assert (
            sum(it.numRowsRemoved for it in stores if it.operatorName == "dedupe")
            == forgotten
        )


def test_the_display_shows_the_open_sessions_of_the_recording(spark, data):
    shown = collect_records(
        live.wall_clock_progress_panes(spark, data["medium"], timedelta(seconds=2))
    )
    fired, _ = brute_force.simulate_live_sessions(data["medium"])
    by_ride = brute_force.group_rows(fired, lambda session: session[0]["ride_id"])
    assert (
        len({row["emitted_at"] for row in shown})
        == len({row["pane_no"] for row in shown})
        >= 2
    )
    for row in shown:
        began = brute_force.parse_timestamp(row["min_timestamp"])
        sizes = [
            len(it)
            for it in by_ride[row["ride_id"]]
            if began in (each["t"] for each in it)
        ]
        assert row["trigger"] == "EARLY" and row["count"] <= max(sizes)


def test_panes_keep_coming_by_the_wall_clock_while_the_feed_is_idle(folder):
    with running(sessions.start_live_summaries, folder) as (job, deliver):
        assert job.open_windows().isEmpty()
        deliver(
            point("closed", START - GAP),
            point(),
            point(time=START + SECOND),
            watermark=START,
        )
        display = panes.start_progress_panes(
            job.open_windows, folder, timedelta(seconds=1)
        )
        await_step(display.query, 2)
        display.query.stop()
        deliver(end=True)
        (final,) = collect_records(job.result().where("ride_id = 'ride'"))

    shown = collect_records(display.result())
    assert len({row["emitted_at"] for row in shown}) == len(shown) >= 3
    assert all(row | final | {"trigger": "EARLY"} == row for row in shown)


def test_windows_on_a_stream_must_be_able_to_close(folder):
    points = get_valid_points(Feed(folder).deliveries())
    size = {"count": measures.count()}
    with pytest.raises(ValueError, match="Watermark"):
        Sessions(SESSION_GAP).aggregate(points, RIDE_KEY, TIME_COLUMN, size)
    with pytest.raises(ValueError, match="never closes"):
        AllTime().aggregate(
            Watermark(SESSION_GAP).attach(points, TIME_COLUMN),
            RIDE_KEY,
            TIME_COLUMN,
            size,
        )
    with pytest.raises(ValueError, match="delay or marks"):
        Watermark()


RESTARTABLE_JOBS = {
    panes.start_on_time_counts: live.ON_TIME_COUNTS_SQL,
    panes.start_discarding_panes: live.DISCARDING_PANES_SQL,
    panes.start_accumulating_panes: live.ACCUMULATING_PANES_SQL,
    changelog.start_session_changelog: live.SESSION_CHANGES_SQL,
    alerts.start_silence_alerts: live.INACTIVITY_ALERTS_SQL,
    ride_state.start_current_state: live.CURRENT_STATE_SQL,
    ride_state.start_trip_matching: live.TRIP_MATCHES_SQL,
    deliveries.start_deduplication: live.FIRST_DELIVERIES_SQL,
    deliveries.start_revenue_rate: live.REVENUE_RATE_SQL,
    monitoring.start_feed_health: live.FEED_HEALTH_SQL,
    sessions.start_distinct_sessions: live.DISTINCT_SESSIONS_SQL,
}


@pytest.fixture(scope="module")
def after_crashes(spark, tmp_path_factory):
    """Each job's output when it dies after every step, just before that step is committed."""
    tables = awkward.write_tables(
        tmp_path_factory.mktemp("crashes"), **awkward.tables(seed=2)
    )
    recording = ride_points(spark, tables), feed_batches(spark, tables)
    parcels = [(-999, 4), (5, 11), (12, 19), (20, 999)]
    places = {
        start: tmp_path_factory.mktemp(start.__name__) for start in RESTARTABLE_JOBS
    }

    def run(start):
        folder = Folder(spark, str(places[start]))
        feed = Feed(folder / "feed")
        for parcel in parcels:
            parts = (
                table.where(col("batch_no").between(*parcel)) for table in recording
            )
            feed.deliver(*parts, end=parcel == parcels[-1])
            job = start(feed, folder / "job")
            run_until_idle(job.query)
            commits = Path(folder.path, "job/checkpoint/commits")
            last = max(int(path.name) for path in commits.glob("[0-9]*"))
            for name in (str(last), f".{last}.crc"):
                (commits / name).unlink()
        return job.result()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield tables, {start: pool.submit(run, start) for start in RESTARTABLE_JOBS}


@pytest.mark.parametrize("start", RESTARTABLE_JOBS, ids=lambda start: start.__name__)
def test_a_step_that_is_run_again_changes_nothing(after_crashes, start):
    tables, outputs = after_crashes
    assert_matches_sql(outputs[start].result(), RESTARTABLE_JOBS[start], tables)
