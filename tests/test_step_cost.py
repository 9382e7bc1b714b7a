"""Tests that micro-batch cost depends on the batch's input, not on how long the stream has run."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from itertools import pairwise

import pytest
from py4j.protocol import Py4JJavaError

from sessionflow.streaming import (
    alerts,
    changelog,
    deliveries,
    panes,
    ride_state,
    sessions,
)
from sessionflow.streaming.replay import StepSize, replay
from tests.awkward import HOUR, MINUTE, START, point
from tests.frames import make_deliveries_df, make_progress_df, setting

STEPS = 26

JOBS = {
    "alerts": alerts.start_silence_alerts,
    "matching": ride_state.start_trip_matching,
    "distinct sessions": sessions.start_distinct_sessions,
    "from history": sessions.start_from_history,
    "change log": changelog.start_session_changelog,
    "accumulating panes": panes.start_accumulating_panes,
    "discarding panes": panes.start_discarding_panes,
    "redeliveries": deliveries.start_deduplication,
    "revenue": deliveries.start_revenue_rate,
}


def make_steady_feed() -> list[dict]:
    """Build synthetic hourly batches, each with new rides, a late point and the first message redelivered."""
    records = []
    for batch_no in range(STEPS):
        hour = START + batch_no * HOUR
        batch = [
            point("first", message_id=-1),
            point(f"late {batch_no}", hour - 30 * MINUTE),
        ]
        for ride_no in range(12):
            statuses = ["pickup", "enroute", "dropoff" if ride_no % 2 else "enroute"]
            batch += [
                point(
                    f"{batch_no} {ride_no}", hour + minute * MINUTE, ride_status=status
                )
                for minute, status in enumerate(statuses)
            ]
        records += [record | {"batch_no": batch_no} for record in batch]
    return records


class RowMetricsCollector:
    """Records a query's cumulative count of input, output and updated state rows after each micro-batch."""

    def __init__(self, spark) -> None:
        self._context = spark.sparkContext
        self._rows = {}
        self._jobs_seen = set()
        self.readings = []

    def __call__(self, job) -> None:
        tracker = self._context.statusTracker()
        scala_context = self._context._jsc.sc()
        scala_context.listenerBus().waitUntilEmpty()
        for job_id in set(tracker.getJobIdsForGroup(job.query.runId)) - self._jobs_seen:
            self._jobs_seen.add(job_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds:
                if stage := self._stage(stage_id):
                    self._rows["stage", stage_id] = (
                        stage.inputRecords() + stage.outputRecords()
                    )
        for progress in job.query.recentProgress[-2:]:
            rows_updated = sum(
                operator.numRowsUpdated for operator in progress.stateOperators
            )
            self._rows["step", progress.batchId] = rows_updated
        self.readings.append(sum(self._rows.values()))

    def _stage(self, stage_id: int):
        """Return the stage's metrics, or None if Spark has evicted them, which can happen at any time."""
        try:
            return self._context._jsc.sc().statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            if self._context.statusTracker().getStageInfo(stage_id):
                raise
            return None


@pytest.fixture(scope="module")
def rows_per_step(spark):
    deliveries_df = make_deliveries_df(spark, make_steady_feed()).coalesce(1)
    progress_df = make_progress_df(
        spark, {n: START + (n + 1) * HOUR for n in range(STEPS)}
    ).coalesce(1)

    def measure_row_counts(start) -> list[int]:
        if start is sessions.start_from_history:
            start = partial(start, history=deliveries_df, handover=datetime(2023, 1, 1))
        collector = RowMetricsCollector(spark)
        replay(
            start,
            deliveries_df,
            progress_df,
            step=StepSize(batches=1),
            between_steps=collector,
        )
        return [after - before for before, after in pairwise(collector.readings)]

    with (
        setting(spark, "spark.sql.shuffle.partitions", "1"),
        setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "4"),
        ThreadPoolExecutor(len(JOBS)) as pool,
    ):
        yield {
            name: pool.submit(measure_row_counts, start) for name, start in JOBS.items()
        }


@pytest.mark.parametrize("job", JOBS)
def test_rows_per_micro_batch_do_not_grow_over_time(rows_per_step, job):
    row_counts = rows_per_step[job].result()
    assert len(row_counts) == 24
    assert 0 < sum(row_counts[-6:]) <= 1.1 * sum(row_counts[6:12])
