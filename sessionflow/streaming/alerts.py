"""Alerts for rides that stop sending points without a dropoff."""

import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, unix_micros, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from sessionflow.functions.times import shift
from sessionflow.operators.watermarks import (
    from_state_clock,
    min_watermark,
    to_state_clock,
)
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, has_status, get_valid_points
from sessionflow.schemas import DROPOFF, SESSION_GAP, struct_of
from sessionflow.sources.feed import Feed, with_closing_batch
from sessionflow.sources.storage import Folder, cached
from sessionflow.sources.tables import MicroBatchLog
from sessionflow.streaming.combining import pre_aggregate_per_task
from sessionflow.streaming.runner import StreamJob, start_foreach_batch

ALERT_SCHEMA = struct_of(
    ride_id=StringType(), last_time=TimestampType(), alert_batch=LongType()
)

_SILENCE_STATE_SCHEMA = "deadline long, since long, alerted boolean"
_DUE_ALERT_SCHEMA = struct_of(
    ride_id=StringType(), deadline=LongType(), since=LongType(), at_once=BooleanType()
)

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start_silence_alerts(
    feed: Feed, folder: Folder, silence: timedelta = SESSION_GAP
) -> StreamJob:
    """Alert when the watermark is ``silence`` past a ride's latest point, unless it is a dropoff.

    The state store holds one row per ride, with an event-time timeout if an alert is still pending.
    """
    arrival = unix_micros(
        to_state_clock(coalesce("arrival_watermark", min_watermark()))
    )
    deadline = unix_micros(to_state_clock(shift(TIME_COLUMN, silence))) + has_status(
        DROPOFF
    ).cast("long")
    points = get_valid_points(feed.deliveries()).withColumns(
        {"arrival": arrival, "deadline": deadline}
    )
    latest = pre_aggregate_per_task(
        points, [*RIDE_KEY, "batch_no", "arrival"], deadline="max"
    )
    # Pack the values into one array, because Spark converts each column to pandas once per ride.
    observations = latest.select(
        *RIDE_KEY, array("batch_no", "arrival", "deadline").alias("sighting")
    )
    rides = feed.own_watermark().attach_for_timers(observations).groupBy(*RIDE_KEY)
    due_alerts = rides.applyInPandasWithState(
        _update_silence_state,
        _DUE_ALERT_SCHEMA,
        _SILENCE_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    alerts = MicroBatchLog(folder / "output", ALERT_SCHEMA)

    def write_alerts(candidates: DataFrame, batch_id: int) -> None:
        """Write only alerts that a reported watermark confirms, as the feed's end fires all timers."""
        with cached(candidates):
            progress = feed.progress(since=candidates.agg(F.min("since")).first()[0])
            deadline_time = from_state_clock(col("deadline"))
            with_timeouts = with_closing_batch(
                candidates, "timed_out", deadline_time, progress
            )
            alert_batch = when(col("at_once"), col("since")).otherwise(col("timed_out"))
            alert_columns = {
                "last_time": shift(deadline_time, -silence),
                "alert_batch": alert_batch,
            }
            alerts.append(
                batch_id,
                with_timeouts.withColumns(alert_columns).dropna(subset="alert_batch"),
            )

    return StreamJob(start_foreach_batch(due_alerts, folder, write_alerts), alerts.read)


@dataclass
class _SilenceState:
    """A ride's inactivity ``deadline`` on the state clock, and the batch that set it (``since``).

    Timestamps are encoded as even ticks. A dropoff adds one tick, so it wins timestamp ties.
    """

    deadline: int = -1
    since: int = 0
    alerted: bool = False

    @property
    def waiting(self) -> bool:
        return self.deadline % 2 == 0 and not self.alerted

    def check(self, watermark: int, at_once: bool = False) -> list[tuple]:
        if not self.waiting or watermark < self.deadline:
            return []
        self.alerted = True
        return [(self.deadline, self.since, at_once)]


def _update_silence_state(
    ride: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    ride_state, alerts, latest_by_batch = (
        _SilenceState(*state.get) if state.exists else _SilenceState(),
        [],
        {},
    )
    for frame in frames:
        for _, packed_values, _ in frame.to_numpy().tolist():
            batch_no, *observation = packed_values.tolist()
            latest_by_batch[batch_no] = max(
                observation, latest_by_batch.get(batch_no, observation)
            )

    for batch_no, (arrival, deadline) in sorted(latest_by_batch.items()):
        alerts += ride_state.check(arrival)
        if deadline > ride_state.deadline:
            ride_state = _SilenceState(deadline, batch_no)
            alerts += ride_state.check(arrival, at_once=True)
    alerts += ride_state.check(state.getCurrentWatermarkMs() * 1000)

    state.update(astuple(ride_state))
    if ride_state.waiting:
        state.setTimeoutTimestamp((ride_state.deadline - 1) // 1000)
    if alerts:
        yield pd.DataFrame(
            [(*ride, *alert) for alert in alerts],
            columns=_DUE_ALERT_SCHEMA.names,
            dtype=object,
        )
