"""A changelog of session additions and retractions, emitted without waiting for a watermark."""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import array, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType

from sessionflow.functions.times import micros
from sessionflow.operators.sessions import BOUND_COLUMNS, CELL_COLUMN, with_cell
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, get_valid_points
from sessionflow.schemas import SESSION_GAP, struct_of
from sessionflow.sources.feed import Feed
from sessionflow.sources.storage import Folder
from sessionflow.streaming.combining import pre_aggregate_per_task
from sessionflow.streaming.runner import StreamJob, append_to_table

ADD, RETRACT = "add", "retract"

_SESSION_STATE_SCHEMA = "starts array<long>, ends array<long>, counts array<long>"
_CHANGE_SCHEMA = struct_of(
    batch_no=LongType(),
    change=StringType(),
    ride_id=StringType(),
    window_start=LongType(),
    window_end=LongType(),
    count=LongType(),
)
_CHANGE_COLUMNS = pd.Index(_CHANGE_SCHEMA.names)

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start_session_changelog(
    feed: Feed, folder: Folder, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """After each feed batch, retract the sessions that it changed and add their replacements.

    Late points are never dropped, so the state store holds every ride's current sessions. A
    micro-batch updates only the rides it contains, with points pre-aggregated into spans per cell
    and feed batch.
    """
    event_micros = unix_micros(TIME_COLUMN)
    points = with_cell(
        get_valid_points(feed.deliveries()), TIME_COLUMN, gap
    ).withColumns(
        {
            "start": event_micros,
            "end": event_micros + micros(gap),
            "count": lit(1).cast("long"),
        }
    )
    cell_keys = [*RIDE_KEY, "batch_no", CELL_COLUMN]
    cells = pre_aggregate_per_task(
        points, cell_keys, start="min", end="max", count="sum"
    )
    # Pack the values into one array, because Spark converts each column to pandas once per ride.
    spans = cells.select(
        *RIDE_KEY, array("batch_no", "start", "end", "count").alias("span")
    )
    changes = spans.groupBy(*RIDE_KEY).applyInPandasWithState(
        _update_session_state,
        _CHANGE_SCHEMA,
        _SESSION_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    changelog = changes.withColumns(
        {bound: timestamp_micros(bound) for bound in BOUND_COLUMNS}
    )
    return append_to_table(changelog, folder)


def _update_session_state(
    ride: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    sessions = list(zip(*state.get)) if state.exists else []
    spans = sorted(
        span.tolist() for frame in frames for _, span in frame.to_numpy().tolist()
    )
    changes = [
        (batch_no, change, *ride, *session)
        for batch_no, batch_spans in groupby(spans, key=itemgetter(0))
        for change, session in _merge_sessions(sessions, batch_spans)
    ]
    state.update(tuple(map(list, zip(*sessions))))
    yield pd.DataFrame(
        np.array(changes, dtype=object), columns=_CHANGE_COLUMNS, dtype=object
    )


def _merge_sessions(
    sessions: list[tuple], batch_spans: Iterable[list]
) -> list[tuple[str, tuple]]:
    """Merge one batch's spans into the sorted ``sessions`` in place and return the net changes."""
    added, removed = set(), set()
    for _, start, end, count in batch_spans:
        overlapping = slice(
            bisect_right(sessions, start, key=itemgetter(1)),
            bisect_left(sessions, end, key=itemgetter(0)),
        )
        starts, ends, counts = zip((start, end, count), *sessions[overlapping])
        merged = (min(starts), max(ends), sum(counts))
        removed.update(sessions[overlapping])
        added.add(merged)
        sessions[overlapping] = [merged]
    return [(RETRACT, session) for session in removed - added] + [
        (ADD, session) for session in added - removed
    ]
