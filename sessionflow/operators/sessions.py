"""Batch sessionization: per key, inactivity of ``gap`` or more starts a new session.

Both ``session_window`` and a ``lag`` over the key send all of a key's rows to one task. Here rows
are pre-aggregated per key and *cell*, an epoch-aligned time bucket as long as the gap. A cell is
too short to contain a full gap, so its rows share one session, and sessions are built from cells.
A task's input per key is therefore bounded by the time range, not by the row count: at a gap of
eight minutes, 180 cells for each day on which the key is active.

A *span* is a row with ``window_start`` and ``window_end``: its first timestamp, and its last plus
the gap. Overlapping spans of a key belong to the same session; merely adjacent spans do not.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sessionflow.functions.times import floor_time, shift
from sessionflow.operators.measures import Measures, count, merges, partial_aggregates
from sessionflow.operators.salting import salted_join

CELL_COLUMN = "_cell"
BOUND_COLUMNS = ("window_start", "window_end")


def span_bounds(time: str, gap: timedelta) -> list[Column]:
    """Return the aggregates that compute a group's ``window_start`` and ``window_end``."""
    return [
        F.min(time).alias("window_start"),
        shift(F.max(time), gap).alias("window_end"),
    ]


def with_cell(rows: DataFrame, time: str, gap: timedelta) -> DataFrame:
    """Add each row's cell. Rows with a null timestamp belong to no session and are dropped."""
    if gap <= timedelta(0):
        raise ValueError(f"the session gap must be positive, not {gap}")
    return rows.filter(col(time).isNotNull()).withColumn(
        CELL_COLUMN, floor_time(time, gap)
    )


def cell_spans(
    rows: DataFrame, keys: Sequence[str], time: str, gap: timedelta, measures: Measures
) -> DataFrame:
    """Reduce ``rows`` to one span per key and cell, with partial aggregates for ``measures``."""
    cells = with_cell(rows, time, gap).groupBy(*keys, CELL_COLUMN)
    return cells.agg(*span_bounds(time, gap), *partial_aggregates(measures))


def with_session_number(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``session_no``, which numbers each key's sessions from 1 in time order."""
    window = Window.partitionBy(*keys).orderBy("window_start")
    prev_max_end = F.max("window_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(col("window_start") < prev_max_end, 0).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.withColumn("session_no", new_session_flag).withColumn(
        "session_no", F.sum("session_no").over(running_window)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Merge overlapping spans and their partial aggregates. The result can be merged again."""
    return (
        with_session_number(spans, keys)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            *merges(measures),
        )
        .drop("session_no")
    )


def with_session_totals(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Annotate each span with its session's ``session_no``, bounds and sums of ``sum_cols``."""
    window = Window.partitionBy(*keys, "session_no")
    return with_session_number(spans, keys).withColumns(
        {
            "window_start": F.min("window_start").over(window),
            "window_end": F.max("window_end").over(window),
            **{name: F.sum(name).over(window) for name in sum_cols},
        }
    )


def tag_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    size: str | None = None,
) -> DataFrame:
    """Add ``session_no``, ``window_start`` and ``window_end`` to rows with a non-null key and time.

    ``size`` names an optional output column for the session's row count. Rows are joined to their
    session on key and cell, which distributes a hot key across its cells. If a single cell is also
    skewed, for example because of a stuck clock, it is salted.
    """
    totals = {size: count()} if size else {}
    cells = cell_spans(rows, keys, time, gap, {"_rows": count(), **totals})
    sessions = with_session_totals(cells, keys, list(totals))
    sessionized = salted_join(
        with_cell(rows, time, gap), sessions, [*keys, CELL_COLUMN], "_rows"
    )
    return sessionized.select(*rows.columns, "session_no", *BOUND_COLUMNS, *totals)
