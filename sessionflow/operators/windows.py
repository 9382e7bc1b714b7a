"""Event-time windows: a common aggregation API for session, tumbling and global windows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window, window_time
from pyspark.sql.types import CalendarIntervalType

from sessionflow.functions.times import floor_time, micros_between, shift
from sessionflow.operators.measures import Measures, finish, merges, partial_aggregates
from sessionflow.operators.sessions import (
    BOUND_COLUMNS,
    cell_spans,
    merge_spans,
    span_bounds,
)
from sessionflow.operators.watermarks import (
    STATE_CLOCK_COLUMN,
    epoch_ticks,
    to_state_clock,
    duration_to_ticks,
)


class Windowing(ABC):
    """Strategy for assigning each key's rows to event-time windows."""

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], time: str, measures: Measures
    ) -> DataFrame:
        """Return ``keys``, ``window_start``, ``window_end`` and ``measures`` per key and window.

        A window includes its start and excludes its end. A stream must have a
        :class:`~sessionflow.operators.watermarks.Watermark` attached. Each window is then emitted
        once, when the watermark reaches its end, and evicted from state. The result has its own
        state clock column, set to the window's last instant, so aggregations can be chained.
        """
        if not df.isStreaming:
            return finish(self._over_table(df, keys, time, measures), measures)
        if STATE_CLOCK_COLUMN not in df.columns:
            raise ValueError(
                "attach a Watermark to the stream, or its windows can never close"
            )
        window, bounds = self._on_stream(time)
        aggregated_df = df.groupBy(*keys, window.alias("_window")).agg(
            *bounds, *partial_aggregates(measures)
        )
        timestamped_df = aggregated_df.withColumn(
            STATE_CLOCK_COLUMN, window_time("_window")
        ).drop("_window")
        return finish(timestamped_df, measures)

    @abstractmethod
    def _over_table(
        self, df: DataFrame, keys: Sequence[str], time: str, measures: Measures
    ) -> DataFrame:
        """Return the keys, bounds and partial aggregates of each window in a batch DataFrame."""

    @abstractmethod
    def _on_stream(self, time: str) -> tuple[Column, list[Column]]:
        """Return the state clock window expression and the aggregates for its event-time bounds."""


@dataclass(frozen=True)
class Sessions(Windowing):
    """Session windows from the first event to the last plus ``gap``, split by inactivity >= ``gap``.

    On a stream, a row is merged into the sessions open at its state clock time. Attaching the
    watermark to a time later than its event time thus excludes it from sessions that ended in between.
    """

    gap: timedelta

    def __post_init__(self) -> None:
        if self.gap <= timedelta(0):
            raise ValueError(f"the session gap must be positive, not {self.gap}")

    def _over_table(self, df, keys, time, measures):
        return merge_spans(
            cell_spans(df, keys, time, self.gap, measures), keys, measures
        )

    def _on_stream(self, time):
        return _session_window_until(shift(time, self.gap)), span_bounds(time, self.gap)


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge batch or streaming spans with partial aggregates of ``measures`` into sessions.

    A stream must have a watermark attached to ``window_start``.
    """
    if not spans.isStreaming:
        return finish(merge_spans(spans, keys, measures), measures)
    bounds = F.min("window_start").alias("window_start"), F.max("window_end").alias(
        "window_end"
    )
    sessions = spans.groupBy(
        *keys, _session_window_until("window_end").alias("_window")
    )
    return finish(sessions.agg(*bounds, *merges(measures)).drop("_window"), measures)


def _session_window_until(end: Column | str) -> Column:
    """Build a session window from a row's state clock time to half a microsecond before ``end``."""
    gap_ticks = micros_between(STATE_CLOCK_COLUMN, to_state_clock(end)) - 1
    gap_duration = lit("1 microsecond").cast(CalendarIntervalType()) * gap_ticks
    return session_window(STATE_CLOCK_COLUMN, gap_duration)


@dataclass(frozen=True)
class Tumbling(Windowing):
    """Contiguous, non-overlapping windows of length ``size``, aligned to 1970-01-01 UTC."""

    size: timedelta

    def __post_init__(self) -> None:
        if self.size <= timedelta(0):
            raise ValueError(f"the window size must be positive, not {self.size}")

    def bounds(self, time: Column | str) -> list[Column]:
        """Return ``window_start`` and ``window_end`` of the window containing ``time``."""
        start = floor_time(time, self.size)
        return [
            start.alias("window_start"),
            shift(start, self.size).alias("window_end"),
        ]

    def _over_table(self, df, keys, time, measures):
        timestamped_df = df.filter(col(time).isNotNull())
        return timestamped_df.groupBy(*keys, *self.bounds(time)).agg(
            *partial_aggregates(measures)
        )

    def _on_stream(self, time):
        size_ticks = duration_to_ticks(self.size)
        window = F.window(
            STATE_CLOCK_COLUMN,
            f"{size_ticks} microseconds",
            startTime=f"{epoch_ticks() % size_ticks} microseconds",
        )
        return window, self.bounds(F.min(time))


@dataclass(frozen=True)
class AllTime(Windowing):
    """One global window per key, with null bounds. It never closes, so it is batch-only."""

    def _over_table(self, df, keys, time, measures):
        null_bounds = [
            lit(None).cast("timestamp_ltz").alias(name) for name in BOUND_COLUMNS
        ]
        return df.groupBy(*keys).agg(*null_bounds, *partial_aggregates(measures))

    def _on_stream(self, time):
        raise ValueError("a window over all time never closes on a stream")
