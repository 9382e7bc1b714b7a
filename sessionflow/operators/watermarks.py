"""Watermarks that determine when Spark finalizes a streaming window.

Stateful operators use a *state clock*, an offset and scaled event time, for two reasons:

* Its epoch is long before year 0. Spark's watermark starts at 1970, and would silently drop rows
  from a device whose clock was reset to that date or earlier.
* It has two ticks per microsecond. Spark merges adjacent sessions, whereas windows here are
  end-exclusive; ending a session half a microsecond early gives exactly those semantics.
"""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, timestamp_micros, unix_micros
from pyspark.sql.types import ArrayType

from sessionflow.functions.times import (
    DAY,
    MICROSECOND,
    timestamp_literal,
    micros,
    shift,
)
from sessionflow.functions.values import integer_divide

STATE_CLOCK_COLUMN = "_state_clock"
TICKS_PER_MICROSECOND = 2

_STATE_CLOCK_OFFSET = 2_000 * 366 * DAY
_UNBOUNDED_DURATION = 20_000 * 366 * DAY


def min_watermark() -> Column:
    """Return a watermark early enough to close no window."""
    return shift(timestamp_literal(datetime.min), -10 * 366 * DAY)


def max_watermark() -> Column:
    """Return a watermark late enough to close every window."""
    return shift(timestamp_literal(datetime.max), 100 * 366 * DAY)


def duration_to_ticks(duration: timedelta) -> int:
    """Convert ``duration`` to state clock ticks."""
    return micros(duration) * TICKS_PER_MICROSECOND


def epoch_ticks() -> int:
    """Return the Unix epoch (1970-01-01 UTC) in state clock ticks."""
    return duration_to_ticks(_STATE_CLOCK_OFFSET)


def to_state_clock(time: Column | str) -> Column:
    """Convert the event time ``time`` to a state clock timestamp."""
    return timestamp_micros(unix_micros(time) * TICKS_PER_MICROSECOND + epoch_ticks())


def from_state_clock(ticks: Column) -> Column:
    """Convert state clock ``ticks`` back to an event timestamp."""
    return timestamp_micros(
        integer_divide(ticks - epoch_ticks(), TICKS_PER_MICROSECOND)
    )


@dataclass(frozen=True)
class Watermark:
    """Watermark strategy for a stream. If both fields are set, the later watermark applies.

    ``delay`` is how far the watermark lags the latest event, for sources that do not report their
    own progress. ``marks`` is a stream of progress markers with one timestamp column, each asserting
    that no earlier event will arrive; :func:`max_watermark` signals the end of the input.

    A query that uses marks needs ``spark.sql.streaming.multipleWatermarkPolicy=max``, which
    :func:`sessionflow.streaming.runner.start` sets.
    """

    delay: timedelta | None = None
    marks: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.delay is None and self.marks is None:
            raise ValueError("without a delay or marks no window would ever close")

    def attach(self, df: DataFrame, time: Column | str) -> DataFrame:
        """Add the watermarked state clock column, derived from ``time``, for streaming windows."""
        return self._attach(df, to_state_clock(time))

    def attach_distinct(
        self, df: DataFrame, time: str, *, forget: bool = True
    ) -> DataFrame:
        """Like :meth:`attach`, but also deduplicate each row until the watermark has passed it.

        State eviction scans all deduplication state in every micro-batch. If the watermark only
        advances at end of input, disable ``forget`` to retain the state and skip that scan.
        """
        # Spark also drops rows exactly at the watermark, so shift them by half a microsecond of event time.
        state_clock = shift(to_state_clock(time), MICROSECOND)
        if forget:
            return self._attach(df, state_clock).dropDuplicates()
        return self._attach(df.dropDuplicates(), state_clock)

    def attach_for_timers(self, df: DataFrame) -> DataFrame:
        """Let the marks fire a stateful function's timers without treating any row as late.

        Timers need a watermarked column, but not its values. The function gets it as untyped nulls,
        which are never late and are the cheapest to convert to pandas for each key.
        """
        watermarked_df = self.attach(df, timestamp_literal(datetime.max))
        watermark_metadata = watermarked_df.schema[STATE_CLOCK_COLUMN].metadata
        return watermarked_df.select(
            *df.columns,
            lit(None).alias(STATE_CLOCK_COLUMN, metadata=watermark_metadata),
        )

    def held_back(self, lateness: timedelta) -> "Watermark":
        """Return a copy with the marks shifted earlier by the allowed ``lateness``."""
        (mark_col,) = self.marks.columns
        return replace(
            self, marks=self.marks.withColumn(mark_col, shift(mark_col, -lateness))
        )

    def _attach(self, df: DataFrame, state_clock: Column) -> DataFrame:
        delay = _UNBOUNDED_DURATION if self.delay is None else self.delay
        watermarked_df = df.withColumn(STATE_CLOCK_COLUMN, state_clock).withWatermark(
            STATE_CLOCK_COLUMN, f"{duration_to_ticks(delay)} microseconds"
        )
        if self.marks is None:
            return watermarked_df

        (mark_col,) = self.marks.columns
        marks = self.marks.select(to_state_clock(mark_col).alias(STATE_CLOCK_COLUMN))
        watermarked_marks = marks.withWatermark(STATE_CLOCK_COLUMN, "0 seconds")

        # Marks advance the watermark and are then filtered out. Catalyst would drop them too early,
        # as it pushes any predicate that does not use the watermark column below the watermark. So
        # both this filter and the nulls that downstream filters see are derived from that column.
        empty_array = array().cast(
            ArrayType(watermarked_df.drop(STATE_CLOCK_COLUMN).schema.toNullable())
        )
        padded_marks = watermarked_marks.select(
            get(empty_array, F.hash(STATE_CLOCK_COLUMN)).alias("row"),
            STATE_CLOCK_COLUMN,
        )
        filtered_marks = padded_marks.select("row.*", STATE_CLOCK_COLUMN).where(
            unix_micros(STATE_CLOCK_COLUMN) < 0
        )
        return watermarked_df.unionByName(filtered_marks)
