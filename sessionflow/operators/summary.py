"""Window summaries: the time and status of the first and last events, and the event count."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import TimestampNTZType

from sessionflow.functions.panes import ON_TIME
from sessionflow.functions.times import (
    UTC_OFFSET,
    format_iso_offset,
    format_rfc3339,
    from_utc_ntz,
    seconds_between,
    extract_utc_offset,
)
from sessionflow.operators.barriers import evaluate_once
from sessionflow.operators.measures import (
    Measure,
    Measures,
    count,
    earliest_measure,
    latest,
)
from sessionflow.operators.sessions import BOUND_COLUMNS
from sessionflow.operators.windows import Windowing


@dataclass(frozen=True)
class EventLog:
    """Column mapping for an event log. A timezone-naive ``time`` is interpreted as UTC.

    For both the first and last event of a window, timestamp ties go to the highest ``tie_break``
    columns, then the highest status, then the highest ``time_text``. That optional column holds the
    sender's original timestamp string, and supplies the UTC offset used in the output. It must be
    parseable, except where the ``repaired`` column marks the timestamp as imputed.
    """

    keys: Sequence[str]
    time: str
    status: str
    tie_break: Sequence[str] = ()
    time_text: str | None = None
    repaired: str | None = None

    def measures(self) -> dict[str, Measure]:
        """Return the ``first``, ``last`` and ``count`` measures that the summary is derived from."""
        fields = [
            *self.tie_break,
            self.status,
            *filter(None, [self.time_text, self.repaired]),
        ]
        return {
            "first": earliest_measure(self.time, *fields),
            "last": latest(self.time, *fields),
            "count": count(),
        }

    def statistics(self) -> list[Column]:
        """Derive ``init_status``, ``end_status``, ``count`` and ``duration`` from the measures."""
        first, last = col("first"), col("last")
        return [
            first[self.status].alias("init_status"),
            last[self.status].alias("end_status"),
            col("count"),
            seconds_between(first[self.time], last[self.time]).alias("duration"),
        ]

    def with_written_times(self, windows: DataFrame) -> DataFrame:
        """Add ``min_timestamp`` and ``max_timestamp``, each formatted in its sender's UTC offset."""
        boundary_events = {"min_timestamp": col("first"), "max_timestamp": col("last")}
        offsets = struct(
            *(
                self._offset(event).alias(name)
                for name, event in boundary_events.items()
            )
        )
        formatted = {
            name: format_iso_offset(event[self.time], col("_offsets")[name])
            for name, event in boundary_events.items()
        }
        return (
            evaluate_once(windows, "_offsets", offsets)
            .withColumns(formatted)
            .drop("_offsets")
        )

    def records(
        self,
        windows: DataFrame,
        trigger: Column | str = ON_TIME,
        extra: Iterable[str] = (),
    ) -> DataFrame:
        """Build output records from window bounds and :meth:`measures`, with string timestamps."""
        return self.with_written_times(windows).select(
            *self.keys,
            "min_timestamp",
            "max_timestamp",
            *self.statistics(),
            *(format_rfc3339(bound).alias(bound) for bound in BOUND_COLUMNS),
            lit(trigger).alias("trigger"),
            *extra,
        )

    def _offset(self, event: Column) -> Column:
        if not self.time_text:
            return lit(UTC_OFFSET)
        is_repaired = event[self.repaired] if self.repaired else lit(False)
        return when(is_repaired, UTC_OFFSET).otherwise(
            extract_utc_offset(event[self.time_text])
        )


def summarize(
    events: DataFrame,
    event_log: EventLog,
    windowing: Windowing,
    *,
    window_time: str | None = None,
    extra: Measures | None = None,
) -> DataFrame:
    """Return each window's keys, bounds, ``init_status``, ``end_status``, ``count`` and ``duration``.

    Windows are assigned by ``window_time`` if it is given, while the statistics always use
    ``event_log.time``. ``extra`` adds custom measures as additional columns.
    """
    windows = _aggregate(events, event_log, windowing, window_time, extra or {})
    return windows.select(
        *event_log.keys, *BOUND_COLUMNS, *event_log.statistics(), *(extra or {})
    )


def summary_records(
    events: DataFrame,
    event_log: EventLog,
    windowing: Windowing,
    *,
    window_time: str | None = None,
    extra: Measures | None = None,
) -> DataFrame:
    """Like :func:`summarize`, but in the output format of :meth:`EventLog.records`."""
    windows = _aggregate(events, event_log, windowing, window_time, extra or {})
    return event_log.records(windows, extra=extra or ())


def _aggregate(
    events: DataFrame,
    event_log: EventLog,
    windowing: Windowing,
    window_time: str | None,
    extra: Measures,
) -> DataFrame:
    base_measures = event_log.measures()
    if conflicts := sorted(
        extra.keys() & {*base_measures, *event_log.keys, *BOUND_COLUMNS}
    ):
        raise ValueError(f"the summary already uses the names {conflicts}")
    for time_col in {event_log.time, window_time or event_log.time}:
        if events.schema[time_col].dataType == TimestampNTZType():
            events = events.withColumn(time_col, from_utc_ntz(col(time_col)))
    return windowing.aggregate(
        events,
        event_log.keys,
        window_time or event_log.time,
        {**base_measures, **extra},
    )
