"""Streaming sessionization jobs on the live feed."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from sessionflow.functions.panes import EARLY
from sessionflow.functions.times import (
    HOUR,
    MINUTE,
    timestamp_literal,
    last_instant,
    seconds_between,
    shift,
)
from sessionflow.functions.values import holds
from sessionflow.operators.counters import Counters
from sessionflow.operators.measures import count, total
from sessionflow.operators.sessions import BOUND_COLUMNS
from sessionflow.operators.watermarks import Watermark
from sessionflow.operators.windows import Sessions, Tumbling, sessionize_spans
from sessionflow.rides.lateness import is_late
from sessionflow.rides.points import (
    RIDE_KEY,
    RIDE_LOG,
    STATUS_LOG,
    TIME_COLUMN,
    has_status,
    ride_sessions,
    get_valid_points,
)
from sessionflow.schemas import DROPOFF, PICKUP, SESSION_GAP
from sessionflow.sources.feed import Feed
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import MicroBatchLog
from sessionflow.streaming.runner import (
    StreamJob,
    append_to_table,
    read_aggregation_state,
)


def start_live_summaries(
    feed: Feed, folder: Folder, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Emit each session's summary once and evict its state when the feed's watermark reaches its end.

    Late points are dropped and counted. A point that is behind the watermark but not late enters
    the state at the watermark instead of its event time. It therefore merges only with sessions
    that were open on its arrival, even if an earlier feed batch in the same micro-batch closed
    the others.
    """
    counters = Counters("live_summaries", dropped_points=is_late(gap))
    points = counters.watch(get_valid_points(feed.deliveries())).filter(~is_late(gap))
    watermarked = feed.own_watermark().attach(
        points, greatest(TIME_COLUMN, "arrival_watermark")
    )
    sessions = Sessions(gap).aggregate(
        watermarked, RIDE_KEY, TIME_COLUMN, RIDE_LOG.measures()
    )

    def read_open_sessions() -> DataFrame:
        state = read_aggregation_state(
            folder, sessions.select(*RIDE_KEY, *RIDE_LOG.measures()).schema
        )
        bounds = col("first")[TIME_COLUMN], shift(col("last")[TIME_COLUMN], gap)
        return RIDE_LOG.records(
            state.withColumns(dict(zip(BOUND_COLUMNS, bounds))), trigger=EARLY
        )

    job = append_to_table(RIDE_LOG.records(sessions), folder, counters=counters)
    return job._replace(open_windows=read_open_sessions)


def start_delayed_sessions(
    feed: Feed,
    folder: Folder,
    delay: timedelta = HOUR,
    clock_tolerance: timedelta = 10 * MINUTE,
    gap: timedelta = SESSION_GAP,
) -> StreamJob:
    """Count points per session on a feed with no source watermark, waiting ``delay`` for late data.

    A single fast clock would advance the watermark and make all other points late, so points
    more than ``clock_tolerance`` ahead of their ``publish_time`` are counted and filtered out first.
    Whether a point that arrives after the delay is dropped depends on the micro-batch size.
    """
    is_future_dated = col(TIME_COLUMN) > shift("publish_time", clock_tolerance)
    counters = Counters("delayed_sessions", points_set_aside=is_future_dated)
    points = counters.watch(get_valid_points(feed.deliveries())).filter(
        ~is_future_dated
    )
    watermarked = replace(feed.wait_for_end(), delay=delay).attach(points, TIME_COLUMN)
    sessions = ride_sessions(watermarked, {"count": count()}, gap).select(
        *RIDE_KEY, *BOUND_COLUMNS, "count"
    )
    return append_to_table(sessions, folder, counters=counters)


def start_distinct_sessions(
    feed: Feed,
    folder: Folder,
    lateness: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamJob:
    """Count points per session after deduplicating by ride, point index and event time.

    Sessions are appended when the feed ends. If ``lateness`` is set, points further behind the
    feed's watermark are dropped, and a session is appended as soon as no point can extend it.
    Spark then evicts expired points from the deduplication state, which is otherwise unbounded.
    """
    points = get_valid_points(feed.deliveries())
    watermark = feed.wait_for_end()
    if lateness is not None:
        points = points.filter(
            ~holds(shift(TIME_COLUMN, lateness) < col("arrival_watermark"))
        )
        watermark = feed.own_watermark().held_back(lateness)
    point_keys = points.select(*RIDE_KEY, "point_idx", TIME_COLUMN)
    deduplicated = watermark.attach_distinct(
        point_keys, TIME_COLUMN, forget=lateness is not None
    )
    duration = seconds_between("window_start", "last_time").alias("duration")
    sessions = ride_sessions(deduplicated, {"count": count()}, gap)
    return append_to_table(
        sessions.select(*RIDE_KEY, *BOUND_COLUMNS, "count", duration), folder
    )


def start_hourly_totals(
    feed: Feed,
    folder: Folder,
    watermark: Watermark | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamJob:
    """Aggregate closed sessions by the UTC hour of their last instant, within the same query.

    By default this waits for the end of the feed, so that nothing is dropped as late. For an
    unbounded feed, pass ``feed.own_watermark()`` or a delay-based ``watermark``.
    """
    points = (watermark or feed.wait_for_end()).attach(
        get_valid_points(feed.deliveries()), TIME_COLUMN
    )
    sessions = ride_sessions(points, STATUS_LOG.measures(), gap)
    closed_sessions = sessions.withColumn("closed_at", last_instant("window_end"))
    is_complete = has_status(PICKUP, col("first")) & has_status(DROPOFF, col("last"))
    measures = {
        "sessions": count(),
        "points": total("count"),
        "complete_sessions": count(is_complete),
        "total_duration": total(seconds_between("window_start", "last_time")),
    }
    hourly = Tumbling(HOUR).aggregate(closed_sessions, [], "closed_at", measures)
    return append_to_table(
        hourly.select(hourly.window_start.alias("hour_start"), *measures), folder
    )


def start_from_history(
    feed: Feed,
    folder: Folder,
    history: DataFrame,
    handover: datetime,
    watermark: Watermark | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamJob:
    """Backfill sessions from ``history`` in a batch run, then continue them from the feed.

    Deliveries published before ``handover`` are read from ``history`` and all others from the
    feed, so the two may overlap. The stored sessions bootstrap Spark's state in the first
    micro-batch, where streamed points extend or merge them. See :func:`start_hourly_totals`
    for ``watermark``.
    """
    is_history = col("publish_time") < timestamp_literal(handover)
    measures = {
        "history_points": count(is_history),
        "stream_points": count(~is_history),
    }
    backfill = Sessions(gap).aggregate(
        get_valid_points(history.filter(is_history)), RIDE_KEY, TIME_COLUMN, measures
    )
    history_log = MicroBatchLog(folder / "history", backfill.schema)
    history_log.append(0, backfill)

    live_points = get_valid_points(feed.deliveries().filter(~is_history))
    point_spans = live_points.select(
        *RIDE_KEY, TIME_COLUMN, shift(TIME_COLUMN, gap), lit(0), lit(1)
    )
    spans = history_log.stream_at(0).union(point_spans)
    watermarked = (watermark or feed.wait_for_end()).attach(spans, "window_start")
    return append_to_table(sessionize_spans(watermarked, RIDE_KEY, measures), folder)
