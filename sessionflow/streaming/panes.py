"""Window triggers: early, on-time and late by the feed's watermark, and by processing time.

Counts use Spark's stateful aggregation, which pre-aggregates hot keys before the shuffle. Spark
fires each window exactly once, so a job that fires more often gives each pane its own state key.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    current_timestamp,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from sessionflow.functions.panes import EARLY, LATE, ON_TIME
from sessionflow.functions.times import HOUR, MINUTE, SECOND, micros, shift
from sessionflow.functions.values import holds
from sessionflow.operators.measures import count, highest
from sessionflow.operators.windows import Tumbling
from sessionflow.rides.points import (
    RIDE_KEY,
    TIME_COLUMN,
    assign_event_time,
    get_valid_points,
)
from sessionflow.schemas import SUMMARY_SCHEMA, struct_of
from sessionflow.sources.feed import (
    PROGRESS,
    Feed,
    get_watermark_advance,
    with_closing_batch,
)
from sessionflow.sources.storage import Folder, cached
from sessionflow.sources.tables import MicroBatchLog
from sessionflow.streaming.runner import StreamJob, start_foreach_batch, start

PROGRESS_PANE_SCHEMA = StructType(
    [*struct_of(pane_no=LongType(), emitted_at=TimestampType()), *SUMMARY_SCHEMA]
)

_WINDOW_KEY_SCHEMA = struct_of(ride_id=StringType(), window_start=TimestampType())


def start_on_time_counts(
    feed: Feed, folder: Folder, size: timedelta = MINUTE
) -> StreamJob:
    """Emit each ride's count per window once, when the feed's watermark reaches the window's end.

    ``fired_batch`` is the feed batch that reported this watermark. Points that arrive after it are
    dropped, and a window that no watermark reaches is not emitted, even when the feed ends.
    """
    windows = Tumbling(size)
    _, window_end = windows.bounds(TIME_COLUMN)
    points = get_valid_points(feed.deliveries()).filter(
        ~holds(window_end <= col("arrival_watermark"))
    )
    watermarked = feed.own_watermark(flush=False).attach(points, TIME_COLUMN)
    closed = windows.aggregate(
        watermarked,
        RIDE_KEY,
        TIME_COLUMN,
        {"count": count(), "heard": highest("batch_no")},
    )
    fields = struct_of(
        window_end=TimestampType(), count=LongType(), fired_batch=LongType()
    )
    output = MicroBatchLog(
        folder / "output", StructType([*_WINDOW_KEY_SCHEMA, *fields])
    )

    def write_counts(counts: DataFrame, batch_id: int) -> None:
        with cached(counts):
            progress = feed.progress(since=counts.agg(F.min("heard")).first()[0])
            fired = with_closing_batch(
                counts, "fired_batch", col("window_end"), progress
            )
            output.append(batch_id, fired)

    return StreamJob(start_foreach_batch(closed, folder, write_counts), output.read)


def start_discarding_panes(
    feed: Feed, folder: Folder, size: timedelta = MINUTE, lateness: timedelta = HOUR
) -> StreamJob:
    """Emit an on-time pane per ride and window, and a late pane per feed batch within ``lateness``.

    A pane counts only its own points and is evicted from state when it fires. A late pane fires
    once the watermark passes the window that contains its batch's arrival watermark.
    """
    windows = Tumbling(size)
    arrival_watermark = col("arrival_watermark")
    window_start, window_end = windows.bounds(TIME_COLUMN)
    points = get_valid_points(feed.deliveries()).filter(
        ~holds(shift(window_end, lateness) <= arrival_watermark)
    )
    keyed = points.select(
        *RIDE_KEY,
        window_start.alias("opens"),
        when(window_end <= arrival_watermark, col("batch_no")).alias("late_batch"),
        greatest(TIME_COLUMN, arrival_watermark).alias("due"),
    )
    watermarked = feed.own_watermark().attach(keyed, "due")
    closed = windows.aggregate(
        watermarked, [*RIDE_KEY, "opens", "late_batch"], "due", {"count": count()}
    )
    fired = closed.select(
        *RIDE_KEY, closed.opens.alias("window_start"), "late_batch", "count"
    )
    fields = struct_of(pane_index=LongType(), trigger=StringType(), count=LongType())
    output = MicroBatchLog(
        folder / "output", StructType([*_WINDOW_KEY_SCHEMA, *fields])
    )
    is_late = col("late_batch").isNotNull()
    by_arrival = Window.partitionBy(*_WINDOW_KEY_SCHEMA.names).orderBy(
        asc_nulls_first("late_batch")
    )

    def write_indexed_panes(panes: DataFrame, batch_id: int) -> None:
        """Assign each pane its index within its window and write it.

        Only late panes have predecessors, so Parquet statistics can skip all output before the
        earliest window with a late pane.
        """
        with cached(panes):
            (min_late_start,) = panes.agg(
                F.min(when(is_late, unix_micros("window_start")))
            ).first()
            is_recent = col("window_start") >= timestamp_micros(
                lit(min_late_start).cast("long")
            )
            prior_panes = (
                output.before(batch_id)
                .filter(is_recent)
                .groupBy(*_WINDOW_KEY_SCHEMA.names)
            )
            joined = panes.join(
                prior_panes.agg(F.count("*").alias("earlier")),
                _WINDOW_KEY_SCHEMA.names,
                "left",
            )
            pane_index = zeroifnull("earlier") + row_number().over(by_arrival) - 1
            trigger = when(is_late, LATE).otherwise(ON_TIME)
            output.append(
                batch_id,
                joined.withColumns({"pane_index": pane_index, "trigger": trigger}),
            )

    return StreamJob(
        start_foreach_batch(fired, folder, write_indexed_panes), output.read
    )


def start_accumulating_panes(
    feed: Feed, folder: Folder, size: timedelta = HOUR
) -> StreamJob:
    """Fire a ride's window after each feed batch that adds to it, and when the watermark closes it.

    Pane counts are cumulative and late points are never dropped, so the state store keeps every
    count. A micro-batch reads back earlier panes only for the windows that it closes.
    """
    fields = struct_of(
        batch_no=LongType(), trigger=StringType(), count=LongType(), ends=LongType()
    )
    output = MicroBatchLog(
        folder / "output", StructType([*_WINDOW_KEY_SCHEMA, *fields]), ["ends"]
    )
    window_end = shift("window_start", size)
    batch_no = col("batch_no")
    closing_batch = col("closing_batch")
    trigger = (
        when(col("closed_before") | (batch_no > closing_batch), LATE)
        .when(batch_no == closing_batch, ON_TIME)
        .otherwise(EARLY)
    )

    def write_panes(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            old_watermark, new_watermark = get_watermark_advance(updates)
            ride_counts = updates.dropna(subset=list(RIDE_KEY)).select(
                *_WINDOW_KEY_SCHEMA.names, batch_no, "count"
            )
            signed_count = when(batch_no.isNull(), col("count")).otherwise(
                -col("count")
            )
            baselines = ride_counts.groupBy(*_WINDOW_KEY_SCHEMA.names).agg(
                F.sum(signed_count).alias("count")
            )
            closes_now = col("ends").between(
                unix_micros(old_watermark) + 1, unix_micros(new_watermark)
            )
            prior_counts = baselines.union(
                output.before(batch_id).filter(closes_now).select(baselines.columns)
            )
            prior_totals = prior_counts.groupBy(*_WINDOW_KEY_SCHEMA.names).agg(
                F.max("count").alias("count")
            )

            counts = ride_counts.dropna().unionByName(
                prior_totals, allowMissingColumns=True
            )
            counts = counts.filter(col("count") > 0)
            counts = with_closing_batch(counts, "closing_batch", window_end, updates)
            panes = _accumulate(
                counts.withColumn("closed_before", window_end <= old_watermark)
            )
            output.append(
                batch_id,
                panes.withColumns(
                    {"trigger": trigger, "ends": unix_micros(window_end)}
                ),
            )

    query = start_foreach_batch(
        _running_counts(feed, size), folder, write_panes, "update"
    )
    return StreamJob(query, lambda: output.read().drop("ends"))


def _running_counts(feed: Feed, size: timedelta) -> DataFrame:
    """Count each window's points per feed batch and in total.

    Totals have a null ``batch_no``. Progress reports have a null ``ride_id``.
    """
    window_start, _ = Tumbling(size).bounds(TIME_COLUMN)
    is_progress = col("kind") == PROGRESS
    is_point = col("ride_id").isNotNull() & col(TIME_COLUMN).isNotNull()
    batch_keys = when(is_progress, array("batch_no")).when(
        is_point, array("batch_no", lit(None))
    )
    watermarks = (
        F.max(name).alias(name) for name in ("arrival_watermark", "watermark_time")
    )
    exploded = assign_event_time(feed.stream()).withColumn(
        "batch_no", explode(batch_keys)
    )
    panes = exploded.groupBy(*RIDE_KEY, window_start, "batch_no")
    return panes.agg(F.count("*").alias("count"), *watermarks)


def _accumulate(counts: DataFrame) -> DataFrame:
    """Compute cumulative counts at each feed batch and at the closing batch.

    An input row with a null ``batch_no`` holds the total from all earlier micro-batches.
    """
    batch_no = col("batch_no")
    closing_batch = col("closing_batch")
    by_batch = Window.partitionBy(*_WINDOW_KEY_SCHEMA.names).orderBy(
        batch_no.asc_nulls_first()
    )
    cumulative = counts.withColumns(
        {
            "count": F.sum("count").over(by_batch),
            "next_batch": lead(batch_no).over(by_batch),
        }
    )
    closes_before_next = ~holds(
        col("closed_before") | (batch_no >= closing_batch)
    ) & ~holds(col("next_batch") <= closing_batch)
    firing_batches = explode(array(batch_no, when(closes_before_next, closing_batch)))
    return cumulative.withColumn("batch_no", firing_batches).filter(
        batch_no.isNotNull()
    )


def start_progress_panes(
    read_open_sessions: Callable[[], DataFrame],
    folder: Folder,
    interval: timedelta = 30 * SECOND,
) -> StreamJob:
    """Append a pane of the open sessions immediately and then every processing-time ``interval``.

    ``read_open_sessions`` is the ``open_windows`` function of a live summary job, which reads that
    job's state. That job runs independently, and panes are emitted even while the feed is idle.
    """
    output = MicroBatchLog(folder / "output", PROGRESS_PANE_SCHEMA)

    def write_snapshot(_: DataFrame, pane_no: int) -> None:
        pane_columns = {
            "pane_no": lit(pane_no).cast("long"),
            "emitted_at": current_timestamp(),
        }
        output.append(pane_no, read_open_sessions().withColumns(pane_columns))

    ticks = (
        folder.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = ticks.writeStream.trigger(
        processingTime=f"{micros(interval)} microseconds"
    )
    query = start(
        folder.spark, writer.foreachBatch(write_snapshot), folder / "checkpoint"
    )
    return StreamJob(query, output.read)
