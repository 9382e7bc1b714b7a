"""Late-data routing and deduplication for the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, min_by, struct, when
from pyspark.sql.types import DoubleType, LongType, TimestampType

from sessionflow.functions.times import (
    MINUTE,
    floor_time,
    micros,
    seconds_between,
    shift,
)
from sessionflow.functions.values import finite_or_null
from sessionflow.rides.lateness import is_late
from sessionflow.rides.points import TIME_COLUMN, assign_event_time, get_valid_points
from sessionflow.schemas import DELIVERY_SCHEMA, SESSION_GAP, struct_of
from sessionflow.sources.feed import Feed
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import MicroBatchLog
from sessionflow.streaming.runner import (
    StreamJob,
    append_stateful,
    append_to_table,
    start_foreach_batch,
)

MAIN_OUTPUT, LATE_OUTPUT = "main", "late"

_REVENUE_SCHEMA = struct_of(
    period=TimestampType(), messages=LongType(), amount=DoubleType()
)


def start_late_routing(
    feed: Feed, folder: Folder, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Route on-time points to ``output/route=main`` and late points to ``output/route=late``.

    A single sink writes both partitions, so each point is always in exactly one of them.
    """
    late_seconds = seconds_between(shift(TIME_COLUMN, gap), "arrival_watermark")
    routed = get_valid_points(feed.deliveries()).withColumns(
        {
            "late_seconds": when(is_late(gap), late_seconds),
            "route": when(is_late(gap), LATE_OUTPUT).otherwise(MAIN_OUTPUT),
        }
    )
    return append_to_table(routed, folder, "route")


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, keeping the lowest ``batch_no``, as an update-mode stream.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. The state store holds
    one row per message, so redeliveries of any age are detected, and a micro-batch looks up only
    its own messages.
    """
    # The micro-batch timestamp is checkpointed, so it stays the same on a retry.
    batch_timestamp = current_timestamp()
    first_delivery = min_by(
        struct(*deliveries.drop("message_id").columns), "batch_no"
    ).alias("first")
    by_message = deliveries.withColumn("seen", batch_timestamp).groupBy("message_id")
    seen_messages = by_message.agg(first_delivery, F.min("seen").alias("first_seen"))
    return seen_messages.filter(col("first_seen") == batch_timestamp).select(
        "message_id", "first.*"
    )


def start_deduplication(feed: Feed, folder: Folder) -> StreamJob:
    """Deduplicate the at-least-once feed into a table with one row per message."""
    output = MicroBatchLog(folder / "output", DELIVERY_SCHEMA)
    deduped = deduplicate_deliveries(feed.deliveries().select(*DELIVERY_SCHEMA.names))
    query = start_foreach_batch(
        deduped,
        folder,
        lambda df, batch_id: append_stateful(output, batch_id, df),
        "update",
    )
    return StreamJob(query, output.read)


def start_revenue_rate(feed: Feed, folder: Folder, minutes: int = 5) -> StreamJob:
    """Compute fleet revenue per minute over windows of length ``minutes`` that slide every minute.

    Each new message is added to the total for its event-time minute, however late it is. Windows
    are built from these few totals, which avoids replicating every message into each of its windows.
    """
    revenue_log = MicroBatchLog(folder / "output", _REVENUE_SCHEMA)

    def write_minute_totals(batch_df: DataFrame, batch_id: int) -> None:
        by_minute = batch_df.dropna().groupBy(
            floor_time(TIME_COLUMN, MINUTE).alias("period")
        )
        minute_totals = by_minute.agg(
            count("*").alias("messages"), F.sum("amount").alias("amount")
        )
        append_stateful(revenue_log, batch_id, minute_totals)

    def read_rates() -> DataFrame:
        window = F.window(
            "period", f"{micros(minutes * MINUTE)} microseconds", "1 minute"
        )
        totals = (
            revenue_log.read()
            .groupBy(window)
            .agg(F.sum("messages"), F.sum("amount") / minutes)
        )
        flattened = totals.toDF("window", "messages", "rate").select(
            "window.*", "messages", "rate"
        )
        return flattened.toDF(
            "window_start", "window_end", "messages", "revenue_per_minute"
        )

    amount = finite_or_null(col("meter_increment")).alias("amount")
    charges = assign_event_time(feed.deliveries()).select(
        "message_id", "batch_no", TIME_COLUMN, amount
    )
    return StreamJob(
        start_foreach_batch(
            deduplicate_deliveries(charges), folder, write_minute_totals, "update"
        ),
        read_rates,
    )
