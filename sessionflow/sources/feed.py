"""The live feed: a directory of complete delivery batches from a recorder, read as one stream.

Deliveries, progress reports and the end-of-feed marker share one *envelope* schema. On ingestion,
each envelope is assigned an ``arrival_watermark``, the maximum watermark reported before its
batch. Lateness therefore depends only on the feed: it is the same for every consumer, regardless
of micro-batch size or restarts.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampType

from sessionflow.operators.lookup import with_max_before
from sessionflow.operators.watermarks import Watermark, max_watermark, min_watermark
from sessionflow.schemas import DELIVERY_SCHEMA, FEED_PROGRESS_SCHEMA, struct_of
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import create_empty_table

DELIVERED = "delivery"
PROGRESS = "progress"
END = "end"

ENVELOPE_SCHEMA = StructType(
    [
        *DELIVERY_SCHEMA,
        *(field for field in FEED_PROGRESS_SCHEMA if field.name != "batch_no"),
        *struct_of(kind=StringType(), arrival_watermark=TimestampType()),
    ]
)

# Each parcel directory is partitioned to separate the few control messages from the deliveries.
CHANNEL = "channel"
_DATA = "data"
_CONTROL = "control"

_END_OF_FEED_BATCH_NO = 2**63 - 1


def with_arrival_watermark(df: DataFrame, progress: DataFrame) -> DataFrame:
    """Add the maximum ``watermark_time`` in ``progress`` before each row's ``batch_no``, if any."""
    watermarks = progress.select(
        col("batch_no").alias("position"), unix_micros("watermark_time").alias("value")
    )
    enriched = with_max_before(df, "arrival_watermark", col("batch_no"), watermarks)
    return enriched.withColumn(
        "arrival_watermark", timestamp_micros("arrival_watermark")
    )


def with_closing_batch(
    df: DataFrame, output_col: str, time: Column, progress: DataFrame
) -> DataFrame:
    """Add the minimum ``batch_no`` in ``progress`` whose watermark has reached ``time``, if any."""
    # Inverting both time and batch order turns this min-at-or-after lookup into a max-before one.
    inverted_progress = progress.select(
        (-unix_micros("watermark_time")).alias("position"),
        bitwise_not("batch_no").alias("value"),
    )
    enriched = with_max_before(df, output_col, 1 - unix_micros(time), inverted_progress)
    return enriched.withColumn(output_col, bitwise_not(output_col))


def build_envelopes(
    spark: SparkSession,
    deliveries: DataFrame | None = None,
    progress: DataFrame | None = None,
    *,
    earlier_progress: DataFrame | None = None,
    end: bool = False,
) -> DataFrame:
    """Wrap ``deliveries`` and ``progress`` in envelopes with an ``arrival_watermark``.

    An end-of-feed marker is appended if ``end`` is set. The result has an extra ``channel``
    column and should be partitioned by it on write.
    """
    end_marker = (
        spark.range(1).select(lit(_END_OF_FEED_BATCH_NO).alias("batch_no"))
        if end
        else None
    )
    envelopes = create_empty_table(spark, ENVELOPE_SCHEMA).drop("arrival_watermark")
    for kind, df in {
        DELIVERED: deliveries,
        PROGRESS: progress,
        END: end_marker,
    }.items():
        if df is not None:
            envelopes = envelopes.unionByName(
                df.withColumn("kind", lit(kind)), allowMissingColumns=True
            )

    all_progress = create_empty_table(spark, FEED_PROGRESS_SCHEMA)
    for df in (earlier_progress, progress):
        if df is not None:
            all_progress = all_progress.unionByName(df)
    channel = when(col("kind") == DELIVERED, _DATA).otherwise(_CONTROL)
    return with_arrival_watermark(envelopes, all_progress).withColumn(CHANNEL, channel)


def extract_deliveries(envelopes: DataFrame) -> DataFrame:
    """Return the deliveries in ``envelopes``, with their ``arrival_watermark``."""
    return envelopes.filter(col("kind") == DELIVERED).select(
        *DELIVERY_SCHEMA.names, "arrival_watermark"
    )


def extract_progress(envelopes: DataFrame) -> DataFrame:
    """Return the progress reports in ``envelopes``."""
    return envelopes.filter(col("kind") == PROGRESS).select(*FEED_PROGRESS_SCHEMA.names)


class WatermarkAdvance(NamedTuple):
    """The feed's watermark before and after a micro-batch."""

    before: Column
    after: Column


def get_watermark_advance(envelopes: DataFrame) -> WatermarkAdvance:
    """Return the watermark before and after a micro-batch, defaulting to :func:`min_watermark`."""
    bounds = envelopes.agg(
        unix_micros(min_by("arrival_watermark", "batch_no")),
        unix_micros(F.max(greatest("arrival_watermark", "watermark_time"))),
    ).first()
    watermarks = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    return WatermarkAdvance(
        *(coalesce(watermark, min_watermark()) for watermark in watermarks)
    )


@dataclass(frozen=True)
class Feed:
    """A feed directory with many readers and one writer that appends batches in ascending order."""

    folder: Folder

    def deliver(
        self,
        deliveries: DataFrame | None = None,
        progress: DataFrame | None = None,
        *,
        end: bool = False,
    ) -> None:
        """Append complete batches and their progress reports; ``end`` marks the end of the feed.

        They are written to one parcel directory named after the first batch, so calls are
        idempotent.
        """
        envelopes = build_envelopes(
            self.folder.spark,
            deliveries,
            progress,
            earlier_progress=self.progress(),
            end=end,
        )
        (first_batch,) = envelopes.agg(F.min("batch_no")).first()
        if first_batch is not None and not self.parcel(first_batch).exists():
            with self.parcel(first_batch).appearing_whole() as staging_dir:
                envelopes.write.partitionBy(CHANNEL).parquet(staging_dir.path)

    def parcel(self, first_batch: int) -> Folder:
        """Return the parcel directory for ``first_batch``. Publish it with an atomic rename."""
        return self.folder.create() / f"parcel-{first_batch:09d}"

    def stream(self) -> DataFrame:
        """Read all envelopes as a stream. Each micro-batch consumes all pending parcels."""
        return self._stream("*")

    def deliveries(self) -> DataFrame:
        """Read the deliveries as a stream."""
        return extract_deliveries(self._stream(_DATA))

    def progress(self, since: int | None = None) -> DataFrame:
        """Read progress reports as a static DataFrame, covering at least batch ``since`` onward."""
        paths = (self._parcels() / f"{CHANNEL}={_CONTROL}").matches()
        first_batches = [
            int(path.split("/")[-2].removeprefix("parcel-")) for path in paths
        ]
        if start_candidates := [
            batch_no
            for batch_no in first_batches
            if since is not None and batch_no <= since
        ]:
            start_batch = max(start_candidates)
            paths = [
                path
                for path, batch_no in zip(paths, first_batches)
                if batch_no >= start_batch
            ]
        if not paths:
            return create_empty_table(self.folder.spark, FEED_PROGRESS_SCHEMA)
        return extract_progress(
            self.folder.spark.read.schema(ENVELOPE_SCHEMA).parquet(*paths)
        )

    def own_watermark(self, *, flush: bool = True) -> Watermark:
        """Return the feed's reported watermark. ``flush`` closes all windows when the feed ends."""
        should_flush = lit(flush) & (col("kind") == END)
        watermark = when(should_flush, max_watermark()).otherwise(col("watermark_time"))
        return Watermark(
            marks=self._stream(_CONTROL).select(watermark.alias("claim")).dropna()
        )

    def wait_for_end(self) -> Watermark:
        """Return a watermark that keeps windows open until the feed ends, so no point is late."""
        end_markers = self._stream(_CONTROL).filter(col("kind") == END)
        return Watermark(marks=end_markers.select(max_watermark().alias("claim")))

    def _stream(self, channel: str) -> DataFrame:
        channel_dirs = self._parcels() / f"{CHANNEL}={channel}"
        reader = self.folder.spark.readStream.schema(ENVELOPE_SCHEMA)
        return reader.parquet(channel_dirs.path, recursiveFileLookup=True)

    def _parcels(self) -> Folder:
        return self.folder / "parcel-*"
