"""Helpers that start streaming queries with the Spark settings their results depend on."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sessionflow.operators.counters import Counters
from sessionflow.schemas import struct_of
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import MicroBatchLog, create_empty_table
from sessionflow.streaming.totals import StreamTotals

REQUIRED_SETTINGS = {
    # Let a source's watermark markers advance the watermark even though its data rows do not.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    # Detect late rows using the previous micro-batch's watermark. This allows chained aggregations
    # and makes it safe to read a chunk's watermark markers just before its deliveries.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
    # Emit windows when the watermark advances, even if no more input follows.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge a hot key's rows into sessions within each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Applied unless already set on the session.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Extra defaults for checkpoints on local disk, where Spark's default spawns a process per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already writes its own checksums.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.1

_query_start_lock = Lock()


class StreamJob(NamedTuple):
    """A running query and a function that reads its output so far.

    Some jobs also have ``counters``, and a function that reads their ``open_windows``.
    """

    query: StreamingQuery
    result: Callable[[], DataFrame]
    counters: StreamTotals | None = None
    open_windows: Callable[[], DataFrame] | None = None


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: Folder,
    totals: StreamTotals | None = None,
) -> StreamingQuery:
    """Start or resume ``writer`` with query-specific settings, then restore the session's config."""
    if totals:
        spark.streams.addListener(totals)
        writer = writer.queryName(totals.query_name)
    defaults = DEFAULT_SETTINGS
    if checkpoint.is_local():
        # State partitions are not coalesced at run time, so 200 only add overhead on one machine.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        defaults = DEFAULT_SETTINGS | LOCAL_DISK_SETTINGS | shuffle_settings
    with _query_start_lock:
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        with _override_settings(spark, unset_defaults | REQUIRED_SETTINGS):
            return writer.option("checkpointLocation", checkpoint.path).start()


def run_until_idle(query: StreamingQuery) -> None:
    """Process all available input, then stop ``query``."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def await_step(query: StreamingQuery, batch_id: int) -> None:
    """Block until ``query`` completes micro-batch ``batch_id`` or terminates."""
    while not (query.lastProgress and query.lastProgress.batchId >= batch_id):
        if query.awaitTermination(_POLL_SECONDS):
            return


def append_to_table(
    df: DataFrame, folder: Folder, *partition_by: str, counters: Counters | None = None
) -> StreamJob:
    """Append a stream's rows exactly once to the Parquet table ``<folder>/output``.

    Any ``counters`` observing the stream are accumulated in ``<folder>/counters``.
    """
    output = folder / "output"
    writer = df.writeStream.format("parquet").option("path", output.path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    totals = counters and StreamTotals(
        counters.name, folder / "counters", counters.in_step
    )
    return StreamJob(
        start(folder.spark, writer, folder / "checkpoint", totals),
        lambda: folder.spark.read.schema(df.schema)
        .parquet(output.path)
        .select(*df.columns),
        totals,
    )


def read_aggregation_state(folder: Folder, schema: StructType) -> DataFrame:
    """Read the aggregation state of the query in ``folder`` as of its last committed micro-batch.

    Spark names state fields after their aggregate functions and chooses their order, so each field
    of ``schema`` is matched by its data type, which must be unique among the state fields.
    """
    checkpoint = folder / "checkpoint"
    if not (checkpoint / "commits/[0-9]*").has_match():
        return create_empty_table(folder.spark, schema)
    state = folder.spark.read.format("statestore").load(checkpoint.path)
    field_types = {
        f"part_{i}": field.dataType
        for i, field in enumerate(state.schema["value"].dataType)
    }
    name_by_type = {
        data_type.simpleString(): name for name, data_type in field_types.items()
    }
    value = state["value"].cast(struct_of(**field_types))
    columns = (value[name_by_type[field.dataType.simpleString()]] for field in schema)
    return state.select(*columns).toDF(*schema.names)


def start_foreach_batch(
    df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's rows and ID. Unfinished micro-batches are rerun."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(folder.spark, writer, folder / "checkpoint")


def append_stateful(log: MicroBatchLog, batch_id: int, df: DataFrame) -> None:
    """Append a stateful query's micro-batch, evaluating it even if it has already been written.

    Spark only updates the query's state when the micro-batch is evaluated.
    """
    if not log.append(batch_id, df):
        df.write.format("noop").mode("append").save()


def upsert_to_table(totals: DataFrame, folder: Folder, *keys: str) -> StreamJob:
    """Upsert a running aggregation into a keyed table. A micro-batch writes only the changed keys."""
    log = MicroBatchLog(folder / "output", totals.schema)
    query = start_foreach_batch(
        totals,
        folder,
        lambda df, batch_id: append_stateful(log, batch_id, df),
        "update",
    )
    return StreamJob(query, lambda: log.latest(keys))


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
