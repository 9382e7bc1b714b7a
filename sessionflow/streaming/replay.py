"""Replay of a recorded feed through a streaming job, for backfills and testing."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sessionflow.functions.values import long_array
from sessionflow.operators.lookup import with_count_below
from sessionflow.sources.feed import CHANNEL, Feed, build_envelopes
from sessionflow.sources.storage import Folder, create_scratch_folder
from sessionflow.streaming.runner import StreamJob

JobStarter = Callable[[Feed, Folder], StreamJob]

_MIN_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class StepSize:
    """Size limits for a micro-batch, which always contains one or more whole feed batches.

    The ``batches`` limit applies only once ``least_rows`` is reached, because each micro-batch has
    a fixed overhead.
    """

    rows: int = 4_000_000
    batches: int = 96
    least_rows: int = 0

    def first_batches(self, batch_sizes: dict[int, int], min_chunks: int) -> list[int]:
        """Return the first ``batch_no`` of each micro-batch, given each feed batch's row count."""
        max_batches = min(self.batches, math.ceil(len(batch_sizes) / min_chunks))
        chunk_starts, row_count, batch_count = [], 0, 0
        for batch_no, size in sorted(batch_sizes.items()):
            batch_limit_reached = (
                batch_count >= max_batches and row_count >= self.least_rows
            )
            if not chunk_starts or row_count + size > self.rows or batch_limit_reached:
                chunk_starts.append(batch_no)
                row_count = batch_count = 0
            row_count = row_count + size
            batch_count = batch_count + 1
        return chunk_starts or [0]


def replay(
    start_job: JobStarter,
    deliveries: DataFrame,
    progress: DataFrame | None = None,
    *,
    step: StepSize = StepSize(),
    runs: int = 1,
    between_steps: Callable[[StreamJob], object] = lambda job: None,
) -> DataFrame:
    """Replay a whole recording through a job in ``batch_no`` order and return the output.

    Feed batches are delivered in two or more chunks, each limited by ``step`` and sent once the job
    has caught up. The chunks are split across up to ``runs`` runs, between which the job is stopped
    and resumed from its checkpoint. Unless a job documents otherwise, its output does not depend on
    ``step`` or ``runs``.
    """
    scratch = create_scratch_folder(deliveries.sparkSession, "replay")
    chunks = _write_batch_chunks(
        deliveries, progress, step, max(runs, 2), scratch / "recording"
    )
    feed = Feed(scratch / "feed")

    def publish_chunk(first_batch: int) -> None:
        chunks[first_batch].move_to(feed.parcel(first_batch))

    for first_chunk, *remaining_chunks in batched(
        chunks, math.ceil(len(chunks) / runs)
    ):
        publish_chunk(first_chunk)
        job = start_job(feed, scratch / "job")
        try:
            job.query.processAllAvailable()
            for chunk in remaining_chunks:
                between_steps(job)
                publish_chunk(chunk)
                job.query.processAllAvailable()
        finally:
            job.query.stop()
        if job.counters:
            job.counters.report(job.query)
    return job.result()


def _write_batch_chunks(
    deliveries: DataFrame,
    progress: DataFrame | None,
    step: StepSize,
    min_chunks: int,
    folder: Folder,
) -> dict[int, Folder]:
    """Write chunks of consecutive batches without a shuffle and return their folders by first batch."""
    batch_numbers = deliveries.select("batch_no")
    if progress is not None:
        batch_numbers = batch_numbers.union(progress.select("batch_no"))
    batch_sizes = dict(batch_numbers.groupBy("batch_no").count().collect())
    chunk_starts = step.first_batches(batch_sizes, min_chunks)

    envelopes = build_envelopes(folder.spark, deliveries, progress, end=True)
    boundaries = long_array(first_batch - 1 for first_batch in chunk_starts)
    chunked = with_count_below(
        envelopes, "parcel", boundaries, len(chunk_starts), col("batch_no")
    )

    # Cap the file size, or a recording sorted by batch yields too few files per chunk to use all cores.
    rows_per_file = sum(batch_sizes.values()) // (
        len(chunk_starts) * folder.spark.sparkContext.defaultParallelism
    )
    writer = chunked.write.option(
        "maxRecordsPerFile", max(rows_per_file, _MIN_ROWS_PER_FILE)
    )
    writer.partitionBy("parcel", CHANNEL).parquet(folder.path)
    return {
        first_batch: folder / f"parcel={chunk_no}"
        for chunk_no, first_batch in enumerate(chunk_starts, 1)
    }
