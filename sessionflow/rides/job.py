"""File-based job that reads telemetry text files and writes session summaries as JSON Lines."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sessionflow.operators.sessions import BOUND_COLUMNS
from sessionflow.operators.watermarks import Watermark, max_watermark
from sessionflow.operators.windows import Sessions
from sessionflow.rides.lines import validate_lines, require_valid
from sessionflow.rides.points import RIDE_KEY
from sessionflow.rides.sifting import (
    extract_invalid_lines,
    collect_counters,
    preaggregate_lines,
    build_summaries,
)
from sessionflow.schemas import REJECTED_LINE_SCHEMA, SESSION_GAP, SUMMARY_SCHEMA
from sessionflow.sources.storage import Folder, ScratchTable, create_scratch_folder
from sessionflow.sources.tables import JsonLinesUpsertTable
from sessionflow.sources.text_files import (
    json_lines_sink,
    read_json_lines,
    read_lines,
    stream_lines,
    write_json_lines,
)
from sessionflow.streaming.runner import run_until_idle, start
from sessionflow.streaming.totals import StreamTotals

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RideStatsJob:
    """Summarize the files that match ``input`` into the folder ``output``.

    An invalid line fails the job unless a ``quarantine`` folder is configured. Every run returns
    the counters ``correct_timestamps``, ``wrong_timestamps`` and ``bad_lines``. They are computed
    from persisted results, so task retries and restarts do not affect them.
    """

    spark: SparkSession
    input: str
    output: str
    quarantine: str | None = None
    gap: timedelta = SESSION_GAP
    free_form_times: bool = False

    def run_batch(self) -> dict[str, int]:
        """Process all matching files in one batch. The output folders must be unused."""
        self._require_unused_outputs()
        preaggregated = ScratchTable(self._sift(read_lines(self.spark, self.input)))
        if self.quarantine:
            write_json_lines(extract_invalid_lines(preaggregated.rows), self.quarantine)
        write_json_lines(build_summaries(preaggregated.rows), self.output)
        counts = _report_counts(preaggregated.rows)
        preaggregated.release()
        return counts

    def run_stream(
        self,
        checkpoint: str,
        *,
        more_to_come: bool = False,
        delay: timedelta | None = None,
        files_per_step: int | None = None,
        bytes_per_step: int | None = None,
    ) -> dict[str, int]:
        """Stream the matching files that no earlier run on ``checkpoint`` has processed.

        A new checkpoint requires unused output folders, and counters are cumulative across its
        runs. By default, the run marks the end of input and flushes all open sessions. With
        ``more_to_come``, they stay open in the checkpoint for the next run. No data is treated as
        late unless a watermark ``delay`` is given. In that case a session is emitted once the latest
        event time is ``delay`` past its end, which bounds the state, and late points are dropped.
        """
        checkpoint_dir = Folder(self.spark, checkpoint)
        self._claim_outputs(checkpoint_dir / "outputs")
        lines = stream_lines(self.spark, self.input, files_per_step, bytes_per_step)

        # One query pre-aggregates each micro-batch into this staging folder, which feeds both sinks.
        staging_dir = (checkpoint_dir / "sifted").create()
        schema = self._sift(lines).schema
        preaggregated = self.spark.readStream.schema(schema).parquet(
            staging_dir.path, recursiveFileLookup=True
        )

        # A control stream signals end of input by emitting one row when the marker folder appears.
        end_marker = checkpoint_dir / "control" / "end"
        control_stream = self.spark.readStream.text(f"{end_marker.path}*").select(
            max_watermark().alias("claim")
        )
        sink = json_lines_sink(
            build_summaries(preaggregated, Watermark(delay, control_stream)),
            self.output,
        )
        dropped_totals = StreamTotals(
            "overdue", checkpoint_dir / "counters", _get_dropped_span_counts
        )
        sessions_query = start(
            self.spark, sink, checkpoint_dir / "sessions", dropped_totals
        )

        def stage_batch(batch_lines: DataFrame, step: int) -> None:
            if end_marker.exists():
                raise RuntimeError(
                    f"the input of {checkpoint} had already ended; use a new one"
                )
            if not (staging_dir / str(step)).exists():
                with (staging_dir / str(step)).appearing_whole() as temp_dir:
                    self._sift(batch_lines).write.parquet(temp_dir.path)
            if delay is not None:
                sessions_query.processAllAvailable()

        try:
            self._drain(
                lines.writeStream.foreachBatch(stage_batch), checkpoint_dir / "lines"
            )
            if not (more_to_come or end_marker.exists()):
                with end_marker.appearing_whole() as temp_dir:
                    (temp_dir / "mark").write_bytes(b"end")
            if self.quarantine:
                quarantine_sink = json_lines_sink(
                    extract_invalid_lines(preaggregated), self.quarantine
                )
                self._drain(quarantine_sink, checkpoint_dir / "quarantine")
            sessions_query.processAllAvailable()
        finally:
            sessions_query.stop()

        if dropped := dropped_totals.report(sessions_query).get("dropped_spans"):
            logger.warning(
                "at least %d points overstayed the delay and were dropped", dropped
            )
        reader = self.spark.read.schema(schema)
        return _report_counts(
            reader.parquet(staging_dir.path, recursiveFileLookup=True)
        )

    def run_merging(
        self, run: Callable[["RideStatsJob"], dict[str, int]]
    ) -> dict[str, int]:
        """Execute ``run`` against scratch folders and upsert its results into the job's outputs.

        New summaries replace stored ones with the same ride and window. Runs are idempotent, and a
        failed run exposes no partial output, even on an object store.
        """
        scratch_dir = create_scratch_folder(self.spark, "run")
        scratch_quarantine = self.quarantine and (scratch_dir / "quarantine").path
        scratch_job = replace(
            self, output=(scratch_dir / "summaries").path, quarantine=scratch_quarantine
        )
        counts = run(scratch_job)
        if scratch_quarantine:
            invalid_lines = read_json_lines(
                self.spark, scratch_quarantine, REJECTED_LINE_SCHEMA
            )
            JsonLinesUpsertTable(
                Folder(self.spark, self.quarantine), REJECTED_LINE_SCHEMA
            ).merge(invalid_lines)
        self._merged_output().merge(scratch_job.summaries())
        return counts

    def summaries(self) -> DataFrame:
        """Read the summaries written so far."""
        upsert_table = self._merged_output()
        if upsert_table.is_foreign():
            return read_json_lines(self.spark, self.output, SUMMARY_SCHEMA)
        return upsert_table.read()

    def _sift(self, lines: DataFrame) -> DataFrame:
        validated = validate_lines(lines, self.free_form_times)
        if not self.quarantine:
            validated = require_valid(validated).withColumn(
                "reason", lit(None).cast("string")
            )
        return preaggregate_lines(validated, Sessions(self.gap))

    def _drain(self, writer: DataStreamWriter, checkpoint: Folder) -> None:
        run_until_idle(start(self.spark, writer, checkpoint))

    def _merged_output(self) -> JsonLinesUpsertTable:
        return JsonLinesUpsertTable(
            Folder(self.spark, self.output), SUMMARY_SCHEMA, [*RIDE_KEY, *BOUND_COLUMNS]
        )

    def _outputs(self) -> list[Folder]:
        return [
            Folder(self.spark, path) for path in (self.output, self.quarantine) if path
        ]

    def _require_unused_outputs(self) -> None:
        for folder in self._outputs():
            folder.require_unused()

    def _claim_outputs(self, markers_dir: Folder) -> None:
        """Register the output folders with this checkpoint, requiring new ones to be unused.

        A file sink would silently skip batch IDs that another checkpoint committed to its folder.
        """
        for folder in self._outputs():
            marker = markers_dir / sha256(folder.path.rstrip("/").encode()).hexdigest()
            if not marker.exists():
                marker.write_bytes(folder.require_unused().path.encode())


def _report_counts(preaggregated: DataFrame) -> dict[str, int]:
    counts = collect_counters(preaggregated)
    logger.info("lines: %s", counts)
    return counts


def _get_dropped_span_counts(step: StreamingQueryProgress) -> dict[str, int]:
    return {
        "dropped_spans": sum(
            operator.numRowsDroppedByWatermark for operator in step.stateOperators
        )
    }
