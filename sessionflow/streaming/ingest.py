"""Streaming ingestion of capture files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType, TimestampType

from sessionflow.rides.lines import (
    accepted,
    validate_lines,
    rejected,
    clear_valid_line_text,
)
from sessionflow.rides.points import TIME_COLUMN
from sessionflow.schemas import POINT_SCHEMA, REJECTED_LINE_SCHEMA, struct_of
from sessionflow.sources.storage import Folder, cached
from sessionflow.sources.tables import MicroBatchLog
from sessionflow.streaming.runner import start_foreach_batch

INGESTED_POINT_SCHEMA = StructType(
    [
        *struct_of(file_name=StringType()),
        *POINT_SCHEMA,
        *struct_of(event_time=TimestampType()),
    ]
)


class StreamingIngest:
    """Writes each line exactly once to either ``<folder>/points`` or ``<folder>/quarantine``."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.points = MicroBatchLog(folder / "points", INGESTED_POINT_SCHEMA)
        self.quarantine = MicroBatchLog(folder / "quarantine", REJECTED_LINE_SCHEMA)

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume ingesting a stream with ``file_name`` and ``line_text`` columns."""
        return start_foreach_batch(
            clear_valid_line_text(validate_lines(lines)), self._folder, self._route
        )

    def tally(self) -> DataFrame:
        """Return the accepted and rejected line counts and the event-time range for each file."""
        all_lines = self.points.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.groupBy("file_name").agg(
            count(TIME_COLUMN).alias("accepted"),
            count("reason").alias("rejected"),
            F.min(TIME_COLUMN).alias("first_time"),
            F.max(TIME_COLUMN).alias("last_time"),
        )

    def _route(self, validated_lines: DataFrame, batch_id: int) -> None:
        with cached(validated_lines):
            self.points.append(batch_id, accepted(validated_lines))
            self.quarantine.append(batch_id, rejected(validated_lines))
