"""Idempotent ingestion of capture files into point tables. Files already loaded are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType

from sessionflow.functions.times import utc_date
from sessionflow.rides.lines import (
    accepted,
    validate_lines,
    is_valid,
    clear_valid_line_text,
)
from sessionflow.rides.points import TIME_COLUMN
from sessionflow.schemas import POINT_SCHEMA, struct_of
from sessionflow.sources.storage import Folder, ScratchTable
from sessionflow.sources.tables import IncrementalTable, PartitionOverwriteTable

_FILES_SCHEMA = struct_of(file_name=StringType())
_LINE_LOCATION_SCHEMA = struct_of(file_name=StringType(), line_no=LongType())
_SOURCE_POINT_FIELDS = [
    *_LINE_LOCATION_SCHEMA,
    *POINT_SCHEMA,
    *struct_of(event_time=TimestampType()),
]

LOADED_POINT_SCHEMA = StructType(
    [*_SOURCE_POINT_FIELDS, *struct_of(event_date=DateType())]
)
MERGED_POINT_SCHEMA = StructType(
    [*_SOURCE_POINT_FIELDS, *struct_of(copies=LongType(), event_date=DateType())]
)
QUARANTINED_LINE_SCHEMA = StructType(
    [*_LINE_LOCATION_SCHEMA, *struct_of(reason=StringType(), line_text=StringType())]
)

_ROUTED_LINE_SCHEMA = StructType(
    [
        *LOADED_POINT_SCHEMA,
        *struct_of(reason=StringType(), line_text=StringType(), route=StringType()),
    ]
)


class PointTable:
    """A table of typed points partitioned by UTC date, with a quarantine for invalid lines."""

    def __init__(self, folder: Folder) -> None:
        self._table = IncrementalTable(
            folder, _ROUTED_LINE_SCHEMA, "route", ["event_date"]
        )

    def load(self, lines: DataFrame) -> None:
        """Load the new files in ``lines``, storing points and quarantined lines in a single write."""
        new_lines = _exclude_loaded_files(lines, self._table)
        if new_lines.isEmpty():
            return
        routed_lines = clear_valid_line_text(validate_lines(new_lines)).withColumns(
            {
                "route": when(is_valid(), "points").otherwise("quarantine"),
                "event_date": when(is_valid(), utc_date(TIME_COLUMN)),
            }
        )
        self._table.append(
            "files", routed_lines, files=new_lines.select("file_name").distinct()
        )

    def points(self) -> DataFrame:
        """Return the loaded points with their source file name and line number."""
        return (
            self._table.read()
            .filter(col("route") == "points")
            .select(LOADED_POINT_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their file name, line number and rejection reason."""
        invalid_lines = self._table.read().filter(col("route") == "quarantine")
        return invalid_lines.select(QUARANTINED_LINE_SCHEMA.names)


class DistinctPointTable:
    """A table of points deduplicated across capture files, independent of merge order.

    The deduplication key is ride id, point index and event time. The last record by file name and
    then line number is kept, and ``copies`` counts the point's occurrences across all files.
    """

    def __init__(self, folder: Folder) -> None:
        self._table = PartitionOverwriteTable(folder, MERGED_POINT_SCHEMA, "event_date")

    def merge(self, lines: DataFrame) -> None:
        """Upsert points from the new files in ``lines``, overwriting only the affected date partitions."""
        new_lines = _exclude_loaded_files(lines, self._table)
        if new_lines.isEmpty():
            return
        points = accepted(validate_lines(new_lines)).withColumns(
            {"copies": lit(1).cast("long"), "event_date": utc_date(TIME_COLUMN)}
        )
        staging_table = ScratchTable(points.select(*MERGED_POINT_SCHEMA.names))
        affected_partitions = staging_table.rows.select("event_date").distinct()
        dates = [
            day
            for (day,) in affected_partitions.select(
                col("event_date").cast("string")
            ).collect()
        ]
        merged = _deduplicate_points(
            staging_table.rows.unionByName(self._table.read(dates))
        )
        self._table.replace(
            "files", merged, dates, files=new_lines.select("file_name").distinct()
        )
        staging_table.release()

    def points(self) -> DataFrame:
        """Return the deduplicated points."""
        return self._table.read().drop("event_date")


def _exclude_loaded_files(lines: DataFrame, table: IncrementalTable) -> DataFrame:
    return lines.join(
        table.side_table("files", _FILES_SCHEMA), "file_name", "left_anti"
    )


def _deduplicate_points(points: DataFrame) -> DataFrame:
    dedup_key = ("event_date", "ride_id", "point_idx", TIME_COLUMN)
    payload = struct(*points.drop(*dedup_key, "copies").columns)
    merged = points.groupBy(*dedup_key).agg(
        max_by(payload, struct(*_LINE_LOCATION_SCHEMA.names)).alias("last"),
        F.sum("copies").alias("copies"),
    )
    return merged.select(*dedup_key, "copies", "last.*")
