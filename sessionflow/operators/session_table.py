"""An incremental session table in which new and late rows can extend, merge or create sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from sessionflow.functions.times import shift, utc_date
from sessionflow.operators.measures import Measures, finish
from sessionflow.operators.sessions import cell_spans, merge_spans
from sessionflow.sources.storage import Folder, cached
from sessionflow.sources.tables import PartitionOverwriteTable, create_empty_table

PARTITION_COLUMN = "shelf"
LONG_SESSION_THRESHOLD = timedelta(hours=6)

_LONG_SESSION_PARTITION = "long"


def shelf() -> Column:
    """Return a session's partition value: its UTC start date, or the long-session partition.

    Storing the few long sessions separately bounds the lookback across the date partitions.
    """
    is_long = col("window_end") > shift("window_start", LONG_SESSION_THRESHOLD)
    return when(is_long, _LONG_SESSION_PARTITION).otherwise(
        utc_date("window_start").cast("string")
    )


def get_overlapping_partitions(spans: DataFrame) -> list[str]:
    """Return the partitions that may hold sessions overlapping ``spans``, at most one per date."""
    start_date = utc_date(shift("window_start", -LONG_SESSION_THRESHOLD))
    end_date = utc_date("window_end")
    days = spans.select(
        explode(sequence(unix_date(start_date), unix_date(end_date))).alias("day")
    )
    partitions = days.distinct().select(date_from_unix_date("day").cast("string"))
    return [
        _LONG_SESSION_PARTITION,
        *(partition for (partition,) in partitions.collect()),
    ]


class SessionTable:
    """Sessions of all rows merged so far, independent of load order and size.

    Sessions are stored with their partial aggregates, so a load never rereads earlier input rows,
    and it overwrites only the partitions that it can affect.
    """

    def __init__(
        self,
        folder: Folder,
        row_schema: StructType,
        keys: Sequence[str],
        time: str,
        gap: timedelta,
        measures: Measures,
    ) -> None:
        self._keys = keys
        self._time = time
        self._gap = gap
        self._measures = measures
        empty_sessions = self._sessions_of(
            create_empty_table(folder.spark, row_schema)
        ).withColumn(PARTITION_COLUMN, shelf())
        self.stored = PartitionOverwriteTable(
            folder, empty_sessions.schema.toNullable(), PARTITION_COLUMN
        )

    def merge(self, load_id: str, rows: DataFrame) -> None:
        """Merge ``rows`` idempotently, skipping the load if ``load_id`` was already merged."""
        if not self.stored.has_load(load_id):
            self.absorb(load_id, rows)

    def absorb(self, load_id: str, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Merge ``rows`` unconditionally, and commit ``side_tables`` together with the result."""
        with cached(self._sessions_of(rows)) as new_sessions:
            partitions = get_overlapping_partitions(new_sessions)
            combined = new_sessions.unionByName(
                self.stored.read(partitions).drop(PARTITION_COLUMN)
            )
            merged = merge_spans(combined, self._keys, self._measures)
            self.stored.replace(
                load_id,
                merged.withColumn(PARTITION_COLUMN, shelf()),
                partitions,
                **side_tables
            )

    def read(self) -> DataFrame:
        """Return the keys, bounds and finalized measures of each session."""
        return finish(self.stored.read().drop(PARTITION_COLUMN), self._measures)

    def _sessions_of(self, rows: DataFrame) -> DataFrame:
        cells = cell_spans(rows, self._keys, self._time, self._gap, self._measures)
        return merge_spans(cells, self._keys, self._measures)
