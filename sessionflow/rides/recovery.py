"""Recover points by reprocessing quarantined lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StringType, TimestampType

from sessionflow.operators.measures import count
from sessionflow.operators.session_table import SessionTable
from sessionflow.rides.ingest import QUARANTINED_LINE_SCHEMA
from sessionflow.rides.lines import (
    accepted,
    validate_lines,
    rejected,
    clear_valid_line_text,
)
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN
from sessionflow.schemas import SESSION_GAP, struct_of
from sessionflow.sources.storage import Folder, ScratchTable

SCHEMA_ERROR_REASONS = ("missing_field", "extra_field", "wrong_type")

_RECOVERY_POINT_SCHEMA = struct_of(
    ride_id=StringType(), event_time=TimestampType(), mended=BooleanType()
)


class SessionsWithQuarantine:
    """Session table built from valid lines, with a quarantine table for invalid ones.

    Both are updated in one atomic commit, so each line is in exactly one even if a run is interrupted.
    """

    def __init__(self, folder: Folder, gap: timedelta = SESSION_GAP) -> None:
        measures = {"count": count(), "recovered": count(col("mended"))}
        self._table = SessionTable(
            folder, _RECOVERY_POINT_SCHEMA, RIDE_KEY, TIME_COLUMN, gap, measures
        )

    def load(self, load_name: str, lines: DataFrame) -> None:
        """Ingest captured ``lines``, unless ``load_name`` has already been committed."""
        if self._table.stored.has_load(load_name):
            return
        projected = clear_valid_line_text(validate_lines(lines)).select(
            *QUARANTINED_LINE_SCHEMA.names, *RIDE_KEY, TIME_COLUMN
        )
        validated = ScratchTable(projected)
        points = accepted(validated.rows).withColumn("mended", lit(False))
        invalid_lines = self.quarantine().unionByName(rejected(validated.rows))
        self._table.absorb(load_name, points, quarantine=invalid_lines)
        validated.release()

    def replay_quarantine(self) -> None:
        """Move lines with only schema errors into sessions, if they have a ride ID and event time.

        Unknown fields are dropped, and missing or wrongly typed fields are null. No values are imputed.
        """
        validated = validate_lines(self.quarantine().drop("reason"))
        has_required_fields = col("ride_id").isNotNull() & col(TIME_COLUMN).isNotNull()
        is_recoverable = col("reason").isin(*SCHEMA_ERROR_REASONS) & has_required_fields
        points = validated.filter(is_recoverable).withColumn("mended", lit(True))
        if not points.isEmpty():
            self._table.absorb(
                "replay", points, quarantine=rejected(validated.filter(~is_recoverable))
            )

    def sessions(self) -> DataFrame:
        """Return each session's bounds, point ``count`` and number of ``recovered`` points."""
        return self._table.read()

    def quarantine(self) -> DataFrame:
        """Return the raw lines still in quarantine, with their source location and rejection reason."""
        return self._table.stored.side_table(
            "quarantine", QUARANTINED_LINE_SCHEMA, newest=True
        )
