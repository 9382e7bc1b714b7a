"""Maintain published session tables: daily loads, backfills, audits and reports."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    get,
    grouping_id,
    lit,
    substring,
    timestamp_micros,
    try_divide,
    unix_date,
)
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from sessionflow.functions.times import DAY, timestamp_literal, micros, shift, utc_date
from sessionflow.operators.audit import OK, ExpectedRange
from sessionflow.operators.measures import count, highest
from sessionflow.operators.session_table import SessionTable
from sessionflow.operators.sessions import BOUND_COLUMNS
from sessionflow.operators.windows import Sessions
from sessionflow.rides.points import (
    RIDE_KEY,
    STATUS_LOG,
    TIME_COLUMN,
    repair_counters,
    repair_event_time,
    get_valid_points,
)
from sessionflow.schemas import DELIVERY_SCHEMA, SESSION_GAP, struct_of
from sessionflow.sources.storage import Folder, materialize
from sessionflow.sources.tables import (
    PartitionOverwriteTable,
    create_empty_table,
    publish_table,
)

DATED_SESSION_SCHEMA = struct_of(
    session_date=DateType(),
    ride_id=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    count=LongType(),
)


class DailySessionTable:
    """Session table updated incrementally, with one load per UTC date of ``publish_time``."""

    def __init__(self, folder: Folder, gap: timedelta = SESSION_GAP) -> None:
        points = get_valid_points(create_empty_table(folder.spark, DELIVERY_SCHEMA))
        measures = {
            **STATUS_LOG.measures(),
            "last_load": highest(utc_date("publish_time")),
        }
        self._table = SessionTable(
            folder, points.schema, RIDE_KEY, TIME_COLUMN, gap, measures
        )

    def load(self, deliveries: DataFrame) -> None:
        """Merge ``deliveries`` by date, oldest first. Each date is merged once and must be complete."""
        publish_time = col("publish_time")
        days = deliveries.select(utc_date(publish_time).alias("day")).distinct()
        day_rows = days.select(unix_date("day"), col("day").cast("string")).collect()
        for epoch_day, load_name in sorted(day_rows):
            day_start = timestamp_micros(lit(epoch_day * micros(DAY)))
            day_filter = (publish_time >= day_start) & (
                publish_time < shift(day_start, DAY)
            )
            self._table.merge(
                load_name, get_valid_points(deliveries.filter(day_filter))
            )

    def sessions(self) -> DataFrame:
        """Return each session with its statuses, point count, duration and ``last_load`` date."""
        return self._table.read().select(
            *RIDE_KEY, *BOUND_COLUMNS, *STATUS_LOG.statistics(), "last_load"
        )


class SessionsByDate:
    """Session table partitioned by UTC start date, with support for single-partition backfills."""

    def __init__(self, folder: Folder, gap: timedelta = SESSION_GAP) -> None:
        self._table = PartitionOverwriteTable(
            folder, DATED_SESSION_SCHEMA, "session_date"
        )
        self._gap = gap

    def store(self, points: DataFrame) -> None:
        """Sessionize ``points`` and overwrite the matching date partitions."""
        self._table.replace("all", self._sessions_of(points), ())

    def backfill(self, day: date, points: DataFrame) -> None:
        """Overwrite only the ``day`` partition with the complete sessions that start on that date."""
        # Points at least one gap before the day cannot affect it. There is no upper bound, since any
        # later point may belong to a session that starts on the day.
        lookback_filter = col(TIME_COLUMN) > shift(
            timestamp_literal(datetime.combine(day, time())), -self._gap
        )
        sessions = self._sessions_of(points.filter(lookback_filter))
        partition_value = day.isoformat()
        self._table.replace(
            partition_value,
            sessions.filter(col("session_date") == partition_value),
            [partition_value],
        )

    def sessions(self) -> DataFrame:
        """Read the stored sessions."""
        return self._table.read()

    def _sessions_of(self, points: DataFrame) -> DataFrame:
        sessions = Sessions(self._gap).aggregate(
            points, RIDE_KEY, TIME_COLUMN, {"count": count()}
        )
        return sessions.withColumn("session_date", utc_date("window_start"))


def publish_audited(
    deliveries: DataFrame,
    expected_range: ExpectedRange,
    output_dir: Folder,
    quarantine_dir: Folder,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Publish the sessions whose windows pass the audit, and quarantine the rest for manual review.

    Unparseable timestamps are repaired rather than dropped, so every row with a ride ID is counted
    in one of the two new tables. Returns the union of both tables with a ``published`` flag.
    """
    counters = repair_counters()
    points = counters.watch(
        repair_event_time(deliveries.filter(col("ride_id").isNotNull()))
    )
    measures = {"count": count(), "repaired": count(col("repaired"))}
    sessions = materialize(
        Sessions(gap).aggregate(points, RIDE_KEY, TIME_COLUMN, measures)
    )
    counters.report()

    passes_audit = expected_range.window_flag(*map(col, BOUND_COLUMNS)) == OK
    quarantined = publish_table(sessions.filter(~passes_audit), quarantine_dir)
    published = publish_table(sessions.filter(passes_audit), output_dir)
    return published.withColumn("published", lit(True)).unionByName(
        quarantined.withColumn("published", lit(False))
    )


def local_time_report(summaries: DataFrame) -> DataFrame:
    """Roll up published summaries by start date and hour in the meter's local time."""
    start_timestamp = col("min_timestamp")
    with_local_time = summaries.withColumns(
        {
            "local_date": substring(start_timestamp, 1, 10).cast("date"),
            "local_hour": substring(start_timestamp, 12, 2).cast("int"),
        }
    )
    hourly_totals = with_local_time.groupBy("local_date", "local_hour").agg(
        F.count("*").alias("sessions"),
        F.sum("count").alias("points"),
        F.sum("duration").alias("seconds"),
        F.max("duration").alias("longest"),
    )

    # A rollup of empty input has no grand total, so add a zero-count row to guarantee one.
    zero_row = (
        summaries.sparkSession.range(1)
        .select(lit(0), lit(0))
        .toDF("sessions", "points")
    )
    level = get(lit(["hour", "day", "total"]), bit_count(grouping_id()))
    return (
        hourly_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup("local_date", "local_hour")
        .agg(
            level.alias("level"),
            F.sum("sessions").alias("sessions"),
            F.sum("points").alias("points"),
            try_divide(F.sum("seconds"), F.sum("sessions")).alias("mean_duration"),
            F.max("longest").alias("max_duration"),
        )
        .filter((col("sessions") > 0) | (col("level") == "total"))
        .transform(lambda report: report.select("level", *report.drop("level").columns))
    )
