"""Detect reporting gaps, missing points and duplicate points in rides."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sessionflow.functions.times import (
    MINUTE,
    SECOND,
    micros,
    micros_between,
    seconds_between,
)
from sessionflow.functions.values import holds
from sessionflow.operators.measures import Measures, count, highest
from sessionflow.operators.ordered import slice_in_order
from sessionflow.operators.salting import salted_join
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, has_status, ride_sessions
from sessionflow.schemas import DROPOFF, POINT_SCHEMA, SESSION_GAP

CANDIDATE_GAPS = tuple(
    seconds * SECOND for seconds in (30, 60, 120, 240, 480, 960, 1920)
)


def split_into_bursts(
    points: DataFrame, min_gap: timedelta, measures: Measures | None = None
) -> DataFrame:
    """Split rides into bursts at gaps of at least ``min_gap``. ``next_time`` is the next burst's start.

    Bursts are sessions with a short gap, so long reporting gaps are found without sorting the points.
    """
    sessions = ride_sessions(points, measures or {}, min_gap)
    ride_window = Window.partitionBy(*RIDE_KEY).orderBy("window_start")
    return sessions.withColumn("next_time", lead("window_start").over(ride_window))


def silences(
    points: DataFrame, min_gap: timedelta = MINUTE, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each ride's reporting gaps, flagging those that split a session or follow a dropoff."""
    last_dropoff = highest(when(has_status(DROPOFF), col(TIME_COLUMN)))
    non_final_bursts = split_into_bursts(
        points, min_gap, {"last_dropoff": last_dropoff}
    ).dropna(subset="next_time")
    return non_final_bursts.select(
        *RIDE_KEY,
        col("last_time").alias("silent_from"),
        col("next_time").alias("silent_to"),
        seconds_between("last_time", "next_time").alias("seconds"),
        (micros_between("last_time", "next_time") >= micros(session_gap)).alias(
            "splits_session"
        ),
        col("last_dropoff").eqNullSafe(col("last_time")).alias("after_dropoff"),
    )


def gap_sweep(
    points: DataFrame, gaps: Sequence[timedelta] = CANDIDATE_GAPS
) -> DataFrame:
    """Compute session statistics for each candidate session gap in ``gaps``, in whole seconds.

    Sessions for longer gaps are merged from those of the shortest gap, so the points are read once.
    """
    gap_after = micros_between("last_time", "next_time")
    ride_window = Window.partitionBy(*RIDE_KEY).orderBy("window_start")
    bursts = split_into_bursts(points, min(gaps), {"count": count()}).withColumn(
        "after", gap_after
    )
    bursts_per_gap = bursts.withColumn(
        "before", lag("after").over(ride_window)
    ).withColumn(
        "gap_seconds", explode(lit([gap // SECOND for gap in gaps]).cast("array<long>"))
    )

    gap_micros = col("gap_seconds") * micros(SECOND)
    starts_session = ~holds(col("before") < gap_micros)
    ends_session = ~holds(col("after") < gap_micros)
    covered_until = when(ends_session, col("last_time")).otherwise(col("next_time"))
    ride_stats = bursts_per_gap.groupBy(*RIDE_KEY, "gap_seconds").agg(
        count_if(starts_session).alias("sessions"),
        count_if(starts_session & ends_session & (col("count") == 1)).alias("lone"),
        F.sum(seconds_between("window_start", covered_until)).alias("seconds"),
    )
    return (
        ride_stats.unionByName(
            zero_fill_candidates(ride_stats, "gap_seconds", gaps),
            allowMissingColumns=True,
        )
        .groupBy("gap_seconds")
        .agg(
            F.sum("sessions").alias("sessions"),
            count_if(col("sessions") > 1).alias("split_rides"),
            F.sum("lone").alias("single_point_sessions"),
            try_divide(F.sum("seconds"), F.sum("sessions")).alias("mean_duration"),
        )
    )


def zero_fill_candidates(
    ride_stats: DataFrame, candidate_column: str, candidates: Sequence[timedelta]
) -> DataFrame:
    """Return a row of zeros per sweep candidate, so that each is reported even if there are no rides."""
    seconds = explode(lit([candidate // SECOND for candidate in candidates])).alias(
        candidate_column
    )
    zeros = (
        lit(0).alias(name)
        for name in ride_stats.drop(*RIDE_KEY, candidate_column).columns
    )
    return ride_stats.sparkSession.range(0, 1, 1, 1).select(seconds, *zeros)


def reporting_intervals(points: DataFrame) -> DataFrame:
    """Return the ``seconds`` between consecutive distinct event times within each ride."""
    with_previous = slice_in_order(points, RIDE_KEY, [TIME_COLUMN]).with_previous()
    seconds = seconds_between(col("previous")[TIME_COLUMN], TIME_COLUMN)
    return with_previous.select(seconds.alias("seconds")).filter(col("seconds") > 0)


def find_missing_ranges(deliveries: DataFrame) -> DataFrame:
    """Find the ranges of missing point indexes between 0 and each ride's highest index."""
    index = col("point_idx")
    indexed_points = deliveries.filter(col("ride_id").isNotNull() & (index >= 0))
    with_previous = slice_in_order(
        indexed_points, RIDE_KEY, ["point_idx"]
    ).with_previous()
    previous_index = coalesce("previous.point_idx", lit(-1))
    return with_previous.filter(index - 1 > previous_index).select(
        *RIDE_KEY,
        (previous_index + 1).alias("first_missing"),
        (index - 1).alias("last_missing"),
        (index - 1 - previous_index).alias("missing"),
    )


def find_duplicate_points(points: DataFrame) -> DataFrame:
    """Find duplicate points and classify each as a redelivery, resend or conflict."""
    dedup_key = (*RIDE_KEY, "point_idx", TIME_COLUMN)
    payload = struct(
        *(name for name in POINT_SCHEMA.names if name not in (*dedup_key, "timestamp"))
    )
    hashed_points = points.dropna(subset="point_idx").select(
        *dedup_key,
        "message_id",
        payload.alias("version"),
        xxhash64(*dedup_key).alias("print"),
    )

    # Duplicates are rare, so counting 8-byte key hashes finds candidates cheaply. A hash collision
    # only adds a false positive, which grouping by the full key then removes.
    hash_counts = hashed_points.groupBy("print").count()
    cause = (
        when(col("versions") > 1, "conflict")
        .when(col("messages") > 1, "resend")
        .otherwise("redelivery")
    )
    return (
        salted_join(
            hashed_points, hash_counts, ["print"], "count", wanted=col("count") > 1
        )
        .groupBy(*dedup_key)
        .agg(
            F.count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
            count_distinct("version").alias("versions"),
        )
        .filter(col("deliveries") > 1)
        .withColumn("cause", cause)
    )
