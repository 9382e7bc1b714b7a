"""Fleet-wide reports on load, session statistics and hot ride ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from sessionflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    last_instant,
    seconds_between,
    aligned_time_sequence,
    utc_date,
)
from sessionflow.operators.measures import count, total
from sessionflow.operators.ranks import quantile_columns
from sessionflow.operators.salting import with_group_totals
from sessionflow.operators.summary import summarize
from sessionflow.operators.windows import Sessions
from sessionflow.rides.points import RIDE_KEY, STATUS_LOG, TIME_COLUMN, ride_sessions
from sessionflow.schemas import SESSION_GAP
from sessionflow.sources.storage import materialize

# A HyperLogLog (HLL) sketch with 2**15 buckets takes 16 KiB and has a standard error of 0.6%.
SKETCH_BITS = 15


def dated_sessions(points: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's UTC date, ride id, start time, point count and duration."""
    return ride_sessions(points, {"count": count()}, gap).select(
        utc_date("window_start").alias("session_date"),
        *RIDE_KEY,
        "window_start",
        "count",
        seconds_between("window_start", "last_time").alias("duration"),
    )


def count_sessions_by_status(
    points: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions by initial and final status."""
    status_counts = materialize(
        summarize(points, STATUS_LOG, Sessions(gap))
        .groupBy("init_status", "end_status")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("count").alias("points"),
            avg("duration").alias("mean_duration"),
        )
    )
    (total_sessions,) = status_counts.agg(F.sum("sessions")).first()
    return status_counts.withColumn("share", col("sessions") / total_sessions)


def open_sessions(points: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count the sessions open at each minute boundary, and those that are only waiting to time out."""
    by_bounds = ride_sessions(points, {}, gap).groupBy(
        ceil_time("window_start", MINUTE).alias("open_from"),
        floor_time("last_time", MINUTE).alias("active_until"),
        floor_time(last_instant("window_end"), MINUTE).alias("open_until"),
    )
    minutes = explode(aligned_time_sequence("open_from", "open_until", MINUTE))
    closing_count = when(
        col("at_minute") > col("active_until"), col("count")
    ).otherwise(0)
    return (
        by_bounds.count()
        .withColumn("at_minute", minutes)
        .groupBy("at_minute")
        .agg(
            F.sum("count").alias("open_sessions"),
            F.sum(closing_count).alias("closing_sessions"),
        )
    )


def longest_sessions(
    points: DataFrame, top_n: int = 10, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the ``top_n`` longest sessions per date. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy("session_date").orderBy(
        desc("duration"), *RIDE_KEY, "window_start"
    )
    ranked = dated_sessions(points, gap).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= top_n).select(
        "session_date", "rank", *RIDE_KEY, "window_start", "count", "duration"
    )


def duration_quantiles(points: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the approximate p50, p90 and p99 session durations for each date."""
    quantiles = quantile_columns("duration", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    by_date = dated_sessions(points, gap).groupBy("session_date")
    return by_date.agg(F.count("*").alias("sessions"), *quantiles)


def hourly_ride_sketches(points: DataFrame) -> DataFrame:
    """Return the point count and a mergeable HLL sketch of ride ids for each UTC hour."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(*RIDE_KEY), SKETCH_BITS)
    by_hour = points.groupBy(floor_time(TIME_COLUMN, HOUR).alias("hour_start"))
    return by_hour.agg(F.count("*").alias("points"), sketch.alias("sketch"))


def estimate_active_rides(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into point counts and estimated distinct rides by hour, day and overall."""
    distinct_rides = hll_sketch_estimate(hll_union_agg("sketch"))
    totals = [
        zeroifnull(F.sum("points")).alias("points"),
        distinct_rides.alias("rides"),
    ]

    def roll_up(level: str, period: timedelta) -> DataFrame:
        period_start = floor_time("hour_start", period).alias("period_start")
        return sketches.groupBy(lit(level).alias("level"), period_start).agg(*totals)

    overall = sketches.agg(lit("total").alias("level"), *totals)
    return (
        roll_up("hour", HOUR)
        .union(roll_up("day", DAY))
        .unionByName(overall, allowMissingColumns=True)
    )


def find_hot_rides(deliveries: DataFrame, share_denominator: int = 50) -> DataFrame:
    """Find ride ids that account for at least ``1 / share_denominator`` of the rows published in an hour.

    The counts are exact. A ride's rows are clustered in the input, so map-side aggregation leaves
    little data to shuffle and reduces hot keys the most.
    """
    hour = floor_time("publish_time", HOUR).alias("hour_start")
    ride_counts = (
        deliveries.dropna(subset=RIDE_KEY)
        .groupBy(hour, *RIDE_KEY)
        .agg(F.count("*").alias("ride_rows"))
    )
    with_totals = with_group_totals(
        ride_counts, ["hour_start"], {"hour_rows": total("ride_rows")}, RIDE_KEY
    )
    return with_totals.filter(col("ride_rows") * share_denominator >= col("hour_rows"))
