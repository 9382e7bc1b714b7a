"""GPS track analysis for sessions: distance, anomalies, stop detection and resampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from sessionflow.functions.geo import distance_m, is_valid_position, position
from sessionflow.functions.times import (
    MICROSECOND,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    shift,
    aligned_time_sequence,
)
from sessionflow.functions.values import finite_or_null, holds
from sessionflow.operators.measures import (
    Measures,
    count,
    earliest_measure,
    highest,
    latest,
    min_measure,
    spread,
    total,
)
from sessionflow.operators.ordered import slice_in_order
from sessionflow.operators.salting import salted_join
from sessionflow.operators.sessions import (
    CELL_COLUMN,
    cell_spans,
    with_session_number,
    with_session_totals,
    with_cell,
)
from sessionflow.rides.points import (
    POINT_ORDER,
    RIDE_KEY,
    TIME_COLUMN,
    is_same_session,
    ride_sessions,
)
from sessionflow.schemas import SESSION_GAP

# The maximum plausible distance between two fixes is the GPS error plus travel at top speed.
POSITION_ERROR_M = 100.0
TOP_SPEED_M_PER_S = 50.0

_POSITION_COLUMNS = ("latitude", "longitude")


def is_jump(start: Column, end: Column) -> Column:
    """Return whether two GPS fixes are implausibly far apart. Each has a position and an event time."""
    max_distance_m = POSITION_ERROR_M + TOP_SPEED_M_PER_S * seconds_between(
        start[TIME_COLUMN], end[TIME_COLUMN]
    )
    return holds(
        is_valid_position(start)
        & is_valid_position(end)
        & (distance_m(start, end) > max_distance_m)
    )


def trip_measures(
    points: DataFrame,
    extra_measures: Measures | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Compute each session's point count, duration, fare, passengers, distance and ``extra_measures``."""
    flagged = points.withColumn("usable", is_valid_position(position()))
    value_columns = (*_POSITION_COLUMNS, "meter_reading", "passenger_count")
    point_pairs = slice_in_order(
        flagged, [*RIDE_KEY, "usable"], [*POINT_ORDER, *value_columns]
    ).with_previous()
    legs = point_pairs.withColumn(
        "leg",
        when(
            col("usable"),
            coalesce(distance_m(point_pairs.previous, position()), lit(0)),
        ),
    )

    # A leg lasting at least the session gap counts only if points without a position kept the session
    # open. This applies to all of a session's long legs except the first, which leads into it.
    is_short_leg = holds(is_same_session(gap))
    leg_distance = col("leg")
    is_long_leg = col("usable") & ~is_short_leg
    measures = {
        "count": total("copies"),
        "meter_span": spread(finite_or_null(col("meter_reading"))),
        "max_passengers": highest("passenger_count"),
        "short_legs": total(when(is_short_leg, leg_distance)),
        "long_legs": total(when(is_long_leg, leg_distance)),
        "way_in": min_measure(when(is_long_leg, struct(TIME_COLUMN, leg_distance))),
    }
    bridged_distance = col("long_legs") - col("way_in.leg")
    trips = ride_sessions(legs, measures, gap).select(
        *RIDE_KEY,
        "window_start",
        "count",
        seconds_between("window_start", "last_time").alias("duration"),
        "meter_span",
        "max_passengers",
        (zeroifnull("short_legs") + zeroifnull(bridged_distance)).alias("distance_m"),
    )
    if not extra_measures:
        return trips
    extra_aggregates = ride_sessions(points, extra_measures, gap).select(
        *RIDE_KEY, "window_start", *extra_measures
    )
    return trips.join(extra_aggregates, [*RIDE_KEY, "window_start"])


def find_sequence_anomalies(
    points: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions where the point index or meter reading decreases, or the position jumps."""
    ordered_points = slice_in_order(
        points, RIDE_KEY, [*POINT_ORDER, *_POSITION_COLUMNS, "meter_reading"]
    )
    previous = col("previous")
    anomaly_checks = {
        "index_falls": col("point_idx") < previous["point_idx"],
        "meter_falls": finite_or_null(col("meter_reading"))
        < finite_or_null(previous["meter_reading"]),
        "jumps": is_jump(previous, struct(TIME_COLUMN, *_POSITION_COLUMNS)),
    }
    measures = {
        name: count(is_same_session(gap) & condition)
        for name, condition in anomaly_checks.items()
    }
    sessions = ride_sessions(ordered_points.with_previous(), measures, gap)
    return sessions.filter(greatest(*anomaly_checks) > 0).select(
        *RIDE_KEY, "window_start", *anomaly_checks
    )


def status_transitions(points: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the count, distinct rides and mean duration of each within-session status transition."""
    point_pairs = slice_in_order(
        points, RIDE_KEY, [*POINT_ORDER, "ride_status"]
    ).with_previous()
    from_previous = struct(
        col("previous.ride_status").alias("from_status"),
        is_same_session(gap).cast("long").alias("times"),
        seconds_between(col("previous")[TIME_COLUMN], TIME_COLUMN).alias("seconds"),
    )
    between_duplicates = struct(
        col("ride_status").alias("from_status"),
        (col("copies") - 1).alias("times"),
        lit(0.0).alias("seconds"),
    )
    return (
        point_pairs.select(
            *RIDE_KEY, "ride_status", inline(array(from_previous, between_duplicates))
        )
        .filter(col("times") > 0)
        .groupBy("from_status", col("ride_status").alias("to_status"))
        .agg(
            F.sum("times").alias("transitions"),
            count_distinct(*RIDE_KEY).alias("rides"),
            (F.sum("seconds") / F.sum("times")).alias("mean_seconds"),
        )
    )


def detect_stops(
    points: DataFrame, min_duration: timedelta = MINUTE, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Find where a cab reported an identical position for at least ``min_duration`` within a session."""
    fixes = slice_in_order(
        _flag_bridged_fixes(points, gap),
        RIDE_KEY,
        [*POINT_ORDER, *_POSITION_COLUMNS, "bridged"],
    )
    same_session = is_same_session(gap) | col("bridged")
    same_position = (
        struct(*(col("previous")[name].alias(name) for name in _POSITION_COLUMNS))
        == position()
    )
    measures = {
        "stop_start": min_measure(TIME_COLUMN),
        "stop_end": highest(TIME_COLUMN),
        **{name: min_measure(name) for name in _POSITION_COLUMNS},
        "count": total("copies"),
    }
    meets_min_duration = col("stop_end") >= shift("stop_start", min_duration)
    seconds = seconds_between("stop_start", "stop_end").alias("seconds")
    stops = fixes.runs(same_session & same_position, measures, meets_min_duration)
    return stops.select(
        *RIDE_KEY, "stop_start", "stop_end", seconds, *_POSITION_COLUMNS, "count"
    )


def _flag_bridged_fixes(points: DataFrame, gap: timedelta) -> DataFrame:
    """Return the fixes, flagged as ``bridged`` if at least ``gap`` after the session's previous fix.

    Points without a position can keep a session open, e.g. in a long tunnel with network coverage.
    """
    has_position = is_valid_position(position())
    fix_time = when(has_position, col(TIME_COLUMN))
    measures = {
        "first": min_measure(fix_time),
        "last": highest(fix_time),
        "fixes": count(has_position),
    }
    cells = with_session_number(
        cell_spans(points, RIDE_KEY, TIME_COLUMN, gap, measures), RIDE_KEY
    ).dropna(subset="first")
    window_spec = Window.partitionBy(*RIDE_KEY, "session_no").orderBy("first")
    follows_gap = col("first") >= shift(lag("last").over(window_spec), gap)
    bridges = cells.select(
        *RIDE_KEY, CELL_COLUMN, "fixes", when(follows_gap, col("first")).alias("bridge")
    )

    fixes = with_cell(
        points.filter(has_position).select(*RIDE_KEY, *POINT_ORDER, *_POSITION_COLUMNS),
        TIME_COLUMN,
        gap,
    )
    has_bridge = col("bridge").isNotNull()
    joined = salted_join(
        fixes, bridges, [*RIDE_KEY, CELL_COLUMN], "fixes", wanted=has_bridge, how="left"
    )
    return joined.withColumn("bridged", col(TIME_COLUMN).eqNullSafe(col("bridge")))


def period_fixes(
    points: DataFrame, period: timedelta, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each session's ``first`` and ``last`` fix in every ``period`` that contains a fix.

    A fix is a point with a valid position, one per timestamp. The size of the downsampled track
    depends only on the session's duration, regardless of how often the meter reports.
    """
    fix_columns = (*POINT_ORDER, *_POSITION_COLUMNS)
    has_position = is_valid_position(position())
    bucketed = points.withColumn("period", floor_time(TIME_COLUMN, period))
    measures = {
        "first": earliest_measure(*fix_columns, among=has_position),
        "last": latest(*fix_columns, among=has_position),
    }
    spans = with_session_totals(
        cell_spans(bucketed, [*RIDE_KEY, "period"], TIME_COLUMN, gap, measures),
        RIDE_KEY,
    )
    return spans.filter(col("first").isNotNull()).select(
        *RIDE_KEY, "window_start", *measures
    )


def resample_tracks(
    points: DataFrame, interval: timedelta = MINUTE, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Resample each session's position at multiples of ``interval`` by linear interpolation."""
    previous_fix = col("before")
    next_fix = col("first")
    sample_time = col("at_minute")
    window_spec = Window.partitionBy(*RIDE_KEY, "window_start").orderBy(
        next_fix[TIME_COLUMN]
    )
    range_start = coalesce(
        shift(previous_fix[TIME_COLUMN], MICROSECOND), next_fix[TIME_COLUMN]
    )
    grid = (
        period_fixes(points, interval, gap)
        .withColumn("before", lag("last").over(window_spec))
        .withColumn(
            "at_minute",
            explode(
                aligned_time_sequence(range_start, next_fix[TIME_COLUMN], interval)
            ),
        )
    )
    is_exact_match = sample_time == next_fix[TIME_COLUMN]
    fraction = micros_between(previous_fix[TIME_COLUMN], sample_time) / micros_between(
        previous_fix[TIME_COLUMN], next_fix[TIME_COLUMN]
    )

    def interpolate(name: str) -> Column:
        interpolated = (
            previous_fix[name] + (next_fix[name] - previous_fix[name]) * fraction
        )
        return when(is_exact_match, next_fix[name]).otherwise(interpolated).alias(name)

    gap_seconds = when(is_exact_match, 0.0).otherwise(
        seconds_between(previous_fix[TIME_COLUMN], next_fix[TIME_COLUMN])
    )
    return grid.select(
        *RIDE_KEY,
        sample_time,
        *map(interpolate, _POSITION_COLUMNS),
        gap_seconds.alias("gap_seconds"),
    )
