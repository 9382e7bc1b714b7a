"""Trip extraction and sessionization rules beyond a simple inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from sessionflow.functions.geo import grid_cell, is_valid_position
from sessionflow.functions.times import (
    HOUR,
    SECOND,
    micros,
    micros_between,
    seconds_between,
    shift,
)
from sessionflow.functions.values import finite_or_null, integer_divide
from sessionflow.operators.measures import (
    Measure,
    count,
    earliest_measure,
    highest,
    latest,
    min_measure,
    total,
)
from sessionflow.operators.ordered import slice_in_order
from sessionflow.operators.ranks import exact_median
from sessionflow.operators.salting import salted_join
from sessionflow.operators.sessions import (
    BOUND_COLUMNS,
    CELL_COLUMN,
    cell_spans,
    with_session_totals,
    with_cell,
)
from sessionflow.rides.points import (
    RIDE_KEY,
    TIME_COLUMN,
    is_same_session,
    has_status,
    ride_sessions,
)
from sessionflow.schemas import DROPOFF, PICKUP, SESSION_GAP
from sessionflow.sources.storage import materialize

# Longer durations indicate a meter left running rather than a real trip.
MAX_TRIP_DURATION = 2 * HOUR

# The origin and destination grid cells of a trip.
ROUTE_COLUMNS = ["from_lat", "from_lon", "to_lat", "to_lon"]


def endpoint_measures(*fields: str) -> dict[str, Measure]:
    """Build ``first`` and ``last`` delivery measures with time, status, position and ``fields``."""
    tiebreakers = ("point_idx", "ride_status", "message_id", "batch_no")
    columns = (TIME_COLUMN, *tiebreakers, "latitude", "longitude", *fields)
    return {"first": earliest_measure(*columns), "last": latest(*columns)}


def complete_trips(
    points: DataFrame, *fields: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return sessions that start with a ``pickup`` and end with a ``dropoff`` at valid positions.

    Both endpoints are structs from :func:`endpoint_measures`; ``seconds`` is the trip duration.
    """
    pickup = col("pickup")
    dropoff = col("dropoff")
    sessions = ride_sessions(points, endpoint_measures(*fields), gap).select(
        *RIDE_KEY,
        col("first").alias("pickup"),
        col("last").alias("dropoff"),
        seconds_between("window_start", "last_time").alias("seconds"),
    )
    is_complete = has_status(PICKUP, pickup) & has_status(DROPOFF, dropoff)
    return sessions.filter(
        is_complete & is_valid_position(pickup) & is_valid_position(dropoff)
    )


def routed_trips(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return each complete trip's ``ROUTE_COLUMNS``, ``pickup_time``, ``micros`` and ``fare``.

    The fare is null if it is missing or not finite.
    """
    pickup = col("pickup")
    dropoff = col("dropoff")
    trips = complete_trips(points, "meter_reading").select(
        *RIDE_KEY,
        *grid_cell(pickup, cells_per_degree),
        *grid_cell(dropoff, cells_per_degree),
        pickup[TIME_COLUMN],
        micros_between(pickup[TIME_COLUMN], dropoff[TIME_COLUMN]),
        finite_or_null(dropoff["meter_reading"]),
    )
    return trips.toDF(*RIDE_KEY, *ROUTE_COLUMNS, "pickup_time", "micros", "fare")


def priced_trips(points: DataFrame) -> DataFrame:
    """Return the :func:`routed_trips` with a non-null fare."""
    return routed_trips(points).dropna(subset="fare")


def usual_fares(points: DataFrame) -> DataFrame:
    """Return the priced trip count (``past_trips``) and exact median ``usual_fare`` per route."""
    medians = exact_median(priced_trips(points), ROUTE_COLUMNS, "fare", bin_width=1)
    return medians.toDF(*ROUTE_COLUMNS, "past_trips", "usual_fare")


def aggregate_flows(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the trip count, exact median duration and mean fare per origin-destination pair."""
    trips = materialize(
        routed_trips(points, cells_per_degree).select(*ROUTE_COLUMNS, "micros", "fare")
    )
    totals = trips.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"), avg("fare").alias("mean_fare")
    )
    medians = exact_median(trips, ROUTE_COLUMNS, "micros", micros(SECOND))
    return totals.join(medians, ROUTE_COLUMNS).select(
        *ROUTE_COLUMNS,
        "trips",
        (col("median") / 1e6).alias("median_duration"),
        "mean_fare",
    )


def dropoff_sessions(points: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize on both inactivity and dropoffs, to separate trips that reuse a ride ID."""
    # A dropoff sorts last among equal timestamps, so it directly precedes the first later point.
    flagged = points.withColumn("drops_off", has_status(DROPOFF))
    previous = col("previous")
    after_dropoff = previous["drops_off"] & (col(TIME_COLUMN) > previous[TIME_COLUMN])
    measures = {
        "first_time": min_measure(TIME_COLUMN),
        "last_time": highest(TIME_COLUMN),
        "count": total("copies"),
        "dropped_off": highest("drops_off"),
    }
    ordered_slices = slice_in_order(flagged, RIDE_KEY, [TIME_COLUMN, "drops_off"])
    return ordered_slices.runs(is_same_session(gap) & ~after_dropoff, measures).select(
        *RIDE_KEY,
        "first_time",
        "last_time",
        "count",
        seconds_between("first_time", "last_time").alias("duration"),
        when(col("dropped_off"), "dropoff").otherwise("silence").alias("closed_by"),
    )


def split_sessions_by_duration(
    points: DataFrame,
    max_duration: timedelta = MAX_TRIP_DURATION,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Split each session into segments shorter than ``max_duration``, aligned to its start.

    Nearly all time cells fall within one segment. Individual points are only reprocessed for
    cells that cross a segment boundary.
    """

    def segment_index(time: Column | str) -> Column:
        return integer_divide(
            micros_between("window_start", time), micros(max_duration)
        )

    measures = {
        "first_time": min_measure(TIME_COLUMN),
        "last_time": highest(TIME_COLUMN),
        "count": count(),
    }
    cells = materialize(
        with_session_totals(
            cell_spans(points, RIDE_KEY, TIME_COLUMN, gap, measures), RIDE_KEY
        )
    )
    crosses_boundary = segment_index("first_time") != segment_index("last_time")
    points_with_cell = with_cell(
        points.select(*RIDE_KEY, TIME_COLUMN), TIME_COLUMN, gap
    )
    boundary_points = salted_join(
        points_with_cell,
        cells,
        [*RIDE_KEY, CELL_COLUMN],
        "count",
        wanted=crosses_boundary,
    )
    partial_aggs = cells.filter(~crosses_boundary).select(
        *RIDE_KEY, *BOUND_COLUMNS, *measures
    )
    partial_aggs = partial_aggs.union(
        boundary_points.select(
            *RIDE_KEY, *BOUND_COLUMNS, TIME_COLUMN, TIME_COLUMN, lit(1)
        )
    )
    segment_keys = col("window_start").alias("session_start"), segment_index(
        "first_time"
    ).alias("piece_no")
    return partial_aggs.groupBy(*RIDE_KEY, *segment_keys).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("count").alias("count"),
        F.max(shift("last_time", gap) == col("window_end")).alias("is_last"),
    )
