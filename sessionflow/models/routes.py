"""Clustering of sessions by route.

Each track is resampled to a few evenly spaced waypoints, independent of speed and reporting rate.
Tracks whose start, midpoint and end fall in the same grid cells form a *bundle*; longer tracks use
larger cells. Only bundles, whose count is bounded by the grid, are compared, and only with those in
neighboring cells. A bundle is merged into a larger one nearby, so that cell boundaries do not split
a route.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    explode,
    floor,
    getbit,
    greatest,
    lag,
    lead,
    lit,
    log2,
    min_by,
    sequence,
    struct,
    when,
    zip_with,
)

from sessionflow.functions.geo import distance_m
from sessionflow.functions.times import MINUTE
from sessionflow.operators.measures import total
from sessionflow.operators.salting import salted_join, with_group_totals
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN
from sessionflow.rides.tracks import is_jump, period_fixes
from sessionflow.sources.storage import materialize

WAYPOINTS = 7

# Cell size at scale 0, for tracks of up to 2 km. Each higher scale doubles both lengths.
SMALLEST_CELL_DEGREES = 0.0025

_SESSION_KEYS = (*RIDE_KEY, "window_start")
_AXES = ("latitude", "longitude")


def cluster_routes(points: DataFrame, tolerance: float = 0.12) -> DataFrame:
    """Return each non-stationary session with its route, the route's size and ``typical_track``.

    ``deviation_m`` is the mean distance between the session's waypoints and the typical track's. A
    bundle can merge into another if their mean distance is at most ``tolerance`` times its length.
    """
    scale = greatest(floor(log2(col("length") / 1000)), lit(0))
    key_points = (
        _to_cell_coordinates(idx, col("scale"))
        for idx in (0, WAYPOINTS // 2, WAYPOINTS - 1)
    )
    bundle_key = concat_ws(
        " ", "scale", *(concat_ws(",", *map(floor, coords)) for coords in key_points)
    )
    tracks = materialize(
        waypoints(points).withColumn("scale", scale).withColumn("bundle", bundle_key)
    )
    bundles = tracks.groupBy("bundle", "scale").agg(
        count("*").alias("size"),
        avg("length").alias("length"),
        _mean_track().alias("track"),
    )
    routes = _assign_routes(materialize(bundles), tolerance)
    return salted_join(tracks, routes, ["bundle"], "size").select(
        *_SESSION_KEYS,
        "route_id",
        "route_sessions",
        _mean_track_distance(col("track"), col("typical_track")).alias("deviation_m"),
        "typical_track",
    )


def waypoints(points: DataFrame) -> DataFrame:
    """Return each non-stationary session's ``length`` and ``track`` of evenly spaced waypoints."""
    fix, prev_fix = col("fix"), col("before")
    session_window = Window.partitionBy(*_SESSION_KEYS)
    ordered_window = session_window.orderBy(fix[TIME_COLUMN])
    endpoints = (
        struct(*(f"{end}.{name}" for name in (TIME_COLUMN, *_AXES)))
        for end in ("first", "last")
    )
    sampled_fixes = period_fixes(points, MINUTE).select(
        *_SESSION_KEYS, explode(array_distinct(array(*endpoints))).alias("fix")
    )

    # A fix that is unreachable from both neighbors is a GPS error, not a detour.
    with_neighbors = sampled_fixes.withColumns(
        {
            "before": lag(fix).over(ordered_window),
            "after": lead(fix).over(ordered_window),
        }
    )
    is_prev_reachable = prev_fix.isNotNull() & ~is_jump(prev_fix, fix)
    is_next_reachable = col("after").isNotNull() & ~is_jump(fix, col("after"))
    legs = (
        with_neighbors.filter(is_prev_reachable | is_next_reachable)
        .withColumn("before", lag(fix).over(ordered_window))
        .withColumn("leg", distance_m(prev_fix, fix))
        .filter(col("leg") > 0)
        .withColumn("covered", F.sum("leg").over(ordered_window))
        .withColumn("length", F.max("covered").over(session_window))
    )

    def interpolate_waypoint(fraction: float) -> Column:
        overshoot = col("covered") - fraction * col("length")
        prev_weight = overshoot / col("leg")
        coords = (
            (fix[axis] - (fix[axis] - prev_fix[axis]) * prev_weight).alias(axis)
            for axis in _AXES
        )
        return min_by(struct(*coords), when(overshoot >= 0, fix[TIME_COLUMN]))

    track = array(
        *(interpolate_waypoint(idx / (WAYPOINTS - 1)) for idx in range(WAYPOINTS))
    )
    return legs.groupBy(*_SESSION_KEYS).agg(
        F.max("length").alias("length"), track.alias("track")
    )


def _assign_routes(bundles: DataFrame, tolerance: float) -> DataFrame:
    """Assign each bundle to the nearest leader within the tolerance, falling back to itself.

    A bundle is a leader if no bundle within the tolerance is larger. Merging only into leaders
    prevents routes from chaining across the map through adjacent bundles.
    """
    scale = col("scale")
    neighbor_bits = col("sides")
    endpoint_coords = [
        *_to_cell_coordinates(0, scale),
        *_to_cell_coordinates(WAYPOINTS - 1, scale),
    ]
    bundles_by_cell = bundles.select(
        array(scale, *map(floor, endpoint_coords)).alias("cells"),
        struct("size", "bundle", "track").alias("other"),
    )
    nearest_cells = (
        floor(coord - 0.5) + getbit(neighbor_bits, lit(bit))
        for bit, coord in enumerate(endpoint_coords)
    )
    neighbors = materialize(
        bundles.withColumn("scale", explode(sequence(scale - 1, scale + 1)))
        .withColumn(
            "sides", explode(sequence(lit(0), lit(2 ** len(endpoint_coords) - 1)))
        )
        .withColumn("cells", array(scale, *nearest_cells))
        .join(bundles_by_cell, "cells")
        .withColumn("apart", _mean_track_distance(col("track"), col("other.track")))
        .filter(col("apart") <= tolerance * col("length"))
        .select("bundle", "other", "apart")
    )
    largest_neighbors = neighbors.groupBy("bundle").agg(
        F.max("other")["bundle"].alias("leader")
    )
    leaders = largest_neighbors.filter(col("bundle") == col("leader")).select("leader")
    candidates = neighbors.join(leaders, col("other.bundle") == col("leader"), "left")
    sort_key = struct(col("leader").isNull(), "apart", "other.bundle")
    best_matches = candidates.groupBy("bundle").agg(
        min_by("other", sort_key).alias("route")
    )
    assignments = best_matches.join(bundles, "bundle").select(
        "bundle",
        "size",
        col("route.bundle").alias("route_id"),
        col("route.track").alias("typical_track"),
    )
    return with_group_totals(
        assignments, ["route_id"], {"route_sessions": total("size")}, ["bundle"]
    )


def _to_cell_coordinates(waypoint_idx: int, scale: Column) -> list[Column]:
    """Convert a waypoint's latitude and longitude to grid cell units at ``scale``."""
    cell_size = SMALLEST_CELL_DEGREES * F.pow(lit(2), scale)
    return [col("track")[waypoint_idx][axis] / cell_size for axis in _AXES]


def _mean_track() -> Column:
    def mean_waypoint(idx: int) -> Column:
        return struct(*(avg(col("track")[idx][axis]).alias(axis) for axis in _AXES))

    return array(*map(mean_waypoint, range(WAYPOINTS)))


def _mean_track_distance(track: Column, other_track: Column) -> Column:
    distances = zip_with(track, other_track, distance_m)
    return aggregate(distances, lit(0.0), lambda acc, x: acc + x) / WAYPOINTS
