"""Deterministic k-means clustering of pickup locations.

MLlib's k-means uses a random initialization that depends on how the data is partitioned. Here the
initial centroids come from the four quadrants around the mean, and additional ones are sampled by
hashing the position. Results are therefore reproducible and, since no step increases the squared
error, never worse than the quadrant baseline.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    xxhash64,
)

from sessionflow.functions.geo import is_valid_position, position
from sessionflow.rides.points import has_status
from sessionflow.schemas import PICKUP
from sessionflow.sources.storage import materialize

CELL_DEGREES = 0.001
CONVERGENCE_TOLERANCE_DEGREES = 0.0008

Centroid = tuple[float, float]

_AXES = ("latitude", "longitude")


def pickup_areas(deliveries: DataFrame, k: int = 8) -> DataFrame:
    """Return ``k`` centroids, ordered south to north, with pickup counts and squared errors.

    Distance is Euclidean in degrees. With fewer than ``k`` distinct positions, each forms its own
    cluster.
    """
    pickups = deliveries.filter(has_status(PICKUP) & is_valid_position(position()))
    locations = materialize(pickups.groupBy("latitude", "longitude").count())
    centroids = [(row.latitude, row.longitude) for row in locations.take(k + 1)]
    if len(centroids) > k:
        centroids = _fit_centroids(locations, k)

    sorted_centroids = sorted(centroids) or [(0.0, 0.0)]
    latitudes, longitudes = (lit(list(values)) for values in zip(*sorted_centroids))
    totals = (
        _assign_clusters(locations, sorted_centroids)
        .groupBy("area")
        .agg(F.sum("count"), F.sum("error"))
    )
    cluster_idx = col("area")
    return totals.toDF("area", "pickups", "squared_error").select(
        (cluster_idx + 1).alias("cluster_no"),
        latitudes[cluster_idx].alias("latitude"),
        longitudes[cluster_idx].alias("longitude"),
        "pickups",
        "squared_error",
    )


def _fit_centroids(locations: DataFrame, k: int) -> list[Centroid]:
    """Fit centroids, warm-starting on small grid cells to reduce full scans of ``locations``.

    The grid is aligned to the mean, so that each cell lies within one quadrant.
    """
    center = locations.agg(*_weighted_mean_position()).first()
    north, east = (ceil((col(axis) - center[axis]) / CELL_DEGREES) for axis in _AXES)
    cells = locations.groupBy(north.alias("north"), east.alias("east"))
    cells = materialize(
        cells.agg(*_weighted_mean_position(), F.sum("count").alias("count"))
    )
    quadrant = (2 * (col("north") > 0).cast("int") + (col("east") > 0).cast("int")) % k
    initial_centroids = (
        cells.groupBy(quadrant).agg(*_weighted_mean_position()).select(*_AXES).collect()
    )
    return _run_kmeans(
        locations, _run_kmeans(cells, sorted(map(tuple, initial_centroids)), k), k
    )


def _run_kmeans(
    locations: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd's algorithm to convergence, splitting the highest-error clusters to reach ``k``."""
    while True:
        clusters = _summarize_clusters(_assign_clusters(locations, centroids))
        max_shift = max(
            math.dist(centroids[cluster.area], cluster.mean) for cluster in clusters
        )
        if max_shift <= CONVERGENCE_TOLERANCE_DEGREES and len(clusters) == k:
            return centroids
        splittable = sorted(
            (cluster for cluster in clusters if cluster.error),
            key=lambda cluster: -cluster.error,
        )
        if not splittable:
            return [centroids[cluster.area] for cluster in clusters]
        new_centroids = [
            tuple(cluster.candidate) for cluster in splittable[: k - len(clusters)]
        ]
        centroids = [*(tuple(cluster.mean) for cluster in clusters), *new_centroids]


def _assign_clusters(locations: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid (lowest on ties) and the weighted squared error."""
    squared_distances_sql = ", ".join(
        f"pow(latitude - ({latitude!r}D), 2) + pow(longitude - ({longitude!r}D), 2)"
        for latitude, longitude in centroids
    )
    min_squared_distance = array_min("squares")
    return locations.withColumn(
        "squares", expr(f"array({squared_distances_sql})")
    ).withColumns(
        {
            "area": array_position("squares", min_squared_distance).cast("int") - 1,
            "error": min_squared_distance * col("count"),
        }
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect each cluster's mean, total error and a position sampled in proportion to error."""
    uniform = (pmod(xxhash64("latitude", "longitude"), lit(2**32)) + 0.5) / 2**32
    clusters = assignments.groupBy("area").agg(
        array(*_weighted_mean_position()).alias("mean"),
        F.sum("error").alias("error"),
        max_by(position(), col("error") / -log(uniform)).alias("candidate"),
    )
    return sorted(clusters.collect())


def _weighted_mean_position() -> list[Column]:
    """Return the weighted mean position, clamped so that it is exact for a single position."""
    means = {axis: F.sum(col(axis) * col("count")) / F.sum("count") for axis in _AXES}
    return [
        least(greatest(mean, F.min(axis)), F.max(axis)).alias(axis)
        for axis, mean in means.items()
    ]
