"""Geospatial expressions. A position is any struct with ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def position() -> Column:
    """Build a position struct from the ``latitude`` and ``longitude`` columns."""
    return struct("latitude", "longitude")


def is_valid_position(point: Column) -> Column:
    """Check that ``point`` is in range and not (0, 0), which indicates a missing GPS fix."""
    latitude = point["latitude"]
    longitude = point["longitude"]
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine great-circle distance in metres, or null if a position is missing."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def grid_cell(point: Column, cells_per_degree: int) -> tuple[Column, Column]:
    """Return the grid row and column of ``point``, which must be a valid position."""
    return (
        floor(point["latitude"] * cells_per_degree).cast("int"),
        floor(point["longitude"] * cells_per_degree).cast("int"),
    )


def cartesian_m(point: Column) -> tuple[Column, Column, Column]:
    """Convert ``point`` to Earth-centred Cartesian coordinates in metres.

    These have no discontinuities at the poles or the antimeridian.
    """
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    return (
        EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    )
