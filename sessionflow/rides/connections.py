"""Connected-component analyses for stitching ride fragments and detecting dead zones."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, lead, when

from sessionflow.functions.geo import grid_cell, is_valid_position, position
from sessionflow.functions.times import MINUTE, shift
from sessionflow.functions.values import holds, integer_divide
from sessionflow.operators.components import with_components
from sessionflow.operators.measures import count
from sessionflow.operators.proximity import connecting_links
from sessionflow.operators.salting import salted_join
from sessionflow.operators.sessions import CELL_COLUMN, cell_spans, with_cell
from sessionflow.operators.windows import AllTime
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, has_status
from sessionflow.rides.trips import endpoint_measures
from sessionflow.schemas import DROPOFF, PICKUP
from sessionflow.sources.storage import materialize


def stitch_fragments(
    points: DataFrame, max_gap: timedelta = MINUTE, max_distance_m: float = 300.0
) -> DataFrame:
    """Group the ride ids that belong to a single ride split by meter restarts.

    An id that ends without a dropoff is linked to each id that starts without a pickup, at most
    ``max_gap`` later and ``max_distance_m`` metres away. Each group is identified by its lowest id.
    """
    rides = materialize(
        AllTime().aggregate(points, RIDE_KEY, TIME_COLUMN, endpoint_measures())
    )

    def get_dangling_endpoints(endpoint_column: str, expected_status: str) -> DataFrame:
        point = col(endpoint_column)
        fragments = rides.filter(
            ~has_status(expected_status, point) & is_valid_position(point)
        )
        endpoints = fragments.select(
            *RIDE_KEY, point[TIME_COLUMN], point["latitude"], point["longitude"]
        )
        return endpoints.toDF("node", "time", "latitude", "longitude")

    edges = connecting_links(
        get_dangling_endpoints("last", DROPOFF),
        get_dangling_endpoints("first", PICKUP),
        max_gap,
        max_distance_m,
    )
    groups = with_components(rides.select(*RIDE_KEY), "ride_id", edges)
    return groups.toDF("ride_id", "group_id", "group_size")


def find_dead_zones(
    points: DataFrame,
    min_gap: timedelta = 2 * MINUTE,
    cells_per_degree: int = 500,
    max_points_per_loss: int = 10,
) -> DataFrame:
    """Find grid cells with a signal loss rate of at least ``1 / max_points_per_loss``, by region.

    A signal loss is a point followed by a reporting gap of at least ``min_gap``. Qualifying cells
    that share a side or corner form a region, identified by its first cell in row-major order.
    A ride's final points are excluded because they give no information about connectivity.
    """
    cells = _count_signal_losses_by_cell(points, min_gap, cells_per_degree)

    # Assign row-major cell ids, with padding so that adjacency never wraps around to the next row.
    offset = 181 * cells_per_degree
    width = 2 * offset
    cell_id = (col("cell_lat").cast("long") + offset) * width + col("cell_lon") + offset
    dead_cells = cells.filter(
        col("losses") * max_points_per_loss >= col("points")
    ).withColumn("cell", cell_id)
    dead_cells = materialize(dead_cells)

    forward_neighbours = [
        col("cell") + step for step in (1, width - 1, width, width + 1)
    ]
    edges = dead_cells.select(
        col("cell").alias("near"), explode(array(*forward_neighbours)).alias("cell")
    )
    regions = with_components(
        dead_cells, "cell", edges.join(dead_cells, "cell", "left_semi")
    )
    return regions.select(
        *cells.columns,
        (integer_divide(col("component"), width) - offset)
        .cast("int")
        .alias("region_lat"),
        (col("component") % width - offset).cast("int").alias("region_lon"),
        col("component_size").alias("region_cells"),
    )


def _count_signal_losses_by_cell(
    points: DataFrame, min_gap: timedelta, cells_per_degree: int
) -> DataFrame:
    """Count each grid cell's non-final ride points and those followed by a gap of at least ``min_gap``.

    Only the last timestamp of a span can start a gap or end a ride, so the points need no sorting.
    """
    spans = cell_spans(points, RIDE_KEY, TIME_COLUMN, min_gap, {"size": count()})
    next_start = lead("window_start").over(
        Window.partitionBy(*RIDE_KEY).orderBy("window_start")
    )
    gap_start = when(
        ~holds(next_start < col("window_end")), shift("window_end", -min_gap)
    )
    span_ends = spans.select(
        *RIDE_KEY,
        CELL_COLUMN,
        "size",
        gap_start.alias("end"),
        next_start.isNotNull().alias("resumes"),
    )

    cell_lat, cell_lon = grid_cell(position(), cells_per_degree)
    binned_points = with_cell(
        points.filter(is_valid_position(position())), TIME_COLUMN, min_gap
    ).select(
        *RIDE_KEY,
        CELL_COLUMN,
        TIME_COLUMN,
        cell_lat.alias("cell_lat"),
        cell_lon.alias("cell_lon"),
    )
    is_gap_start = col(TIME_COLUMN).eqNullSafe(col("end"))
    return (
        salted_join(
            binned_points,
            span_ends,
            [*RIDE_KEY, CELL_COLUMN],
            "size",
            wanted=isnotnull("end"),
            how="left",
        )
        .filter(~is_gap_start | col("resumes"))
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count("*").alias("points"), count_if(is_gap_start).alias("losses"))
    )
