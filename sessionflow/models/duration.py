"""Trip duration prediction at pickup time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from sessionflow.functions.geo import grid_cell
from sessionflow.functions.times import (
    DAY,
    SECOND,
    timestamp_literal,
    micros,
    micros_between,
)
from sessionflow.operators.ranks import exact_median
from sessionflow.operators.salting import salted_join
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN
from sessionflow.rides.trips import MAX_TRIP_DURATION, complete_trips
from sessionflow.sources.storage import materialize

# Grid cells per degree, from the finest resolution to a single global cell.
RESOLUTIONS = (100, 50, 0)

# Candidate values for the minimum number of trips required to use a cell's median.
MIN_TRIP_THRESHOLDS = (5, 10, 20, 40)


def predict_durations(points: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict durations of trips starting at or after ``cutoff`` from trips that ended before it.

    Pickup location is the strongest predictor. The prediction is the median duration in the finest
    grid cell around the pickup that has enough trips, since the median minimizes absolute error.
    The minimum trip count is tuned using the last day before ``cutoff`` as a validation set.
    """
    pickup = col("pickup")
    trips = complete_trips(points).filter(
        col("seconds") <= MAX_TRIP_DURATION.total_seconds()
    )
    trips = materialize(
        trips.select(
            *RIDE_KEY,
            pickup[TIME_COLUMN].alias("pickup_time"),
            col("dropoff")[TIME_COLUMN].alias("dropoff_time"),
            col("seconds").alias("actual_seconds"),
            array(*(_cell_key(pickup, resolution) for resolution in RESOLUTIONS)).alias(
                "areas"
            ),
        )
    )
    validation_set = _with_medians(
        trips.filter(col("dropoff_time") < timestamp_literal(cutoff)), cutoff - DAY
    )
    abs_errors = (
        F.sum(F.abs(_estimate_duration(min_trips) - col("actual_seconds")))
        for min_trips in MIN_TRIP_THRESHOLDS
    )
    _, min_trips = min(
        zip(
            validation_set.agg(*map(zeroifnull, abs_errors)).first(),
            MIN_TRIP_THRESHOLDS,
        )
    )
    prediction = _estimate_duration(min_trips).alias("predicted_seconds")
    return _with_medians(trips, cutoff).select(
        *RIDE_KEY, "pickup_time", "actual_seconds", prediction
    )


def _with_medians(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Join trips from ``cutoff`` onward to their cells' historical trip counts and medians.

    Hot cells are salted to limit skew, and the global median is a literal rather than a join.
    """
    training_set = trips.filter(col("dropoff_time") < timestamp_literal(cutoff)).select(
        explode("areas").alias("area"),
        micros_between("pickup_time", "dropoff_time").alias("took"),
    )
    medians = materialize(exact_median(training_set, ["area"], "took", micros(SECOND)))
    *stats_by_level, global_stats = (
        medians.filter(col("area.resolution") == res) for res in RESOLUTIONS
    )
    (global_median,) = global_stats.agg(F.max("median")).first()

    scoring_set = trips.filter(col("pickup_time") >= timestamp_literal(cutoff))
    for level, cell_stats in enumerate(stats_by_level):
        keyed_trips = scoring_set.withColumn("area", col("areas")[level])
        cell_lookup = cell_stats.toDF("area", f"size_{level}", f"median_{level}")
        scoring_set = salted_join(
            keyed_trips, cell_lookup, ["area"], f"size_{level}", how="left"
        )
    return scoring_set.withColumn("overall", lit(global_median).cast("double"))


def _estimate_duration(min_trips: int) -> Column:
    levels = range(len(RESOLUTIONS) - 1)
    eligible_medians = (
        when(col(f"size_{n}") >= min_trips, col(f"median_{n}")) for n in levels
    )
    return coalesce(*eligible_medians, "overall") / 1e6


def _cell_key(location: Column, resolution: int) -> Column:
    row, column = grid_cell(location, resolution)
    return struct(
        lit(resolution).alias("resolution"), row.alias("row"), column.alias("column")
    )
