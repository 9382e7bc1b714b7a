"""Linear regression of fares on the distance and duration of complete trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from sessionflow.functions.geo import distance_m
from sessionflow.functions.values import finite_or_null
from sessionflow.rides.trips import MAX_TRIP_DURATION, complete_trips

# Distance and duration are treated as collinear unless the scaled determinant exceeds this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_fare_model(points: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_km * km + per_minute * minutes`` by least squares.

    With two predictors the covariances give a closed-form solution, so the fit is a single
    aggregation. If there is no unique solution, every column except ``trips`` is null.
    """
    trips = (
        complete_trips(points, "meter_reading")
        .filter(col("seconds") <= MAX_TRIP_DURATION.total_seconds())
        .select(
            (distance_m(col("pickup"), col("dropoff")) / 1000).alias("km"),
            (col("seconds") / 60).alias("minutes"),
            finite_or_null(col("dropoff.meter_reading")).alias("fare"),
        )
        .dropna(subset="fare")
    )
    var_km = var_pop("km")
    var_minutes = var_pop("minutes")
    cov_km_minutes = covar_pop("km", "minutes")
    cov_km_fare = covar_pop("km", "fare")
    cov_minutes_fare = covar_pop("minutes", "fare")
    determinant = var_km * var_minutes - cov_km_minutes * cov_km_minutes
    scale = avg(F.pow("km", 2)) * avg(F.pow("minutes", 2))
    safe_determinant = when(determinant > _COLLINEARITY_TOLERANCE * scale, determinant)

    per_km = (
        cov_km_fare * var_minutes - cov_minutes_fare * cov_km_minutes
    ) / safe_determinant
    per_minute = (
        cov_minutes_fare * var_km - cov_km_fare * cov_km_minutes
    ) / safe_determinant
    residual_var = (
        var_pop("fare") - per_km * cov_km_fare - per_minute * cov_minutes_fare
    )
    return trips.agg(
        count("*").alias("trips"),
        (avg("fare") - per_km * avg("km") - per_minute * avg("minutes")).alias(
            "base_fare"
        ),
        per_km.alias("per_km"),
        per_minute.alias("per_minute"),
        sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
    )
