"""Session anomaly scoring, for detecting faulty or tampered meters."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from sessionflow.functions.values import finite_or_null
from sessionflow.operators.ranks import with_rank
from sessionflow.operators.ranks import QUANTILE_ACCURACY
from sessionflow.rides.points import RIDE_KEY
from sessionflow.rides.tracks import trip_measures
from sessionflow.sources.storage import materialize

_QUARTILES = (0.25, 0.5, 0.75)

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Lower bound, so that a difference of a few percent is not flagged in a near-uniform fleet.
_MIN_STDDEV = 0.05


def score_sessions(points: DataFrame) -> DataFrame:
    """Return each session's features, anomaly ``score``, ``strongest`` contributor and ``rank``.

    Each feature is log-transformed and standardized by the fleet's median and IQR, which are robust
    to outliers. The score is the L2 norm of the resulting z-scores. A missing feature, such as the
    speed of a single-point session, contributes zero.
    """
    duration = col("duration")
    km = col("distance_m") / 1000
    fare = col("meter_span")
    features = {
        "duration": duration,
        "seconds_per_point": try_divide(duration, col("count") - 1),
        "fare_per_minute": finite_or_null(try_divide(fare, duration / 60)),
        "fare_per_km": finite_or_null(try_divide(fare, km)),
        "km_per_hour": try_divide(km, duration / 3600),
    }
    sessions = (
        trip_measures(points)
        .withColumns(features)
        .select(*RIDE_KEY, "window_start", *features)
    )
    sessions = materialize(sessions)
    quartiles = sessions.agg(
        *(
            percentile_approx(log1p(name), _QUARTILES, QUANTILE_ACCURACY)
            for name in features
        )
    ).first()

    z_scores = {
        name: _robust_z_score(name, values) for name, values in zip(features, quartiles)
    }
    score = sqrt(reduce(add, (F.pow(z_score, 2) for z_score in z_scores.values())))
    contributions = (struct(z_score, lit(name)) for name, z_score in z_scores.items())
    scored = sessions.withColumns(
        {"score": score, "strongest": greatest(*contributions)["col2"], "calm": -score}
    )
    ranked = with_rank(scored, "rank", ["calm", *RIDE_KEY, "window_start"])
    return ranked.select(
        "rank", *RIDE_KEY, "window_start", "score", "strongest", *features
    )


def _robust_z_score(feature: str, quartiles: list[float] | None) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    robust_stddev = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_STDDEV)
    return zeroifnull(F.abs(log1p(feature) - median) / robust_stddev)
