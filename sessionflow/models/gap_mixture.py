"""Mixture model of regular reporting intervals and irregular pauses, for tuning the session gap."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import log

from sessionflow.rides.gaps import reporting_intervals
from sessionflow.sources.storage import materialize


class Component(NamedTuple):
    """A Gaussian component over ln(seconds), with its mixture weight."""

    weight: float
    log_mean: float
    log_sd: float


INITIAL_MIXTURE = (
    Component(0.5, math.log(10), 1.0),
    Component(0.5, math.log(480), 1.0),
)

# Meters report at near-constant rates; this floor stops a component from collapsing onto one.
MIN_STDDEV = 0.05

# Moments are centered on the previous mean, which is close to the new one, for numerical stability.
# The mixture is an array indexed at runtime, so all iterations reuse the same generated code.
_EM_STEP_SQL = """
WITH paired AS (
    SELECT x, count, explode(array(1, 2)) AS component,
        from_json(:mixture, 'array<struct<weight double, log_mean double, log_sd double>>') AS both
    FROM {intervals}),
rivals AS (
    SELECT x, count, component, both[component - 1] AS own, both[2 - component] AS rival
    FROM paired),
memberships AS (
    SELECT *, x - own.log_mean AS off, CASE
        WHEN own.weight = 0 THEN 0
        WHEN rival.weight = 0 THEN count
        ELSE count / (1 + exp(
            ln(rival.weight) - ln(rival.log_sd) - pow((x - rival.log_mean) / rival.log_sd, 2) / 2
            - ln(own.weight) + ln(own.log_sd) + pow((x - own.log_mean) / own.log_sd, 2) / 2))
        END AS share
    FROM rivals),
moments AS (
    SELECT component, sum(share) / sum(count) AS weight,
        max(own.log_mean) AS former_mean, max(own.log_sd) AS former_sd,
        try_divide(sum(share * off), sum(share)) AS moved,
        try_divide(sum(share * off * off), sum(share)) AS squared
    FROM memberships GROUP BY component)
SELECT component, weight, former_mean + coalesce(moved, 0) AS log_mean,
    CASE WHEN moved IS NULL THEN former_sd
        ELSE greatest(sqrt(greatest(squared - moved * moved, 0)), :least) END AS log_sd
FROM moments
"""


def fit_gap_mixture(points: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit two log-normal components to the reporting intervals by expectation-maximization.

    Intervals are pre-aggregated into counts per distinct value. Each iteration is then a single
    aggregation over that table, yielding the six mixture parameters.
    """
    interval_counts = reporting_intervals(points).groupBy("seconds").count()
    log_intervals = materialize(
        interval_counts.select(log("seconds").alias("x"), "count")
    )
    mixture = INITIAL_MIXTURE
    for _ in range(iterations - 1):
        component_rows = sorted(_em_step(log_intervals, mixture).collect())
        if not component_rows:
            break
        mixture = [Component(*parameters) for _, *parameters in component_rows]
    return _em_step(log_intervals, mixture)


def _em_step(log_intervals: DataFrame, mixture: Sequence[Component]) -> DataFrame:
    """Run one EM iteration and return the updated components, or no rows for empty input."""
    mixture_json = json.dumps([component._asdict() for component in mixture])
    return log_intervals.sparkSession.sql(
        _EM_STEP_SQL,
        args={"mixture": mixture_json, "least": MIN_STDDEV},
        intervals=log_intervals,
    )
