"""Approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from sessionflow.plans import fleet, live
from tests import brute_force
from tests.awkward import HOUR
from tests.compare import collect_rows

DAY = 24 * HOUR

pytestmark = pytest.mark.parametrize("tables", ["awkward", "large", "empty"])


def assert_quantiles(rows, values_by_group, quantiles, relative_error):
    assert sorted(row[0] for row in rows) == sorted(values_by_group)
    for group, count, *estimates in rows:
        values = sorted(values_by_group[group])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (
                bisect_right(values, estimate)
                >= (quantile - relative_error) * count - 1
            )
            assert (
                bisect_left(values, estimate) <= (quantile + relative_error) * count + 1
            )


def test_active_rides(spark, data, tables):
    points = brute_force.points(data[tables])
    periods = {("total", None): points}
    periods |= brute_force.group_rows(
        points, lambda row: ("hour", row["t"] // HOUR * HOUR)
    )
    periods |= brute_force.group_rows(
        points, lambda row: ("day", row["t"] // DAY * DAY)
    )
    actual = collect_rows(fleet.approx_active_rides(spark, data[tables]))
    assert len(actual) == len(periods)
    for level, start, point_count, estimate in actual:
        ride_count = len({row["ride_id"] for row in periods[level, start]})
        assert point_count == len(periods[level, start])
        assert abs(estimate - ride_count) <= max(
            0.05 * ride_count, 2
        ) and estimate >= min(point_count, 1)


def test_duration_quantiles(spark, data, tables):
    durations = {}
    for session in brute_force.sessions(brute_force.points(data[tables])):
        day = date(1970, 1, 1) + timedelta(days=session[0]["t"] // DAY)
        durations.setdefault(day, []).append((session[-1]["t"] - session[0]["t"]) / 1e6)
    actual = collect_rows(fleet.approx_duration_quantiles(spark, data[tables]))
    assert_quantiles(actual, durations, (0.5, 0.9, 0.99), 0.005)


def test_arrival_lag(spark, data, tables):
    lags = {}
    for row in brute_force.deliveries(data[tables]):
        if row["t"] is not None:
            hour = row["publish_time"] // HOUR * HOUR
            lags.setdefault(hour, []).append((row["publish_time"] - row["t"]) / 1e6)
    actual = collect_rows(live.approx_arrival_lag(spark, data[tables]))
    assert_quantiles(actual, lags, (0.5, 0.95, 0.99), 0.002)
