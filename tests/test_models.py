"""Tests for the models against NumPy references, holdout baselines and synthetic patterns."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, unix_micros

from sessionflow.models import (
    anomalies,
    duration,
    fares,
    gap_mixture,
    pickup_areas,
    resumption,
    routes,
)
from sessionflow.operators import salting
from sessionflow.plans import models
from sessionflow.plans.inputs import read_recorded_points
from sessionflow.rides.clocks import diagnose_clocks
from tests import brute_force
from tests.awkward import HOUR, SECOND, START, at, point
from tests.compare import collect_records, collect_rows
from tests.frames import make_deliveries_df, make_points_df, setting

CUTOFF = at("2023-11-06T00:00")


def make_trip(ride_id, waypoints, *, seconds=600, every=10, fare=12.0, began=START):
    """Build a synthetic trip with equal travel time between consecutive ``waypoints``."""
    times = np.arange(0, seconds + 1, every)
    waypoint_times = np.linspace(0, seconds, len(waypoints))
    latitudes, longitudes = (
        np.interp(times, waypoint_times, axis) for axis in zip(*waypoints)
    )
    statuses = {0: "pickup", len(times) - 1: "dropoff"}
    return [
        point(
            ride_id,
            began + int(time) * SECOND,
            point_idx=index,
            latitude=float(latitudes[index]),
            longitude=float(longitudes[index]),
            meter_reading=fare * index / (len(times) - 1),
            ride_status=statuses.get(index, "enroute"),
        )
        for index, time in enumerate(times)
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.fit_gap_mixture,
        models.predict_ride_duration,
        models.predict_session_resume,
        models.pickup_clusters,
        models.score_session_anomalies,
        models.cluster_ride_routes,
    ],
)
def test_empty_input_returns_no_rows(spark, data, query):
    assert collect_rows(query(spark, data["empty"])) == []


def expectation_maximization(seconds):
    x = np.log(seconds)[:, None]
    weight = np.array([0.5, 0.5])
    mean = np.log([10, 480])
    stddev = np.ones(2)
    for _ in range(20):
        log_density = np.log(weight / stddev) - ((x - mean) / stddev) ** 2 / 2
        posterior = np.exp(
            log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        )
        weight = posterior.mean(0)
        mean = (posterior * x).sum(0) / posterior.sum(0)
        stddev = np.maximum(
            np.sqrt((posterior * (x - mean) ** 2).sum(0) / posterior.sum(0)), 0.05
        )
    return np.column_stack([[1, 2], weight, mean, stddev])


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_gap_mixture_matches_numpy_reference(spark, data, tables):
    rides = brute_force.group_rows(brute_force.points(data[tables]), "ride_id").values()
    time_pairs = (pairwise(sorted({row["t"] for row in ride})) for ride in rides)
    gap_seconds = [
        (later - earlier) / 1e6 for ride in time_pairs for earlier, later in ride
    ]
    actual = sorted(collect_rows(models.fit_gap_mixture(spark, data[tables])))
    np.testing.assert_allclose(actual, expectation_maximization(gap_seconds), rtol=1e-9)


def test_constant_gaps_do_not_collapse_mixture_components(spark):
    components_df = gap_mixture.fit_gap_mixture(
        make_points_df(spark, make_trip("steady", [(1, 1), (1, 1)])), 2
    )
    assert [row["log_sd"] for row in collect_records(components_df)] == [0.05, 0.05]


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_fare_model_matches_numpy_least_squares(spark, data, tables):
    trips = [
        trip
        for trip in brute_force.trips(data[tables])
        if trip[1]["meter_reading"] is not None
    ]
    x = np.array(
        [
            [1, brute_force.great_circle_metres(a, b) / 1000, (b["t"] - a["t"]) / 60e6]
            for a, b in trips
        ]
    )
    y = np.array([last["meter_reading"] for _, last in trips])
    coefficients = np.linalg.lstsq(x, y)[0]
    expected = [
        len(trips),
        *coefficients,
        np.sqrt(np.mean((x @ coefficients - y) ** 2)),
    ]
    np.testing.assert_allclose(
        collect_rows(models.fit_fare_model(spark, data[tables])), [expected]
    )


@pytest.mark.parametrize(
    "legs",
    [
        [],
        [(1, 600), (3, 300)],
        [(1, 100), (2, 200), (3, 300)],
        [(1, 100), (1, 200), (1, 300)],
    ],
    ids=["no trips", "two trips", "one speed", "one distance"],
)
def test_fare_coefficients_are_null_without_unique_fit(spark, legs):
    rides = [
        make_trip(
            str(leg), [(10, 1), (10 + leg[0] / 100, 1)], seconds=leg[1], fare=sum(leg)
        )
        for leg in legs
    ]
    fit_df = fares.fit_fare_model(
        make_points_df(spark, [event for ride in rides for event in ride])
    )
    assert collect_rows(fit_df) == [(len(legs), None, None, None, None)]


def test_duration_model_is_no_worse_than_cell_median_baseline(spark, data):
    def get_pickup_cell(trip):
        return math.floor(trip[0]["latitude"] * 100), math.floor(
            trip[0]["longitude"] * 100
        )

    def median_duration(group):
        return np.median([(last["t"] - first["t"]) / 1e6 for first, last in group])

    trips = brute_force.trips(data["large"])
    training = [trip for trip in trips if trip[1]["t"] < CUTOFF]
    holdout = {
        (trip[0]["ride_id"], trip[0]["t"]): trip
        for trip in trips
        if trip[0]["t"] >= CUTOFF
    }
    cells = brute_force.group_rows(training, get_pickup_cell)
    medians = {
        key: median_duration(group) for key, group in cells.items() if len(group) >= 20
    }
    global_median = median_duration(training)

    rows = collect_rows(models.predict_ride_duration(spark, data["large"]))
    assert {row[:2]: row[2] for row in rows} == {
        key: median_duration([trip]) for key, trip in holdout.items()
    }
    model_mae = np.mean([abs(actual - predicted) for _, _, actual, predicted in rows])
    baseline_mae = np.mean(
        [
            abs(row[2] - medians.get(get_pickup_cell(holdout[row[:2]]), global_median))
            for row in rows
        ]
    )
    assert model_mae <= baseline_mae


def test_resumption_model_outperforms_base_rate(spark, data):
    sessions = brute_force.sessions(brute_force.points(data["large"]))
    labels = {}
    for session, next_session in pairwise([*sessions, []]):
        ride_id, last_time = session[0]["ride_id"], session[-1]["t"]
        if not any(
            row["t"] == last_time and row["ride_status"] == "dropoff" for row in session
        ):
            labels[ride_id, last_time] = any(
                row["ride_id"] == ride_id and row["t"] <= last_time + HOUR
                for row in next_session[:1]
            )
    base_rate = np.mean(
        [
            resumed
            for (_, last_time), resumed in labels.items()
            if last_time < CUTOFF - HOUR
        ]
    )

    rows = collect_rows(models.predict_session_resume(spark, data["large"]))
    holdout = {key: resumed for key, resumed in labels.items() if key[1] >= CUTOFF}
    assert {row[:2]: row[2] for row in rows} == holdout
    resumed, probability = np.array([row[2:] for row in rows], dtype=float).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - resumed) ** 2) < 0.9 * np.mean(
        (base_rate - resumed) ** 2
    )


def test_holdout_data_does_not_leak_into_training(spark, data):
    points_df = read_recorded_points(spark, data["medium"])
    subset_df = points_df.filter(
        (unix_micros("event_time") < CUTOFF + HOUR) | (col("ride_id") < "8")
    )
    for predict in (duration.predict_durations, resumption.predict_resumption):
        full_predictions, subset_predictions = (
            {
                row[:2]: row[3]
                for row in collect_rows(predict(df, models.CUTOFF))
                if row[0] < "8"
            }
            for df in (points_df, subset_df)
        )
        assert full_predictions and subset_predictions == pytest.approx(
            full_predictions, rel=1e-4
        )


def test_predictions_are_null_without_training_data(spark):
    trip = make_trip("late", [(1, 1), (1, 1.01)], began=CUTOFF)
    assert (
        collect_rows(
            duration.predict_durations(make_points_df(spark, trip), models.CUTOFF)
        )[0][3]
        is None
    )
    no_dropoff_df = make_points_df(spark, trip[:-1])
    assert (
        collect_rows(resumption.predict_resumption(no_dropoff_df, models.CUTOFF))[0][3]
        is None
    )


@pytest.mark.parametrize("tables", ["awkward", "small", "large"])
def test_pickup_clusters_converge_and_are_no_worse_than_quadrant_baseline(
    spark, data, tables
):
    valid_points = filter(brute_force.usable, brute_force.deliveries(data[tables]))
    pickups = (row for row in valid_points if row["ride_status"] == "pickup")
    coords = np.array([(row["latitude"], row["longitude"]) for row in pickups])
    clusters = sorted(collect_rows(models.pickup_clusters(spark, data[tables])))
    centroids = [row[1:3] for row in clusters]
    assert [row[0] for row in clusters] == list(range(1, 9)) and centroids == sorted(
        centroids
    )

    squared_distances = ((coords[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, (_, *centroid, size, sse) in enumerate(clusters):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert size == in_cluster.sum() > 0
        assert sse == pytest.approx(squared_distances[in_cluster, index].sum())
        assert math.dist(centroid, coords[in_cluster].mean(axis=0)) <= 0.001
    quadrants = (coords > coords.mean(axis=0)) @ [2, 1]
    groups = [coords[quadrants == label] for label in set(quadrants)]
    assert sum(row[4] for row in clusters) <= sum(
        group.var(axis=0).sum() * len(group) for group in groups
    )


def test_few_distinct_positions_each_form_own_cluster(spark):
    events = [
        point(latitude=lat, ride_status="pickup") for lat in (2.0, 1.0, 2.0, None)
    ]
    clusters = sorted(
        collect_rows(pickup_areas.pickup_areas(make_deliveries_df(spark, events)))
    )
    assert clusters == [(1, 1.0, -69.8, 1, 0.0), (2, 2.0, -69.8, 2, 0.0)]


def test_positions_in_single_grid_cell_yield_all_clusters(spark):
    events = [
        point(latitude=38.6 + step * 1e-6, ride_status="pickup") for step in range(9)
    ] * 3
    clusters = collect_records(
        pickup_areas.pickup_areas(make_deliveries_df(spark, events))
    )
    assert sorted(row["pickups"] for row in clusters) == [3] * 7 + [6]


def test_injected_anomalies_rank_first_with_expected_cause(spark):
    rng = random.Random(9)
    route = [(38.6, -69.8), (38.63, -69.8)]
    events = [point("lone point")]
    for index in range(40):
        events += make_trip(
            f"usual-{index}", route, seconds=rng.randrange(50, 70) * 10, fare=12.0
        )
    events += make_trip("chatty", route, every=1) + make_trip(
        "greedy", route, fare=120.0
    )
    events += make_trip("flying", [route[0], (39.6, -69.8)], fare=12.0)

    ranking = collect_records(
        anomalies.score_sessions(make_points_df(spark, events)).orderBy("rank")
    )
    assert [row["rank"] for row in ranking] == list(range(1, 45))
    assert all(higher["score"] >= lower["score"] for higher, lower in pairwise(ranking))
    causes = {row["ride_id"]: row["strongest"] for row in ranking[:4]}
    assert causes.pop("flying") in ("km_per_hour", "fare_per_km")
    assert causes == {
        "lone point": "duration",
        "chatty": "seconds_per_point",
        "greedy": "fare_per_km",
    }


def test_route_clustering_is_robust_to_sampling_speed_gaps_spikes_and_cell_borders(
    spark,
):
    def shift_route(waypoints, degrees):
        return [
            (latitude + degrees, longitude + degrees)
            for latitude, longitude in waypoints
        ]

    north_first = [(38.60, -69.80), (38.63, -69.80), (38.63, -69.76)]
    east_first = [(38.60, -69.80), (38.60, -69.76), (38.63, -69.76)]
    gap_trip = make_trip("north patchy", north_first)
    spike_trip = make_trip("north spiked", north_first)
    spike_trip[6]["latitude"] += 0.5
    events = [
        *make_trip(
            "north slow", shift_route(north_first, 0.0003), seconds=1800, every=60
        ),
        *make_trip(
            "north fast", shift_route(north_first, -0.0003), seconds=400, every=2
        ),
        *(gap_trip[:5] + gap_trip[25:] + spike_trip),
        *make_trip("east one", east_first),
        *make_trip("east two", shift_route(east_first, 0.0003), every=30),
        *make_trip("back", north_first[::-1]),
        *make_trip("parked", north_first[:1] * 2),
    ]
    assignments = collect_records(routes.cluster_routes(make_points_df(spark, events)))
    clusters = brute_force.group_rows(assignments, "route_id").values()
    labels = sorted(
        [row["ride_id"].split()[0] for row in cluster] for cluster in clusters
    )
    assert labels == [["back"], ["east"] * 2, ["north"] * 4]
    for cluster in clusters:
        assert all(row["route_sessions"] == len(cluster) for row in cluster)
        assert all(row["deviation_m"] < 200 for row in cluster)
        assert len(cluster[0]["typical_track"]) == routes.WAYPOINTS


def test_route_clustering_recovers_true_routes_from_noisy_tracks(spark):
    rng, events = random.Random(4), []
    for route in range(10):
        waypoints = [
            (38.6 + rng.uniform(0, 0.1), -69.8 + rng.uniform(0, 0.1)) for _ in range(3)
        ]
        for cab in range(15):
            timing = {
                "seconds": rng.randrange(1200, 2400, 60),
                "every": rng.choice([15, 30, 60]),
            }
            for event in make_trip(f"{route} {cab}", waypoints, **timing):
                noisy_coords = {
                    axis: rng.gauss(event[axis], 0.0002)
                    for axis in ("latitude", "longitude")
                }
                events += [event | noisy_coords] * (
                    event["ride_status"] != "enroute" or rng.random() < 0.8
                )

    assignments = collect_records(routes.cluster_routes(make_points_df(spark, events)))
    clusters = brute_force.group_rows(assignments, "route_id").values()
    assert len(assignments) == 150
    assert all(
        len({row["ride_id"].split()[0] for row in cluster}) == 1 for cluster in clusters
    )
    assert sum(sorted(map(len, clusters))[-10:]) >= 0.95 * 150


@pytest.mark.parametrize(
    "fit",
    [
        routes.cluster_routes,
        lambda points_df: duration.predict_durations(points_df, models.CUTOFF),
    ],
)
def test_hot_route_is_distributed_across_partitions(spark, monkeypatch, fit):
    monkeypatch.setattr(salting, "CROWDED_GROUP", 5)
    route = [(38.605, -69.805), (38.635, -69.805)]
    trips = (
        make_trip(f"{n}", route, every=200, began=[START, CUTOFF][n % 2])
        for n in range(400)
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        result_df = fit(
            make_points_df(spark, [event for trip in trips for event in trip])
        )
        partition_sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_diagnoses_injected_clock_faults(spark):
    publish_time_fns = {
        "in_step": lambda time: time + 5 * SECOND,
        "fast_clock": lambda time: time - HOUR,
        "slow_clock": lambda time: time + HOUR,
        "late_upload": lambda time: START + HOUR,
    }
    events = [
        point(fault, time, publish_time=get_publish_time(time))
        for fault, get_publish_time in publish_time_fns.items()
        for time in range(START, START + 600 * SECOND, 30 * SECOND)
    ]
    verdicts_df = diagnose_clocks(make_points_df(spark, events)).select(
        "ride_id", "verdict"
    )
    assert sorted(collect_rows(verdicts_df)) == sorted(
        zip(publish_time_fns, publish_time_fns)
    )
