"""Tests for connected components and proximity links between end and start points."""

import random

import pytest

from sessionflow.functions.times import MINUTE
from sessionflow.operators import components, proximity
from tests import awkward, brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df, setting

SITE_SCHEMA = "node long, time timestamp, latitude double, longitude double"


def brute_force_components(nodes, links) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in links:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src].update(component_by_node[dst])
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


def test_components_of_path_and_star_graphs_split_across_tasks(spark, monkeypatch):
    nodes = random.Random(5).sample(range(10**6), 400)
    links = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[150:300]),
    ]
    links += [*zip(nodes[300:340], nodes[340:380]), *links[:20]]
    monkeypatch.setattr(components, "NODES_IN_MEMORY", 1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        result_df = components.with_components(
            make_df(spark, "node long", [(node,) for node in nodes]),
            "node",
            make_df(spark, "one long, other long", links),
        )
    expected = brute_force_components(nodes, links)
    assert_same_rows(
        result_df, [(node, *component) for node, component in expected.items()]
    )


def generate_sites(
    rng,
    first_node: int,
    num_sites: int,
    centre: tuple,
    max_degrees: float,
    max_seconds: int,
):
    def generate_site(node: int) -> tuple:
        latitude, longitude = (
            coord + rng.uniform(-max_degrees, max_degrees) for coord in centre
        )
        time = rng.randrange(max_seconds + 1) * awkward.SECOND
        return node, time, min(latitude, 90.0), (longitude + 180) % 360 - 180

    return [generate_site(node) for node in range(first_node, first_node + num_sites)]


def brute_force_links(ends, starts) -> set:
    def get_coordinates(site):
        return {"latitude": site[2], "longitude": site[3]}

    return {
        (end[0], start[0])
        for end in ends
        for start in starts
        if 0 <= start[1] - end[1] <= awkward.MINUTE
        and brute_force.great_circle_metres(
            get_coordinates(end), get_coordinates(start)
        )
        <= 300
    }


def find_connecting_links(spark, ends, starts) -> list:
    input_dfs = make_df(spark, SITE_SCHEMA, ends), make_df(spark, SITE_SCHEMA, starts)
    actual_links = collect_rows(proximity.connecting_links(*input_dfs, MINUTE, 300.0))
    all_links = brute_force_links(ends, starts)
    nodes = [site[0] for site in ends + starts]
    assert all_links and set(actual_links) <= all_links
    assert brute_force_components(nodes, actual_links) == brute_force_components(
        nodes, all_links
    )
    return actual_links


@pytest.mark.parametrize("few", [16, 1])
def test_links_match_brute_force_connectivity_including_pole_and_antimeridian(
    spark, monkeypatch, few
):
    monkeypatch.setattr(proximity, "FEW_ROWS", few)
    rng, ends, starts = random.Random(6), [], []
    for i, centre in enumerate([(38.6, -69.8), (0.0, 180.0), (89.999, 10.0)]):
        ends += generate_sites(rng, 1000 * i, 120, centre, 0.008, 240)
        starts += generate_sites(rng, 1000 * i + 500, 120, centre, 0.008, 240)
    find_connecting_links(spark, ends, starts)


def test_links_dense_clusters_near_distance_threshold(spark):
    rng = random.Random(7)
    ends = generate_sites(rng, 0, 200, (38.6, -69.8), 0.0002, 100)
    find_connecting_links(
        spark, ends, generate_sites(rng, 1000, 200, (38.60295, -69.8), 0.0002, 100)
    )


def test_link_count_is_linear_for_colocated_sites(spark):
    rng = random.Random(8)
    ends, starts = (
        generate_sites(rng, first_node, 400, (38.6, -69.8), 0.0, 119)
        for first_node in (0, 1000)
    )
    assert len(find_connecting_links(spark, ends, starts)) <= 2 * 800
