"""Test grid-based spatial searches and connected components against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skyledger.operators.components import label_components
from skyledger.operators.proximity import group_colocated_sites, find_nearest_neighbours
from tests.builders import collect_sorted_rows


def generate_coordinates(
    rng, count, latitude, longitude, spread
) -> list[tuple[float, float]]:
    return [
        (
            min(90.0, round(latitude + rng.uniform(-spread, spread), 5)),
            round((longitude + rng.uniform(-spread, spread) + 180) % 360 - 180, 5),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    rng = random.Random(3)
    points = [
        *[(45.0, 7.0)] * 150,
        *generate_coordinates(rng, 200, 45.0, 7.0, 0.0002),
        *generate_coordinates(rng, 250, 45.0, 7.0, 0.2),
        *generate_coordinates(rng, 100, 45.0, 7.0, 3.0),
        *generate_coordinates(rng, 100, -20.0, 180.0, 0.1),
        *((rng.choice([90.0, 89.99, 89.9]), rng.uniform(-180, 180)) for _ in range(60)),
        # Two clusters whose closest points are roughly the linking distance apart, and two more
        # that are just too far apart to link.
        *generate_coordinates(rng, 40, 0.0, 0.0, 0.0005),
        *generate_coordinates(rng, 40, 0.0, 0.0189, 0.0005),
        *generate_coordinates(rng, 40, 0.0, 30.0, 0.0005),
        *generate_coordinates(rng, 40, 0.0137, 30.0137, 0.0005),
    ]
    rng.shuffle(points)
    return {f"S{index:04d}": point for index, point in enumerate(points)}


@pytest.fixture(scope="module")
def located(spark, places):
    rows = [(station, *point) for station, point in places.items()]
    return spark.createDataFrame(
        rows, "station_id string, latitude double, longitude double"
    )


@pytest.fixture(scope="module")
def distances(places) -> np.ndarray:
    lat, lon = np.radians(list(places.values())).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    chords = np.linalg.norm(points[:, None] - points[None], axis=2)
    return np.rint(2 * 6_371_000 * np.arcsin(np.minimum(chords / 2, 1))).astype(int)


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


@pytest.mark.parametrize(("count", "radius_m"), [(10, 50_000), (1, 700)])
def test_nearest_neighbours(located, places, distances, count, radius_m):
    expected = []
    for station, row in zip(places, distances.tolist()):
        nearest = sorted(
            (d, other) for other, d in zip(places, row) if other != station
        )[:count]
        expected += [
            (station, o, rank, d)
            for rank, (d, o) in enumerate(nearest, 1)
            if d <= radius_m
        ]
    assert collect_sorted_rows(
        find_nearest_neighbours(located, count, radius_m)
    ) == sorted(expected)


@pytest.mark.parametrize("link_m", [2000, 3])
def test_colocated_groups(located, places, distances, link_m):
    ids = list(places)
    groups = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(distances <= link_m))
    )
    expected = sorted(
        (station, min(group), len(group)) for group in groups for station in group
    )
    assert collect_sorted_rows(group_colocated_sites(located, link_m)) == expected


def test_components_of_long_chain_star_and_random_graph(spark):
    rng = random.Random(5)
    edges = [
        *((n, n + 1) for n in range(400)),
        *((500, n) for n in range(500, 800)),
        *((rng.randrange(800, 1500), rng.randrange(800, 1500)) for _ in range(400)),
    ]
    nodes_df = spark.range(1500).toDF("node")
    labelled_df = label_components(
        nodes_df, spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    nodes_by_component = {}
    for node, component in labelled_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(range(1500), edges)


def test_components_with_hubs_self_loops_and_isolated_nodes(spark):
    max_id_hub_edges = [(999, node) for node in range(500)]
    min_id_hub_edges = [(500, node) for node in range(501, 900)]
    edges = [*max_id_hub_edges, *min_id_hub_edges, (499, 899), (950, 950), (960, 961)]
    nodes_df = spark.range(1000).selectExpr(
        "-id AS component", "id AS node", "'kept' AS salt"
    )
    labelled_df = label_components(
        nodes_df, spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert labelled_df.columns == ["node", "salt", "component"]
    nodes_by_component = {}
    for node, _, component in labelled_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(range(1000), edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
