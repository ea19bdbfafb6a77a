"""Compare partitioned spatial searches with brute force, using low limits to force splitting."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from stormgrid.operators import hot_keys, window_counts
from stormgrid.operators.components import connected_components
from stormgrid.operators.geometric_median import geometric_medians
from stormgrid.operators.nearest import nearest_neighbor_join
from stormgrid.plans.delivery.map_windows import window_request_counts
from stormgrid.plans.network.proximity import crew_staging_sites
from stormgrid.schemas import DEVICES
from tests.support import (
    assert_same_rows,
    make_device,
    make_df,
    collect_by_key,
    point,
    run_statement,
    read_stored_rows,
)


def test_nearest_neighbor_join_matches_brute_force_in_dense_cells(spark):
    rng = random.Random(5)

    def make_random_points(count: int) -> dict[str, tuple[float, float]]:
        spreads = rng.choices([0, 0.1, 6], k=count)
        return {
            f"{index:03d}": (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for index, spread in enumerate(spreads)
        }

    def make_devices_df(points: dict):
        rows = [
            make_device(device_id, geom=point(*coords))
            for device_id, coords in points.items()
        ]
        return make_df(spark, DEVICES, rows).select("device_id", "geom")

    query_points = make_random_points(300)
    sites = make_random_points(150)
    actual = collect_by_key(
        nearest_neighbor_join(
            make_devices_df(query_points), make_devices_df(sites), 1.0, sites_per_cell=8
        ),
        "device_id",
    )
    assert actual.keys() == query_points.keys()
    for device_id, coords in query_points.items():
        distance, site_id = min(
            (math.dist(coords, site), site_id) for site_id, site in sites.items()
        )
        expected = (
            ({"device_id": site_id}, pytest.approx(distance))
            if distance <= 1
            else (None, None)
        )
        assert (actual[device_id]["site"], actual[device_id]["distance"]) == expected


def test_connected_components_finds_chains_and_stars_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_KEY", 20)
    nodes = random.Random(2).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:640]
    pairs = list(zip(nodes[640::2], nodes[641::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], spoke) for spoke in star],
        *pairs,
        *pairs,
    ]

    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), 60
    )
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_window_counts_match_reference_across_partitions(
    spark, awkward, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(window_counts, "CORNERS_PER_TASK", (10, 50))
    counts_df = window_request_counts(spark, awkward)
    assert_same_rows(counts_df, run_statement(awkward, "window_request_counts"))


def assert_near_optimal(
    site: dict, cost: float, points: list[tuple[dict, int]]
) -> None:
    """Assert that `cost` is the site's weighted mean distance and is within 1% of the optimum.

    The optimum is estimated by a coarse-to-fine grid search starting at the best input point.
    """
    coords = np.array([complex(geom["x"], geom["y"]) for geom, _ in points])
    normalized_weights = np.array([weight for _, weight in points]) / sum(
        weight for _, weight in points
    )

    def compute_costs(sites: np.ndarray) -> np.ndarray:
        return np.abs(sites[:, None] - coords) @ normalized_weights

    steps = np.linspace(-1, 1, 11)
    grid = (steps[:, None] + steps * 1j).ravel() * np.abs(coords - coords[0]).max()
    candidates = coords
    for refinement in range(25):
        candidates = (
            candidates[compute_costs(candidates).argmin()] + grid / 2**refinement
        )
    assert cost == pytest.approx(
        compute_costs(np.array([complex(site["x"], site["y"])]))[0]
    )
    assert cost <= 1.01 * compute_costs(candidates).min()


def test_staging_sites_are_within_one_percent_of_optimal(spark, data_dir):
    substation_by_feeder = {
        row["feeder_id"]: row["substation_id"]
        for row in read_stored_rows(data_dir, "feeders")
    }
    points_by_substation = defaultdict(list)
    for row in read_stored_rows(data_dir, "outages"):
        substation_id = substation_by_feeder.get(row["feeder_id"])
        customers = row["customers_affected"] or 0
        if row["status"] == "active" and customers > 0 and substation_id is not None:
            points_by_substation[substation_id].append((row["geom"], customers))

    sites = collect_by_key(crew_staging_sites(spark, data_dir), "substation_id")
    assert sites.keys() == points_by_substation.keys()
    for key, points in points_by_substation.items():
        row = sites[key]
        assert (row["outages"], row["customers"]) == (
            len(points),
            sum(w for _, w in points),
        )
        assert_near_optimal(point(row["lon"], row["lat"]), row["cost"], points)


def test_geometric_medians_are_near_optimal_for_groups_too_large_to_collect(spark):
    noise = random.Random(4).gauss
    groups = {
        "one place": [(point(-159.9, 24.1), weight) for weight in range(1, 20)],
        "cloud": [(point(noise(), noise()), 1) for _ in range(300)],
        "row": [(point(noise(), 3), weight) for weight in range(1, 100)],
        "tight with a stray": [
            (point(noise() / 1e6, noise() / 1e6), 900) for _ in range(99)
        ],
        "two towns": [
            (point(noise() / 100 + n % 2, noise() / 100), 1) for n in range(201)
        ],
    }
    groups["tight with a stray"].append((point(160, -24), 1))
    rows = [
        (name, *weighted_point)
        for name, points in groups.items()
        for weighted_point in points
    ]
    points_df = spark.createDataFrame(
        rows, "name string, geom struct<x:double,y:double>, weight int"
    )
    medians = collect_by_key(geometric_medians(points_df, "name"), "name")
    for name, group_points in groups.items():
        assert_near_optimal(medians[name]["site"], medians[name]["cost"], group_points)
