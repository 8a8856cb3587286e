"""Check spatial searches against haversine on dense points near a pole and the antimeridian."""

import math
import random
from itertools import combinations_with_replacement

import pytest

from gatherlake.functions.geo import point, chord_to_arc_km
from gatherlake.spatial.clusters import cluster_nearby
from gatherlake.spatial.nearest import find_nearest_target
from gatherlake.spatial.radius import count_within_radii
from tests.support import reference_connected_components, create_df, collect_tuples


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def crowds(seed, count, spread_deg):
    rng = random.Random(seed)
    polar = [
        (90 - rng.uniform(0, spread_deg), rng.uniform(-180, 180)) for _ in range(count)
    ]
    antimeridian = [
        (
            rng.uniform(-spread_deg, spread_deg),
            (rng.uniform(-spread_deg, spread_deg) % 360) - 180,
        )
        for _ in range(count)
    ]
    return polar + antimeridian + polar[:5]


def create_points_df(spark, positions, id_col, point_col):
    rows = [(i, *position) for i, position in enumerate(positions)]
    df = create_df(spark, f"{id_col} long, lat double, lon double", rows)
    return df.select(id_col, point().alias(point_col))


def test_radius_counts_are_exact_when_cells_are_split(spark):
    sites = [*crowds(1, 20, 0.03), (10.0, 10.0)]
    points = crowds(2, 400, 0.03)
    result = count_within_radii(
        create_points_df(spark, sites, "id", "site"),
        create_points_df(spark, points, "id", "point"),
        "id",
        {"near": 1.0, "far": 2.0},
        crowded=6,
    )
    assert collect_tuples(result, "id", "near", "far") == [
        (
            site_id,
            *(
                sum(haversine_km(site, p) <= radius for p in points)
                for radius in (1, 2)
            ),
        )
        for site_id, site in enumerate(sites)
    ]


def test_finds_nearest_target_for_dense_and_remote_sites(spark):
    sites = [*crowds(3, 50, 9.0), (-70.0, 5.0)]
    targets = crowds(4, 40, 9.0)
    result = find_nearest_target(
        create_points_df(spark, sites, "id", "site"),
        create_points_df(spark, targets, "target", "point"),
        "id",
        few=12,
    )
    actual = collect_tuples(
        result.select("id", "target", chord_to_arc_km(result.distance))
    )
    expected = [
        min((haversine_km(site, t), i) for i, t in enumerate(targets)) for site in sites
    ]
    assert [target for _, target, _ in actual] == [target for _, target in expected]
    assert [distance for *_, distance in actual] == pytest.approx(
        [d for d, _ in expected]
    )


def test_clusters_are_connected_components_of_nearby_points_per_label(spark):
    positions = crowds(5, 250, 0.005)
    points_df = create_points_df(spark, positions, "id", "point").selectExpr(
        "*", "string(id % 2) AS label"
    )
    edges = [
        (a, b)
        for a, b in combinations_with_replacement(range(len(positions)), 2)
        if a % 2 == b % 2 and haversine_km(positions[a], positions[b]) <= 0.1
    ]
    assert collect_tuples(cluster_nearby(points_df, 0.1)) == sorted(
        reference_connected_components(edges).items()
    )
