"""Tests comparing distance joins and density clustering with brute-force, all-pairs references."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from placewright.operators.density import density_clusters
from placewright.operators.proximity import (
    nearest_within,
    pairs_within,
    with_cartesian_coordinates,
)
from tests.support import collect_by_key, great_circle_distance_m


def random_points(seed, count, stddev):
    """Generate named points clustered in a town, across the antimeridian and around the North Pole."""
    rng, positions = random.Random(seed), set()
    while len(positions) < count:
        north = rng.gauss(0, stddev)
        east = rng.gauss(0, stddev)
        choices = [
            (48 + north, 11 + east),
            (north, east % 360 - 180),
            (90 - abs(north), rng.uniform(-180, 180)),
        ]
        positions.add(
            tuple(Decimal(f"{degrees:.6f}") for degrees in rng.choice(choices))
        )
    return {f"p{rng.random():.12f}": position for position in sorted(positions)}


def make_points_df(spark, points):
    rows = [(name, *position) for name, position in points.items()]
    schema = "point_hash string, latitude decimal(11,6), longitude decimal(11,6)"
    return with_cartesian_coordinates(spark.createDataFrame(rows, schema))


def brute_force_neighbours(points, radius_m):
    return {
        a: {
            b
            for b in points
            if great_circle_distance_m(points[a], points[b]) <= radius_m
        }
        for a in points
    }


def reference_dbscan(points, radius_m, min_neighbours):
    neighbours = brute_force_neighbours(points, radius_m)
    core_points, cluster_by_core = {
        name for name in points if len(neighbours[name]) > min_neighbours
    }, {}
    for seed in sorted(core_points):
        frontier = {seed}.difference(cluster_by_core)
        while frontier:
            cluster_by_core |= dict.fromkeys(frontier, seed)
            frontier = {
                other for name in frontier for other in neighbours[name] & core_points
            }.difference(cluster_by_core)
    labels = {
        name: min(
            (cluster_by_core[core] for core in neighbours[name] & core_points),
            default=None,
        )
        for name in points
    }
    return {
        name: ("core" if name in core_points else "border" if label else "noise", label)
        for name, label in labels.items()
    }


def test_pairs_within(spark, as_if_large):
    points = random_points(3, 400, 0.0005)
    pairs_df = pairs_within(
        make_points_df(spark, points), make_points_df(spark, points), 25
    )
    expected = sorted(
        (a, b)
        for a, neighbours in brute_force_neighbours(points, 25).items()
        for b in neighbours
    )
    assert (
        sorted((row.point_hash, row.site.point_hash) for row in pairs_df.collect())
        == expected
    )


@pytest.mark.parametrize("sites_per_cell", [5, 1000])
def test_nearest_within(spark, configure, sites_per_cell):
    configure({"spark.placewright.sitesPerCell": sites_per_cell})
    points = random_points(4, 150, 0.015)
    sites = random_points(5, 500, 0.002)
    nearest = {
        name: min(
            (great_circle_distance_m(position, sites[site]), site) for site in sites
        )
        for name, position in points.items()
    }
    expected = {
        name: site for name, (distance, site) in nearest.items() if distance <= 2000
    }
    assert 0 < len(expected) < len(points)

    points_df = make_points_df(spark, points).withColumn("land", F.lit("here"))
    other_group_df = points_df.withColumn("land", F.lit("abroad"))
    sites_df = (
        make_points_df(spark, sites)
        .withColumn("land", F.lit("here"))
        .union(other_group_df)
    )
    actual_df = nearest_within(points_df, sites_df, 2000, group="land").selectExpr(
        "point_hash", "site.point_hash AS nearest"
    )
    assert collect_by_key(actual_df, "nearest", "point_hash") == expected


@pytest.mark.parametrize("points_per_cell", [4, 1000])
def test_density_clusters(spark, configure, points_per_cell):
    configure({"spark.placewright.pointsPerCell": points_per_cell})
    # Dense line segments whose endpoints are 99.96 or 100.08 metres apart; their midpoints are all out of range.
    starts = [0, 904, 1809, 2713]
    segment_points = {
        f"r{start + step}": (Decimal(start + step) / 10**6, Decimal(20))
        for start in starts
        for step in range(6)
    }
    points = (
        random_points(6, 250, 0.002) | random_points(7, 100, 0.0003) | segment_points
    )
    expected = reference_dbscan(points, 100, 4)
    assert {role for role, _ in expected.values()} == {"core", "border", "noise"}
    assert len({expected[name] for name in segment_points}) == 2

    actual_df = density_clusters(make_points_df(spark, points), 100, 4)
    assert (
        collect_by_key(actual_df, ["point_role", "cluster_hash"], "point_hash")
        == expected
    )
