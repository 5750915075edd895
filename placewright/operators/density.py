"""Exact density-based clustering (DBSCAN) of geographic points.

Follows the grid method of Gan and Tao, "DBSCAN Revisited", 2015. Cells are small enough that any two points in
the same cell are neighbours. All points in a dense cell are therefore core points of one cluster, with no pairwise
comparison, and clustering runs on cells rather than points. Neighbours are only enumerated for points in sparse
cells, so the cost stays linear no matter how many points are concentrated in one location.
"""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.geo import EARTH_RADIUS_M, distance_m
from placewright.operators.components import connected_components
from placewright.operators.proximity import (
    AXES,
    TOLERANCE_M,
    bounding_box,
    nearest_within,
    pairs_within,
)
from placewright.operators.skew import salted_join
from placewright.scratch import materialize, materialize_with_count
from placewright.session import get_size_limit

_POSITION = ["latitude", "longitude", *AXES]


def density_clusters(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Label each of the `distinct_points` with its `point_role` (core, border or noise) and `cluster_hash`.

    A cluster's id is its smallest core point hash. A border point joins the adjacent cluster with the smallest id.
    """
    points, n_dense_points = materialize_with_count(
        _with_cells(materialize(points), radius_m, min_neighbours), "crowded"
    )
    sparse_points = points.filter("NOT crowded")
    dense_points = points.filter("crowded")

    # The number of sparse points near any site is bounded, so `other` is never a hot key.
    neighbours = materialize(
        pairs_within(sparse_points, points, radius_m).selectExpr(
            "point_hash", "cell", "site.point_hash AS other"
        )
    )
    sparse_cores = (
        neighbours.groupBy("point_hash", "cell")
        .count()
        .filter(F.col("count") > min_neighbours)
    )
    core_points = materialize(
        sparse_cores.drop("count").union(dense_points.select("point_hash", "cell"))
    )
    reachable_cells = materialize(
        neighbours.join(core_points.toDF("other", "core_cell"), "other")
        .select("point_hash", "core_cell")
        .distinct()
    )

    # Each cell with core points is a graph node, identified by its smallest core point hash.
    nodes = materialize(
        core_points.groupBy("cell").agg(F.min("point_hash").alias("node"))
    )
    cell_edges = reachable_cells.join(core_points, "point_hash").selectExpr(
        "cell AS cell_a", "core_cell AS cell_b"
    )
    clusters = (
        _cluster_with_dense_edges(nodes, cell_edges, dense_points, radius_m)
        if n_dense_points
        else _cluster_cells(nodes, cell_edges)
    )

    core_labels = salted_join(
        core_points, clusters, ["cell"], spread_by=["point_hash"]
    ).selectExpr("point_hash", "cluster_hash AS own_cluster")
    neighbour_labels = (
        reachable_cells.join(
            clusters.withColumnRenamed("cell", "core_cell"), "core_cell"
        )
        .groupBy("point_hash")
        .agg(F.min("cluster_hash").alias("near_cluster"))
    )
    return (
        points.join(core_labels, "point_hash", "left")
        .join(neighbour_labels, "point_hash", "left")
        .selectExpr(
            "point_hash",
            """CASE WHEN own_cluster IS NOT NULL THEN 'core'
                    WHEN near_cluster IS NOT NULL THEN 'border'
                    ELSE 'noise' END AS point_role""",
            "coalesce(own_cluster, near_cluster) AS cluster_hash",
        )
    )


def _with_cells(points: DataFrame, radius_m: float, min_neighbours: int) -> DataFrame:
    """Add each point's grid `cell`, whose diagonal is just under the radius, and a `crowded` flag for dense cells."""
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / EARTH_RADIUS_M / 2)
    side_m = (chord_m - TOLERANCE_M) / math.sqrt(3)
    gridded = points.withColumn(
        "cell", F.struct(*[F.floor(F.col(axis) / side_m).alias(axis) for axis in AXES])
    )
    dense_threshold = max(
        get_size_limit(points.sparkSession, "pointsPerCell"), min_neighbours
    )
    dense_cells = (
        gridded.groupBy("cell")
        .agg((F.count("*") > dense_threshold).alias("crowded"))
        .filter("crowded")
    )
    return salted_join(
        gridded, dense_cells, ["cell"], "left", spread_by=["point_hash"]
    ).fillna(False, ["crowded"])


def _cluster_cells(nodes: DataFrame, cell_edges: DataFrame) -> DataFrame:
    """Label each `cell` in `nodes` with its `cluster_hash`, given edges (cell_a, cell_b)."""
    cross_cell_edges = cell_edges.filter("cell_a <> cell_b")
    edges = cross_cell_edges.join(nodes.toDF("cell_a", "a"), "cell_a").join(
        nodes.toDF("cell_b", "b"), "cell_b"
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.selectExpr("cell", "coalesce(component, node) AS cluster_hash")


def _cluster_with_dense_edges(
    nodes: DataFrame, cell_edges: DataFrame, dense_points: DataFrame, radius_m: float
) -> DataFrame:
    """Run `_cluster_cells` after adding the edges between dense cells.

    Most edges are confirmed by comparing the cells' most central points. A point-level search runs only for
    candidate cell pairs that are not yet known to be in the same cluster.
    """
    candidate_pairs = materialize(_find_nearby_cell_pairs(dense_points, radius_m))
    cell_edges = cell_edges.union(candidate_pairs.filter("proven").drop("proven"))
    clusters = materialize(_cluster_cells(nodes, cell_edges))
    unresolved_pairs, n_unresolved = materialize_with_count(
        candidate_pairs.join(clusters.toDF("cell_a", "a"), "cell_a")
        .join(clusters.toDF("cell_b", "b"), "cell_b")
        .filter("a <> b")
        .select("cell_a", "cell_b")
    )
    if not n_unresolved:
        return clusters
    query_points = salted_join(
        dense_points.selectExpr("cell AS cell_a", *_POSITION),
        unresolved_pairs,
        ["cell_a"],
        spread_by=AXES,
    )
    target_points = dense_points.selectExpr("cell AS cell_b", "point_hash", *_POSITION)
    sites = salted_join(
        target_points,
        unresolved_pairs.select("cell_b").distinct(),
        ["cell_b"],
        spread_by=AXES,
    )
    matches = nearest_within(
        materialize(query_points), materialize(sites), radius_m, group="cell_b"
    )
    return _cluster_cells(
        nodes, cell_edges.union(matches.select("cell_a", "cell_b").distinct())
    )


def _find_nearby_cell_pairs(dense_points: DataFrame, radius_m: float) -> DataFrame:
    """Find dense cell pairs whose bounding boxes are within the radius, marked `proven` if their central points are too."""
    boxes = dense_points.groupBy("cell").agg(*bounding_box())
    centre_offset_sql = " + ".join(
        f"pow(2 * {axis} - min_{axis} - max_{axis}, 2)" for axis in AXES
    )
    cells = (
        salted_join(dense_points, boxes, ["cell"], spread_by=["point_hash"])
        .groupBy(*boxes.columns)
        .agg(
            F.expr(
                f"min_by(struct(latitude, longitude), {centre_offset_sql}) AS centre"
            )
        )
    )
    # Neighbours are at most two cells apart on each axis. Use half of the offsets to generate each pair only once.
    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    offset_structs = [
        f"struct({x}L AS x, {y}L AS y, {z}L AS z)" for x, y, z in forward_offsets
    ]
    neighbour_cell_sql = ", ".join(
        f"a.cell.{axis} + step.{axis} AS {axis}" for axis in AXES
    )
    squared_gap_sql = " + ".join(
        f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0), 2)"
        for axis in AXES
    )
    centre_distance_m = distance_m(
        "a.centre.latitude",
        "a.centre.longitude",
        "b.centre.latitude",
        "b.centre.longitude",
    )
    return (
        cells.selectExpr(
            "struct(*) AS a", f"explode(array({', '.join(offset_structs)})) AS step"
        )
        .selectExpr("a", f"struct({neighbour_cell_sql}) AS cell_b")
        .join(
            cells.selectExpr("cell AS cell_b", "struct(*) AS b").hint("merge"), "cell_b"
        )
        .filter(f"{squared_gap_sql} <= {(radius_m + TOLERANCE_M) ** 2}D")
        .select(
            F.col("a.cell").alias("cell_a"),
            "cell_b",
            (centre_distance_m <= radius_m).alias("proven"),
        )
    )
