"""Spatial joins by great-circle distance.

Points are indexed in a 3D grid of cubes, so the poles and the antimeridian need no special handling, and only points
in nearby cubes are compared. Euclidean distance never exceeds great-circle distance, so pruning on it drops
no matches. The remaining candidates are then filtered by great-circle distance.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewright.functions.geo import to_cartesian, distance_m, is_valid_coordinate
from placewright.operators.skew import narrow_to, salted_join
from placewright.schemas import KEY
from placewright.scratch import materialize_with_count
from placewright.session import get_size_limit

AXES = ("x", "y", "z")
# Added to every bound, so that floating-point error cannot prune a true match.
TOLERANCE_M = 1e-4
_SUBDIVISION = 4
_MIN_CELL_SIZE_M = 0.01
_PAIRING_COST = 20


def distinct_points(locations: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates, each with x, y, z and its smallest key as `point_hash`."""
    points = (
        locations.filter(is_valid_coordinate())
        .groupBy("latitude", "longitude")
        .agg(F.min(KEY).alias("point_hash"))
    )
    return with_cartesian_coordinates(points)


def with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add x, y and z in metres, computed from each row's latitude and longitude."""
    return points.withColumns(to_cartesian("latitude", "longitude"))


def _cube_key(side_m: float) -> Column:
    """Return a hash of the cube containing the row's position. Hash collisions only add candidates."""
    return F.expr(
        f"xxhash64({', '.join(f'floor({axis} / {side_m}D)' for axis in AXES)})"
    )


def _cubes_within(radius_m: float, side_m: float) -> Column:
    """Return the keys of the cubes covering the radius around the row: at most 8, as a side exceeds the diameter."""
    padded_radius_m = radius_m + TOLERANCE_M
    bounds = [
        (
            f"floor(({axis} - {padded_radius_m}D) / {side_m}D)",
            f"floor(({axis} + {padded_radius_m}D) / {side_m}D)",
        )
        for axis in AXES
    ]
    corners = [f"xxhash64({', '.join(corner)})" for corner in product(*bounds)]
    return F.expr(f"array_distinct(array({', '.join(corners)}))")


def _key_by_cube(sites: DataFrame, side_m: float) -> DataFrame:
    return sites.select(_cube_key(side_m).alias("cube"), F.struct("*").alias("site"))


def _vector_norm(component_template: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its component along `{axis}`."""
    components = [f"({component_template.format(axis=axis)})" for axis in AXES]
    return F.expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def _filter_within_radius(
    pairs: DataFrame, radius_m: float, max_euclidean_m: Column | float
) -> DataFrame:
    """Keep point-`site` pairs within `radius_m` by great-circle distance and `max_euclidean_m` by Euclidean distance.

    Adds the great-circle distance as `distance_m`.
    """
    return (
        pairs.filter(
            _vector_norm("{axis} - site.{axis}") <= max_euclidean_m + TOLERANCE_M
        )
        .withColumn(
            "distance_m",
            distance_m("latitude", "longitude", "site.latitude", "site.longitude"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def pairs_within(points: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Join each point to every site within the radius (inclusive), adding the `site` struct and `distance_m`.

    Both inputs must have latitude, longitude, x, y and z. Sites in dense cubes are salted across several tasks.
    """
    side_m = 3 * radius_m
    probes = points.withColumn("cube", F.explode(_cubes_within(radius_m, side_m))).hint(
        "merge"
    )
    pairs = salted_join(
        _key_by_cube(sites, side_m),
        probes,
        ["cube"],
        spread_by=["site"],
        row_cost=_PAIRING_COST,
    )
    return _filter_within_radius(pairs, radius_m, radius_m).drop("cube")


def nearest_within(
    points: DataFrame, sites: DataFrame, radius_m: float, group: str
) -> DataFrame:
    """Inner join each point to the nearest `site` in its `group` within the radius, adding `distance_m`.

    Both inputs must have `group`, latitude, longitude, x, y and z, and be unique on those columns. Ties are
    broken by the smallest `point_hash`.

    A city may have millions of sites in range, so points are first compared with whole cubes. Cubes farther away
    than a known site are pruned, and only sparse cubes are expanded into individual sites. Dense cubes are
    subdivided and searched in the next iteration.
    """
    max_sites_per_cube = get_size_limit(points.sparkSession, "sitesPerCell")
    side_m, candidates = 2.01 * radius_m, []
    probes = points.withColumns(
        {"reach_m": F.lit(radius_m), "cube": F.explode(_cubes_within(radius_m, side_m))}
    )
    while True:
        refined_probes = _refine_candidate_cubes(probes, sites, side_m, group)
        side_m /= _SUBDIVISION
        is_dense = (
            f"sites > {max_sites_per_cube}" if side_m > _MIN_CELL_SIZE_M else "false"
        )
        refined_probes, dense_count = materialize_with_count(refined_probes, is_dense)
        leaf_probes = refined_probes.filter(f"NOT ({is_dense})")
        probes = refined_probes.filter(is_dense).drop("sites")
        keyed_sites = _key_by_cube(sites, side_m).withColumn(
            group, F.col("site")[group]
        )
        candidates.append(
            salted_join(
                leaf_probes,
                keyed_sites,
                [group, "cube"],
                spread_by=AXES,
                row_cost=_PAIRING_COST,
            )
        )
        if not dense_count:
            break
        sites = narrow_to(
            sites.withColumn("cube", _cube_key(side_m)),
            probes,
            "cube",
            dense_count,
            stored=False,
        ).drop("cube")
    nearest = F.min(F.struct("distance_m", "site.point_hash", "site")).alias("nearest")
    pairs_in_range = _filter_within_radius(
        reduce(DataFrame.unionByName, candidates), radius_m, F.col("reach_m")
    )
    return (
        pairs_in_range.groupBy(*points.columns)
        .agg(nearest)
        .select(*points.columns, "nearest.site", "nearest.distance_m")
    )


def _refine_candidate_cubes(
    probes: DataFrame, sites: DataFrame, side_m: float, group: str
) -> DataFrame:
    """Replace each probe's `cube` with the subcubes that may contain the nearest site, and add their `sites` counts.

    Each subcube provides one representative site, and the point's `reach_m` bound is tightened to the nearest of them.
    """
    subcubes = sites.groupBy(
        group,
        _cube_key(side_m).alias("cube"),
        _cube_key(side_m / _SUBDIVISION).alias("part"),
    ).agg(
        F.count("*").alias("sites"),
        *bounding_box(),
        *[F.min_by(axis, "x").alias(f"known_{axis}") for axis in AXES],
    )
    box_distance = _vector_norm("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
    min_known_distance = F.min(_vector_norm("{axis} - known_{axis}")).over(
        Window.partitionBy(group, "latitude", "longitude")
    )
    is_within_bound = F.col("to_box") <= F.col("reach_m") + TOLERANCE_M
    return (
        salted_join(
            probes, subcubes, [group, "cube"], spread_by=AXES, row_cost=_PAIRING_COST
        )
        .withColumns({"to_box": box_distance, "cube": F.col("part")})
        .filter(is_within_bound)
        .withColumn("reach_m", F.least("reach_m", min_known_distance))
        .filter(is_within_bound)
        .select(*probes.columns, "sites")
    )


def bounding_box() -> list[Column]:
    """Return the aggregate expressions for a bounding box, min_x through max_z."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in AXES
    ]
