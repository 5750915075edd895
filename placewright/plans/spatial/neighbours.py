"""Proximity jobs. Rows with identical coordinates are deduplicated into one point, identified by their smallest key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.geo import is_valid_coordinate
from placewright.operators.density import density_clusters
from placewright.operators.proximity import (
    distinct_points,
    nearest_within,
    pairs_within,
    with_cartesian_coordinates,
)
from placewright.operators.skew import salted_join
from placewright.schemas import KEY
from placewright.scratch import materialize
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

SAME_BUILDING_M = 25
POSTAL_RADIUS_M = 2000
DISTRICT_RADIUS_M = 100
DISTRICT_MIN_NEIGHBOURS = 4


def nearby_points(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return all pairs of points at most 25 metres apart, as candidate matches for the same building."""
    points = materialize(
        distinct_points(Workspace(spark, data_dir, settings).locations())
    )
    pairs = pairs_within(points, points, SAME_BUILDING_M).filter(
        "point_hash < site.point_hash"
    )
    return pairs.selectExpr(
        "point_hash AS hash_a", "site.point_hash AS hash_b", "distance_m"
    )


def fill_postal_code_from_nearest(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Suggest missing postal codes for geocoded rows from the nearest same-country row with one, within 2 km."""
    join_keys = ["short_country", "latitude", "longitude"]
    valid_locations = (
        Workspace(spark, data_dir, settings)
        .locations()
        .filter(is_valid_coordinate() & F.col("short_country").isNotNull())
    )
    targets = valid_locations.filter(
        "long_postal_code IS NULL OR long_postal_code = ''"
    ).select(KEY, *join_keys)
    donors = (
        valid_locations.filter("long_postal_code <> ''")
        .groupBy(*join_keys)
        .agg(
            F.min(KEY).alias("point_hash"),
            F.min_by("long_postal_code", KEY).alias("postal_code"),
        )
    )
    query_points = materialize(
        with_cartesian_coordinates(targets.select(*join_keys).distinct())
    )
    nearest = nearest_within(
        query_points,
        materialize(with_cartesian_coordinates(donors)),
        POSTAL_RADIUS_M,
        group="short_country",
    )
    return salted_join(targets, nearest, join_keys, "left", spread_by=[KEY]).selectExpr(
        KEY, "site.point_hash AS donor_hash", "site.postal_code", "distance_m"
    )


def dense_point_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Cluster points by density, e.g. into business districts. Core points have at least four neighbours within 100 m."""
    points = distinct_points(Workspace(spark, data_dir, settings).locations())
    return density_clusters(points, DISTRICT_RADIUS_M, DISTRICT_MIN_NEIGHBOURS)
