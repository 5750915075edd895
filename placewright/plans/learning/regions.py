"""Cluster geocoded points into compact regions."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.geo import EARTH_RADIUS_M, to_lat_lng
from placewright.operators.proximity import AXES, distinct_points
from placewright.scratch import materialize_with_count
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

NUM_REGIONS = 16


def learn_point_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Cluster the distinct points into up to 16 regions, for territory assignment or spatial partitioning.

    K-means runs on 3D Cartesian coordinates to avoid the discontinuity at the antimeridian. The centroids are
    then projected onto the Earth's surface, and each point is assigned to the nearest one.
    """
    points, point_count = materialize_with_count(
        distinct_points(Workspace(spark, data_dir, settings).locations())
    )
    vectors = (
        _fit_centroids(points)
        if point_count > NUM_REGIONS
        else points.select(*AXES).take(NUM_REGIONS)
    )
    centroids = sorted({to_lat_lng(*vector) for vector in vectors}) or [(0.0, 0.0)]
    candidates_sql = ", ".join(
        _region_distance_sql(region_no, *centroid)
        for region_no, centroid in enumerate(centroids)
    )
    nearest = points.selectExpr(
        "point_hash", f"array_min(array({candidates_sql})) AS region"
    )
    return nearest.select(
        "point_hash", "region.region_no", "region.centre_lat", "region.centre_lng"
    )


def _fit_centroids(points: DataFrame) -> list[np.ndarray]:
    unit_vector = array_to_vector(
        F.array(*[F.col(axis) / EARTH_RADIUS_M for axis in AXES])
    )
    model = KMeans(k=NUM_REGIONS, seed=0, initSteps=3).fit(
        points.select(unit_vector.alias("features"))
    )
    return model.clusterCenters()


def _region_distance_sql(region_no: int, latitude: float, longitude: float) -> str:
    """Build SQL for a region struct that sorts by the squared distance from its centroid to the row's point."""
    lat = math.radians(latitude)
    lng = math.radians(longitude)
    unit_vector = (
        math.cos(lat) * math.cos(lng),
        math.cos(lat) * math.sin(lng),
        math.sin(lat),
    )
    squared_distance = " + ".join(
        f"pow({axis} - ({EARTH_RADIUS_M * component}D), 2)"
        for axis, component in zip(AXES, unit_vector, strict=True)
    )
    return f"struct({squared_distance} AS squared, {region_no} AS region_no, {latitude}D AS centre_lat, {longitude}D AS centre_lng)"
