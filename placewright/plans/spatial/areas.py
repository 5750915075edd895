"""Spatial distribution of coordinates across grid cells and localities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.geo import distance_m, is_valid_coordinate
from placewright.operators.ordered import lower_medians
from placewright.operators.skew import salted_join
from placewright.schemas import KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

CELLS_PER_DEGREE = 10
OUTLIER_DISTANCE_M = 50_000
MIN_LOCALITY_SIZE = 5


def grid_density(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count rows and distinct places per 0.1-degree grid cell."""
    return (
        Workspace(spark, data_dir, settings)
        .locations()
        .filter(is_valid_coordinate())
        .groupBy(
            F.expr(f"int(floor(latitude * {CELLS_PER_DEGREE})) AS cell_lat"),
            F.expr(f"int(floor(longitude * {CELLS_PER_DEGREE})) AS cell_lng"),
        )
        .agg(
            F.count("*").alias("locations"),
            F.count_distinct("place_id").alias("places"),
        )
    )


def coordinate_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Find coordinates over 50 kilometres from their locality's median point, such as swapped or sign-flipped values.

    Localities with fewer than five rows are skipped.
    """
    valid_locations = (
        Workspace(spark, data_dir, settings)
        .locations()
        .filter(is_valid_coordinate())
        .filter("short_country IS NOT NULL AND long_locality IS NOT NULL")
        .withColumn(
            "locality",
            F.struct("short_country", "short_admin_area_level_1", "long_locality"),
        )
        .select(KEY, "locality", "latitude", "longitude")
    )
    coordinates = valid_locations.unpivot(
        "locality", ["latitude", "longitude"], "axis", "degrees"
    )
    locality_medians = (
        lower_medians(coordinates, ["locality", "axis"], "degrees")
        .filter(F.col("size") >= MIN_LOCALITY_SIZE)
        .groupBy("locality")
        .agg(
            F.expr("max(if(axis = 'latitude', median, NULL)) AS median_lat"),
            F.expr("max(if(axis = 'longitude', median, NULL)) AS median_lng"),
        )
    )
    return (
        salted_join(valid_locations, locality_medians, ["locality"], spread_by=[KEY])
        .withColumn(
            "distance_m",
            distance_m("median_lat", "median_lng", "latitude", "longitude"),
        )
        .filter(F.col("distance_m") > OUTLIER_DISTANCE_M)
        .select(KEY, "median_lat", "median_lng", "distance_m")
    )
