"""Profiling of recorded geocoder responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.answers import component_type, is_partial_match
from placewright.functions.geo import checked_distance_m
from placewright.functions.reuse import with_column_evaluated_once
from placewright.functions.status import null_to_false
from placewright.operators.flatten import flatten, stored_coordinates, with_results
from placewright.schemas import WRITTEN_PARTS, address_part_columns
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace


def flatten_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Flatten the first result of every recorded response into typed address columns."""
    return (
        flatten(Workspace(spark, data_dir, settings).read_spread("geocoder_answers"))
        .withColumns(stored_coordinates())
        .selectExpr(
            "address",
            "failed",
            "result_count",
            "partial_match",
            "formatted_address",
            "place_id",
            "location_precision",
            "latitude",
            "longitude",
            *address_part_columns(WRITTEN_PARTS),
            "concat_ws(',', result_types) AS result_types",
        )
    )


def answer_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """List every candidate in each ambiguous response, with its distance from the first (stored) result."""
    responses = Workspace(spark, data_dir, settings).read_spread("geocoder_answers")
    coordinate_exprs = [
        f"try_cast({location}.{axis} AS double)"
        for location in ("stored_location", "candidate.geometry.location")
        for axis in ("lat", "lng")
    ]
    return (
        with_results(
            responses,
            "response",
            "place_id",
            "formatted_address",
            "geometry",
            "partial_match",
        )
        .filter("array_size(results) > 1")
        .selectExpr(
            "address",
            "first_result.geometry.location AS stored_location",
            "posexplode(results) AS (position, candidate)",
        )
        .select(
            "address",
            (F.col("position") + 1).alias("candidate_no"),
            "candidate.place_id",
            "candidate.formatted_address",
            F.col("candidate.geometry.location_type").alias("location_precision"),
            is_partial_match(F.col("candidate")).alias("provider_partial"),
            checked_distance_m(*coordinate_exprs).alias("distance_m"),
        )
    )


def component_type_census(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count the address components in each response's first result, grouped by their first type.

    `lost` counts the components that are not stored in any column: all of them for unmapped types, and all but the
    last in each response for mapped types.
    """
    responses = Workspace(spark, data_dir, settings).read_spread("geocoder_answers")
    first_types = F.expr(
        "sort_array(transform(first_result.address_components, component -> get(component.types, 0)))"
    )
    # The array is sorted, so a type's first occurrence in a response is where it differs from the previous element.
    is_first_occurrence = F.expr(
        "position = 0 OR NOT (first_type <=> get(first_types, position - 1))"
    )
    return (
        with_column_evaluated_once(
            with_results(responses, "response", "address_components"),
            "first_types",
            first_types,
        )
        .selectExpr("first_types", "posexplode(first_types) AS (position, first_type)")
        .groupBy("first_type")
        .agg(
            F.count("*").alias("components"),
            F.count_if(is_first_occurrence).alias("answers"),
        )
        .withColumn(
            "mapped",
            null_to_false(
                F.col("first_type").isin(
                    [component_type(part) for part in WRITTEN_PARTS]
                )
            ),
        )
        .withColumn("lost", F.expr("components - if(mapped, answers, 0)"))
    )
