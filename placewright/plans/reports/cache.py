"""Reports on the location table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewright.functions.answers import (
    is_partial_match,
    parse_location_type,
    parse_result_types,
)
from placewright.functions.times import timestamp_literal, seconds_between
from placewright.operators.flatten import with_results
from placewright.schemas import ADDRESS_PARTS, address_part_columns
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

# The geocoder's location_type values, from most to least precise.
PRECISIONS = ("ROOFTOP", "RANGE_INTERPOLATED", "GEOMETRIC_CENTER", "APPROXIMATE")
_REGION_COLUMNS = ["short_country", "short_admin_area_level_1", "long_locality"]
# Maximum rank error of the approximate quantiles, as a fraction of a country's row count.
_QUANTILE_RELATIVE_ERROR = 0.001


def status_report(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count locations by enrichment status. Null and '' are counted separately."""
    locations = Workspace(spark, data_dir, settings).locations()
    return locations.groupBy("enrichment_status").agg(F.count("*").alias("locations"))


def region_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count geocoded rows, distinct places and ambiguous rows by country, state and locality, with subtotals.

    `depth` is the number of region columns that a row is grouped by. Rows are pre-aggregated by place, so the
    rollup expands one row per place instead of every input row.
    """
    return (
        _read_geocoded_locations(spark, data_dir, settings)
        .groupBy(*_REGION_COLUMNS, "place_id")
        .agg(
            F.count("*").alias("locations"),
            F.expr("count_if(result_count > 1) AS ambiguous"),
        )
        .rollup(*_REGION_COLUMNS)
        .agg(
            F.expr(f"{len(_REGION_COLUMNS)} - bit_count(grouping_id()) AS depth"),
            F.sum("locations").alias("locations"),
            F.count_distinct("place_id").alias("places"),
            F.sum("ambiguous").alias("ambiguous"),
        )
        .select("depth", *_REGION_COLUMNS, "locations", "places", "ambiguous")
    )


def match_quality_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Report geocode precision and the number of ambiguous and partial matches per country."""
    matched = (
        Workspace(spark, data_dir, settings)
        .read_spread("ref_location")
        .filter("result_count >= 1")
    )
    # JSON has only one literal for true, so responses that do not contain it can skip parsing.
    response = F.col("enrichment_api_response")
    prefiltered = matched.withColumn(
        "response", F.when(response.contains("true"), response)
    )
    precision_columns = [precision.lower() for precision in PRECISIONS]
    return (
        with_results(prefiltered, "response", "partial_match")
        .groupBy("short_country", "location_type")
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(result_count > 1) AS ambiguous"),
            F.count_if(is_partial_match(F.col("first_result"))).alias(
                "provider_partial"
            ),
        )
        .withColumn("word", parse_location_type("location_type"))
        .groupBy("short_country")
        .agg(
            F.sum("rows").alias("locations"),
            *[
                F.expr(f"sum(if(word = '{precision}', rows, 0)) AS {precision.lower()}")
                for precision in PRECISIONS
            ],
            F.sum("ambiguous").alias("ambiguous"),
            F.sum("provider_partial").alias("provider_partial"),
        )
        .selectExpr(
            "short_country",
            "locations",
            *precision_columns,
            f"locations - ({' + '.join(precision_columns)}) AS other_precision",
            "ambiguous",
            "provider_partial",
            "rooftop / locations AS rooftop_share",
        )
    )


def column_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Report the fill rate and distinct value count of each address column over geocoded rows, per country."""
    columns = address_part_columns(ADDRESS_PARTS)
    values_sql = ", ".join(f"nullif({name}, '')" for name in columns)
    names_sql = ", ".join(f"'{name}'" for name in columns)
    return (
        _read_geocoded_locations(spark, data_dir, settings)
        .selectExpr(
            "short_country", f"posexplode(array({values_sql})) AS (position, value)"
        )
        .groupBy("short_country", "position", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("short_country", "position")
        .agg(
            F.sum("rows").alias("locations"),
            F.expr("sum(if(value IS NULL, 0, rows)) AS filled"),
            F.count("value").alias("distinct_values"),
        )
        .selectExpr(
            "short_country",
            f"array({names_sql})[position] AS column_name",
            "locations",
            "filled",
            "distinct_values",
            "filled / locations AS filled_share",
        )
    )


def result_type_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count rows by country and result type, with their share of the country's rows that have at least one type.

    Identical type lists are aggregated before parsing, and each window partition has one row per type.
    """
    return (
        Workspace(spark, data_dir, settings)
        .locations()
        .groupBy("short_country", "result_type")
        .agg(F.count("*").alias("rows"))
        .select(
            "short_country",
            "rows",
            F.posexplode(parse_result_types("result_type")).alias(
                "position", "type_name"
            ),
        )
        .groupBy("short_country", "type_name")
        .agg(
            F.sum("rows").alias("locations"),
            F.expr("sum(if(position = 0, rows, 0)) AS as_first_type"),
        )
        .withColumn(
            "share",
            F.col("locations")
            / F.sum("as_first_type").over(Window.partitionBy("short_country")),
        )
        .drop("as_first_type")
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Estimate the p50, p90 and p99 age of cached responses per country, in seconds."""
    age_s = F.floor(
        seconds_between(F.col("last_update_dttm"), timestamp_literal(settings.now()))
    ).cast("long")
    return (
        Workspace(spark, data_dir, settings)
        .locations()
        .filter("last_update_dttm IS NOT NULL")
        .groupBy("short_country")
        .agg(
            F.count("*").alias("locations"),
            F.percentile_approx(
                age_s, [0.5, 0.9, 0.99], int(1 / _QUANTILE_RELATIVE_ERROR)
            ).alias("ages"),
        )
        .selectExpr(
            "short_country",
            "locations",
            "ages[0] AS p50_age_s",
            "ages[1] AS p90_age_s",
            "ages[2] AS p99_age_s",
        )
    )


def _read_geocoded_locations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return (
        Workspace(spark, data_dir, settings).locations().filter("place_id IS NOT NULL")
    )
