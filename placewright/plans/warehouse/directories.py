"""Lookup tables for address cleansing, derived from geocoder responses by majority vote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace


def postal_code_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the most frequent locality for each country and postal code, with its share of the rows."""
    return (
        Workspace(spark, data_dir, settings)
        .locations()
        .filter("short_country <> '' AND long_postal_code <> ''")
        .groupBy(
            "short_country",
            "long_postal_code",
            F.expr("nullif(long_locality, '') AS locality"),
        )
        .agg(F.count("*").alias("rows"))
        .groupBy("short_country", "long_postal_code")
        .agg(
            F.sum("rows").alias("locations"),
            F.count("locality").alias("localities"),
            F.expr(
                "min(if(locality IS NULL, NULL, struct(-rows AS rank, locality, rows))) AS main"
            ),
        )
        .selectExpr(
            "short_country",
            "long_postal_code",
            "locations",
            "localities",
            "main.locality AS main_locality",
            "main.rows / locations AS main_share",
        )
    )


def abbreviation_table(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Derive street name abbreviations per country by aligning long and short names token by token.

    Streets are deduplicated before counting, and the abbreviation used by the most streets is selected.
    """
    differing_pairs_sql = "array_distinct(filter(arrays_zip(long_word, short_word), pair -> pair.long_word <> pair.short_word))"
    return (
        Workspace(spark, data_dir, settings)
        .locations()
        .select("short_country", "long_route", "short_route")
        .filter("short_country IS NOT NULL AND long_route <> short_route")
        .distinct()
        .selectExpr(
            "short_country",
            "array_remove(split(long_route, ' '), '') AS long_word",
            "array_remove(split(short_route, ' '), '') AS short_word",
        )
        .selectExpr(
            "short_country",
            f"inline(if(size(long_word) = size(short_word), {differing_pairs_sql}, NULL))",
        )
        .groupBy("short_country", "long_word", "short_word")
        .agg(F.count("*").alias("streets"))
        .groupBy("short_country", "long_word")
        .agg(
            F.expr("min_by(short_word, struct(-streets, short_word)) AS short_word"),
            F.max("streets").alias("streets"),
            F.count("*").alias("variants"),
        )
    )
