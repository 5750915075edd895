"""Join scraped records to locations by address key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.text import address_key
from placewright.operators.skew import salted_join
from placewright.schemas import KEY


def count_rows_per_address(scraped_df: DataFrame) -> DataFrame:
    """Count the `rows` per `address`, including duplicate rows and null or blank addresses."""
    return scraped_df.groupBy("address").agg(F.count("*").alias("rows"))


def join_records_to_locations(
    scraped_df: DataFrame,
    columns: list[str],
    locations: DataFrame,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Select the distinct combinations of `columns` and address key, and join them to the locations on that key.

    Records are deduplicated before the shuffle, and skewed addresses are salted by the first of the columns.
    Pass the materialized output of `count_rows_per_address` as `counts` to skip the scan that detects skew.
    """
    join_key = address_key("address").alias(KEY)
    keyed_df = scraped_df.select(join_key, *columns)
    key_counts = None if counts is None else counts.select(join_key, "rows")
    # The address determines the key, so when it is selected the key can be left out of the deduplication shuffle.
    deduplicated_df = (
        scraped_df.select(*columns).distinct().select(join_key, *columns)
        if "address" in columns
        else keyed_df.distinct()
    )
    return salted_join(
        deduplicated_df,
        locations,
        [KEY],
        how,
        spread_by=columns[:1],
        sample_from=keyed_df,
        key_counts=key_counts,
    )
