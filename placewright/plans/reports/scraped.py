"""Reports on the scraped records. Rows are deduplicated by record_id unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewright.functions.text import address_key
from placewright.operators.ordered import with_running_values, top_per_group
from placewright.operators.scraped import join_records_to_locations
from placewright.operators.skew import salted_join
from placewright.schemas import KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

HOTSPOTS_PER_COUNTRY = 10
FREQUENT_SHARE = 0.01
_SCRAPE_MONTH_SQL = "trunc(date(scraped_at), 'MM') AS scrape_month"
# 2^14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def source_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count cached records, resolved records and first-seen addresses per source and month."""
    workspace = Workspace(spark, data_dir, settings)
    scraped = workspace.read("scraped_addresses").selectExpr("*", _SCRAPE_MONTH_SQL)
    locations = workspace.locations().selectExpr(
        KEY, "place_id IS NOT NULL AS has_place"
    )
    coverage = (
        join_records_to_locations(
            scraped, ["record_id", "source_name", "scrape_month"], locations, "left"
        )
        .groupBy("source_name", "scrape_month")
        .agg(
            F.count("*").alias("records"),
            F.count("has_place").alias("cached"),
            F.count_if("has_place").alias("resolved"),
        )
    )
    first_seen = (
        scraped.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(
            F.expr(
                "min(struct(scraped_at, record_id, source_name, scrape_month)) AS origin"
            )
        )
        .groupBy("origin.source_name", "origin.scrape_month")
        .agg(F.count("*").alias("first_seen"))
    )
    return coverage.join(
        first_seen, ["source_name", "scrape_month"], "left"
    ).selectExpr(
        *coverage.columns,
        "resolved / records AS resolved_share",
        "coalesce(first_seen, 0) AS new_addresses",
    )


def shared_address_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return each country's top ten places by number of listed organisations, across all address spellings."""
    workspace = Workspace(spark, data_dir, settings)
    entity_records = workspace.read("scraped_addresses").filter(
        "entity_id IS NOT NULL AND address IS NOT NULL"
    )
    entity_records = entity_records.select(
        address_key("address").alias(KEY), "entity_id", "record_id"
    )
    record_counts = entity_records.groupBy(KEY, "entity_id").agg(
        F.count_distinct("record_id").alias("records")
    )
    places = workspace.locations().select(KEY, "short_country", "place_id").dropna()
    place_counts = (
        salted_join(
            record_counts,
            places,
            [KEY],
            spread_by=["entity_id"],
            sample_from=entity_records,
        )
        .groupBy("short_country", "place_id")
        .agg(
            F.count_distinct("entity_id").alias("entities"),
            F.sum("records").alias("records"),
            F.count_distinct(KEY).alias("spellings"),
        )
    )
    rank_order = [F.desc("entities"), "place_id"]
    ranked = top_per_group(
        place_counts, ["short_country"], rank_order, HOTSPOTS_PER_COUNTRY, "place_rank"
    )
    return ranked.select(
        "short_country", "place_rank", "place_id", "entities", "records", "spellings"
    )


def entity_moves(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return records whose place differs from the organisation's previous record, ignoring spelling-only changes."""
    workspace = Workspace(spark, data_dir, settings)
    geocoded = workspace.locations().filter("place_id IS NOT NULL")
    places = geocoded.selectExpr(KEY, "struct(place_id, short_country) AS place")
    entity_records = workspace.read("scraped_addresses").filter(
        "entity_id IS NOT NULL AND address IS NOT NULL"
    )
    entity_places = join_records_to_locations(
        entity_records, ["record_id", "entity_id", "scraped_at"], places
    ).drop(KEY)
    return (
        with_running_values(
            entity_places,
            ["entity_id"],
            ["scraped_at", "record_id"],
            previous={"before": F.col("place")},
        )
        .filter("place.place_id <> before.place_id")
        .selectExpr(
            "record_id",
            "entity_id",
            "scraped_at AS moved_at",
            "before.place_id AS from_place_id",
            "place.place_id AS to_place_id",
            "place.short_country <> before.short_country AS changed_country",
        )
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Estimate distinct addresses (and therefore geocoder calls) per source and month, per source, and overall.

    A single scan builds HyperLogLog sketches, which are merged to compute the subtotals.
    """
    return (
        _read_scraped_addresses(spark, data_dir, settings)
        .groupBy("source_name", F.expr(_SCRAPE_MONTH_SQL))
        .agg(F.hll_sketch_agg(F.xxhash64("address"), _SKETCH_BITS).alias("sketch"))
        .rollup("source_name", "scrape_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"))
    )


def frequent_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Find addresses in over 1% of scraped rows (duplicates included), such as registered offices and junk values.

    A Misra-Gries summary yields at most 200 candidates, and a second scan counts them exactly. Neither pass
    shuffles the records.
    """
    addresses = _read_scraped_addresses(spark, data_dir, settings).select(
        "address", F.xxhash64("address").alias("digest")
    )
    # A single task merges the summaries, so coalesce to one partition per core instead of one per file.
    digests = addresses.select("digest").coalesce(spark.sparkContext.defaultParallelism)
    candidates = digests.freqItems(["digest"], FREQUENT_SHARE / 2).first()[0]
    return (
        addresses.groupBy(
            F.when(F.col("digest").isin(candidates), F.col("address")).alias("address")
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("all_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(f"address IS NOT NULL AND estimated_rows > all_rows * {FREQUENT_SHARE}")
        .drop("all_rows")
    )


def _read_scraped_addresses(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return (
        Workspace(spark, data_dir, settings)
        .read("scraped_addresses")
        .filter("address IS NOT NULL")
    )
