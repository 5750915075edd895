"""Data quality checks for the location table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.answers import is_ambiguous_match
from placewright.functions.reuse import with_column_evaluated_once
from placewright.functions.rules import violated_rules
from placewright.functions.text import address_key, address_key_sha256, split_words
from placewright.functions.times import timestamp_literal
from placewright.operators.ordered import top_per_group
from placewright.operators.skew import salted_join
from placewright.schemas import COMPLETE, IN_PROCESS, KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

LOW_OVERLAP_THRESHOLD = 0.25
SAMPLE_PER_STRATUM = 20


def location_rule_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Validate the location table and return one row per location and violated rule."""
    rules = {
        "missing_required": F.expr("location IS NULL OR enrichment_enabled IS NULL"),
        "unknown_status": F.expr(
            f"enrichment_status NOT IN ('', '{IN_PROCESS}', '{COMPLETE}')"
        ),
        "complete_without_time": F.expr(
            f"enrichment_status = '{COMPLETE}' AND last_update_dttm IS NULL"
        ),
        "bad_time": ~F.col("last_update_dttm").between(
            F.col("load_dttm"), timestamp_literal(settings.now())
        ),
        "half_point": F.expr("(latitude IS NULL) <> (longitude IS NULL)"),
        "out_of_range": F.expr("abs(latitude) > 90 OR abs(longitude) > 180"),
        "flag_mismatch": (
            F.col("result_count").isNotNull()
            & ~F.col("partial_match").eqNullSafe(
                is_ambiguous_match(F.col("result_count"))
            )
        ),
    }
    return (
        Workspace(spark, data_dir, settings)
        .locations()
        .select(KEY, F.explode(violated_rules(rules)).alias("rule"))
    )


def key_scheme_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Find rows whose key is not the standard hash of their address, along with the target key for migration.

    `shared_by` counts the rows with the same address, which a migration would have to merge.
    """
    locations = Workspace(spark, data_dir, settings).locations()
    scheme = (
        F.when(F.col("location").isNull(), "no_address")
        .when(
            F.translate(KEY, "abcdef", "ABCDEF") == F.col("standard_hash"), "md5_case"
        )
        .when(
            F.translate(KEY, "abcdef", "ABCDEF") == address_key_sha256("location"),
            "sha256",
        )
        .otherwise("other")
    )
    mismatched = locations.select(
        KEY, "location", address_key("location").alias("standard_hash")
    ).filter(f"NOT ({KEY} <=> standard_hash)")
    address_counts = locations.groupBy("location").agg(F.count("*").alias("shared_by"))
    return salted_join(
        mismatched,
        address_counts,
        ["location"],
        "left",
        spread_by=[KEY],
        sample_from=locations,
    ).select(KEY, "standard_hash", scheme.alias("scheme"), "shared_by")


def doubtful_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Flag geocodes with less than 25% word overlap between the raw and formatted addresses.

    Uses the overlap coefficient: the number of shared words divided by the size of the smaller word set.
    """
    geocoded = (
        Workspace(spark, data_dir, settings)
        .read_spread("ref_location")
        .filter("formatted_address IS NOT NULL")
    )
    word_sets = F.struct(
        F.array_distinct(split_words("location")).alias("raw"),
        F.array_distinct(split_words("formatted_address")).alias("cleansed"),
    )
    return (
        with_column_evaluated_once(
            geocoded.select(KEY, "location", "formatted_address"), "words", word_sets
        )
        .withColumn(
            "shared_words",
            F.expr("array_size(array_intersect(words.raw, words.cleansed))"),
        )
        .withColumn(
            "overlap",
            F.expr(
                "try_divide(shared_words, least(size(words.raw), size(words.cleansed)))"
            ),
        )
        .filter(F.col("overlap") < LOW_OVERLAP_THRESHOLD)
        .drop("words")
    )


def review_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Take a stratified sample of up to 20 geocodes per country and ambiguity flag for manual review.

    Each row is weighted by the number of rows it represents. Rows are selected by a hash of their key, so the
    sample is deterministic.
    """
    stratum = (
        "struct(short_country, (result_count > 1) IS TRUE AS ambiguous) AS stratum"
    )
    locations = Workspace(spark, data_dir, settings).locations()
    geocoded = locations.filter("place_id IS NOT NULL").selectExpr(
        KEY, stratum, "location", "formatted_address"
    )
    weights = geocoded.groupBy("stratum").agg(
        F.expr(f"count(*) / least(count(*), {SAMPLE_PER_STRATUM}) AS weight")
    )
    sample = top_per_group(
        geocoded,
        ["stratum"],
        [F.expr(f"md5('review:' || {KEY})")],
        SAMPLE_PER_STRATUM,
        "drawn_as",
    )
    return sample.join(weights, "stratum").select(
        KEY, "stratum.*", "location", "formatted_address", "weight"
    )
