"""Transitive and fuzzy matching of locations and of the organisations listed at them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.text import normalize_text
from placewright.operators.components import cluster_members, assign_cluster_ids
from placewright.operators.scraped import join_records_to_locations
from placewright.operators.similarity import find_similar_texts
from placewright.operators.skew import salted_join
from placewright.schemas import KEY
from placewright.scratch import materialize
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

MIN_SIMILARITY = 0.8


def duplicate_location_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Cluster rows that are transitively connected by a shared place_id or normalized address."""
    # Rows with no normalized text fall back to their own key. Normalized text never contains '#', so they cannot collide.
    match_key = F.coalesce(
        F.nullif(normalize_text("location"), F.lit("")), F.concat(F.lit("#"), KEY)
    )
    locations = Workspace(spark, data_dir, settings).read_spread("ref_location")
    rows = materialize(
        locations.select(
            KEY, "place_id", F.unhex(F.sha2(match_key, 256)).alias("spelling")
        )
    )
    clustered = salted_join(
        rows,
        cluster_members(rows, "spelling", "place_id"),
        ["spelling"],
        spread_by=[KEY],
    )
    return assign_cluster_ids(
        materialize(clustered.select(KEY, "cluster")),
        KEY,
        name="cluster_hash",
        size="cluster_size",
    )


def linked_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Find networks of organisations that are transitively connected by shared street addresses.

    Only places with a house number create links, since unrelated organisations can share a town or street.
    """
    workspace = Workspace(spark, data_dir, settings)
    buildings = workspace.locations().filter(
        "place_id IS NOT NULL AND long_street_number IS NOT NULL"
    )
    entity_addresses = workspace.read("scraped_addresses").filter(
        "entity_id IS NOT NULL"
    )
    entity_places = join_records_to_locations(
        entity_addresses, ["entity_id"], buildings.select(KEY, "place_id"), "left"
    )
    clustered = materialize(cluster_members(entity_places, "entity_id", "place_id"))
    return assign_cluster_ids(
        clustered, "entity_id", name="network_id", size="network_size"
    )


def fuzzy_cache_match(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Suggest a cached place for each unresolved address with at least 80% trigram similarity to a resolved one."""
    locations = Workspace(spark, data_dir, settings).read_spread("ref_location")
    normalized = materialize(
        locations.select(KEY, "place_id", normalize_text("location").alias("text"))
    )
    rows = normalized.filter("length(text) >= 3")
    distinct_texts = materialize(
        rows.groupBy("text").agg(
            F.expr(
                f"min(if(place_id IS NULL, NULL, struct({KEY} AS donor_hash, place_id))) AS donor"
            ),
            F.expr("bool_or(place_id IS NULL) AS wanted"),
        )
    )
    resolved = distinct_texts.filter("donor IS NOT NULL")
    unresolved = distinct_texts.filter("donor IS NULL")
    similar_pairs = materialize(
        find_similar_texts(
            unresolved.select("text"), resolved.select("text"), MIN_SIMILARITY
        )
    )
    # Use sort-merge joins: both sides grow with the table, even if the planner estimates their checkpoints as small.
    places = resolved.selectExpr("text AS donor_text", "donor").hint("merge")
    fuzzy_matches = salted_join(
        similar_pairs, places, ["donor_text"], spread_by=["text"]
    )
    exact_matches = resolved.filter("wanted").selectExpr(
        "text", "donor", "1D AS similarity"
    )
    suggestions = exact_matches.union(
        fuzzy_matches.select("text", "donor", "similarity")
    ).hint("merge")
    targets = rows.filter("place_id IS NULL").drop("place_id")
    return salted_join(targets, suggestions, ["text"], spread_by=[KEY]).select(
        KEY, "donor.*", "similarity"
    )
