"""Batch enrichment jobs that run without the message topics."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placewright.functions.status import is_pending
from placewright.operators.flatten import flatten, with_results
from placewright.operators.lookup import Geocoder, RecordedGeocoder, look_up
from placewright.operators.skew import narrow_to, salted_join
from placewright.operators.updates import enrich
from placewright.progress import log_progress
from placewright.schemas import (
    COMPLETE,
    GEOCODER_RESPONSE_SCHEMA,
    KEY,
    WRITTEN_PARTS,
    address_part_columns,
)
from placewright.scratch import materialize, materialize_with_count, write_scratch_table
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.folders import empty_dataframe
from placewright.sources.locations import compact_if_needed
from placewright.sources.provider import ClientFactory
from placewright.sources.workspace import Workspace

_OUTCOMES = {
    "no_result": "result_count = 0",
    "one_result": "result_count = 1",
    "several_results": "result_count > 1",
    "failed_calls": "failed",
}


def enrich_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Geocode every pending address and atomically write the responses back to the table.

    Only the enriched rows are written, so other jobs may update the table concurrently. After a write conflict or
    an interrupted run, responses already received from a provider are reused. Returns the stored status and
    response of every row.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.location_table
    pending_filter = is_pending(settings.stale_before(), settings.strict)
    observations = []
    metrics = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _OUTCOMES.items()
    ]
    with workspace.resumable("enrich_batch", workspace.geocoder()) as geocoder:

        def enrich_pending(df: DataFrame) -> DataFrame:
            observations.append(Observation())
            return enrich(df.filter(pending_filter), geocoder, settings.now()).observe(
                observations[-1], *metrics
            )

        enriched_count = table.update(enrich_pending)
    log_progress(
        "enrich_batch",
        enriched=enriched_count,
        **(observations[-1].get if enriched_count else dict.fromkeys(_OUTCOMES, 0)),
    )
    compact_if_needed(table)
    return table.read().selectExpr(
        KEY,
        "enrichment_status",
        "last_update_dttm",
        "enrichment_api_response",
        "result_count",
        "partial_match",
        "formatted_address",
        "place_id",
        "latitude",
        "longitude",
        *address_part_columns(WRITTEN_PARTS),
    )


def lookup_with_provider(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    client_factory: ClientFactory | None = None,
) -> DataFrame:
    """Geocode the pending addresses with a custom provider and return the results without updating the table.

    `client_factory` creates one client per worker and defaults to the `provider` setting. A call that raises is
    treated as an empty response, and its error is written to the failed_calls log.
    """
    workspace = Workspace(spark, data_dir, settings)
    backlog = (
        workspace.locations()
        .filter(is_pending(settings.stale_before(), settings.strict))
        .select(KEY, "location")
    )
    with workspace.resumable(
        "lookup_with_provider", workspace.provider(client_factory)
    ) as provider:
        responses = flatten(look_up(backlog, provider))
    return responses.select(KEY, "failed", "result_count", "partial_match", "place_id")


def retry_empty_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Retry enabled rows that completed without a result, since a failed call is stored like an empty response.

    Rows that receive a response, even an empty one, are updated. If the call fails again, the row is unchanged.
    """
    workspace = Workspace(spark, data_dir, settings)
    snapshot = workspace.location_table.open()
    output_struct = (
        "struct(last_update_dttm, result_count, formatted_address, place_id)"
    )
    unresolved = snapshot.rows.filter(
        f"enrichment_enabled AND enrichment_status = '{COMPLETE}' AND result_count = 0"
    )
    with workspace.resumable("retry_empty_answers", workspace.geocoder()) as geocoder:
        retried = materialize(
            enrich(
                unresolved.selectExpr("*", f"{output_struct} AS before"),
                geocoder,
                settings.now(),
            )
        )
        log_progress(
            "retry_empty_answers", updated=snapshot.upsert(retried.filter("NOT failed"))
        )
    return retried.selectExpr(
        KEY,
        "CASE WHEN failed THEN 'failed' WHEN result_count = 0 THEN 'empty' ELSE 'found' END AS outcome",
        "if(failed, error_code, NULL) AS error_code",
        f"if(failed, before, {output_struct}) AS stored",
    ).select(KEY, "outcome", "error_code", "stored.*")


def fallback_to_coarser_address(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """For each unresolved address, find the fewest leading parts to drop for the geocoder to return a result.

    With recorded responses, all suffixes are looked up in one join. An address with n comma-separated parts has
    n - 1 suffixes, so they are hashed to reduce shuffle size. A live provider is first queried with successively
    shorter suffixes until one returns a result.
    """
    workspace = Workspace(spark, data_dir, settings)
    unresolved = (
        workspace.locations()
        .filter("result_count = 0 AND location IS NOT NULL")
        .select(KEY, "location")
    )
    suffix_expr = "ltrim(substring_index(location, ',', parts_dropped - commas - 1))"
    suffixes, suffix_count = materialize_with_count(
        unresolved.filter("contains(location, ',')")
        .withColumn("commas", F.regexp_count("location", F.lit(",")))
        .withColumn("parts_dropped", F.explode(F.sequence(F.lit(1), "commas")))
        .selectExpr(KEY, "parts_dropped", f"unhex(sha2({suffix_expr}, 256)) AS digest")
    )
    with workspace.resumable(
        "fallback_to_coarser_address", workspace.geocoder()
    ) as geocoder:
        responses = _geocode_remainders(unresolved, geocoder)
    hashed_responses = responses.withColumn(
        "digest", F.expr("unhex(sha2(address, 256))")
    )
    candidates = narrow_to(
        hashed_responses, suffixes, "digest", suffix_count, stored=False
    )
    geocoded = (
        with_results(candidates, "response", "place_id", "formatted_address")
        .filter("array_size(results) > 0")
        .selectExpr("digest", "address AS matched_address", "first_result.*")
    )
    best_matches = (
        salted_join(suffixes, geocoded, ["digest"], spread_by=[KEY])
        .groupBy(KEY)
        .agg(
            F.expr(
                "min_by(struct(parts_dropped, matched_address, place_id, formatted_address), parts_dropped) hit"
            )
        )
    )
    return unresolved.join(best_matches, KEY, "left").select(KEY, "hit.*")


def _geocode_remainders(unresolved: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return responses covering each address's suffixes, up to and including the first that has a result."""
    if isinstance(geocoder, RecordedGeocoder):
        return geocoder.answers
    responses = empty_dataframe(unresolved.sparkSession, GEOCODER_RESPONSE_SCHEMA)
    unmatched = unresolved.selectExpr("location AS address")
    while True:
        suffixes = unmatched.filter("contains(address, ',')").selectExpr(
            "ltrim(substr(address, instr(address, ',') + 1))"
        )
        requests, request_count = write_scratch_table(
            suffixes.toDF("address").distinct()
        )
        if not request_count:
            return responses
        # The provider's log also includes the responses from earlier iterations.
        responses = geocoder.answers_for(requests, request_count)
        unmatched = requests.join(
            responses.filter("json_array_length(response) > 0"), "address", "left_anti"
        )
