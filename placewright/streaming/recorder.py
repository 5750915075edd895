"""Streaming recorder that persists geocoder responses to a log, so each requested address is billed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal
from placewright.operators.flatten import with_results
from placewright.operators.lookup import Geocoder
from placewright.operators.messages import decode_request_payloads
from placewright.operators.ordered import CHUNK
from placewright.operators.skew import narrow_to
from placewright.schemas import GEOCODER_RESPONSE_SCHEMA
from placewright.scratch import materialize_with_count
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import (
    Stage,
    cached,
    in_polls,
    quarantine_rejects,
    run_stage,
)

RESPONSE_LOG_SCHEMA = (
    "address string, outcome string, response string, error_code string, "
    "result_count int, place_id string, logged_at timestamp_ntz"
)
_REQUESTS_PER_CORE = 5_000


def run_recorder(workspace: Workspace, provider: Geocoder) -> DataFrame:
    """Log a response for every requested address, and return each address's `requests` count and latest response.

    Addresses are deduplicated against the `answers` log, so the stream is stateless. A poll is complete only after
    it appends its responses and errors to that log and then its counts to the `requested_addresses` log.

    The log and the recorded responses are scanned once per micro-batch. Each unlogged address is assigned to the
    first poll that requests it, so the cost of a poll does not depend on the size of either source.
    """
    settings = workspace.settings
    response_log = workspace.log("answers")
    request_log = workspace.log("requested_addresses")

    def prepare_batch(
        messages: DataFrame, batch_name: str
    ) -> tuple[DataFrame, dict[str, int]]:
        with cached(decode_request_payloads(messages)) as decoded_df:
            valid_count, rejected_count = quarantine_rejects(
                decoded_df, workspace.quarantine("recorded_requests"), batch_name
            )
            by_address = decoded_df.filter("location IS NOT NULL").groupBy(
                F.col("location").alias("address"), CHUNK
            )
            requested_df, row_count = materialize_with_count(
                by_address.agg(F.count("*").alias("requests"))
            )
        unexpired_df = response_log.read(RESPONSE_LOG_SCHEMA).filter(
            F.col("logged_at") >= timestamp_literal(settings.stale_before())
        )
        first_polls = requested_df.groupBy("address").agg(F.min(CHUNK).alias(CHUNK))
        unlogged_df = first_polls.join(
            narrow_to(unexpired_df, requested_df, "address", row_count).hint("merge"),
            "address",
            "left_anti",
        )
        recorded_df = narrow_to(
            workspace.read("geocoder_answers"), requested_df, "address", row_count
        )
        entries = requested_df.unionByName(
            _lookup_recorded_responses(unlogged_df, recorded_df),
            allowMissingColumns=True,
        )
        return entries, {
            "received": valid_count + rejected_count,
            "rejected": rejected_count,
        }

    def process_poll(poll_df: DataFrame, poll_name: str) -> dict[str, int]:
        responses = _fetch_missing_responses(
            poll_df.filter("outcome IS NOT NULL").drop("requests"),
            provider.for_unit(poll_name),
        )
        logged_count = response_log.append(
            responses.withColumn("logged_at", timestamp_literal(settings.now())),
            poll_name,
        )
        request_log.append(
            poll_df.filter("requests IS NOT NULL").select("address", "requests"),
            poll_name,
        )
        return {"logged": logged_count}

    stage = Stage("recorder", workspace.stream("request_messages"), process_poll)
    run_stage(workspace, in_polls(workspace, stage, _REQUESTS_PER_CORE, prepare_batch))
    entries = request_log.read("address string, requests long").unionByName(
        response_log.read(RESPONSE_LOG_SCHEMA), True
    )
    latest_response = F.expr(
        "max_by(struct(outcome, result_count, place_id), logged_at) AS answer"
    )
    totals = entries.groupBy("address").agg(
        F.sum("requests").alias("requests"), latest_response
    )
    return totals.select("address", "requests", "answer.*")


def _lookup_recorded_responses(
    addresses: DataFrame, recorded_df: DataFrame
) -> DataFrame:
    """Return each address's `chunk` and recorded response, with outcome 'failed' if it is missing or not a JSON array."""
    responses = recorded_df.selectExpr(
        "address", "response", "string(NULL) AS error_code"
    )
    return _to_log_records(
        addresses.join(responses.hint("merge"), "address", "left"), "recorded", CHUNK
    )


def _fetch_missing_responses(
    lookup_results: DataFrame, provider: Geocoder
) -> DataFrame:
    """Replace each failed lookup with the result of a single provider call."""
    fetched_df = provider.answers_for(
        lookup_results.filter("outcome = 'failed'").select("address"), None
    )
    return lookup_results.filter("outcome <> 'failed'").unionByName(
        _to_log_records(fetched_df, "fetched")
    )


def _to_log_records(
    responses: DataFrame, source: str, *passthrough_cols: str
) -> DataFrame:
    """Convert responses to log records with outcome `source`. Non-array responses get 'failed' and an empty array."""
    return with_results(
        responses.select(*passthrough_cols, *GEOCODER_RESPONSE_SCHEMA.names),
        "response",
        "place_id",
    ).selectExpr(
        *passthrough_cols,
        "address",
        f"if(results IS NULL, 'failed', '{source}') AS outcome",
        "if(results IS NULL, '[]', response) AS response",
        "error_code",
        "coalesce(array_size(results), 0) AS result_count",
        "first_result.place_id",
    )
