"""Streaming worker that geocodes request messages and publishes result messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal
from placewright.operators.flatten import with_message_fields
from placewright.operators.lookup import Geocoder, look_up
from placewright.operators.messages import (
    VALID_FILTER,
    answer_json,
    replace_provider_prefix,
    decode_request_payloads,
    result_payload,
)
from placewright.operators.skew import salted_join
from placewright.schemas import KEY
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import Stage, cached, in_polls, quarantine_rejects


def geocode_requests(
    requests: DataFrame,
    geocoder: Geocoder,
    now: datetime,
    request_count: int | None = None,
) -> DataFrame:
    """Return one result message per decoded request, even if the geocoder call failed or found no match.

    Each response is parsed and encoded once per distinct address. A result inherits its request's `message_id`,
    so the response to the later request takes precedence regardless of completion order.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("location").alias("address")
    geocoded_df = with_message_fields(
        look_up(
            requests.select("location").distinct(), geocoder, "location", request_count
        )
    )
    responses = geocoded_df.select(join_key, answer_json().alias("answer")).hint(
        "merge"
    )
    keyed_requests = requests.select("message_id", "partition_id", KEY, join_key)
    return salted_join(
        keyed_requests, responses, ["address"], spread_by=["message_id"]
    ).select(
        "message_id",
        "partition_id",
        timestamp_literal(now).alias("sent_at"),
        result_payload(F.col("answer")).alias("payload"),
        KEY,
    )


def publish_results(
    workspace: Workspace,
    geocoder: Geocoder,
    requests: DataFrame,
    request_count: int,
    batch_name: str,
) -> int:
    """Geocode a batch of requests and publish to the result topic, skipping batches published before a restart."""
    settings = workspace.settings
    topic = workspace.sink("result_messages")
    if not request_count or topic.has(batch_name):
        return 0
    results = geocode_requests(
        requests, geocoder.for_unit(batch_name), settings.now(), request_count
    )
    return topic.forward(
        replace_provider_prefix(results, "", settings.provider_prefix), batch_name
    )


def commit_offsets(workspace: Workspace, processed_df: DataFrame) -> None:
    """Advance each partition's committed offset past the processed messages. Offsets never move backwards."""
    next_offsets = processed_df.selectExpr("partition_id", "message_id + 1 AS reached")

    def get_offset_updates(offsets: DataFrame) -> DataFrame:
        return (
            next_offsets.unionByName(offsets, allowMissingColumns=True)
            .groupBy("partition_id")
            .agg(
                F.max("reached").alias("next_message_id"),
                F.max("next_message_id").alias("stored"),
            )
            .filter("next_message_id > stored OR stored IS NULL")
            .withColumn("committed_at", timestamp_literal(workspace.settings.now()))
        )

    workspace.worker_offsets.update(get_offset_updates)


def worker_stage(workspace: Workspace, geocoder: Geocoder) -> Stage:
    """Build the stage that consumes the request topic and counts messages `received`, `rejected` and `returned`."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> dict[str, int]:
        with cached(decode_request_payloads(batch_df)) as decoded_df:
            valid_count, rejected_count = quarantine_rejects(
                decoded_df, workspace.quarantine("request_messages"), batch_name
            )
            published_count = publish_results(
                workspace,
                geocoder,
                decoded_df.filter(VALID_FILTER),
                valid_count,
                batch_name,
            )
            commit_offsets(workspace, decoded_df)
        return {
            "received": valid_count + rejected_count,
            "rejected": rejected_count,
            "returned": published_count,
        }

    return in_polls(
        workspace, Stage("worker", workspace.stream("request_messages"), process_batch)
    )
