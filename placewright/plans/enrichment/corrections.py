"""Filter out results superseded by an address correction before they reach the location table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.operators.changes import CHANGE_FIELDS, latest_changes
from placewright.operators.messages import (
    request_payload,
    get_valid_requests,
    get_valid_results,
)
from placewright.operators.skew import narrow_to, salted_join
from placewright.progress import log_progress
from placewright.schemas import KEY, MESSAGE_SCHEMA
from placewright.scratch import write_scratch_table
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.folders import unique_batch_name
from placewright.sources.inputs import InputTable
from placewright.sources.workspace import Workspace

# Message IDs restart when results come from a new topic, so the join key includes the timestamp.
_MESSAGE_JOIN_KEYS = ["message_id", "sent_at"]
_ACTION_SQL = """
    CASE WHEN request IS NULL OR request.location <=> present.location THEN 'kept'
         WHEN present.enrichment_enabled THEN 'requeued'
         ELSE 'dropped' END"""


def requeue_overtaken_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Quarantine results for addresses that the loader has since corrected, and requeue the corrected addresses.

    Results reference only a key, so each key's latest result is matched to the latest request sent at or before
    it. If that request was for the current address, or no request matches, the key is 'kept' and its results are
    forwarded unchanged to the screened_results topic for the writer. Otherwise they are quarantined in
    overtaken_results, and the key is 'requeued' if enrichment is enabled or 'dropped' if not. Unknown keys and
    invalid messages are skipped.

    Reruns forward only new results. Requests are sent before the results that triggered them are quarantined, so
    an interrupted run can duplicate a request but cannot lose one.
    """
    workspace = Workspace(spark, data_dir, settings)
    raw_results = workspace.spread(
        workspace.source("result_messages").read(), "result_messages"
    )
    results, _ = write_scratch_table(get_valid_results(raw_results))
    requests, _ = write_scratch_table(
        get_valid_requests(_read_request_log(workspace)).drop("payload", "partition_id")
    )
    decisions, _ = write_scratch_table(
        _decide_actions(
            results, requests, workspace.locations(), workspace.read("location_changes")
        )
    )
    log_progress(
        "requeue_overtaken_answers", **_route_results(workspace, results, decisions)
    )
    return decisions


def _read_request_log(workspace: Workspace) -> DataFrame:
    """Read the requests that match the result source. Recorded results pair with recorded requests, not newer ones."""
    if (
        isinstance(workspace.source("result_messages"), InputTable)
        and not workspace.settings.request_topic
    ):
        request_table = workspace.input_table("request_messages")
        return request_table.spread(request_table.read())
    return workspace.read_spread("request_messages")


def _decide_actions(
    results: DataFrame, requests: DataFrame, locations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the latest result, matching request, current address and `action` for each known key with a result."""
    latest_result_aggs = F.max("message_id").alias("result_message_id"), F.max_by(
        "sent_at", "message_id"
    ).alias("result_at")
    latest_results, key_count = write_scratch_table(
        results.groupBy(KEY).agg(*latest_result_aggs)
    )
    matched_requests = (
        salted_join(requests, latest_results, [KEY], spread_by=["message_id"])
        .filter("sent_at <= result_at")
        .groupBy(KEY)
        .agg(
            F.expr(
                "max_by(struct(message_id, location), struct(sent_at, message_id)) AS request"
            )
        )
    )
    current_addresses = (
        narrow_to(locations.select(*CHANGE_FIELDS), latest_results, KEY, key_count)
        .join(latest_changes(changes), KEY, "full")
        .selectExpr(
            KEY, "coalesce(change, struct(location, enrichment_enabled)) AS present"
        )
    )
    known_results = latest_results.join(current_addresses, KEY).join(
        matched_requests, KEY, "left"
    )
    return known_results.selectExpr(
        KEY,
        "result_message_id",
        "request.message_id AS request_message_id",
        "request.location AS asked_location",
        "present.location",
        f"{_ACTION_SQL} AS action",
    )


def _route_results(
    workspace: Workspace, results: DataFrame, decisions: DataFrame
) -> dict[str, int]:
    """Route results not processed by an earlier run according to their action, and return the message counts."""
    screened_sink = workspace.sink("screened_results")
    quarantine = workspace.quarantine("overtaken_results")
    processed = (
        screened_sink.read()
        .union(quarantine.read(MESSAGE_SCHEMA))
        .select(*_MESSAGE_JOIN_KEYS)
    )
    actions = decisions.select(KEY, "action", "result_message_id")
    results_with_action = salted_join(results, actions, [KEY], spread_by=["message_id"])
    new_results, _ = write_scratch_table(
        results_with_action.join(processed, _MESSAGE_JOIN_KEYS, "left_anti")
    )

    to_requeue = new_results.filter(
        "action = 'requeued' AND message_id = result_message_id"
    )
    corrected_requests = decisions.join(to_requeue, KEY, "left_semi").withColumn(
        "payload", request_payload()
    )
    requeued_count = workspace.sink("request_messages").send(
        corrected_requests, workspace.settings.now()
    )
    quarantined_count = quarantine.append(
        new_results.filter("action <> 'kept'").selectExpr(
            *MESSAGE_SCHEMA.names, KEY, "action AS reason"
        )
    )
    forwarded_count = screened_sink.forward(
        new_results.filter("action = 'kept'").orderBy("message_id"), unique_batch_name()
    )
    return {
        "requeued": requeued_count,
        "held": quarantined_count,
        "passed": forwarded_count,
    }
