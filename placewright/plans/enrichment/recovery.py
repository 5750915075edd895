"""Recover the location table and topics after interrupted stages or lost messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.status import is_claimed, is_stale
from placewright.operators.messages import (
    latest_result_per_key,
    request_payload,
    get_valid_requests,
    get_valid_results,
)
from placewright.operators.skew import broadcast_if_small, narrow_to
from placewright.operators.updates import apply_matched_result
from placewright.plans.enrichment.service import read_sent_results
from placewright.progress import log_progress
from placewright.schemas import RESPONSE_COLUMNS, COMPLETE, IN_PROCESS, KEY
from placewright.scratch import materialize_with_count, write_scratch_table
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace
from placewright.streaming.resume import run_resumed_worker


def reset_in_process(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Clear all open claims, so that addresses whose messages were lost are selected again.

    Only claimed rows are written. Returns every row with its status after the reset.
    """
    store = Workspace(spark, data_dir, settings).location_store
    reset_keys, reset_count = store.clear_claims()
    log_progress("reset_in_process", reset=reset_count)
    flagged = store.read().join(
        broadcast_if_small(reset_keys.selectExpr(KEY, "true AS cleared"), reset_count),
        KEY,
        "left",
    )
    return flagged.selectExpr(
        KEY,
        "enrichment_status",
        "last_update_dttm",
        "place_id",
        "cleared IS TRUE AS was_reset",
    )


def resume_worker_from_offsets(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Resume a stopped worker group from its committed offsets and return each outstanding request's outcome.

    A partition with no committed offset starts at the latest offset unless `starting_offsets` is 'earliest'.
    Requests skipped this way are reported as 'missed'.
    """
    workspace = Workspace(spark, data_dir, settings)
    outcomes = run_resumed_worker(workspace, workspace.geocoder())
    return outcomes.join(
        read_sent_results(workspace, ["result_count", "place_id"]).drop(KEY),
        "message_id",
        "left",
    )


def recover_after_stop(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Reconcile every claimed or requested row after a crash.

    A row whose latest request was answered is updated with its latest result ('applied'). Other rows are
    requested again ('requeued'), unless they are neither enabled nor stale ('cleared'). Requests are sent before
    the single table commit, so another crash cannot leave a claim without a request.
    """
    workspace = Workspace(spark, data_dir, settings)
    snapshot = workspace.location_table.open()
    now = settings.now()
    requests_by_key = get_valid_requests(
        workspace.read_spread("request_messages")
    ).groupBy(KEY)
    results, _ = write_scratch_table(
        latest_result_per_key(
            get_valid_results(workspace.read_spread("result_messages"))
        )
    )
    action = (
        F.when(
            F.expr("last_result_at >= coalesce(last_request_at, last_result_at)"),
            "applied",
        )
        .when(
            F.col("enrichment_enabled") | is_stale(settings.stale_before()), "requeued"
        )
        .otherwise("cleared")
    )
    status = F.expr(
        f"CASE action WHEN 'applied' THEN '{COMPLETE}' WHEN 'requeued' THEN '{IN_PROCESS}' END"
    )
    decisions, decision_count = materialize_with_count(
        snapshot.rows.join(
            requests_by_key.agg(F.max("sent_at").alias("last_request_at")), KEY, "left"
        )
        .filter(is_claimed() | F.col("last_request_at").isNotNull())
        .join(results.select(KEY, "last_result_at"), KEY, "left")
        .select(
            KEY, "location", "last_request_at", "last_result_at", action.alias("action")
        )
        .withColumn("enrichment_status", status)
    )
    requests = decisions.filter("action = 'requeued'").withColumn(
        "payload", request_payload()
    )
    requeued_count = workspace.sink("request_messages").send(requests, now)

    affected_rows = narrow_to(snapshot.rows, decisions, KEY, decision_count)
    rows_with_action = affected_rows.drop("enrichment_status").join(
        decisions.select(KEY, "action", "enrichment_status"), KEY
    )
    rows_with_result = (
        rows_with_action.filter("action = 'applied'")
        .drop(*RESPONSE_COLUMNS)
        .join(results, KEY)
    )
    applied = apply_matched_result(
        rows_with_result, workspace.source("result_messages").name, now
    )
    updates = applied.unionByName(
        rows_with_action.filter("action <> 'applied'"), allowMissingColumns=True
    )
    log_progress(
        "recover_after_stop", requeued=requeued_count, updated=snapshot.upsert(updates)
    )
    return decisions.drop("location")


def compact_result_log(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Write a copy of the result log with only the latest message per key, flagging keys missing from the table."""
    workspace = Workspace(spark, data_dir, settings)
    compacted = (
        latest_result_per_key(
            get_valid_results(workspace.read_spread("result_messages"))
        )
        .join(workspace.locations().selectExpr(KEY, "true AS in_table"), KEY, "left")
        .selectExpr(
            KEY,
            "message_id",
            "sent_at",
            "payload",
            "messages",
            "in_table IS NOT NULL AS known",
        )
    )
    return workspace.publish("compacted_results", compacted)
