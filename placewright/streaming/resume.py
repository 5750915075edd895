"""Resume processing from the offsets that a stopped worker group committed to its offset table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.operators.lookup import Geocoder
from placewright.operators.messages import (
    VALID_FILTER,
    decode_request_payloads,
    get_rejected_messages,
)
from placewright.operators.skew import broadcast_if_small
from placewright.schemas import ID, TEXT, build_schema
from placewright.scratch import materialize_with_count
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import Stage, cached, run_stage
from placewright.streaming.worker import publish_results, commit_offsets

_START_OFFSET_SCHEMA = build_schema(partition_id=ID, done_before=ID, missed_before=ID)
_OUTCOME_SCHEMA = build_schema(
    message_id=ID, partition_id=ID, outcome=TEXT, location_hash=TEXT
)
_OUTCOMES = ("geocoded", "rejected", "missed")


def resolve_start_offsets(
    messages: DataFrame, offsets: DataFrame, starting_offsets: str
) -> DataFrame:
    """Return the start offsets by partition.

    Messages below `done_before`, the committed offset, are already processed. In a partition with no commit,
    messages below `missed_before`, the end offset, count as missed unless `starting_offsets` is "earliest".
    """
    committed_offsets = offsets.selectExpr(
        "partition_id",
        "next_message_id AS done_before",
        "bigint(NULL) AS missed_before",
    )
    if starting_offsets == "earliest":
        return committed_offsets
    end_offsets = messages.groupBy("partition_id").agg(
        (F.max("message_id") + 1).alias("missed_before")
    )
    return committed_offsets.unionByName(
        end_offsets.join(offsets, "partition_id", "left_anti"), allowMissingColumns=True
    )


def run_resumed_worker(workspace: Workspace, geocoder: Geocoder) -> DataFrame:
    """Consume requests from the committed offsets, and return the outcome of each previously unprocessed request.

    Start offsets are resolved once, on the first run. Messages that arrive later are never marked as missed, and
    the stream's own checkpoint handles restarts.
    """
    offset_table = workspace.worker_offsets
    start_log = workspace.log("worker_start")
    outcome_log = workspace.log("worker_outcomes")
    resolved_offsets = resolve_start_offsets(
        workspace.read("request_messages"),
        offset_table.read(),
        workspace.settings.starting_offsets,
    )
    start_log.append(resolved_offsets, "first-start", keep_empty=True)
    start_offsets = broadcast_if_small(
        *materialize_with_count(start_log.read(_START_OFFSET_SCHEMA))
    )
    outcome_expr = f"CASE WHEN message_id < missed_before THEN 'missed' WHEN {VALID_FILTER} THEN 'geocoded' ELSE 'rejected' END"

    def process_batch(batch_df: DataFrame, batch_name: str) -> dict[str, int]:
        unprocessed_df = batch_df.join(start_offsets, "partition_id", "left").filter(
            "done_before IS NULL OR message_id >= done_before"
        )
        with cached(
            decode_request_payloads(unprocessed_df).withColumn(
                "outcome", F.expr(outcome_expr)
            )
        ) as classified_df:
            counts = classified_df.selectExpr(
                *[f"count_if(outcome = '{name}') AS {name}" for name in _OUTCOMES]
            ).first()
            if counts.rejected:
                rejected_df = get_rejected_messages(
                    classified_df.filter("outcome = 'rejected'")
                )
                workspace.quarantine("request_messages").append(rejected_df, batch_name)
            publish_results(
                workspace,
                geocoder,
                classified_df.filter("outcome = 'geocoded'"),
                counts.geocoded,
                batch_name,
            )
            outcome_log.append(classified_df.select(*_OUTCOME_SCHEMA.names), batch_name)
            commit_offsets(workspace, classified_df)
        return counts.asDict()

    run_stage(
        workspace,
        Stage("resumed_worker", workspace.stream("request_messages"), process_batch),
    )
    return outcome_log.read(_OUTCOME_SCHEMA)
