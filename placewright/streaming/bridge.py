"""Bridge stage: translates result messages to or from a deployment that uses a provider prefix on four fields."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from placewright.functions.json_text import parse_json_object, json_string
from placewright.functions.reuse import with_column_evaluated_once
from placewright.operators.messages import (
    VALID_FILTER,
    decode_result_payloads,
    rename_provider_fields,
    parse_int_sql,
)
from placewright.schemas import KEY, PROVIDER_COLUMNS
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import (
    Stage,
    cached,
    in_polls,
    quarantine_rejects,
    run_stage,
    verdict_counts,
)

_BRIDGE_SCHEMA = f"message_id long, {KEY} string, prefixed_payload string, renamed int"
_RESULTS_PER_CORE = 50_000


def run_bridge(workspace: Workspace, prefix: str) -> DataFrame:
    """Forward translated results to the prefixed_results or plain_results topic and return the full audit log.

    Message ids, partitions and timestamps are preserved. The log stores the prefixed payload in either direction.
    """
    target_format = workspace.settings.bridge_to
    topic_name, (old_prefix, new_prefix) = f"{target_format}_results", (
        ("", prefix) if target_format == "prefixed" else (prefix, "")
    )
    topic = workspace.sink(topic_name)
    audit_log = workspace.log(topic_name)
    quarantine = workspace.quarantine(topic_name)
    translation = F.when(
        F.expr(VALID_FILTER),
        rename_provider_fields(F.col("payload"), old_prefix, new_prefix),
    )
    prefixed_payload = F.col("translated.payload" if new_prefix else "payload").alias(
        "prefixed_payload"
    )
    # When adding the prefix, only quarantined rows need the original payload. Null the rest to avoid caching both.
    original_payload = (
        F.when(~F.expr(VALID_FILTER), F.col("payload"))
        if new_prefix
        else F.col("payload")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> dict[str, int]:
        observation = Observation()
        messages_df = decode_result_payloads(batch_df).withColumns(
            {"translated": translation, "payload": original_payload}
        )
        with cached(messages_df) as decoded_df:
            valid_df = decoded_df.observe(observation, *verdict_counts()).filter(
                VALID_FILTER
            )
            forwarded_count = topic.forward(
                valid_df.withColumn("payload", F.col("translated.payload")), batch_name
            )
            audit_log.append(
                decoded_df.filter(VALID_FILTER).select(
                    "message_id", KEY, prefixed_payload, "translated.renamed"
                ),
                batch_name,
            )
            # A replayed batch is not forwarded again, so its observed counts are unavailable.
            valid_count, rejected_count = quarantine_rejects(
                decoded_df,
                quarantine,
                batch_name,
                observation.get if forwarded_count else None,
            )
        return {
            "received": valid_count + rejected_count,
            "rejected": rejected_count,
            "forwarded": forwarded_count,
        }

    stage = Stage(
        f"bridge_to_{target_format}", workspace.stream("result_messages"), process_batch
    )
    run_stage(workspace, in_polls(workspace, stage, _RESULTS_PER_CORE))
    return _with_provider_fields(audit_log.read(_BRIDGE_SCHEMA), prefix)


def _with_provider_fields(audit_df: DataFrame, prefix: str) -> DataFrame:
    """Extract the four prefixed payload fields into unprefixed columns. Missing or unparseable values become null."""
    field_types = dict.fromkeys(PROVIDER_COLUMNS, "string") | {"result_type": "variant"}
    body = parse_json_object(
        "prefixed_payload",
        {f"`{prefix}{name}`": data_type for name, data_type in field_types.items()},
    )
    parsed_df = with_column_evaluated_once(audit_df, "body", body)
    flattened_df = parsed_df.select(
        *audit_df.columns,
        *[F.col("body")[prefix + name].alias(name) for name in field_types],
    )
    result_type = F.col("result_type")
    return flattened_df.withColumns(
        {
            "partial_match": F.col("partial_match").try_cast("boolean"),
            "result_count": F.expr(parse_int_sql("result_count")),
            "result_type": F.when(result_type.cast("string") == "[]", "[]").otherwise(
                json_string(result_type)
            ),
        }
    )
