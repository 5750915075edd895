"""Validation of messages on the request and result topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.answers import parse_response_results
from placewright.functions.json_text import variant_type, json_string
from placewright.functions.rules import violated_rules
from placewright.functions.status import null_to_false
from placewright.operators.messages import (
    decode_request_payloads,
    decode_result_payloads,
    get_rejected_messages,
)
from placewright.operators.skew import broadcast_if_small, narrow_to, salted_join
from placewright.progress import log_progress
from placewright.schemas import KEY, RESULT_FIELDS
from placewright.scratch import materialize, materialize_with_count
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace


def decode_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Decode the request log into keys and addresses, and quarantine invalid messages with a rejection reason."""
    workspace = Workspace(spark, data_dir, settings)
    decoded = decode_request_payloads(workspace.read_spread("request_messages"))
    log_progress(
        "decode_requests",
        rejected=workspace.quarantine("request_messages").append(
            get_rejected_messages(decoded)
        ),
    )
    return decoded.select("message_id", "verdict", KEY, "location")


def validate_result_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Validate result messages against the message schema and location keys, returning one row per violation.

    Invalid messages are quarantined. To avoid shuffling every payload, payloads are dropped before the key join
    and re-read only for invalid messages.
    """
    workspace = Workspace(spark, data_dir, settings)
    field_types = dict.fromkeys(RESULT_FIELDS, "variant")
    decoded = decode_result_payloads(
        workspace.read_spread("result_messages"), **field_types
    )
    validated = materialize(
        decoded.select("message_id", KEY, _format_violations().alias("problems"))
    )
    known_keys = workspace.locations().selectExpr(KEY, "true AS known")
    violations_expr = (
        f"if(known OR {KEY} IS NULL, problems, array_append(problems, 'unknown_key'))"
    )
    invalid, invalid_count = materialize_with_count(
        salted_join(validated, known_keys, [KEY], "left", spread_by=["message_id"])
        .selectExpr("message_id", f"{violations_expr} AS problems")
        .filter("size(problems) > 0")
    )
    rejected = (
        narrow_to(
            workspace.read("result_messages"), invalid, "message_id", invalid_count
        )
        .join(broadcast_if_small(invalid, invalid_count), "message_id")
        .selectExpr(
            "message_id", "sent_at", "payload", "array_join(problems, ',') AS reason"
        )
    )
    log_progress(
        "validate_result_messages",
        faulty=workspace.quarantine("result_messages").append(rejected),
    )
    return invalid.selectExpr("message_id", "explode(problems) AS problem")


def _format_violations() -> Column:
    """Return a result message's format violations. Expects variant fields, which are SQL NULL only when absent."""
    message = F.col("message")

    def is_invalid_coordinate(name: str, limit: int) -> Column:
        value_type = variant_type(message[name])
        in_range = null_to_false(F.abs(message[name].try_cast("double")) <= limit)
        return (
            value_type.isNotNull()
            & (value_type != "VOID")
            & ((value_type == "BOOLEAN") | ~in_range)
        )

    response = message["enrichment_api_response"]
    has_missing_field = " OR ".join(f"message.{name} IS NULL" for name in RESULT_FIELDS)
    return violated_rules(
        {
            "not_object": F.col("verdict") == "not_object",
            "no_key": F.col("verdict") == "no_key",
            "missing_field": F.expr(f"message IS NOT NULL AND ({has_missing_field})"),
            "bad_coordinate": is_invalid_coordinate("latitude", 90)
            | is_invalid_coordinate("longitude", 180),
            "bad_flag": ~variant_type(message["partial_match"]).isin("BOOLEAN", "VOID"),
            "bad_answer": response.isNotNull()
            & parse_response_results(json_string(response)).isNull(),
        }
    )
