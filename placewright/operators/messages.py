"""Encode and decode messages: a request is the JSON array [key, address], a result is a JSON object with 32 fields.

Decoding never fails or drops rows: each message gets a `verdict`, which is either 'ok' or the rejection
reason. All functions here support both batch and streaming DataFrames.

Variants are kept inside expressions where possible. The planner estimates a variant column at 2 kB per row and
reduces its size estimate accordingly when the column is dropped, which could cause a large table to be broadcast.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.json_text import (
    is_json,
    variant_type,
    json_members,
    parse_json_object,
    json_string,
    parse_json_value,
)
from placewright.functions.reuse import evaluate_once, with_column_evaluated_once
from placewright.schemas import (
    RESPONSE_COLUMNS,
    COORDINATE,
    JSON_COLUMNS,
    KEY,
    PROVIDER_COLUMNS,
)

VALID_FILTER = "verdict = 'ok'"
INVALID_FILTER = "verdict <> 'ok'"
_COORDINATES = ("latitude", "longitude")


def request_payload() -> Column:
    """Build the request payload from the row's key and location."""
    return F.to_json(F.array(KEY, "location"))


def answer_json() -> Column:
    """Serialize the 31 response fields as a JSON object, including nulls. With no results, result_type is `[]`."""
    result_type = "if(result_count = 0, parse_json('[]'), cast(result_type AS variant)) AS result_type"
    fields = ", ".join(
        result_type if name == "result_type" else name for name in RESPONSE_COLUMNS
    )
    return F.to_json(F.expr(f"struct({fields})"), {"ignoreNullFields": "false"})


def result_payload(answer: Column) -> Column:
    """Build the result payload by prepending the row's key to an `answer_json` object."""
    return F.concat(
        F.rtrim(F.to_json(F.struct(KEY)), F.lit("}")),
        F.lit(","),
        F.substr(answer, F.lit(2)),
    )


def replace_provider_prefix(results: DataFrame, old: str, new: str) -> DataFrame:
    """Rename the provider fields in result messages. Payloads that are not JSON objects are left unchanged."""
    if old == new:
        return results
    payload = F.col("payload")
    is_object = payload.rlike(r"\A\s*\{") & is_json(payload)
    renamed_payload = F.when(
        is_object, rename_provider_fields(payload, old, new)["payload"]
    ).otherwise(payload)
    return with_column_evaluated_once(results, "payload", renamed_payload)


def rename_provider_fields(payload: Column, old: str, new: str) -> Column:
    """Replace the provider prefix in a JSON object, returning a struct of the new `payload` and the `renamed` count.

    Only top-level fields are renamed. If a field exists under both prefixes, the one with the longer prefix is kept.
    """
    shorter_prefix, longer_prefix = sorted((old, new), key=len)

    def is_shadowed(name: Column, names: Column) -> Column:
        preferred_name = F.coalesce(
            *[
                F.when(name == shorter_prefix + field, longer_prefix + field)
                for field in PROVIDER_COLUMNS
            ]
        )
        return preferred_name.isNotNull() & F.array_contains(names, preferred_name)

    def get_renamed_key(name: Column) -> Column:
        return F.coalesce(
            *[
                F.when(name == old + field, json.dumps(new + field))
                for field in PROVIDER_COLUMNS
            ]
        )

    def serialize_member(member: Column) -> Column:
        return F.concat(
            member["indent"],
            F.coalesce(get_renamed_key(member["name"]), member["key"]),
            member["rest"],
        )

    def rebuild_payload(members: Column) -> Column:
        text = F.concat(
            F.lit("{"),
            F.array_join(F.transform(members, serialize_member), ","),
            F.lit("}"),
        )
        renamed_fields = F.array_intersect(
            members["name"], F.lit([old + field for field in PROVIDER_COLUMNS])
        )
        return F.struct(text.alias("payload"), F.size(renamed_fields).alias("renamed"))

    def drop_shadowed(members: Column) -> Column:
        return F.filter(
            members, lambda member: ~is_shadowed(member["name"], members["name"])
        )

    provider_fields = [
        prefix + field for prefix in (old, new) for field in PROVIDER_COLUMNS
    ]
    return evaluate_once(
        evaluate_once(json_members(payload, provider_fields), drop_shadowed),
        rebuild_payload,
    )


def decode_request_payloads(messages: DataFrame) -> DataFrame:
    """Add `verdict` to every message, along with `location_hash` and `location` for valid requests."""

    def decode_request(elements: Column) -> Column:
        key = F.get(elements, 0)
        address = F.get(elements, 1)
        verdict = (
            F.when(
                elements.isNull(),
                F.when(is_json("payload"), "not_array").otherwise("not_json"),
            )
            .when(F.size(elements) < 2, "too_short")
            .when(variant_type(key) != "STRING", "bad_key")
            .when(~variant_type(address).isin("STRING", "VOID"), "bad_address")
            .otherwise("ok")
        )
        return F.struct(
            verdict.alias("verdict"),
            F.array(key, address).cast("array<string>").alias("texts"),
        )

    return with_column_evaluated_once(
        messages,
        "_request",
        evaluate_once(parse_json_value("payload", "array<variant>"), decode_request),
    ).selectExpr(
        *messages.columns,
        "_request.verdict",
        f"if(_request.{VALID_FILTER}, _request.texts[0], NULL) AS {KEY}",
        f"if(_request.{VALID_FILTER}, _request.texts[1], NULL) AS location",
    )


def decode_result_payloads(messages: DataFrame, **fields: str) -> DataFrame:
    """Add `verdict` to every message, along with `location_hash` for valid results.

    Any `fields`, each typed as `string` or `variant`, are parsed into a `message` struct.
    """

    def decode_result(body: Column) -> Column:
        message_cols = (
            [(body if KEY in fields else body.dropFields(KEY)).alias("message")]
            if fields
            else []
        )
        return F.when(
            body.isNotNull(), F.struct(json_string(body[KEY]).alias(KEY), *message_cols)
        )

    parsed_df = with_column_evaluated_once(
        messages,
        "_result",
        evaluate_once(
            parse_json_object("payload", fields | {KEY: "variant"}), decode_result
        ),
    )
    verdict = f"CASE WHEN _result IS NULL THEN 'not_object' WHEN _result.{KEY} IS NULL THEN 'no_key' ELSE 'ok' END"
    return parsed_df.selectExpr(*messages.columns, "_result.*", f"{verdict} AS verdict")


def get_valid_requests(messages: DataFrame) -> DataFrame:
    """Decode request messages and return the valid ones."""
    return decode_request_payloads(messages).filter(VALID_FILTER).drop("verdict")


def get_valid_results(messages: DataFrame, **fields: str) -> DataFrame:
    """Decode result messages with `decode_result_payloads` and return the valid ones."""
    return (
        decode_result_payloads(messages, **fields).filter(VALID_FILTER).drop("verdict")
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid decoded messages in the quarantine schema."""
    return decoded_df.filter(INVALID_FILTER).selectExpr(
        "message_id", "sent_at", "payload", "verdict AS reason"
    )


def message_events(
    request_messages: DataFrame, result_messages: DataFrame
) -> DataFrame:
    """Union both topics into an event log: message_id, sent_at, location_hash and `kind` (request, result or rejected)."""

    def to_events(decoded_df: DataFrame, kind: str) -> DataFrame:
        return decoded_df.selectExpr(
            "message_id",
            "sent_at",
            KEY,
            f"if({VALID_FILTER}, '{kind}', 'rejected') AS kind",
        )

    return to_events(decode_request_payloads(request_messages), "request").union(
        to_events(decode_result_payloads(result_messages), "result")
    )


def latest_result_per_key(results: DataFrame) -> DataFrame:
    """Return the last result to arrive for each key, with the key's `messages` count and latest `sent_at`."""
    return (
        results.groupBy(KEY)
        .agg(
            F.expr(
                "max_by(struct(message_id, sent_at, payload), message_id) AS winner"
            ),
            F.count("*").alias("messages"),
            F.max("sent_at").alias("last_result_at"),
        )
        .select(KEY, "winner.*", "messages", "last_result_at")
    )


def parse_int_sql(text: str) -> str:
    """Return SQL that casts a string column to int, yielding null unless the value is a whole number."""
    decimal_expr = f"try_cast({text} AS decimal(38, 18))"
    return f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS int), NULL)"


def with_typed_answer(results: DataFrame) -> DataFrame:
    """Replace a result's `payload` with the table's 31 response columns. Values that cannot be cast become null."""
    # Parsing as variant preserves the value type of JSON columns and the full precision of coordinates.
    field_types = dict.fromkeys(RESPONSE_COLUMNS, "string") | dict.fromkeys(
        [*JSON_COLUMNS, *_COORDINATES], "variant"
    )
    column_exprs = (
        {name: f"message.{name}" for name in RESPONSE_COLUMNS}
        | {
            name: f"try_cast(string(message.{name}) AS {COORDINATE.simpleString()})"
            for name in _COORDINATES
        }
        | {
            "partial_match": "try_cast(message.partial_match AS boolean)",
            "result_count": parse_int_sql("message.result_count"),
        }
    )
    passthrough_cols = [
        f"`{name}`"
        for name in results.columns
        if name != "payload" and name not in column_exprs
    ]
    typed_df = with_column_evaluated_once(
        results, "message", parse_json_object("payload", field_types)
    ).selectExpr(
        *passthrough_cols, *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )
    json_texts = {name: json_string(F.col(name)) for name in JSON_COLUMNS}
    validated_json = {
        name: F.when(is_json(text), text) for name, text in json_texts.items()
    }
    has_empty_types = F.col("result_type").cast("string").rlike(r"\A\s*\[\s*\]\s*\z")
    return typed_df.withColumns(
        validated_json
        | {
            "result_type": F.when(has_empty_types, "{}").otherwise(
                validated_json["result_type"]
            )
        }
    )
