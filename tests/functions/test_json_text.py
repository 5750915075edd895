"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from placewright.functions.json_text import (
    is_json,
    variant_type,
    json_members,
    parse_json_object,
    json_string,
    parse_json_value,
)

VALID_JSON = [
    "[]",
    " [1, {}]\n",
    "{}",
    "null",
    "7",
    '"text"',
    "true",
    '{"a": 1, "a": 2}',
    '["\\u00e9\\ud83c\\udfe0"]',
]
INVALID_JSON = [
    None,
    "",
    " ",
    "[",
    "[1,]",
    "[] oops",
    "[],[]",
    "[][]",
    "[]]",
    '[],"a":[]',
    '[]],"a":[[]',
    "['a']",
    "[NaN]",
    "[01]",
    '["\\x"]',
    '["raw\nbreak"]',
    '{"skipped": "\\x"}',
    "{a: 1}",
    "<html>",
]


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


def test_is_json_requires_exactly_one_valid_value(spark):
    texts = VALID_JSON + INVALID_JSON
    actual = dict(zip(texts, evaluate(spark, texts, is_json("text")), strict=True))
    assert actual == {text: text in VALID_JSON for text in texts}


def test_array_parsing_returns_null_for_invalid_or_non_array_json(spark):
    texts = [*INVALID_JSON, "{}", '{"a": "x"}', "null", '"[]"']
    assert evaluate(
        spark, texts, parse_json_value("text", "array<struct<a:string>>")
    ) == [None] * len(texts)


def test_object_parsing_returns_null_for_arrays(spark):
    assert evaluate(
        spark, ['[{"a": "x"}]', "[]", "{}"], parse_json_object("text", {"a": "string"})
    ) == [None, None, (None,)]


def test_schema_mismatch_nulls_only_affected_values(spark):
    text = json.dumps(
        [
            {"inner": [1, {"x": "kept"}], "after": "also kept"},
            "scalar",
            {"inner": {"x": 1}},
        ]
    )
    parsed = evaluate(
        spark,
        [text],
        parse_json_value(
            "text", "array<struct<inner:array<struct<x:string>>,after:string>>"
        ),
    )
    assert parsed == [[Row([None, Row("kept")], "also kept"), None, Row(None, None)]]


def test_duplicate_keys_use_last_value(spark):
    assert evaluate(
        spark, ['{"a": "x", "a": "y"}'], parse_json_object("text", {"a": "string"})["a"]
    ) == ["y"]


def test_variant_fields_distinguish_missing_from_null_and_strings_from_numbers(spark):
    value = parse_json_object("text", {"a": "variant"})["a"]
    texts = ["{}", '{"a": null}', '{"a": 1}', '{"a": "1"}']
    actual = evaluate(spark, texts, F.struct(variant_type(value), json_string(value)))
    assert actual == [(None, None), ("VOID", None), ("BIGINT", None), ("STRING", "1")]


def test_json_members_splits_out_only_requested_keys(spark):
    text = '{"a": 1, "b": "x,}", "id": 2, "c": null, "d": true}'
    assert evaluate(spark, [text], json_members(F.col("text"), ["id"])) == [
        [
            ("a", "", '"a"', ': 1, "b": "x,}"'),
            ("id", " ", '"id"', ": 2"),
            ("c", " ", '"c"', ': null, "d": true'),
        ]
    ]
