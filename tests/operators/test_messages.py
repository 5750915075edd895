"""Tests for renaming provider fields in result messages. All messages are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from placewright.functions.json_text import json_members
from placewright.operators import messages
from placewright.schemas import PROVIDER_COLUMNS

JSON_SCALARS = [
    "null",
    "true",
    "1e400",
    '""',
    '"place_id"',
    r'"\\"',
    r'",\"place_id\": {["',
    '"é😀"',
]


def random_json_object(rng, keys, depth=0):
    """Generate a JSON string with irregular whitespace, duplicate keys, and the same keys reused in nested objects."""

    def pad(text):
        return rng.choice(["", " ", "\n\t"]) + text + rng.choice(["", " "])

    def random_value():
        if depth == 2 or rng.random() < 0.8:
            return rng.choice(JSON_SCALARS)
        nested = random_json_object(rng, keys, depth + 1)
        return rng.choice([nested, "[]", f'["a", "place_id", {nested}, "b"]'])

    members = [
        f"{pad(rng.choice(keys))}:{pad(random_value())}"
        for _ in range(rng.randrange(12))
    ]
    return pad("{" + pad(",".join(members)) + "}")


@pytest.mark.parametrize(
    ("old", "new"), [("", "provider_"), ("provider_", ""), ("", "g.(é "), ('"\\', "")]
)
def test_skipping_non_provider_fields_produces_identical_output(
    spark, monkeypatch, old, new
):
    names = [prefix + field for prefix in (old, new) for field in PROVIDER_COLUMNS] + [
        "",
        "a",
        ":,",
        "place_ids",
    ] * 3
    keys = [json.dumps(name, ensure_ascii=False) for name in names] + [
        r'"place\u005fid"',
        r'"\"place_id"',
    ]
    rng = random.Random(1)
    payloads = [None, "{}", *[random_json_object(rng, keys) for _ in range(500)]]
    optimized_col = messages.rename_provider_fields(F.col("payload"), old, new)
    monkeypatch.setattr(
        messages, "json_members", lambda text, wanted: json_members(text)
    )
    baseline_col = messages.rename_provider_fields(F.col("payload"), old, new)
    pairs = (
        spark.createDataFrame([(text,) for text in payloads], "payload string")
        .select(optimized_col, baseline_col)
        .collect()
    )
    assert [pair for pair in pairs if pair[0] != pair[1]] == []
