"""Tests for flattening geocoder responses and round-tripping them through result messages into table columns."""

import json
import random
from decimal import Decimal

from placewright import plans
from placewright.functions.answers import STRUCTURAL_TYPES
from placewright.operators.flatten import (
    flatten,
    with_answer_columns,
    with_message_fields,
)
from placewright.operators.messages import (
    answer_json,
    request_payload,
    get_valid_requests,
    result_payload,
    get_valid_results,
    with_typed_answer,
)
from placewright.schemas import RESPONSE_COLUMNS, KEY, RESULT_FIELDS
from tests.awkward_tables import ADDRESSES, RESPONSES
from tests.support import (
    add_rows,
    collect_by_key,
    make_candidate,
    make_address_component,
    make_message,
)

WORDS = [
    "shop",
    "Route",
    "route",
    "ward",
    "café",
    'quo"te',
    "a]b",
    "types",
    '"types": ["fake"]',
    "back\\",
    "",
]


def answers(spark, responses):
    rows = [(str(i), response) for i, response in enumerate(responses)]
    return spark.createDataFrame(rows, f"{KEY} string, response string")


def random_tree(rng, depth, expected_types):
    """Build a nested JSON object with `types` lookalikes, adding the real `types` values to `expected_types`."""
    tree = {
        rng.choice(["subtypes", 'x"types', "Types"]): rng.sample(WORDS, 2),
        "note": rng.choice(WORDS),
    }
    if rng.random() < 0.5:
        tree["types"] = rng.sample(WORDS, rng.randrange(3))
        expected_types.update(tree["types"])
    if depth:
        tree["child"] = random_tree(rng, depth - 1, expected_types)
        tree["children"] = [[random_tree(rng, depth - 1, expected_types)], 1, None]
    return tree


def test_extracts_types_at_any_depth_from_first_result_only(spark):
    rng = random.Random(0)
    responses = []
    expected = {}
    for i in range(300):
        expected_types = set()
        results = [random_tree(rng, i % 3, expected_types)] + [
            random_tree(rng, 1, set())
        ] * rng.randrange(2)
        text = json.dumps(
            results, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        responses.append(
            text.replace("y", "\\u0079").replace("w", "\\u0077") if i % 7 == 0 else text
        )
        expected[str(i)] = sorted(expected_types.difference(STRUCTURAL_TYPES))
    assert (
        collect_by_key(flatten(answers(spark, responses)), "result_types") == expected
    )


def test_type_extraction_handles_nested_arrays_and_ignores_json_in_strings(spark):
    nested = {
        "types": ["a", ["inner"], "b", {"name": "no word", "types": ["c"]}, "d"],
        "after": ["no word"],
    }
    quoted = json.dumps({"types": ["fake"]})
    responses = [
        json.dumps(results)
        for results in ([nested], [nested, {}], [quoted], [quoted, {}])
    ]
    actual = collect_by_key(flatten(answers(spark, responses)), "result_types")
    assert actual == {"0": list("abcd"), "1": list("abcd"), "2": [], "3": []}


def test_parses_numbers_without_floating_point_error(spark):
    below_midpoint = "1.00000049999999999999"
    response = (
        f'[{{"geometry": {{"location": {{"lat": {below_midpoint}, "lng": "-2.5"}}}}}}]'
    )
    row = with_answer_columns(answers(spark, [response])).first()
    assert (row.latitude, row.longitude) == (1, Decimal("-2.5"))
    counts = ['"2d"', '"2"', "2.0", "2.5"]
    payloads = [
        (f'{{"latitude": {below_midpoint}, "result_count": {count}}}',)
        for count in counts
    ]
    typed_df = with_typed_answer(spark.createDataFrame(payloads, ["payload"])).select(
        "latitude", "result_count"
    )
    assert typed_df.collect() == [(1, None), (1, 2), (1, 2), (1, None)]


def test_accepts_duplicate_json_keys_regardless_of_session_config(
    spark, configure, tmp_path
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    data = add_rows(
        tmp_path, request_messages=[make_message(1, '["k", "a", {"x": 1, "x": 2}]')]
    )
    assert plans.decode_requests(spark, data).first().verdict == "ok"


def test_uses_last_address_component_for_each_primary_type(spark):
    components = [
        make_address_component("First", "locality"),
        make_address_component("Last", "locality", "political"),
        make_address_component("Second place", "political", "locality"),
        make_address_component("Untyped"),
        make_address_component("State", "administrative_area_level_1"),
    ]
    row = flatten(
        answers(
            spark, [json.dumps([make_candidate("p", address_components=components)])]
        )
    ).first()
    assert (row.long_locality, row.short_locality, row.long_admin_area_level_1) == (
        "Last",
        "La",
        "State",
    )
    assert row.long_route is None


def test_derives_partial_match_from_result_count_and_treats_failures_as_empty(spark):
    responses = [
        None,
        "{}",
        "[]",
        json.dumps([make_candidate("p", partial_match=True)]),
        "[{}, {}]",
    ]
    columns = [
        "failed",
        "result_count",
        "partial_match",
        "result_type",
        "location_type",
    ]
    assert collect_by_key(with_answer_columns(answers(spark, responses)), columns) == {
        "0": (True, 0, None, "{}", None),
        "1": (True, 0, None, "{}", None),
        "2": (False, 0, None, "{}", None),
        "3": (
            False,
            1,
            False,
            '{"types":["street_address","street_number"]}',
            '{"types":"ROOFTOP"}',
        ),
        "4": (False, 2, True, '{"types":[]}', None),
    }


def test_coordinates_round_half_away_from_zero_and_overflow_to_null(spark):
    responses = [
        json.dumps([make_candidate("p", *position)])
        for position in [(36.1218855, -80.0766565), (1e6, 5e-7)]
    ]
    assert collect_by_key(
        with_answer_columns(answers(spark, responses)), ["latitude", "longitude"]
    ) == {
        "0": (Decimal("36.121886"), Decimal("-80.076657")),
        "1": (None, Decimal("0.000001")),
    }


def test_result_message_has_all_fields_and_matches_batch_output(spark):
    responses_df = answers(spark, RESPONSES)
    messages_df = with_message_fields(responses_df).select(
        result_payload(answer_json()).alias("payload")
    )
    payloads = [json.loads(row.payload) for row in messages_df.collect()]
    assert all(list(payload) == RESULT_FIELDS for payload in payloads)
    assert all(
        (payload["result_type"] == []) == (payload["result_count"] == 0)
        for payload in payloads
    )
    decoded_df = with_typed_answer(get_valid_results(messages_df))
    assert collect_by_key(decoded_df, RESPONSE_COLUMNS) == collect_by_key(
        with_answer_columns(responses_df), RESPONSE_COLUMNS
    )


def test_request_round_trip_preserves_address(spark):
    addresses = {
        str(i): address for i, address in enumerate([None, "\x00\u2028", *ADDRESSES])
    }
    df = spark.createDataFrame(addresses.items(), f"{KEY} string, location string")
    assert (
        collect_by_key(
            get_valid_requests(df.select(request_payload().alias("payload"))),
            "location",
        )
        == addresses
    )
