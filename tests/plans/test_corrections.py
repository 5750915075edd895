"""Tests for results superseded by an address correction. All addresses and messages are synthetic."""

import json
from dataclasses import replace

import pytest

from placewright import plans
from placewright.schemas import KEY
from placewright.sources.workspace import Workspace
from tests.support import (
    NOW,
    add_rows,
    ago,
    collect_by_key,
    location,
    make_message,
    make_recorded_response,
    make_request,
    make_result,
)

RESULTS = [
    make_result(i, key, ago(hours=1), place_id=f"place {i}")
    for i, key in enumerate(
        ["same", "moved", "moved", "off", "unasked", "nameless", "unknown", "same"]
    )
]


@pytest.fixture
def data(tmp_path):
    correction = {"change_id": 1, "location": "2 New Road", "changed_at": NOW}
    return add_rows(
        tmp_path,
        ref_location=[
            *map(location, ["same", "moved", "off", "unasked"]),
            location("nameless", location=None),
        ],
        location_changes=[
            correction | {KEY: "moved", "enrichment_enabled": True},
            correction | {KEY: "off", "enrichment_enabled": False, "change_id": 2},
            correction | {KEY: "same", "enrichment_enabled": None, "change_id": 3},
        ],
        request_messages=[
            *[
                make_request(i, key, ago(hours=1))
                for i, key in enumerate(["same", "moved", "off", "unknown"])
            ],
            make_message(4, '["nameless", null]', ago(hours=2)),
            make_message(5, '["moved", "2 New Road"]', ago(minutes=59)),
        ],
        result_messages=RESULTS,
    )


def test_result_routing_is_idempotent(spark, data, settings):
    for _ in range(2):
        actions_df = plans.requeue_overtaken_answers(spark, data, settings)
        assert collect_by_key(
            actions_df, ["result_message_id", "request_message_id", "action"]
        ) == {
            "same": (7, 0, "kept"),
            "moved": (2, 1, "requeued"),
            "off": (3, 2, "dropped"),
            "unasked": (4, None, "kept"),
            "nameless": (5, 4, "kept"),
        }
    workspace = Workspace(spark, data, settings)
    screened_sink = workspace.sink("screened_results")
    requeued_requests = workspace.sink("request_messages").read().collect()
    quarantined_df = workspace.quarantine("overtaken_results").read(
        "message_id long, reason string"
    )
    assert collect_by_key(quarantined_df, "reason", "message_id") == {
        1: "requeued",
        2: "requeued",
        3: "dropped",
    }
    assert [json.loads(row.payload) for row in requeued_requests] == [
        ["moved", "2 New Road"]
    ]
    assert [row.asDict() for row in screened_sink.read().collect()] == [
        RESULTS[i] for i in (0, 4, 5, 7)
    ]

    place_ids = collect_by_key(
        plans.apply_result_stream(
            spark, data, replace(settings, result_topic=screened_sink.name)
        ),
        "place_id",
    )
    assert place_ids == {
        "same": "place 7",
        "moved": None,
        "off": None,
        "unasked": "place 4",
        "nameless": "place 5",
    }


def test_keeps_result_for_corrected_address_and_excludes_superseded_results(
    spark, data, settings
):
    plans.requeue_overtaken_answers(spark, data, settings)
    add_rows(data, result_messages=[make_result(8, "moved")])
    assert (
        collect_by_key(
            plans.requeue_overtaken_answers(spark, data, settings), "action"
        )["moved"]
        == "kept"
    )
    screened_df = Workspace(spark, data, settings).sink("screened_results").read()
    assert collect_by_key(screened_df, "payload", "message_id").keys() == {
        0,
        4,
        5,
        7,
        8,
    }


def test_keeps_worker_result_for_requeued_key_despite_reused_message_id(
    spark, data, settings
):
    add_rows(
        data,
        geocoder_answers=[make_recorded_response("moved") | {"address": "2 New Road"}],
    )
    plans.requeue_overtaken_answers(spark, data, settings)
    assert collect_by_key(
        plans.geocode_request_stream(spark, data, settings), "message_id"
    ) == {"moved": 0}
    assert collect_by_key(
        plans.requeue_overtaken_answers(spark, data, settings), "action"
    ) == {"moved": "kept"}
    screened_settings = replace(
        settings,
        result_topic=Workspace(spark, data, settings).sink("screened_results").name,
    )
    assert (
        collect_by_key(
            plans.apply_result_stream(spark, data, screened_settings), "place_id"
        )["moved"]
        == "new moved"
    )
