"""Tests for the recorder, the bridge and their polling. All addresses, messages and responses are synthetic."""

import json
from dataclasses import replace
from decimal import Decimal
from unittest.mock import Mock

import pytest

from placewright import plans
from placewright.plans.check_sql import load_check_sql
from placewright.schemas import PROVIDER_COLUMNS
from placewright.sources.folders import BatchLog
from placewright.sources.topics import FolderTopic
from placewright.sources.workspace import Workspace
from placewright.streaming import recorder
from placewright.streaming.recorder import RESPONSE_LOG_SCHEMA
from tests.support import (
    add_rows,
    ago,
    collect_by_key,
    location,
    make_message,
    query,
    make_request,
    make_result,
    stopped_after,
)

EDGE_CASE_RESULTS = [
    '{"location_hash": "a"}',
    ' {\n"location_hash":"a" , "place\\u005fid" : "p", "Place_Id": 1, "result_count": "2", "result_type": [ ] } ',
    '{"place_id": "plain", "location_hash": "a", "provider_place_id": null, "partial_match": "maybe"}',
    '{"location_hash": "a", "x": {"place_id": [{"result_type": 1}, {}], "y": 2}, "result_count": 1.5}',
    '{"location_hash": "\\\\", "y": "{\\"place_id\\": [1,", "result_type": "{", "partial_match": true}',
    '{"location_hash": "é😀", "": 0.12345678901234567890123456789012345678901234, "n": 1e400, "result_type": 7}',
    json.dumps({"location_hash": "a", "long": '"\\,' * 100_000, "place_id": "p"}),
]
INVALID_RESULTS = [
    None,
    "",
    "[]",
    '{"location_hash": 1}',
    '{"location_hash": "a", "place_id": "cut',
]


def parse_json_exact(payload):
    return json.loads(payload, parse_float=Decimal)


def prefixed(payload):
    """Return the parsed payload with its provider fields prefixed, and the number of fields renamed."""
    body = parse_json_exact(payload)
    prefixed_fields = {
        f"provider_{name}": body.pop(name) for name in PROVIDER_COLUMNS if name in body
    }
    return prefixed_fields | body, len(prefixed_fields.keys() - body.keys())


def collect_translations(bridged_df):
    rows = collect_by_key(bridged_df, ["prefixed_payload", "renamed"], "message_id")
    return {
        message_id: (parse_json_exact(payload), renamed)
        for message_id, (payload, renamed) in rows.items()
    }


def test_bridge_renames_only_top_level_fields_and_round_trips(
    spark, settings, tmp_path
):
    data_dir = add_rows(
        tmp_path,
        result_messages=[
            make_message(*entry)
            for entry in enumerate(EDGE_CASE_RESULTS + INVALID_RESULTS)
        ],
    )
    workspace = Workspace(spark, data_dir, settings)
    bridged_df = plans.bridge_prefixed_results_stream(spark, data_dir, settings)
    assert collect_translations(bridged_df) == dict(
        enumerate(map(prefixed, EDGE_CASE_RESULTS))
    )
    assert collect_by_key(bridged_df, PROVIDER_COLUMNS, "message_id") == dict.fromkeys(
        range(7), (None,) * 4
    ) | {
        1: ("p", None, 2, "[]"),
        4: (None, True, None, "{"),
        6: ("p", None, None, None),
    }
    rejected_df = workspace.quarantine("prefixed_results").read(
        "message_id long, payload string"
    )
    assert collect_by_key(rejected_df, "payload", "message_id") == dict(
        enumerate(INVALID_RESULTS, len(EDGE_CASE_RESULTS))
    )

    reverse_settings = replace(
        settings,
        bridge_to="plain",
        result_topic=workspace.sink("prefixed_results").name,
    )
    plans.bridge_prefixed_results_stream(spark, data_dir, reverse_settings)
    restored = collect_by_key(
        workspace.sink("plain_results").read(), "payload", "message_id"
    )
    assert parse_json_exact(restored.pop(2)) == {
        "location_hash": "a",
        "place_id": None,
        "partial_match": "maybe",
    }
    assert {
        message_id: parse_json_exact(payload)
        for message_id, payload in restored.items()
    } == {
        message_id: parse_json_exact(payload)
        for message_id, payload in enumerate(EDGE_CASE_RESULTS)
        if message_id != 2
    }


def test_bridge_matches_json_library_on_sample_data(spark, sample_data):
    valid_ids_sql = (
        f"SELECT message_id FROM ({load_check_sql(plans.compact_result_log)})"
    )
    payloads = query(
        sample_data,
        f"SELECT message_id, payload FROM result_messages WHERE message_id IN ({valid_ids_sql})",
    )
    expected = {
        message_id: prefixed(payload) for message_id, payload in payloads.fetchall()
    }
    actual = collect_translations(
        plans.bridge_prefixed_results_stream(spark, sample_data)
    )
    assert expected and expected.items() <= actual.items()


def test_restart_with_different_poll_size_delivers_results_exactly_once(
    spark, settings, tmp_path
):
    results = [
        make_result(message_id, key, place_id=key)
        for message_id, key in enumerate("abcde")
    ]
    data_dir = add_rows(
        tmp_path, result_messages=results[::-1], ref_location=[*map(location, "abcde")]
    )
    settings = replace(settings, provider_prefix="geo.", poll_size=2)
    topic = Workspace(spark, data_dir, settings).sink("prefixed_results")
    with stopped_after(FolderTopic, "forward"):
        plans.bridge_prefixed_results_stream(spark, data_dir, settings)
    assert collect_by_key(topic.read(), "payload", "message_id").keys() == {0, 1}
    bridged_df = plans.bridge_prefixed_results_stream(
        spark, data_dir, replace(settings, poll_size=3)
    )
    applied_df = plans.apply_result_stream(
        spark, data_dir, replace(settings, result_topic=topic.name, poll_size=3)
    )
    assert (
        collect_by_key(bridged_df, "place_id")
        == collect_by_key(applied_df, "place_id")
        == {key: key for key in "abcde"}
    )
    assert topic.read().count() == 5


@pytest.fixture
def mixed_results(tmp_path):
    """Return a data directory with three valid results (two identical), followed by the invalid payloads."""
    results = [
        make_result(message_id, key, place_id=key)
        for message_id, key in ((0, "a"), (0, "a"), (1, "b"))
    ]
    return add_rows(
        tmp_path,
        result_messages=results
        + [make_message(*entry) for entry in enumerate(INVALID_RESULTS, 2)],
    )


def test_bridge_caches_one_payload_per_message_and_counts_without_extra_pass(
    spark, mixed_results, reports, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    cached_rows = []
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: cached_rows.extend(df.collect()) or original_persist(df),
    )
    monkeypatch.setattr(
        dataframe_cls, "agg", Mock(side_effect=AssertionError("a pass just to count"))
    )
    bridged_df = plans.bridge_prefixed_results_stream(spark, mixed_results)
    assert sorted((row.message_id, row.place_id) for row in bridged_df.collect()) == [
        (0, "a"),
        (0, "a"),
        (1, "b"),
    ]
    assert reports("bridge_to_prefixed") == [
        {"batch": 0, "received": 8, "rejected": 5, "forwarded": 3}
    ]
    assert len(cached_rows) == 8 and not any(
        row.payload and row.translated for row in cached_rows
    )


@pytest.mark.parametrize("poll_size", [3, 4])
def test_replayed_poll_still_counts_and_quarantines_messages(
    spark, mixed_results, settings, reports, poll_size
):
    poll_settings = replace(settings, poll_size=poll_size)
    with stopped_after(FolderTopic, "forward"):
        plans.bridge_prefixed_results_stream(spark, mixed_results, poll_settings)
    assert (
        plans.bridge_prefixed_results_stream(
            spark, mixed_results, poll_settings
        ).count()
        == 3
    )
    assert reports("bridge_to_prefixed") == [
        {"batch": 0, "received": 8, "rejected": 5, "forwarded": 0}
    ]
    quarantine = Workspace(spark, mixed_results, poll_settings).quarantine(
        "prefixed_results"
    )
    rejected_df = quarantine.read("message_id long, payload string")
    assert collect_by_key(rejected_df, "payload", "message_id") == dict(
        enumerate(INVALID_RESULTS, 2)
    )


def test_worker_resumes_after_last_poll(spark, settings, tmp_path):
    data_dir = add_rows(
        tmp_path,
        request_messages=[make_request(message_id, "a") for message_id in range(3)],
        geocoder_answers=[],
    )
    with stopped_after(FolderTopic, "forward"):
        plans.geocode_request_stream(spark, data_dir, replace(settings, poll_size=2))
    assert (
        Workspace(spark, data_dir, settings).sink("result_messages").read().count() == 2
    )
    results_df = plans.geocode_request_stream(spark, data_dir, settings)
    assert collect_by_key(results_df, "location_hash", "message_id") == dict.fromkeys(
        range(3), "a"
    )


@pytest.fixture
def provider(tmp_path):
    """Return a factory for stub clients that fail on one address, and a function that lists their calls."""
    call_log_path = tmp_path / "calls.txt"

    def stub_client(address):
        with call_log_path.open("a") as call_log:
            call_log.write(address + "\n")
        if address == "refused":
            raise ValueError("no such street")
        return [{"place_id": address}] if address else []

    return lambda: stub_client, lambda: sorted(call_log_path.read_text().splitlines())


def make_requests(addresses, first_id=0):
    indexed_addresses = enumerate(addresses, first_id)
    return [
        make_message(message_id, json.dumps([f"key {message_id}", address]))
        for message_id, address in indexed_addresses
    ]


def test_recorder_calls_provider_once_per_address_across_polls_and_crash(
    spark, settings, provider, tmp_path
):
    (make_client, get_calls), poll_settings = provider, replace(settings, poll_size=4)
    data_dir = add_rows(
        tmp_path,
        request_messages=make_requests(
            ["new", "refused", "known", None, "new", "cut", "", "refused"]
        ),
        geocoder_answers=[
            {"address": "known", "response": "[]"},
            {"address": "cut", "response": "[{"},
        ],
    )
    with stopped_after(BatchLog, "append"):
        plans.record_answers_stream(spark, data_dir, poll_settings, make_client)
    assert get_calls() == ["new", "refused"]
    recorded_df = plans.record_answers_stream(
        spark, data_dir, poll_settings, make_client
    )
    assert collect_by_key(
        recorded_df, ["requests", "outcome", "result_count", "place_id"], "address"
    ) == {
        "new": (2, "fetched", 1, "new"),
        "refused": (2, "failed", 0, None),
        "known": (1, "recorded", 0, None),
        "cut": (1, "fetched", 1, "cut"),
        "": (1, "fetched", 0, None),
    }
    assert get_calls() == ["", "cut", "new", "refused"]
    log_df = (
        Workspace(spark, data_dir, settings).log("answers").read(RESPONSE_LOG_SCHEMA)
    )
    assert collect_by_key(log_df, ["response", "error_code"], "address")["refused"] == (
        "[]",
        "ValueError: no such street",
    )


def test_recorder_scans_lookup_tables_once_for_all_polls(
    spark, settings, provider, monkeypatch, tmp_path
):
    (make_client, get_calls), scanned_tables = provider, []
    invalid_requests = [make_message(message_id, "no request") for message_id in (2, 3)]
    requests = [
        *make_requests(["new", "known"]),
        *invalid_requests,
        *make_requests(["known", "late", "new"], 4),
    ]
    data_dir = add_rows(
        tmp_path,
        request_messages=requests,
        geocoder_answers=[{"address": "known", "response": "[]"}],
    )
    monkeypatch.setattr(
        recorder, "narrow_to", lambda table, *_: scanned_tables.append(table) or table
    )
    recorded_df = plans.record_answers_stream(
        spark, data_dir, replace(settings, poll_size=2), make_client
    )
    assert collect_by_key(recorded_df, "requests", "address") == {
        "new": 2,
        "known": 2,
        "late": 1,
    }
    assert get_calls() == ["late", "new"]
    workspace = Workspace(spark, data_dir, settings)
    poll_expr = (
        r"int(regexp_extract(input_file_name(), '-([0-9]{10})/part', 1)) AS poll"
    )
    log_df = (
        workspace.log("answers")
        .read(RESPONSE_LOG_SCHEMA)
        .selectExpr("address", poll_expr)
    )
    assert collect_by_key(log_df, "poll", "address") == {
        "new": 1,
        "known": 1,
        "late": 3,
    }
    assert (
        workspace.quarantine("recorded_requests").read("message_id long").count() == 2
    )
    assert len(scanned_tables) == 2


@pytest.mark.parametrize("log_name", ["answers", "requested_addresses"])
def test_recorder_resumes_after_crash_in_later_poll(
    spark, settings, provider, tmp_path, log_name
):
    (make_client, get_calls), poll_settings, original_append = (
        provider,
        replace(settings, poll_size=2),
        BatchLog.append,
    )
    data_dir = add_rows(
        tmp_path, request_messages=make_requests("abacdc"), geocoder_answers=[]
    )

    def failing_append(log, df, batch_name=None):
        if log.folder.path.endswith(f"/{log_name}") and batch_name.endswith("2"):
            raise RuntimeError("made-up crash")
        return original_append(log, df, batch_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(BatchLog, "append", failing_append)
        plans.record_answers_stream(spark, data_dir, poll_settings, make_client)
    assert get_calls() == list("abc")
    recorded_df = plans.record_answers_stream(
        spark, data_dir, poll_settings, make_client
    )
    assert collect_by_key(recorded_df, "requests", "place_id") == {
        "a": 2,
        "b": 1,
        "c": 2,
        "d": 1,
    }
    assert get_calls() == list("abcd")


def test_logged_response_expires_after_exactly_thirty_days(
    spark, settings, provider, tmp_path
):
    make_client, get_calls = provider
    for run_index, (run_time, expected_calls) in enumerate(
        [(ago(), 1), (ago(days=-30), 1), (ago(days=-30, seconds=-1), 2)]
    ):
        data_dir = add_rows(
            tmp_path,
            request_messages=make_requests(["new"], run_index),
            geocoder_answers=[],
        )
        recorded_df = plans.record_answers_stream(
            spark, data_dir, replace(settings, run_time=run_time), make_client
        )
        assert (
            collect_by_key(recorded_df, "requests", "address"),
            len(get_calls()),
        ) == ({"new": run_index + 1}, expected_calls)


def test_empty_topics_return_empty_results(spark, settings, provider, tmp_path):
    data_dir = add_rows(
        tmp_path, request_messages=[], result_messages=[], geocoder_answers=[]
    )
    assert plans.record_answers_stream(spark, data_dir, settings, provider[0]).isEmpty()
    assert plans.bridge_prefixed_results_stream(spark, data_dir, settings).isEmpty()
