"""Tests for the output, metrics and crash recovery of the selector, worker and writer stages."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placewright import plans
from placewright.schemas import IN_PROCESS, LOCATION_COLUMNS, WORKER_OFFSET_SCHEMA
from placewright.sources.locations import ParquetLocations
from placewright.sources.stored_table import StoredTable
from placewright.sources.topics import FolderTopic
from placewright.sources.workspace import Workspace
from tests.support import (
    NOW,
    add_rows,
    address_of,
    ago,
    answered,
    collect_by_key,
    location,
    make_message,
    explain_plan,
    make_recorded_response,
    make_request,
    make_result,
    stopped_after,
)

REJECT_REASON_SCHEMA = "message_id long, reason string"


def requested_keys(workspace):
    messages_df = workspace.sink("request_messages").read().orderBy("message_id")
    return [json.loads(row.payload)[0] for row in messages_df.collect()]


def spy_on(owner, method):
    return patch.object(
        owner, method, autospec=True, side_effect=getattr(owner, method)
    )


def test_polling_for_pending_rows_does_not_scan_full_snapshot(
    spark, settings, tmp_path
):
    workspace = Workspace(
        spark, add_rows(tmp_path, ref_location=[answered("a"), location("b")]), settings
    )
    batches = workspace.location_store.watched_batches(settings.stale_before, False, 5)
    next(batches)
    workspace.location_table.open().upsert(spark.createDataFrame([location("c")]))
    batch_df = next(batches)
    assert list(collect_by_key(batch_df, "location")) == ["b", "c"]
    assert batch_df.inputFiles() and not any(
        "ref_location.parquet" in file for file in batch_df.inputFiles()
    )


@pytest.mark.parametrize(("strict", "requests"), [(False, 2), (True, 1)])
def test_claimed_stale_row_is_resent_unless_selection_is_strict(
    spark, settings, tmp_path, strict, requests
):
    data_dir = add_rows(tmp_path, ref_location=[answered("stale", days_ago=31)])
    plans.release_and_claim(spark, data_dir, replace(settings, cycles=2, strict=strict))
    assert requested_keys(Workspace(spark, data_dir, settings)) == ["stale"] * requests


def test_selector_writes_nothing_without_pending_rows(spark, settings, tmp_path):
    assert plans.release_and_claim(
        spark, add_rows(tmp_path, ref_location=[answered("a")]), settings
    ).isEmpty()
    assert not Path(settings.work_dir).exists()


def test_selector_crash_leaves_no_orphaned_claims(spark, settings, tmp_path):
    data_dir = add_rows(tmp_path, ref_location=[location("a")])
    workspace = Workspace(spark, data_dir, settings)
    with stopped_after(FolderTopic, "send"):
        plans.release_and_claim(spark, data_dir, settings)
    assert collect_by_key(workspace.locations(), "enrichment_status") == {"a": None}

    plans.release_and_claim(spark, data_dir, settings)
    assert collect_by_key(workspace.locations(), "enrichment_status") == {
        "a": IN_PROCESS
    }
    assert requested_keys(workspace) == ["a", "a"]


def test_restarted_worker_does_not_lose_or_duplicate_messages(
    spark, settings, reports, tmp_path
):
    initial_requests = [
        make_request(1, "a"),
        make_message(2, "not a request"),
        make_request(3, "unheard of"),
    ]
    data_dir = add_rows(
        tmp_path,
        request_messages=initial_requests,
        geocoder_answers=[make_recorded_response("a")],
    )
    with stopped_after(FolderTopic, "has"):
        plans.geocode_request_stream(spark, data_dir, settings)
    with stopped_after(FolderTopic, "forward"):
        plans.geocode_request_stream(spark, data_dir, settings)
    add_rows(data_dir, request_messages=[make_request(4, "a")])

    results_df = plans.geocode_request_stream(spark, data_dir, settings)
    assert collect_by_key(results_df, "place_id", "message_id") == {
        1: "new a",
        3: None,
        4: "new a",
    }
    assert reports("worker")[-1] == {
        "batch": 1,
        "received": 1,
        "rejected": 0,
        "returned": 1,
    }
    quarantine = Workspace(spark, data_dir, settings).quarantine("request_messages")
    assert quarantine.read(REJECT_REASON_SCHEMA).collect() == [(2, "not_json")]


def test_worker_in_follow_mode_processes_new_requests(
    spark, settings, monkeypatch, tmp_path
):
    data_dir = add_rows(
        tmp_path,
        request_messages=[make_request(1, "a")],
        geocoder_answers=[make_recorded_response("b")],
    )

    def add_request_and_drain(query):
        query.processAllAvailable()
        add_rows(data_dir, request_messages=[make_request(2, "b")])
        query.processAllAvailable()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", add_request_and_drain)
    results_df = plans.geocode_request_stream(
        spark, data_dir, replace(settings, follow=True, sleep_interval=0.5)
    )
    assert collect_by_key(results_df, "place_id", "message_id") == {1: None, 2: "new b"}


def test_writer_keeps_latest_message_across_batches(spark, settings, reports, tmp_path):
    rows = [answered("a", long_premise="Kept"), answered("untouched")]
    results = [make_result(5, "a", place_id="last"), make_result(6, "unknown")]
    data_dir = add_rows(tmp_path, ref_location=rows, result_messages=results)
    with stopped_after(StoredTable, "update"):
        plans.apply_result_stream(spark, data_dir, settings)
    add_rows(
        data_dir,
        result_messages=[
            make_result(4, "a", place_id="earlier"),
            make_message(7, "[]"),
        ],
    )

    locations_df = plans.apply_result_stream(
        spark, data_dir, replace(settings, run_time=ago(days=-1))
    )
    assert collect_by_key(
        locations_df, ["place_id", "long_route", "long_premise", "last_update_dttm"]
    ) == {
        "a": ("last", None, "Kept", NOW),
        "untouched": ("old untouched", "Old Road", None, ago(days=1)),
    }
    workspace = Workspace(spark, data_dir, settings)
    assert workspace.location_table.open().number == 1
    assert [counters["updated"] for counters in reports("writer")] == [0, 0]
    assert workspace.quarantine("result_messages").read(
        REJECT_REASON_SCHEMA
    ).collect() == [(7, "not_object")]


def test_throttled_service_matches_batch_run_after_crash(
    spark, settings, reports, tmp_path
):
    rows = [
        location("a"),
        location("no answer"),
        answered("b", days_ago=40),
        answered("fresh"),
    ]
    data_dir = add_rows(
        tmp_path,
        ref_location=rows,
        geocoder_answers=[make_recorded_response(key) for key in ("a", "b", "fresh")],
    )
    throttled_settings = replace(settings, fetch_size=1, first_cycle_factor=1)
    writer_failure = patch.object(
        ParquetLocations, "apply", side_effect=RuntimeError("made-up crash")
    )
    with stopped_after(FolderTopic, "forward"), writer_failure:
        plans.enrich_service(spark, data_dir, throttled_settings)
    with spy_on(DataStreamWriter, "start") as start_spy:
        outcomes_df = plans.enrich_service(spark, data_dir, throttled_settings)
    assert start_spy.call_count == 2
    assert collect_by_key(outcomes_df, "queued") == {
        "a": True,
        "no answer": True,
        "b": True,
        "fresh": False,
    }
    assert reports("enrich_service") == [{"queued": 2, "returned": 2, "updated": 3}]

    batch_settings = replace(settings, work_dir=str(tmp_path / "batch"))
    plans.enrich_batch(spark, data_dir, batch_settings)
    service_df, batch_df = (
        Workspace(spark, data_dir, run_settings).locations()
        for run_settings in (throttled_settings, batch_settings)
    )
    assert collect_by_key(service_df, LOCATION_COLUMNS) == collect_by_key(
        batch_df, LOCATION_COLUMNS
    )


def test_completed_claims_are_not_reread_or_compacted(
    spark, settings, as_if_large, tmp_path
):
    rows = [
        *map(location, "abcde"),
        location("no address", location=None),
        answered("fresh"),
    ]
    data_dir = add_rows(
        tmp_path, ref_location=rows, geocoder_answers=[make_recorded_response("a")]
    )
    outcomes_df = plans.enrich_service(spark, data_dir, replace(settings, fetch_size=0))
    unresolved = dict.fromkeys([*"bcde", "no address"], (True, None))
    assert collect_by_key(outcomes_df, ["queued", "place_id"]) == unresolved | {
        "a": (True, "new a"),
        "fresh": (False, "old fresh"),
    }
    manifest = Workspace(spark, data_dir, settings).location_table.open().manifest
    assert (manifest.copy, list(manifest.changes.values())) == (0, [6])
    assert "Window" not in explain_plan(outcomes_df)


def test_result_messages_use_provider_prefix(spark, settings, tmp_path):
    data_dir = add_rows(
        tmp_path,
        ref_location=[location("a")],
        geocoder_answers=[make_recorded_response("a")],
    )
    prefix_settings = replace(settings, provider_prefix="maps_")
    assert collect_by_key(
        plans.enrich_service(spark, data_dir, prefix_settings),
        ["place_id", "result_count"],
    ) == {"a": ("new a", 1)}
    payload = json.loads(
        Workspace(spark, data_dir, prefix_settings)
        .sink("result_messages")
        .read()
        .first()
        .payload
    )
    assert payload["maps_place_id"] == "new a" and "place_id" not in payload
    assert payload["enrichment_api_response"] == make_recorded_response("a")["response"]


def test_ingestion_inserts_each_address_once(spark, settings, tmp_path):
    def make_scraped_rows(*keys):
        return [
            {
                "record_id": 1,
                "source_name": "s",
                "address": address_of(key),
                "scraped_at": NOW,
            }
            for key in keys
        ]

    data_dir = add_rows(
        tmp_path,
        ref_location=[],
        geocoder_answers=[make_recorded_response("a")],
        scraped_addresses=make_scraped_rows("a"),
    )
    with stopped_after(StoredTable, "update"):
        plans.enrich_new_addresses_stream(spark, data_dir, settings)
    add_rows(data_dir, scraped_addresses=make_scraped_rows("a", "b", "b"))

    inserted_df = plans.enrich_new_addresses_stream(
        spark, data_dir, replace(settings, run_time=ago(days=-1))
    )
    assert collect_by_key(inserted_df, ["place_id", "load_dttm"], "location") == {
        address_of("a"): ("new a", NOW),
        address_of("b"): (None, ago(days=-1)),
    }


@pytest.mark.parametrize(
    ("start", "uncommitted"), [("latest", "missed"), ("earliest", "geocoded")]
)
def test_resumed_worker_commits_offsets(
    spark, settings, reports, tmp_path, start, uncommitted
):
    data_dir = add_rows(
        tmp_path,
        request_messages=[
            make_request(1, "a"),
            make_request(5, "a"),
            make_request(6, "a", partition_id=1),
        ],
        worker_offsets=[
            {"partition_id": 0, "next_message_id": 2, "committed_at": ago(days=1)}
        ],
        geocoder_answers=[make_recorded_response("a")],
    )
    resume_settings = replace(settings, starting_offsets=start)
    plans.resume_worker_from_offsets(spark, data_dir, resume_settings)
    add_rows(data_dir, request_messages=[make_request(9, "a", partition_id=1)])

    outcomes_df = plans.resume_worker_from_offsets(spark, data_dir, resume_settings)
    assert collect_by_key(outcomes_df, "outcome", "message_id") == {
        5: "geocoded",
        6: uncommitted,
        9: "geocoded",
    }
    assert reports("resumed_worker")[-1] == {
        "batch": 1,
        "geocoded": 1,
        "rejected": 0,
        "missed": 0,
    }
    offsets_table = Workspace(spark, data_dir, resume_settings).table(
        "worker_offsets", WORKER_OFFSET_SCHEMA, "partition_id"
    )
    assert collect_by_key(offsets_table.read(), "next_message_id", "partition_id") == {
        0: 6,
        1: 10,
    }
