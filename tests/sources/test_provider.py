"""Tests for geocoding provider calls. The service, URL and API key are fake, and no network requests are made."""

import hashlib
import json
import time
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest

from placewright import plans
from placewright.operators.lookup import ProviderGeocoder
from placewright.sources import provider
from placewright.sources.folders import BatchLog
from placewright.sources.provider import WebClient
from placewright.sources.stored_table import TableVersion
from placewright.sources.workspace import Workspace
from tests.support import (
    add_rows,
    address_of,
    ago,
    answered,
    collect_by_key,
    interrupted_before,
    location,
    make_request,
    stopped_after,
)

URL = "https://geocoder.invalid/json"
API_KEY = "made-up-key"


def make_stub_client_factory():
    """Return a factory, pickled by value for tasks, whose clients fail on certain addresses or return call metadata."""

    def make_client():
        client_id, calls = time.time_ns(), []

        def client(address):
            calls.append(address)
            if "broken" in address:
                raise ValueError("no such street")
            if "down" in address or ("busy" in address and calls.count(address) == 1):
                raise ConnectionError("try later")
            return [
                {
                    "place_id": address,
                    "client": client_id,
                    "call": calls.count(address),
                    "at": time.time(),
                }
            ]

        return client

    return make_client


def test_failed_calls_return_empty_responses_and_are_logged(spark, settings, tmp_path):
    data_dir = add_rows(
        tmp_path,
        ref_location=[location(key) for key in ("fine", "busy", "broken", "down")],
    )
    results_df = plans.lookup_with_provider(
        spark, data_dir, settings, make_stub_client_factory()
    )
    assert collect_by_key(results_df, ["failed", "result_count"]) == {
        "fine": (False, 1),
        "busy": (False, 1),
        "broken": (True, 0),
        "down": (True, 0),
    }
    failed_calls_df = (
        Workspace(spark, data_dir, settings)
        .log("failed_calls")
        .read("address string, error_code string")
    )
    assert collect_by_key(failed_calls_df, "error_code", "address") == {
        address_of("broken"): "ValueError: no such street",
        address_of("down"): "ConnectionError: try later",
    }


@pytest.mark.parametrize("workers", [1, 10])
def test_workers_deduplicate_addresses_and_respect_rate_limit(spark, workers):
    addresses_df = spark.range(300).selectExpr("string(id % 100) AS address")
    responses_df = ProviderGeocoder(
        make_stub_client_factory(), workers, calls_per_second=100
    ).answers_for(addresses_df, None)
    calls = [json.loads(row.response)[0] for row in responses_df.collect()]
    assert [call["call"] for call in calls] == [1] * 100
    assert len({call["client"] for call in calls}) == workers
    timestamps = [call["at"] for call in calls]
    assert max(timestamps) - min(timestamps) >= (100 - workers) / 100 * 0.95


def test_each_additional_chunk_adds_one_spark_job(spark, settings, tmp_path):
    keys = [f"broken {i}" for i in range(12)]
    data_dir = add_rows(tmp_path, ref_location=[*map(location, keys)])
    sc = spark.sparkContext

    def count_spark_jobs(num_chunks):
        chunk_settings = replace(
            settings,
            calls_per_chunk=len(keys) // num_chunks,
            work_dir=f"{settings.work_dir}{num_chunks}",
        )
        sc.setLocalProperty("spark.jobGroup.id", chunk_settings.work_dir)
        try:
            results_df = plans.lookup_with_provider(
                spark, data_dir, chunk_settings, make_stub_client_factory()
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert collect_by_key(results_df, "failed") == dict.fromkeys(keys, True)
        assert Workspace(spark, data_dir, chunk_settings).log("failed_calls").read(
            "address string"
        ).count() == len(keys)
        return len(sc.statusTracker().getJobIdsForGroup(chunk_settings.work_dir))

    assert count_spark_jobs(6) - count_spark_jobs(2) == 4


def test_errors_before_crash_are_logged_once(spark, settings, tmp_path):
    keys = [f"broken {i}" for i in range(5)]
    chunk_settings = replace(settings, calls_per_chunk=2)
    data_dir = add_rows(tmp_path, ref_location=[*map(location, keys)])
    with stopped_after(BatchLog, "append"):
        plans.lookup_with_provider(
            spark, data_dir, chunk_settings, make_stub_client_factory()
        )
    plans.lookup_with_provider(
        spark, data_dir, chunk_settings, make_stub_client_factory()
    )
    failed_calls_df = (
        Workspace(spark, data_dir, settings)
        .log("failed_calls")
        .read("address string, error_code string")
    )
    assert collect_by_key(failed_calls_df, "error_code", "address") == dict.fromkeys(
        map(address_of, keys), "ValueError: no such street"
    )


@pytest.mark.parametrize("workers", [1, 3])
def test_every_chunk_has_one_client_per_worker(spark, workers):
    addresses_df = spark.range(200).selectExpr("string(id) AS address")
    responses_df = ProviderGeocoder(
        make_stub_client_factory(), workers, calls_per_chunk=100
    ).answers_for(addresses_df, None)
    client_ids = [
        json.loads(row.response)[0]["client"] for row in responses_df.collect()
    ]
    assert (len(client_ids), len(set(client_ids))) == (200, 2 * workers)


def test_live_worker_returns_result_for_every_request(spark, settings, tmp_path):
    data_dir = add_rows(
        tmp_path,
        request_messages=[
            make_request(1, "fine"),
            make_request(2, "fine"),
            make_request(3, "broken"),
        ],
    )
    results_df = plans.geocode_live_service(
        spark, data_dir, replace(settings, workers=2), make_stub_client_factory()
    )
    assert collect_by_key(results_df, "result_count", "message_id") == {
        1: 1,
        2: 1,
        3: 0,
    }


@pytest.fixture
def counted(monkeypatch, tmp_path):
    """Patch in a provider that resolves only addresses without a comma, and return a function that lists its calls."""
    call_log_path = tmp_path / "calls.txt"

    def client(address):
        with call_log_path.open("a") as log_file:
            log_file.write(address + "\n")
        return [] if "," in address else [{"place_id": address}]

    monkeypatch.setattr(
        Workspace, "geocoder", lambda workspace: workspace.provider(lambda: client)
    )
    return lambda: sorted(call_log_path.read_text().splitlines())


@pytest.mark.parametrize(
    "job",
    [plans.enrich_batch, plans.geocode_request_stream],
    ids=lambda job: job.__name__,
)
def test_crash_between_chunks_does_not_duplicate_calls(
    spark, settings, counted, tmp_path, job
):
    keys = "abcde"
    chunk_settings = replace(settings, calls_per_chunk=2)
    requests = [make_request(message_id, key) for message_id, key in enumerate(keys)]
    data_dir = add_rows(
        tmp_path,
        ref_location=[location(key) for key in keys],
        request_messages=requests,
    )
    with stopped_after(BatchLog, "append"):
        job(spark, data_dir, chunk_settings)
    assert len(counted()) == 2
    assert collect_by_key(job(spark, data_dir, chunk_settings), "place_id") == {
        key: address_of(key) for key in keys
    }
    assert counted() == [address_of(key) for key in keys]


def test_later_run_calls_provider_again_for_stale_result(
    spark, settings, counted, tmp_path
):
    data_dir = add_rows(tmp_path, ref_location=[location("a")])
    plans.enrich_batch(spark, data_dir, settings)
    plans.enrich_batch(spark, data_dir, replace(settings, run_time=ago(days=-31)))
    assert counted() == [address_of("a")] * 2


def test_write_conflict_during_ingestion_does_not_duplicate_calls(
    spark, settings, counted, tmp_path
):
    data_dir = add_rows(
        tmp_path,
        ref_location=[],
        scraped_addresses=[{"record_id": 1, "address": address} for address in "ab"],
    )

    def insert_conflicting_row():
        conflicting_row = location(hashlib.md5(b"a").hexdigest().upper(), location="a")
        Workspace(spark, data_dir, settings).location_table.open().upsert(
            spark.createDataFrame([conflicting_row])
        )

    with interrupted_before(TableVersion, "upsert", insert_conflicting_row):
        added_df = plans.enrich_new_addresses_stream(spark, data_dir, settings)
    assert collect_by_key(added_df, "place_id", "location") == {"a": None, "b": "b"}
    assert counted() == ["a", "b"]


def test_coarser_address_fallback_stops_at_first_match(
    spark, settings, counted, tmp_path
):
    data_dir = add_rows(
        tmp_path,
        ref_location=[answered("a", location="care of, floor 2, Town", result_count=0)],
    )
    fallback_df = plans.fallback_to_coarser_address(spark, data_dir, settings)
    assert collect_by_key(fallback_df, ["parts_dropped", "place_id"]) == {
        "a": (2, "Town")
    }
    assert counted() == ["Town", "floor 2, Town"]


def test_web_client_sends_address_and_api_key():
    def fetch(url):
        return json.dumps({"status": "OK", "results": [parse_qs(urlsplit(url).query)]})

    client = WebClient(URL, API_KEY, fetch)
    assert client("1 A&B Straße #2") == [
        {"address": ["1 A&B Straße #2"], "key": [API_KEY]}
    ]
    assert API_KEY not in repr(client)


@pytest.mark.parametrize(
    ("status", "error"),
    [("OVER_QUERY_LIMIT", ConnectionError), ("REQUEST_DENIED", RuntimeError)],
)
def test_only_transient_statuses_raise_retryable_errors(status, error):
    with pytest.raises(error):
        WebClient(URL, API_KEY, lambda url: json.dumps({"status": status}))(
            "1 Elm Street"
        )


@pytest.mark.parametrize(
    ("code", "error"),
    [(503, ConnectionError), (403, RuntimeError), (None, ConnectionError)],
)
def test_transport_errors_do_not_leak_api_key(monkeypatch, code, error):
    def raise_transport_error(url, timeout):
        raise HTTPError(url, code, url, None, None) if code else URLError(url)

    monkeypatch.setattr(provider, "urlopen", raise_transport_error)
    with pytest.raises(error) as exc_info:
        WebClient(URL, API_KEY)("1 Elm Street")
    assert API_KEY not in str(exc_info.value)
