"""Tests for the side effects that jobs persist to the work directory."""

import hashlib
import json
from dataclasses import replace
from pathlib import Path

import pytest

from placewright import plans
from placewright.schemas import COMPLETE, IN_PROCESS, KEY
from placewright.sources.folders import Draft
from placewright.sources.workspace import Workspace
from tests.support import (
    add_rows,
    address_of,
    ago,
    answered,
    collect_by_key,
    interrupted_before,
    location,
    make_message,
    make_recorded_response,
    make_request,
    make_result,
)


@pytest.fixture
def stored(spark, settings, tmp_path):
    """Return a function that reads the given columns from the latest version of the location table."""
    return lambda columns: collect_by_key(
        Workspace(spark, tmp_path, settings).locations(), columns
    )


def test_enrich_batch_preserves_other_columns_and_reports_metrics(
    spark, settings, stored, reports, tmp_path
):
    rows = [
        answered("one", days_ago=8, long_premise="Kept"),
        location("several"),
        location("none"),
    ]
    rows += [answered(f"fresh {i}") for i in range(20)]
    responses = [
        make_recorded_response("one"),
        {"address": address_of("several"), "response": "[{}, {}]"},
    ]
    data_dir = add_rows(tmp_path, ref_location=rows, geocoder_answers=responses)
    plans.enrich_batch(spark, data_dir, replace(settings, stale_after_days=7))
    assert stored(
        ["location", "load_dttm", "long_premise", "long_route", "location_type"]
    )["one"] == (
        address_of("one"),
        ago(days=400),
        "Kept",
        None,
        '{"types":"ROOFTOP"}',
    )
    expected_metrics = {
        "enriched": 3,
        "no_result": 1,
        "one_result": 1,
        "several_results": 1,
        "failed_calls": 1,
    }
    assert reports("enrich_batch") == [expected_metrics]
    assert Workspace(
        spark, data_dir, settings
    ).location_table.open().manifest.changes == {1: 3}
    assert len(stored("place_id")) == 23


@pytest.mark.parametrize("pending", [1, 18])
def test_enrich_batch_tolerates_unrelated_commit_for_any_pending_count(
    spark, settings, stored, tmp_path, pending
):
    rows = [(location if i < pending else answered)(str(i)) for i in range(20)]
    data_dir = add_rows(tmp_path, ref_location=rows, geocoder_answers=[])

    def insert_unrelated_row():
        Workspace(spark, data_dir, settings).location_table.open().upsert(
            spark.createDataFrame([location("new")])
        )

    with interrupted_before(Draft, "publish", insert_unrelated_row):
        plans.enrich_batch(spark, data_dir, settings)
    assert stored("enrichment_status") == {row[KEY]: COMPLETE for row in rows} | {
        "new": None
    }


def test_recovery_applies_results_requeues_requests_and_clears_claims(
    spark, settings, stored, tmp_path
):
    claims = [
        location(key, enrichment_status=IN_PROCESS, enrichment_enabled=key != "off")
        for key in ("a", "b", "off")
    ]
    requests = [make_request(1, "a"), make_request(2, "b")]
    results = [
        make_result(1, "a", place_id="first"),
        make_result(2, "a", place_id="last"),
        make_result(3, "b", ago(days=1)),
    ]
    data_dir = add_rows(
        tmp_path,
        ref_location=claims,
        request_messages=requests,
        result_messages=results,
    )
    plans.recover_after_stop(spark, data_dir, settings)
    assert stored(["enrichment_status", "place_id"]) == {
        "a": (COMPLETE, "last"),
        "b": (IN_PROCESS, None),
        "off": (None, None),
    }
    requeued_df = Workspace(spark, data_dir, settings).sink("request_messages").read()
    assert [json.loads(row.payload) for row in requeued_df.collect()] == [
        ["b", address_of("b")]
    ]


def test_migration_merges_rows_by_canonical_key(spark, settings, stored, tmp_path):
    rows = [
        answered(
            "newer", location="Same", enrichment_enabled=False, load_dttm=ago(days=2)
        ),
        answered("older", days_ago=9, location="Same"),
        answered("newest but empty", days_ago=0, location="Same", place_id=None),
        location("claimed", location="Other", enrichment_status=IN_PROCESS),
        location("no address", location=None, enrichment_status=IN_PROCESS),
    ]
    plans.migrate_location_keys(spark, add_rows(tmp_path, ref_location=rows), settings)
    assert stored(
        ["place_id", "enrichment_enabled", "enrichment_status", "load_dttm"]
    ) == {
        hashlib.md5(b"Same")
        .hexdigest()
        .upper(): ("old newer", True, COMPLETE, ago(days=400)),
        hashlib.md5(b"Other").hexdigest().upper(): (None, True, None, ago(days=400)),
        "no address": (None, True, IN_PROCESS, ago(days=400)),
    }


@pytest.mark.parametrize(
    ("job", "table", "row", "reason"),
    [
        (
            plans.decode_requests,
            "request_messages",
            make_message(1, '["a"]'),
            "too_short",
        ),
        (
            plans.validate_result_messages,
            "result_messages",
            make_message(1, "{}"),
            "no_key,missing_field",
        ),
        (
            plans.upsert_location_changes,
            "location_changes",
            {"change_id": 1, KEY: "a"},
            "null_location",
        ),
    ],
)
def test_invalid_rows_are_quarantined(
    spark, settings, tmp_path, job, table, row, reason
):
    data_dir = add_rows(tmp_path, ref_location=[location("a")], **{table: [row]})
    job(spark, data_dir, settings)
    assert Workspace(spark, data_dir, settings).quarantine(table).read(
        "reason string"
    ).collect() == [(reason,)]


def test_republished_dimension_excludes_stale_country_partitions(
    spark, settings, tmp_path
):
    for version, countries in enumerate([["XA", "XB"], ["XB", "XC"]]):
        data_dir = add_rows(
            tmp_path / str(version),
            ref_location=[answered(key, short_country=key) for key in countries],
        )
        published_df = plans.publish_location_dimension(spark, data_dir, settings)
    assert collect_by_key(published_df, "short_country") == {"XB": "XB", "XC": "XC"}
    assert {Path(path).parent.name for path in published_df.inputFiles()} == {
        "country=XB",
        "country=XC",
    }
