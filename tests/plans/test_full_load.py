"""End-to-end tests for the warehouse load, from location changes to published records. All addresses are synthetic."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placewright import plans
from placewright.operators import skew
from placewright.schemas import COMPLETE, KEY
from placewright.sources.folders import BatchLog
from placewright.sources.stored_table import TableVersion
from placewright.sources.workspace import Workspace
from tests.support import (
    NOW,
    add_rows,
    address_of,
    ago,
    answered,
    collect_by_key,
    make_recorded_response,
    stopped_after,
)


def location_hash_of(name):
    return hashlib.md5(address_of(name).encode()).hexdigest().upper()


def make_change(change_id, key, address, enabled=True):
    return {
        "change_id": change_id,
        KEY: key,
        "location": address,
        "enrichment_enabled": enabled,
        "changed_at": NOW,
    }


@pytest.fixture
def data(tmp_path):
    addresses = [
        address_of("scraped"),
        address_of("scraped"),
        address_of("blocked"),
        "  ",
        None,
    ]
    records = [
        {"record_id": i, "address": address} for i, address in enumerate(addresses)
    ]
    return add_rows(
        tmp_path,
        ref_location=[
            answered("fresh"),
            answered("stale", days_ago=31),
            answered("moved"),
        ],
        location_changes=[
            make_change(1, "moved", address_of("corrected")),
            make_change(
                2, location_hash_of("blocked"), address_of("blocked"), enabled=False
            ),
            *[make_change(3, "fresh", None)] * 2,
        ],
        scraped_addresses=records + records[:1],
        geocoder_answers=[
            make_recorded_response(name)
            for name in ("fresh", "stale", "corrected", "scraped", "blocked")
        ],
    )


@pytest.mark.parametrize(
    "stop", [(BatchLog, "append"), (TableVersion, "upsert"), (Workspace, "publish")]
)
def test_load_runs_steps_in_order_and_is_idempotent_on_restart(
    spark, data, settings, stop
):
    with stopped_after(*stop):
        plans.load_enrich_publish(spark, data, settings)
    assert collect_by_key(
        plans.load_enrich_publish(spark, data, settings),
        ["enrichment_status", "place_id", "records"],
    ) == {
        "fresh": (COMPLETE, "old fresh", 0),
        "stale": (COMPLETE, "new stale", 0),
        "moved": (COMPLETE, "new corrected", 0),
        location_hash_of("scraped"): (COMPLETE, "new scraped", 2),
        location_hash_of("blocked"): (None, None, 1),
    }
    workspace = Workspace(spark, data, settings)
    stored = collect_by_key(workspace.locations(), ["load_dttm", "long_country"])
    assert (stored[location_hash_of("scraped")], stored["moved"]) == (
        (NOW, "Nowhere"),
        (ago(days=400), "Nowhere"),
    )
    assert workspace.location_table.open().number == 1
    quarantined_df = workspace.quarantine("location_changes").read(
        "change_id long, reason string"
    )
    assert collect_by_key(quarantined_df, "reason", "change_id") == {3: "null_location"}
    published_df = workspace.table(
        "warehouse_records", "record_id long, place_id string"
    ).read()
    assert collect_by_key(published_df, "place_id", "record_id") == {
        0: "new scraped",
        1: "new scraped",
        2: None,
        3: None,
        4: None,
    }


@pytest.fixture
def crowded_data(tmp_path):
    """Write records skewed to one address, empty strings and nulls, plus duplicates and distinct rows sharing an ID."""
    addresses = [address_of("rare"), *[address_of("busy"), "", None] * 20]
    records = [
        {"record_id": i, "address": address} for i, address in enumerate(addresses)
    ]
    return add_rows(
        tmp_path,
        ref_location=[answered(hashlib.md5(b"").hexdigest().upper(), location="")],
        location_changes=[],
        scraped_addresses=[
            *records,
            *records[:4],
            records[0] | {"source_name": "other"},
        ],
        geocoder_answers=[make_recorded_response("busy")],
    )


def test_hot_addresses_are_salted_without_an_extra_scan(
    spark, crowded_data, as_if_large, monkeypatch
):
    original_read = Workspace.read
    original_hot_keys = skew.hot_keys
    detected_keys = []
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def read_spy(workspace, name):
        df = original_read(workspace, name)
        return (
            df.mapInArrow(count_rows, df.schema) if name == "scraped_addresses" else df
        )

    monkeypatch.setattr(Workspace, "read", read_spy)
    monkeypatch.setattr(
        skew,
        "hot_keys",
        lambda *args: detected_keys.append(original_hot_keys(*args))
        or detected_keys[-1],
    )
    plans.load_enrich_publish(spark, crowded_data)
    records_df = spark.read.parquet(f"{crowded_data}/scraped_addresses.parquet")
    expected_keys_df = records_df.filter("record_id > 0").select(
        F.xxhash64(F.upper(F.md5("address")))
    )
    assert detected_keys[-1].keys() == {row[0] for row in expected_keys_df.collect()}
    assert rows_scanned.value == 2 * records_df.count()


def test_counts_duplicates_once_and_publishes_records_with_null_address(
    spark, crowded_data, settings, as_if_large
):
    loaded_df = plans.load_enrich_publish(spark, crowded_data, settings)
    expected_counts = {address_of("rare"): 2, address_of("busy"): 20, "": 20}
    assert collect_by_key(loaded_df, "records", "location") == expected_counts
    published_df = (
        Workspace(spark, crowded_data, settings)
        .table("warehouse_records", "location string")
        .read()
    )
    assert Counter(
        row.location for row in published_df.collect()
    ) == expected_counts | {None: 20}
