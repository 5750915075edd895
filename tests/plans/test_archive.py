"""Tests for archiving idle locations. All addresses are synthetic."""

import hashlib
from dataclasses import replace

from placewright import plans
from placewright.schemas import IN_PROCESS, KEY, LOCATION_SCHEMA, LOCATION_COLUMNS
from placewright.sources.stored_table import TableVersion
from placewright.sources.workspace import Workspace
from tests.support import (
    NOW,
    add_rows,
    address_of,
    ago,
    answered,
    collect_by_key,
    location,
    stopped_after,
)


def make_scraped_record(name, scraped_at):
    return {"record_id": 1, "address": address_of(name), "scraped_at": scraped_at}


def collect_table_and_archive(spark, data, settings):
    workspace = Workspace(spark, data, settings)
    archive_df = workspace.table("location_archive", LOCATION_SCHEMA, KEY).read()
    return collect_by_key(workspace.locations(), LOCATION_COLUMNS), collect_by_key(
        archive_df, LOCATION_COLUMNS
    )


def test_archives_only_rows_past_idle_threshold_and_preserves_all_columns(
    spark, settings, tmp_path
):
    address_hash = hashlib.md5(address_of("hashed").encode()).hexdigest().upper()
    data = add_rows(
        tmp_path,
        ref_location=[
            answered("at the limit"),
            answered("past the limit"),
            location(address_hash, location=None),
            location(address_hash.lower()),
            location("just loaded", load_dttm=ago(days=180)),
            location("undated", load_dttm=None, location=None),
            location("claimed", enrichment_status=IN_PROCESS),
        ],
        scraped_addresses=[
            make_scraped_record("at the limit", ago(days=180)),
            make_scraped_record("past the limit", ago(days=180, microseconds=1)),
            make_scraped_record("hashed", NOW),
            {"record_id": 2, "address": None, "scraped_at": NOW},
        ],
    )
    original, _ = collect_table_and_archive(spark, data, settings)
    is_archived = collect_by_key(
        plans.archive_unused_locations(spark, data, settings), "archived"
    )
    table, archive = collect_table_and_archive(spark, data, settings)
    assert (
        {key for key in is_archived if is_archived[key]}
        == archive.keys()
        == {"past the limit", address_hash.lower(), "undated"}
    )
    assert table | archive == original and table.keys().isdisjoint(archive)

    assert collect_by_key(
        plans.archive_unused_locations(spark, data, settings), "archived"
    ) == dict.fromkeys(table, False)
    plans.archive_unused_locations(spark, data, replace(settings, idle_days=1))
    table, archive = collect_table_and_archive(spark, data, settings)
    assert table.keys() == {address_hash, "claimed"} and table | archive == original


def test_restart_leaves_each_row_in_exactly_one_table_even_if_reactivated(
    spark, settings, tmp_path
):
    data = add_rows(
        tmp_path,
        ref_location=[answered("idle"), answered("revived")],
        scraped_addresses=[],
    )
    with stopped_after(TableVersion, "upsert"):
        plans.archive_unused_locations(spark, data, settings)
    add_rows(data, scraped_addresses=[make_scraped_record("revived", NOW)])
    plans.archive_unused_locations(spark, data, settings)
    assert [
        list(rows) for rows in collect_table_and_archive(spark, data, settings)
    ] == [["revived"], ["idle"]]
