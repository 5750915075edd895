"""Tests that bucketing the location table reduces shuffles without changing its rows."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from placewright import plans
from placewright.schemas import KEY, LOCATION_COLUMNS
from placewright.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import add_rows, collect_by_key, location, explain_plan, make_result

DAILY_JOBS = [
    plans.upsert_location_changes,
    plans.apply_result_stream,
    plans.release_and_claim,
    plans.expire_cached_answers,
    plans.enrich_batch,
    plans.migrate_location_keys,
    plans.reset_in_process,
    plans.compact_location_table,
]


@pytest.fixture
def bucketed(spark, settings, as_if_large, tmp_path):
    """Return a workspace whose location table has five buckets."""
    plans.compact_location_table(
        spark, write_edge_case_tables(tmp_path), replace(settings, buckets=5)
    )
    return Workspace(spark, tmp_path, settings)


def test_jobs_preserve_bucketing_and_match_unbucketed_results(
    spark, bucketed, tmp_path
):
    unbucketed = Workspace(
        spark, tmp_path, replace(bucketed.settings, work_dir=str(tmp_path / "plain"))
    )
    for job in DAILY_JOBS:
        job(spark, tmp_path, unbucketed.settings)
        job(spark, tmp_path, bucketed.settings)
    assert bucketed.location_table.open().manifest.buckets == 5
    assert collect_by_key(bucketed.locations(), LOCATION_COLUMNS) == collect_by_key(
        unbucketed.locations(), LOCATION_COLUMNS
    )


def test_join_on_bucket_key_shuffles_only_unbucketed_side(bucketed, capsys):
    bucketed.locations().join(bucketed.read("location_changes"), KEY).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_key_filter_prunes_scan_to_one_bucket(bucketed, configure, capsys):
    configure({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    bucketed.locations().filter(F.col(KEY) == "a").explain()
    assert "SelectedBucketsCount: 1 out of 5" in capsys.readouterr().out


def test_writer_buckets_table_when_changes_exceed_broadcast_limit(
    spark, settings, as_if_large, tmp_path
):
    keys = [str(i) for i in range(40)]
    results = [
        make_result(message_id, key, place_id=key)
        for message_id, key in enumerate(keys)
    ]
    for batch, locations in ((results[:20], map(location, keys)), (results[20:], [])):
        add_rows(tmp_path, ref_location=list(locations), result_messages=batch)
        locations_df = plans.apply_result_stream(spark, tmp_path, settings)
    assert collect_by_key(locations_df, "place_id") == {key: key for key in keys}
    manifest = Workspace(spark, tmp_path, settings).location_table.open().manifest
    assert manifest.buckets and list(manifest.changes.values()) == [20]
    # One shuffle for the changed rows and one for their keys, but none for the base snapshot.
    assert explain_plan(locations_df.select("*")).count("Exchange") == 2


def test_selector_buckets_large_table_before_subsequent_cycles(
    spark, settings, as_if_large, tmp_path
):
    data_dir = add_rows(
        tmp_path, ref_location=[location(f"{i:02d}") for i in range(40)]
    )
    released_df = plans.release_and_claim(
        spark, data_dir, replace(settings, fetch_size=1, cycles=2)
    )
    assert sorted(collect_by_key(released_df, "location")) == ["00", "01", "02", "03"]
    assert Workspace(spark, data_dir, settings).location_table.open().manifest.buckets
