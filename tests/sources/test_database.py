"""Tests for pipeline stages on a database table, using the embedded Derby database bundled with Spark."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from placewright import plans
from placewright.schemas import COMPLETE, IN_PROCESS, KEY, LOCATION_SCHEMA
from placewright.sources.database import LocationDatabase
from tests.support import (
    NOW,
    add_rows,
    address_of,
    ago,
    answered,
    collect_by_key,
    make_recorded_response,
)

SQL_TYPES = {"string": "VARCHAR(2000)", "timestamp_ntz": "TIMESTAMP"}
PREFIXED_COLUMNS = ("place_id", "partial_match", "result_count", "result_type")


@pytest.fixture
def database(spark, tmp_path):
    """Create a table with provider-prefixed columns and unprocessed locations a, b and c, where c is the oldest."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    location_db = LocationDatabase(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        provider_prefix="maps_",
    )
    column_defs = [
        f"{'maps_' if name in PREFIXED_COLUMNS else ''}{name} {SQL_TYPES.get(dtype, dtype)}"
        for name, dtype in spark.createDataFrame([], LOCATION_SCHEMA).dtypes
    ]
    rows = [
        f"('{key}', '{address_of(key)}', true, '{ago(days=age)}', 'Kept')"
        for age, key in enumerate("abc")
    ]
    with location_db.statement() as statement:
        statement.execute(
            f"CREATE TABLE ref_location ({', '.join(column_defs)}, PRIMARY KEY ({KEY}))"
        )
        insert_columns = f"{KEY}, location, enrichment_enabled, load_dttm, long_premise"
        statement.execute(
            f"INSERT INTO ref_location ({insert_columns}) VALUES {', '.join(rows)}"
        )
    return location_db


@pytest.fixture
def connected(settings, database):
    return replace(
        settings,
        jdbc_url=database.url,
        provider_prefix="maps_",
        fetch_size=1,
        first_cycle_factor=1,
    )


def test_service_and_reports_run_against_database(spark, database, connected, tmp_path):
    data_dir = add_rows(
        tmp_path, geocoder_answers=[make_recorded_response(key) for key in "abc"]
    )
    plans.enrich_service(spark, data_dir, replace(connected, fetch_size=0))
    stored_rows = collect_by_key(
        database.read(), ["place_id", "last_update_dttm", "long_premise"]
    )
    assert stored_rows == {key: (f"new {key}", NOW, "Kept") for key in "abc"}
    assert plans.status_report(spark, data_dir, connected).collect() == [(COMPLETE, 3)]


def test_file_rewrite_jobs_reject_database_backend(spark, connected, tmp_path):
    with pytest.raises(ValueError, match="database"):
        plans.expire_cached_answers(spark, str(tmp_path), connected)


def test_late_claim_does_not_overwrite_completed_status(spark, database):
    # Duplicate the result to simulate a task that was retried after it had committed.
    assert (
        database.apply(
            spark.createDataFrame([answered("a")] * 2, LOCATION_SCHEMA), 1, NOW
        )
        == 1
    )
    assert (
        database.claim(spark.createDataFrame([("a",), ("b",)], [KEY]), 2, ago(days=30))
        == 1
    )
    assert collect_by_key(database.read(), "enrichment_status") == {
        "a": COMPLETE,
        "b": IN_PROCESS,
        "c": None,
    }


def test_rejected_row_rolls_back_entire_transaction(spark, database):
    results_df = spark.createDataFrame(
        [answered("a"), answered("b", long_route="too long " * 999)], LOCATION_SCHEMA
    )
    with pytest.raises(Py4JJavaError):
        database.apply(results_df, 2, NOW)
    assert collect_by_key(database.read(), "enrichment_status") == dict.fromkeys("abc")


def test_claims_are_reset_in_database(spark, database, connected, tmp_path):
    plans.release_and_claim(spark, str(tmp_path), connected)
    reset_df = plans.reset_in_process(spark, str(tmp_path), connected)
    assert collect_by_key(reset_df, "was_reset") == {"a": False, "b": False, "c": True}
    assert collect_by_key(database.read(), "enrichment_status") == dict.fromkeys("abc")


def test_max_length_key_is_claimed_and_completed(spark, database):
    max_length_key = "k" * 2000
    with database.statement() as statement:
        statement.execute(
            f"INSERT INTO ref_location ({KEY}, enrichment_enabled) VALUES ('{max_length_key}', true)"
        )
    results_df = spark.createDataFrame(
        [
            answered(max_length_key, place_id="found"),
            answered(max_length_key + " unknown"),
        ],
        LOCATION_SCHEMA,
    )
    assert database.claim(results_df, 2, NOW) == 1
    assert database.apply(results_df, 2, NOW) == 1
    assert collect_by_key(database.read(), "place_id")[max_length_key] == "found"


def test_postgresql_is_updated_without_merge(spark):
    database = LocationDatabase(
        spark, "jdbc:postgresql://db.invalid/postgres", provider_prefix="maps_"
    )
    assert database.update_sql("staged", 3, {"place_id": 's."place_id"'}, "1 = 1") == (
        'UPDATE ref_location t SET maps_place_id = s."place_id" FROM staged s '
        'WHERE t.location_hash = s."location_hash" AND s."chunk" = 3 AND (1 = 1)'
    )
