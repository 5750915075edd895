"""Tests comparing each deterministic job with its reference SQL."""

from dataclasses import replace

import pytest

from placewright.cli import JOBS
from placewright.plans.check_sql import load_check_sql
from placewright.schemas import INPUT_SCHEMAS
from placewright.settings import DETERMINISTIC_SETTINGS
from tests.awkward_tables import write_edge_case_tables
from tests.support import add_rows, assert_matches_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_check_sql(job)]
)


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return add_rows(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@parametrize_sql_jobs
def test_sample_tables(spark, sample_data, name):
    assert assert_matches_sql(spark, JOBS[name], sample_data) > 0


@parametrize_sql_jobs
def test_edge_case_tables_on_large_data_code_paths(
    spark, awkward_data, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert assert_matches_sql(spark, JOBS[name], awkward_data) > 0


@pytest.mark.parametrize(
    "name",
    [
        "apply_result_stream",
        "geocode_request_stream",
        "request_timeouts_stream",
        "resume_worker_from_offsets",
    ],
)
def test_edge_case_messages_in_out_of_order_batches(spark, awkward_data, name):
    assert_matches_sql(
        spark, JOBS[name], awkward_data, replace(DETERMINISTIC_SETTINGS, batch_limit=1)
    )


@parametrize_sql_jobs
def test_empty_tables(spark, empty_data, name):
    assert_matches_sql(spark, JOBS[name], empty_data)
