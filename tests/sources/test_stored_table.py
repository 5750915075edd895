"""Tests for atomic commits to a stored table."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placewright.schemas import ID, TEXT, build_schema
from placewright.sources.folders import Folder
from placewright.sources.stored_table import ConcurrentUpdate, StoredTable
from tests.support import collect_by_key

SCHEMA = build_schema(name=TEXT, value=ID)


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(values.items(), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, rows, tmp_path):
    rows(a=1, b=2).write.parquet(str(tmp_path / "seed"))
    folder = Folder(spark, str(tmp_path))
    return StoredTable(folder / "table", SCHEMA, "name", seed=folder / "seed")


def collect_table(table):
    return collect_by_key(table.read(), "value", "name")


def test_upserts_override_seed_rows_and_preserve_earlier_versions(table, rows):
    table.open().upsert(rows(a=None, c=3))
    earlier_version = table.open()
    table.open().upsert(rows(c=4))
    assert collect_table(table) == {"a": None, "b": 2, "c": 4}
    assert collect_by_key(earlier_version.rows, "value", "name") == {
        "a": None,
        "b": 2,
        "c": 3,
    }


def test_empty_upsert_does_not_commit(table, rows):
    assert table.open().upsert(rows()) == 0
    assert table.open().number == 0


def test_failed_write_leaves_no_partial_version(spark, table, tmp_path):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "string(id) AS name", "if(id < 7, id, raise_error('stop')) AS value"
    )
    with pytest.raises(PySparkException):
        table.open().replace(failing_df)
    assert collect_table(table) == {"a": 1, "b": 2}
    assert not list((tmp_path / "table").glob("version*"))


def test_retried_task_writes_and_counts_rows_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    source_df = spark.range(0, 20, 1, 2).selectExpr("string(id) AS name", "id AS value")
    assert (
        table.open().upsert(source_df.mapInPandas(fail_on_first_attempt, SCHEMA)) == 20
    )
    assert len(collect_table(table)) == 22


def test_concurrent_writes_conflict_only_on_overlapping_keys(table, rows):
    stale_version = table.open()
    table.open().upsert(rows(a=10))
    stale_version.upsert(rows(b=20))
    with pytest.raises(ConcurrentUpdate):
        stale_version.upsert(rows(a=30))
    with pytest.raises(ConcurrentUpdate):
        stale_version.replace(rows(z=0))
    assert collect_table(table) == {"a": 10, "b": 20}


def test_update_retries_after_conflict(table, rows):
    def increment(current_df):
        if table.open().number == 0:
            table.open().replace(rows(a=100))
        return current_df.withColumn("value", F.col("value") + 1)

    table.update(increment)
    assert collect_table(table) == {"a": 101}


def test_compaction_preserves_concurrent_commits(table, rows):
    table.open().upsert(rows(a=10, c=3))
    stale_version = table.open()
    table.open().upsert(rows(c=30))
    assert stale_version.compact() == 3
    assert (table.open().manifest.copy, table.open().manifest.changes) == (3, {2: 1})
    assert collect_table(table) == {"a": 10, "b": 2, "c": 30}


def test_small_change_sets_are_merged_without_rewriting_large_one(table, rows):
    bulk_values = {f"key {i}": -1 for i in range(100)}
    table.open().upsert(rows(**bulk_values))
    for i in range(18):
        table.open().upsert(rows(**{"a": i, f"key {i}": i}))
    assert list(table.open().manifest.changes.values()) == [100, 17, 2, 2]
    assert collect_table(table) == bulk_values | {"a": 17, "b": 2} | {
        f"key {i}": i for i in range(18)
    }


@pytest.mark.parametrize(
    ("older", "newer", "still_read"),
    [
        (["a"], ["a", "c"], [2]),
        (["a", None], ["a", None], [2]),
        (["a", "b"], ["a"], [1, 2]),
        (["a", "b"], ["a", "c"], [1, 2]),
        (["a", None], ["a", "c"], [1, 2]),
        (["a", "a"], ["a", "a"], [1, 2]),
    ],
)
def test_change_set_is_retired_only_if_table_contents_are_unaffected(
    spark, table, older, newer, still_read
):
    for value, keys in ((10, older), (20, newer)):
        table.open().upsert(
            spark.createDataFrame([(key, value) for key in keys], SCHEMA)
        )
    rows_before = collect_table(table)
    table.open().retire_overwritten_changes()
    assert list(table.open().manifest.changes) == still_read
    assert collect_table(table) == rows_before


def test_retiring_change_sets_preserves_concurrent_commits(table, rows):
    initial_version = table.open()
    for value in (10, 20):
        table.open().upsert(rows(a=value))
    superseded_version = table.open()
    table.open().upsert(rows(a=30))
    superseded_version.retire_overwritten_changes()
    assert list(table.open().manifest.changes) == [1, 2, 3]

    stale_version = table.open()
    table.open().retire_overwritten_changes()
    stale_version.upsert(rows(b=40))
    assert list(table.open().manifest.changes) == [1, 3, 5]
    assert collect_by_key(
        table.open().changes_since(initial_version), "value", "name"
    ) == {"a": 30, "b": 40}
    with pytest.raises(ConcurrentUpdate):
        initial_version.upsert(rows(a=50))
    stale_version.compact()
    assert collect_table(table) == {"a": 30, "b": 40}
