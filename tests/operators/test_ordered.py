"""Tests comparing range-partitioned scans with window functions and pure Python equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from placewright.operators.ordered import (
    CHUNK,
    top_n_rows,
    lower_medians,
    with_running_values,
    with_chunk,
    with_rank,
)
from tests.support import collect_by_key


@pytest.fixture
def rows(spark, as_if_large, configure):
    """Return rows whose groups, including a null key, span many partitions, with non-null notes partitions apart."""
    configure({"spark.sql.shuffle.partitions": 13})
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b", "z"]
    records = [
        (n, rng.choice(keys), rng.randint(-3, 9), f"note {n}" if n % 97 == 5 else None)
        for n in range(400)
    ]
    return spark.createDataFrame(
        [*records, (400, "single", 1, None)],
        "id long, key string, value long, note string",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_values_match_window_functions(rows, keys):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumns(
        {
            "total": F.sum("value").over(window),
            "seen": F.last("note", True).over(preceding),
        }
    )
    actual_df = with_running_values(
        rows,
        keys,
        order_by,
        totals={"total": F.col("value")},
        previous={"seen": F.col("note")},
    )
    assert collect_by_key(actual_df, expected_df.columns, "id") == collect_by_key(
        expected_df, expected_df.columns, "id"
    )


def test_ranks_have_no_gaps(rows):
    sorted_rows = sorted(rows.collect(), key=lambda row: (row.value, row.id))
    expected = {row.id: rank for rank, row in enumerate(sorted_rows, 1)}
    assert (
        collect_by_key(with_rank(rows, ["value", "id"], "rank"), "rank", "id")
        == expected
    )


def test_chunks_follow_id_order_without_sampling_full_payloads(
    spark, as_if_large, monkeypatch
):
    # Three synthetic messages per ID, so chunk boundaries fall between rows with the same ID.
    messages_df = spark.range(30).selectExpr(
        "id div 3 AS message_id", "repeat(md5(string(id)), 100) AS payload"
    )
    original_repartition = type(messages_df).repartitionByRange
    sampled_keys = []

    def repartition_spy(df, *keys):
        sampled_keys.extend(df.select(*keys).collect())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(messages_df), "repartitionByRange", repartition_spy)
    chunked_df, num_chunks = with_chunk(messages_df, 4)
    assignments = sorted((row.message_id, row[CHUNK]) for row in chunked_df.collect())
    assert (num_chunks, assignments) == (8, [(i // 3, i // 4 + 1) for i in range(30)])
    replayed_df, _ = with_chunk(messages_df.orderBy(F.desc("payload")), 4)
    assert collect_by_key(replayed_df, CHUNK, "payload") == collect_by_key(
        chunked_df, CHUNK, "payload"
    )
    assert max(len(str(key)) for key in sampled_keys) < 100


@pytest.mark.parametrize("count", [3, 150, 1000])
def test_top_n_rows(rows, count):
    assert sorted(row.id for row in top_n_rows(rows, ["id"], count).collect()) == list(
        range(min(count, 401))
    )


def test_lower_medians(rows):
    groups = defaultdict(list)
    for row in rows.collect():
        groups[row.key].append(row.value)
    expected = {
        key: (len(values), statistics.median_low(values))
        for key, values in groups.items()
    }
    assert (
        collect_by_key(lower_medians(rows, ["key"], "value"), ["size", "median"], "key")
        == expected
    )
