"""Tests for joins on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from placewright.operators.skew import hot_keys, narrow_to, salted_join


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows have key 0 and some have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = make_skewed_df(spark, 600)
    right_df = spark.range(900).selectExpr("int(id % 450) AS key", "id AS value")
    salted_df = salted_join(left_df, right_df, ["key"], how, spread_by=["id"])
    assert Counter(salted_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"}
    )
    right_df = spark.range(1_500_000).selectExpr("id AS key").hint("merge")
    joined_df = salted_join(
        make_skewed_df(spark, 1_500_000), right_df, ["key"], spread_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


def test_small_or_uniform_tables_have_no_hot_keys(spark):
    assert hot_keys(make_skewed_df(spark, 600), ["key"]) == {}
    assert hot_keys(spark.range(1_000_000), ["id"]) == {}


@pytest.mark.parametrize(("count", "kept"), [(0, 0), (2, 2), (10, 10), (11, 100)])
def test_prefilter_keeps_matching_rows_and_is_skipped_above_key_limit(
    spark, as_if_large, count, kept
):
    filtered_df = narrow_to(spark.range(100), spark.range(count), "id", count)
    assert sorted(row.id for row in filtered_df.collect()) == list(range(kept))
