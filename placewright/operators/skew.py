"""Join utilities: salting for skewed keys, and pre-filtering and broadcasting when one side is small."""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.session import get_shuffle_partitions, get_size_limit
from placewright.sources.folders import Folder

_SALT = "_salt"
_SAMPLED_PER_HOT_KEY = 40
# Salt buckets are hash-partitioned across tasks, so several small buckets per task balance better than one large one.
_SPLITS_PER_TASK = 4
# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000


def is_small(rows: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files, caches and checkpoints is within smallBytes."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()

    def get_size_bytes(leaf: Any) -> int:
        # A checkpoint's statistics are only the estimate from its original plan, which can be very inaccurate.
        if leaf.nodeName() == "LogicalRDD" and leaf.rdd().isCheckpointed():
            return Folder(
                rows.sparkSession, leaf.rdd().getCheckpointFile().get()
            ).size()[1]
        return int(leaf.computeStats().sizeInBytes())

    total_bytes = sum(
        get_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return total_bytes <= get_size_limit(rows.sparkSession, "smallBytes")


def hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    row_cost: int = 1,
    key_counts: DataFrame | None = None,
) -> dict[int, int]:
    """Detect skewed join keys and return a mapping from key hash to number of salt buckets.

    Key frequencies are estimated by sampling unless `key_counts` is given. It must have one row per key, with the
    count in its `rows` column.
    """
    spark = rows.sparkSession
    if is_small(rows):
        return {}
    skew_threshold = get_size_limit(spark, "hotKeyRows") / row_cost
    hash_col = F.xxhash64(*on).alias("key_hash")
    if key_counts is None:
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / skew_threshold)
        sample = rows.sample(fraction, seed=0).select(hash_col)
        counts_df = sample.rollup("key_hash").agg(
            (F.count("*") / fraction).alias("rows")
        )
    else:
        counts_df = key_counts.select(hash_col, "rows")
    row_counts = dict(
        counts_df.filter(F.col("rows") > skew_threshold)
        .orderBy(F.desc("rows"))
        .take(_MAX_HOT_KEYS + 1)
    )
    # Only the sampled counts include a grand total. The sum over the top keys bounds the bucket count just as well.
    total_rows = row_counts.pop(None, 0) or sum(row_counts.values())
    bucket_size = max(
        1,
        skew_threshold,
        total_rows / get_shuffle_partitions(spark) / _SPLITS_PER_TASK / row_cost,
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in row_counts.items()
        if count > bucket_size
    }


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    row_cost: int = 1,
) -> DataFrame:
    """Perform an inner or left equi-join, salting any keys that are skewed in `rows`.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. Rows of `other` are replicated
    only for hot keys. Sampling affects partition balance, never the result, but evaluates `rows` a second time.
    If that is expensive, pass a cheaper DataFrame with the same keys as `sample_from`, or skip sampling by passing
    `key_counts` with each key's count in a `rows` column. If the join has high fan-out or each row is expensive to
    process downstream, raise `row_cost` to lower the skew threshold.
    """
    buckets_by_hash = hot_keys(
        rows if sample_from is None else sample_from, on, row_cost, key_counts
    )
    if not buckets_by_hash:
        return rows.join(other, list(on), how)
    # Equal values of different types hash differently, so cast the keys on both sides to their types in `rows`.
    key_types = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {key_types[name]})' for name in on)})"
    hot_hashes = ", ".join(f"{value}L" for value in buckets_by_hash)
    map_entries = ", ".join(
        f"{value}L, {count}" for value, count in buckets_by_hash.items()
    )
    num_buckets = F.expr(
        f"if({key_hash} IN ({hot_hashes}), map({map_entries})[{key_hash}], 1)"
    )
    salted = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), num_buckets).cast("int")
    )
    replicated = other.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def narrow_to(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    row_count: int | None = None,
    stored: bool = True,
) -> DataFrame:
    """Pre-filter a large table before joining it to `keys_df`, to avoid shuffling all of it for a small batch.

    If the key is a `stored` column, a small key set is pushed down as a predicate that Parquet checks against
    statistics and bloom filters. Larger sets are broadcast as 8-byte hashes; above the broadcast limit, the table
    is returned unfiltered. Unmatched rows may remain. `keys_df` is counted unless its `row_count` is given.
    """
    if is_small(df):
        return df
    spark = df.sparkSession
    row_count = keys_df.count() if row_count is None else row_count
    if stored and row_count <= get_size_limit(spark, "pushdownKeys"):
        keys = {row[0] for row in keys_df.select(key).collect()}
        return df.filter(F.col(key).isin(keys - {None}))
    if row_count <= get_size_limit(spark, "broadcastKeys"):
        hashes = F.broadcast(keys_df.select(F.xxhash64(key).alias("_wanted")))
        return df.join(hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")
    return df


def broadcast_if_small(keys_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast join hint if `count` is within the broadcastKeys limit, otherwise a sort-merge join hint."""
    return keys_df.hint(
        "broadcast"
        if count <= get_size_limit(keys_df.sparkSession, "broadcastKeys")
        else "merge"
    )
