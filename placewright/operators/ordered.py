"""Ranks, running totals, previous values and medians over groups too large for a single task.

A window function would process each group in one task. Instead, rows are range-partitioned into evenly sized slices,
regardless of group boundaries. Each slice is scanned independently, and a group that spans slices carries over its
aggregates from the preceding ones. The carry-over is at most two rows per slice, regardless of table size.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewright.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    write_scratch_table,
)
from placewright.session import get_shuffle_partitions, get_size_limit
from placewright.sources.folders import BatchLog, Folder

Order = Sequence[Column | str]
CHUNK = "chunk"

# The number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_NUMBER_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of the row within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)


def with_rank(df: DataFrame, order: Order, rank_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, using a single shuffle."""
    partitioned_df = _range_partition(df, [], order)
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    slice_sizes = partitioned_df.groupBy("_slice", "_group").agg(
        F.count("*").alias("size")
    )
    offsets = slice_sizes.select(
        "_slice",
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("_start"),
    )
    return partitioned_df.join(F.broadcast(offsets), "_slice").select(
        *df.columns, F.expr("_start + _place + 1").alias(rank_col)
    )


def materialize_queue(df: DataFrame, order: Order) -> DataFrame:
    """Add each row's `position` in the given order and persist the result, so position range reads skip other data."""
    return write_scratch_table(with_rank(df, order, "position"))[0]


def with_chunk(df: DataFrame, chunk_size: int) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based `chunk` number, and the total number of chunks.

    Each chunk has at most `chunk_size` rows, ordered by all columns. Strings are ordered by their hash, because a
    sort sends a sample of its keys from every task to the driver, and a string may be an entire message.
    """
    df, row_count = materialize_with_count(df)
    if row_count <= chunk_size:
        return df.withColumn(CHUNK, F.lit(1)), min(row_count, 1)
    ranked_df = with_rank(
        df,
        [F.xxhash64(name) if dtype == "string" else name for name, dtype in df.dtypes],
        "_rank",
    )
    return ranked_df.select(
        *df.columns, F.expr(f"(_rank - 1) div {chunk_size} + 1").alias(CHUNK)
    ), math.ceil(row_count / chunk_size)


def iter_materialized_chunks(
    df: DataFrame, chunk_ids: range, num_tasks: int
) -> Iterator[DataFrame]:
    """Yield the rows of each `chunk` in `chunk_ids`, hash-partitioned across `num_tasks` by their first column.

    The rows are written once, with a directory per chunk and a file per task, so each read scans only its own chunk.
    """
    spark = df.sparkSession
    schema = df.drop(CHUNK).schema
    folder = Folder(spark, new_scratch_path(spark))
    num_groups = math.ceil(get_shuffle_partitions(spark) / num_tasks)
    partition_id = F.col(CHUNK) % num_groups * num_tasks + F.pmod(
        F.xxhash64(schema.names[0]), F.lit(num_tasks)
    )
    df.repartitionById(num_groups * num_tasks, partition_id.cast("int")).write.parquet(
        folder.path, partitionBy=CHUNK
    )
    for chunk_id in chunk_ids:
        yield BatchLog(folder / f"{CHUNK}={chunk_id}").read(schema)


def iter_chunks(
    df: DataFrame, chunk_size: int, num_tasks: int = 1
) -> Iterator[DataFrame]:
    """Yield all rows in chunks of at most `chunk_size`, each distributed across at most `num_tasks` partitions."""
    chunked_df, num_chunks = with_chunk(df, chunk_size)
    if num_chunks > 1:
        yield from (
            chunk.coalesce(num_tasks)
            for chunk in iter_materialized_chunks(
                chunked_df, range(1, num_chunks + 1), num_tasks
            )
        )
    elif num_chunks:
        # Spark could optimize away a repartition on the raw column, then coalesce the partitions into one.
        yield chunked_df.drop(CHUNK).repartition(num_tasks, F.xxhash64(df.columns[0]))


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values in the given order within each group of `keys`, or over the whole table if `keys` is empty.

    `totals` defines cumulative sums that include the current row. `previous` defines the last non-null value before it.
    The input is read twice, first to sample the range boundaries, so expensive inputs should be materialized.
    """
    totals, previous = totals or {}, previous or {}
    partitioned_df = _range_partition(df, keys, order)
    carry_over_df = F.broadcast(
        _compute_carry_over(
            _get_boundary_rows(partitioned_df) if keys else partitioned_df,
            totals,
            previous,
        )
    )
    slice_window = Window.partitionBy("_slice", "_group").orderBy("_place")
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    # Keep one slice per task: hash partitioning would put several slices in the same partition.
    running_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in totals.items()}
        | {
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        }
    )
    return running_df.join(carry_over_df, ["_slice", "_group"], "left").select(
        *df.columns,
        *[
            F.expr(f"{name} + coalesce(_handed_{name}, 0)").alias(name)
            for name in totals
        ],
        *[F.coalesce(name, f"_handed_{name}").alias(name) for name in previous],
    )


def _range_partition(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Sort the rows, add `_group`, `_slice` and `_place`, and materialize so all readers see the same boundaries."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    group_key = F.struct(*keys) if keys else F.lit(0)
    return materialize(
        sorted_df.withColumns(
            {
                "_group": group_key,
                "_slice": F.spark_partition_id(),
                "_place": row_index_in_partition(),
            }
        )
    )


def _get_boundary_rows(partitioned_df: DataFrame) -> DataFrame:
    """Return all rows of the groups that appear first in a slice. Only these groups can span a slice boundary."""
    return partitioned_df.join(
        F.broadcast(partitioned_df.filter("_place = 0").select("_group")),
        "_group",
        "left_semi",
    )


def _compute_carry_over(
    boundary_df: DataFrame, totals: Mapping[str, Column], previous: Mapping[str, Column]
) -> DataFrame:
    """For each slice and group, aggregate the group's values over all preceding slices."""
    slice_aggregates = boundary_df.groupBy("_slice", "_group").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            F.max_by(value, F.when(value.isNotNull(), F.col("_place"))).alias(name)
            for name, value in previous.items()
        ],
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_aggregates.select(
        "_slice",
        "_group",
        *[
            F.sum(name).over(preceding_window).alias(f"_handed_{name}")
            for name in totals
        ],
        *[
            F.last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_handed_{name}")
            for name in previous
        ],
    )


def top_n_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first `n` rows in the given order. A sorted limit ends in one task, so a large `n` uses ranking."""
    if n <= get_size_limit(df.sparkSession, "topRows"):
        return df.orderBy(*order).limit(n)
    return with_rank(df, order, "_rank").filter(F.col("_rank") <= n).drop("_rank")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`. Intended for small `n`.

    Spark plans a limit on a row number as WindowGroupLimit, which trims every group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `size` and the exact lower `median` of `value_col`, which must not contain nulls."""
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("weight"))
    )
    # Start each group's running total at minus half its row count; the median is the first value to bring it to >= 0.
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("weight").alias("rows"))
    offsets = group_sizes.withColumn("weight", F.expr("-((rows + 1) div 2)"))
    running_df = with_running_values(
        value_counts.unionByName(offsets, allowMissingColumns=True),
        keys,
        [F.asc_nulls_first(value_col)],
        totals={"balance": F.col("weight")},
        previous={"size": F.col("rows")},
    )
    return running_df.filter("balance >= 0 AND balance < weight").select(
        *keys, "size", F.col(value_col).alias("median")
    )
