"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket in each of several tables. A query probes its closest buckets, scores their
vectors exactly, and keeps the top k. The number of probes required depends on the data, so it is calibrated: a
bounded sample of queries is searched by brute force, and the smallest probe count that meets the target recall is
used. The sample also sets a minimum score below which candidates are pruned. Queries that end up with too few
neighbours are retried with more probes and no score threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewright.llm.batches import (
    run_indices_and_positions,
    register_pickle_by_value,
    with_batch_columns,
)
from placewright.llm.cross_polytope import HashTable
from placewright.operators.ordered import top_per_group
from placewright.operators.skew import narrow_to, salted_join
from placewright.progress import log_progress
from placewright.scratch import write_scratch_table

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 1 << 21
# The score threshold leaves every sampled query this many times the requested number of neighbours.
_MIN_SCORE_MARGIN = 2


@dataclass(frozen=True)
class SearchConfig:
    """Search targets and LSH index parameters."""

    neighbours: int = 20
    recall: float = 0.97  # Target recall on the sampled queries.
    sampled_queries: int = 200  # Maximum number of queries sampled for calibration.
    tables: int = 10
    bucket_rows: int = (
        256  # Maximum average vectors per bucket; determines the number of buckets per table.
    )
    block_rows: int = (
        1024  # Buckets with more vectors or queries than this are split into blocks.
    )


class _ProbeParams(NamedTuple):
    """The number of `probes` per table and the minimum score (`floor`), normalized by the query's L2 norm."""

    probes: int
    floor: float = -math.inf


def find_nearest_neighbours(
    vectors: DataFrame, is_query: Column, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return approximate nearest neighbours of each `is_query` row: `query_id`, `rank` (1-based), `vec_id`, `score`.

    The score is the inner product of the `embedding`s, summed left to right in double precision. Ties are broken by
    ascending `vec_id`. Every query gets the requested number of neighbours, excluding itself, or all other rows if
    there are fewer.

    Rows are dropped if their id is null, or their vector is null, zero, empty or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and empty input returns an empty result.
    """
    register_pickle_by_value()
    valid_df, valid_count = write_scratch_table(
        _select_valid_vectors(vectors, is_query)
    )
    queries = valid_df.filter("is_query").select("vec_id", "vector")
    # Ties are broken by id, so only the first k + 1 duplicates of a vector can be neighbours. Hashes sort faster.
    hashed = valid_df.withColumn("hash", F.xxhash64("vector"))
    candidates = top_per_group(
        hashed, ["hash", "vector"], ["vec_id"], config.neighbours + 1, "copy"
    )
    candidates, candidate_count = write_scratch_table(
        candidates.select("vec_id", "vector")
    )
    dimension = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
    bits = max(
        (dimension - 1).bit_length() + 1,
        (candidate_count // config.bucket_rows).bit_length(),
    )
    index = _LshIndex(
        candidates,
        [HashTable(dimension, bits, i) for i in range(config.tables)],
        dimension,
        config,
    )

    params = index.reach_needed(queries, 1 << bits)
    k = min(config.neighbours, valid_count - 1)
    partial_results = []
    while True:
        neighbours, _ = write_scratch_table(index.nearest(queries, params))
        completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        queries, pending_count = write_scratch_table(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if not pending_count or k < 1:
            break
        partial_results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        params = _ProbeParams(min(8 * params.probes, 1 << bits))
    for partial_df in partial_results:
        neighbours = neighbours.union(partial_df)
    return neighbours


def _select_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        is_query.alias("is_query"),
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query")
    )


@dataclass(frozen=True)
class _LshIndex:
    """An LSH index over the vectors in `members` (vec_id, vector)."""

    members: DataFrame
    tables: list[HashTable]
    dimension: int
    search: SearchConfig

    def reach_needed(self, queries: DataFrame, num_buckets: int) -> _ProbeParams:
        """Calibrate the score threshold and the minimum probe count for the target recall on a query sample."""
        sample = (
            queries.orderBy(F.xxhash64("vec_id"))
            .limit(self.search.sampled_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        ground_truth = self._brute_force(
            sample, _MIN_SCORE_MARGIN * self.search.neighbours
        ).toArrow()
        if not len(ground_truth):
            return _ProbeParams(1)
        query_vecs = _to_matrix(sample["vector"], self.dimension)
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        min_score = float(
            (
                ground_truth["score"].to_numpy()
                / np.linalg.norm(query_vecs, axis=1)[query_idx]
            ).min()
        )
        is_top_k = ground_truth["rank"].to_numpy() <= self.search.neighbours
        ground_truth, query_idx = ground_truth.filter(is_top_k), query_idx[is_top_k]
        true_buckets = [
            table.buckets(_to_matrix(ground_truth["vector"], self.dimension))
            for table in self.tables
        ]
        required = np.full(len(ground_truth), num_buckets)
        probe_limit = 4
        while (required <= probe_limit).mean() < self.search.recall:
            probe_limit *= 8
            for table, buckets in zip(self.tables, true_buckets):
                for i, probed_buckets in enumerate(
                    table.probes(query_vecs, probe_limit)
                ):
                    neighbour_idx = np.flatnonzero(query_idx == i)
                    hit_idx, probe_idx = np.nonzero(
                        buckets[neighbour_idx, None] == probed_buckets
                    )
                    np.minimum.at(required, neighbour_idx[hit_idx], probe_idx + 1)
        probes = int(
            np.sort(required)[math.ceil(self.search.recall * len(required)) - 1]
        )
        log_progress(
            "nearest_neighbours",
            buckets=num_buckets,
            probes=probes,
            sampled_recall=(required <= probes).mean(),
        )
        return _ProbeParams(probes, min_score)

    def nearest(self, queries: DataFrame, params: _ProbeParams) -> DataFrame:
        """Return each query's top k candidates from the buckets it probes."""
        dimension = self.dimension
        k = self.search.neighbours
        index_df = self._held
        probe_df = self._in_buckets(queries, params.probes)
        loads = index_df.selectExpr("bucket", "1 AS held", "0 AS visits").union(
            probe_df.selectExpr("bucket", "0", "1")
        )
        blocks = [
            F.ceil(F.sum(side) / self.search.block_rows).alias(f"{side}_blocks")
            for side in ("held", "visits")
        ]
        probed, probed_count = write_scratch_table(
            loads.groupBy("bucket").agg(*blocks).filter("visits_blocks > 0")
        )
        index_df = narrow_to(index_df, probed, "bucket", probed_count, stored=False)
        skewed_buckets = probed.filter("held_blocks > 1 OR visits_blocks > 1")

        def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return salted_join(
                df, skewed_buckets, ["bucket"], "left", spread_by=["vec_id"]
            ).selectExpr(
                "bucket",
                f"pmod(xxhash64(vec_id), greatest({side}_blocks, 1)) AS {side}_block",
                f"explode(sequence(0L, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block",
                "vec_id",
                "vector",
            )

        group_keys = ["bucket", "held_block", "visits_block"]
        probe_df = assign_blocks(probe_df, "visits", "held")
        index_df = assign_blocks(index_df, "held", "visits")
        cogrouped = probe_df.groupBy(*group_keys).cogroup(index_df.groupBy(*group_keys))
        top_k = cogrouped.applyInArrow(
            lambda left, right: _exact_top_k(left, right, dimension, k, params.floor),
            _NEIGHBOUR_SCHEMA,
        )
        return _rank_neighbours(top_k, k)

    @cached_property
    def _held(self) -> DataFrame:
        return self._in_buckets(self.members, None)

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        """Return the exact top `k` neighbours, with their vectors, for a small sample of queries."""
        dimension = self.dimension

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_top_k(
                    sample, pa.table(batch), dimension, k
                ).to_batches()

        return self.members.join(
            F.broadcast(
                _rank_neighbours(self.members.mapInArrow(scan, _NEIGHBOUR_SCHEMA), k)
            ),
            "vec_id",
        )

    def _in_buckets(self, df: DataFrame, probes: int | None) -> DataFrame:
        """Return a row per vector and table with its `bucket`, or a row per probed bucket if `probes` is set."""
        tables, dimension = self.tables, self.dimension

        def hash_batch(batch: pa.Array) -> list[pa.Array]:
            vectors = _to_matrix(batch, dimension)
            table_buckets = [
                table.probes(vectors, probes) if probes else table.buckets(vectors)
                for table in tables
            ]
            buckets = np.column_stack(
                [
                    bucket_ids * len(tables) + i
                    for i, bucket_ids in enumerate(table_buckets)
                ]
            )
            return [
                pa.ListArray.from_arrays(
                    np.arange(len(vectors) + 1) * buckets.shape[1], buckets.ravel()
                )
            ]

        slice_size = (
            _MAX_BATCH_ELEMENTS * dimension // (8 * max(dimension, probes or 1)) + 1
        )
        bucketed_df = with_batch_columns(
            df, F.col("vector"), "buckets array<long>", lambda: hash_batch, slice_size
        )
        return write_scratch_table(bucketed_df)[0].select(
            "vec_id", "vector", F.explode("buckets").alias("bucket")
        )


def _rank_neighbours(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per query. Duplicates across tables share a rank, and top-k runs before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scored_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    if len(values) == matrix.size:
        return values.reshape(matrix.shape).astype(np.float64)
    matrix[run_indices_and_positions(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def _exact_top_k(
    queries: pa.Table,
    candidates: pa.Table,
    dimension: int,
    k: int,
    min_score: float = -math.inf,
) -> pa.Table:
    """Return each query's exact top `k` candidates, excluding itself and scores below `min_score` times its norm."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vecs = _to_matrix(queries["vector"], dimension)
    candidate_vecs = _to_matrix(candidates["vector"], dimension)
    results = [(query_ids[:0], candidate_ids[:0], np.empty(0))]
    batch_size = _MAX_BATCH_ELEMENTS // max(len(candidate_vecs), k * dimension) + 1
    for start in range(0, len(query_vecs) if len(candidate_vecs) else 0, batch_size):
        batch = query_vecs[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        # Matrix multiplication rounding varies by position, so use it only to shortlist candidates, with a tolerance.
        approx_scores = batch @ candidate_vecs.T
        kth = min(k, len(candidate_vecs) - 1)
        tolerance = 1e-12 * np.abs(batch).sum(axis=1) * np.abs(candidate_vecs).max()
        thresholds = min_score * np.linalg.norm(batch, axis=1)
        cutoff = (
            np.fmax(-np.partition(-approx_scores, kth, axis=1)[:, kth], thresholds)
            - tolerance
        )
        query_idx, candidate_idx = np.nonzero(
            ~(approx_scores < cutoff[:, None]) & (batch_ids[:, None] != candidate_ids)
        )
        scores = np.zeros(len(query_idx))
        for query_component, candidate_component in zip(
            batch.T.copy(), candidate_vecs.T.copy()
        ):
            scores += query_component[query_idx] * candidate_component[candidate_idx]
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        order = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        order = order[~(scores < thresholds[query_idx])[order]]
        results.append(
            (
                batch_ids[query_idx[order]],
                candidate_ids[candidate_idx[order]],
                scores[order],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
