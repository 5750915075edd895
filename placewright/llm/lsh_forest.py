"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005), with trees stored as sorted labels.

Each set has one label of MinHash digits per tree, and two sets match on a digit with probability equal to their
Jaccard similarity. Sorting makes labels with the longest common prefixes adjacent. The leading digits form the
*region* (the LSH bucket), and candidates must share a region. The remaining digits form the *path*, which is followed
only until a leaf is small enough, so dense regions are split finely and sparse ones are not split at all.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.llm.batches import mix64, register_pickle_by_value
from placewright.llm.shingles import minhashes
from placewright.scratch import write_scratch_table

REGION_DIGITS = 5
PATH_DIGITS = 8


def trees_needed(similarity: float, miss_rate: float) -> int:
    """Return the tree count at which two sets of this similarity share no region with probability <= `miss_rate`."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**REGION_DIGITS)))
    )


def labels(sets: list[np.ndarray], num_trees: int) -> list[pa.Array]:
    """Compute each set's `regions` (hashes of tree index and digits) and `paths` (one byte per digit), one per tree."""
    digits = (
        minhashes(sets, num_trees * (REGION_DIGITS + PATH_DIGITS))
        .reshape(len(sets), num_trees, -1)
        .astype(np.uint64)
    )
    regions = np.arange(num_trees, dtype=np.uint64) << 32
    for depth in range(REGION_DIGITS):
        regions = mix64(regions + digits[:, :, depth])
    paths = (
        mix64(digits[:, :, REGION_DIGITS:])
        .astype(np.uint8)
        .view(">i8")
        .astype(np.int64)
    )
    offsets = np.arange(len(sets) + 1) * num_trees
    return [
        pa.ListArray.from_arrays(offsets, values.view(np.int64).ravel())
        for values in (regions, paths)
    ]


def matching_digits_sql(left: str, right: str) -> str:
    """Build SQL that counts the matching digits in two path arrays, which estimates the sets' similarity."""
    match_count_sql = " + ".join(
        f"int(shiftright(x ^ y, {8 * depth}) & 255 = 0)" for depth in range(PATH_DIGITS)
    )
    return f"aggregate(zip_with({left}, {right}, (x, y) -> {match_count_sql}), 0, (total, some) -> total + some)"


def search_forest(nodes: DataFrame, leaf_size: int) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (a < b) and members (region, node) of incomplete regions for nodes (node, regions, paths).

    Nodes are paired if they share a leaf of at most `leaf_size` nodes or are adjacent in a sorted region, which
    bounds the candidates per node. A region is incomplete if it may contain two nodes that were not paired, because
    it was split into leaves or touches a batch boundary. Entries are range-partitioned evenly regardless of region
    boundaries, so a region does not have to fit in one task.
    """
    register_pickle_by_value()

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, path, node = (column.to_numpy() for column in batch.columns)
            left_idx, right_idx, is_incomplete = _find_candidate_pairs(
                _common_prefix_lengths(region, path), leaf_size
            )
            low = np.minimum(node[left_idx], node[right_idx])
            high = np.maximum(node[left_idx], node[right_idx])
            yield pa.record_batch(
                {"region": pa.nulls(len(low), pa.int64()), "a": low, "b": high}
            )
            members = node[is_incomplete]
            yield pa.record_batch(
                {"region": region[is_incomplete], "a": members, "b": members}
            )

    entries = nodes.select(
        F.inline(F.arrays_zip("regions", "paths")).alias("region", "path"), "node"
    )
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    results, _ = write_scratch_table(
        sorted_entries.mapInArrow(generate_candidates, "region long, a long, b long")
    )
    candidates = results.filter("region IS NULL").select("a", "b").distinct()
    return candidates, results.filter("region IS NOT NULL").selectExpr(
        "region", "a AS node"
    )


def _common_prefix_lengths(region: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Return the common path prefix length of each pair of adjacent entries, or -1 if their regions differ."""
    digit_matches = (path[1:] ^ path[:-1]).astype(">i8").view(np.uint8).reshape(
        -1, PATH_DIGITS
    ) == 0
    return np.where(
        region[1:] == region[:-1], np.cumprod(digit_matches, axis=1).sum(axis=1), -1
    )


def _find_candidate_pairs(
    prefix_lengths: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right indices of the candidate pairs, and a mask of entries in incomplete regions."""
    is_boundary = prefix_lengths < 0
    leaf_ids = np.append(0, np.cumsum(is_boundary))
    is_incomplete = (
        (np.bincount(leaf_ids)[leaf_ids] > leaf_size)
        | (leaf_ids == 0)
        | (leaf_ids == leaf_ids[-1])
    )
    for depth in range(PATH_DIGITS + 1):
        is_boundary |= (np.bincount(leaf_ids)[leaf_ids[1:]] > leaf_size) & (
            prefix_lengths <= depth
        )
        leaf_ids = np.append(0, np.cumsum(is_boundary))
    left_by_gap = {
        gap: np.flatnonzero(leaf_ids[gap:] == leaf_ids[:-gap])
        for gap in range(2, leaf_size)
    }
    left_by_gap[1] = np.flatnonzero(prefix_lengths >= 0)
    return (
        np.concatenate(list(left_by_gap.values())),
        np.concatenate([idx + gap for gap, idx in left_by_gap.items()]),
        is_incomplete,
    )
