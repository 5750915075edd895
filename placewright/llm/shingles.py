"""Word shingle sets, their MinHash signatures, and their exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placewright.llm.batches import lengths_to_offsets, mix64

_CACHED_SHINGLES = 1 << 16
_SHINGLES_PER_PRODUCT = 4096
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `shingle_size`-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A shorter text yields one shingle, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    # Leading or trailing whitespace produces empty tokens, which are not words.
    is_word = pc.binary_length(words.dictionary).to_numpy().astype(bool)[words.indices]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ][is_word]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    # Zero-pad the end of every text so that a short text still fills one shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingle_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        shingle_hashes = (
            shingle_hashes ^ (shingle_hashes >> 32)
        ) * _HASH_MULTIPLIER + padded[i : i + len(shingle_hashes)]
    shingle_hashes, word_counts = mix64(shingle_hashes), np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _sorted_distinct(shingle_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def minhashes(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return a MinHash signature of `n_permutations` 32-bit values per set. An empty set gets all zeros."""
    rng = np.random.default_rng(0)
    multipliers = rng.integers(1 << 32, size=n_permutations, dtype=np.uint32) | 1
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    signatures = np.zeros((len(sets), n_permutations), np.uint32)
    # Process sets in batches that stay in the CPU cache while all permutations are applied.
    batch_ids = np.cumsum(sizes[non_empty]) // _CACHED_SHINGLES
    for batch_start, batch_end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(non_empty)]
    ):
        rows = non_empty[batch_start:batch_end]
        values, starts = (
            np.concatenate([sets[row] for row in rows]).astype(np.uint32),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        signatures[rows] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    return signatures


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the number of shingles that two sets share."""
    return len(np.intersect1d(left, right, assume_unique=True))


def pairwise_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the `intersection_size` of every (left, right) pair of sets by multiplying incidence matrices."""
    sets = left + right
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingle_ids, unique_shingles = pd.factorize(np.concatenate(sets))
    left_counts = np.bincount(
        shingle_ids[set_ids < len(left)], minlength=len(unique_shingles)
    )
    is_shared = (left_counts > 0) & (np.bincount(shingle_ids) > left_counts)
    set_ids = set_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    shared_counts = np.zeros((len(left), len(right)), np.int64)
    block_ids, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    for entries in pd.Series(block_ids).groupby(block_ids).indices.values():
        incidence = np.zeros((len(sets), columns[entries].max() + 1), np.float32)
        incidence[set_ids[entries], columns[entries]] = 1
        shared_counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return shared_counts


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
