"""Tests for near-duplicate grouping, checked against an all-pairs comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placewright.llm.lsh_forest import search_forest
from placewright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from placewright.llm.shingles import (
    minhashes,
    intersection_size,
    pairwise_intersection_sizes,
    shingle_sets,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_duplicate_groups(rows, shingle_size, min_jaccard_pct):
    shingles_by_row = [shingles(row[1], shingle_size) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingles_by_row), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= min_jaccard_pct * (len(a) + len(b) - overlap):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for row, row_shingles, members in zip(rows, shingles_by_row, groups):
        min_doc_id = min({rows[member][0] for member in members} - {None}, default=None)
        yield row[0], len(row_shingles), min_doc_id, row[0] == min_doc_id


def mutate_text(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_groups_match_reference_for_duplicates_chains_dense_clusters_and_edge_cases(
    spark,
):
    rng = random.Random(0)
    original = random_text(rng, 100)
    template = random_text(rng, 70)
    chain = [random_text(rng, 100)]
    for _ in range(15):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        *[original] * 50,
        # Copies with two edits match the original but rarely each other; copies with three rarely match anything.
        *[mutate_text(rng, original, num_edits) for num_edits in [2, 2, 2, 3] * 60],
        *[f"{template} {random_text(rng, 20)}" for _ in range(60)],
        *chain,
        *[
            numbered_words(0, 22),
            numbered_words(0, 19),
            numbered_words(100, 122),
            numbered_words(100, 118),
        ],
        *[
            "Two Words",
            "two\twords ",
            "words two",
            "École",
            "école",
            "",
            LONG_TEXT + " and more",
        ],
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(3, 0.85, leaf_size=2, block_size=40),
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        reference_duplicate_groups(rows, 3, 85)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    rows = [
        (None, text),
        (7, mutate_text(rng, text, 2)),
        (5, text),
        (5, text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    deduplicated_rows = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        [(5, text), (7, other_text), (8, None), (9, None)]
    )
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_lsh_forest_splits_only_dense_regions(spark):
    def encode_path(*digits):
        return int.from_bytes(bytes(digits).ljust(8, b"\0"))

    sparse_nodes = [(node_id, [1], [encode_path(node_id)]) for node_id in (1, 2, 3)]
    dense_nodes = [
        (10 * first + second, [2], [encode_path(9, first, second)])
        for first in (1, 2)
        for second in (1, 2, 3)
    ]
    nodes_df = spark.createDataFrame(
        [(0, [0], [0]), *sparse_nodes, *dense_nodes, (99, [3], [0])],
        ["node", "regions", "paths"],
    )
    candidates_df, unresolved_df = search_forest(nodes_df, leaf_size=3)
    leaf_pairs = {
        pair
        for leaf in [(1, 2, 3), (11, 12, 13), (21, 22, 23)]
        for pair in combinations(leaf, 2)
    }
    assert set(map(tuple, candidates_df.collect())) == leaf_pairs | {(13, 21)}
    assert {row.region for row in unresolved_df.collect()} == {0, 2, 3}


def test_minhash_agreement_approximates_jaccard_similarity():
    sets = shingle_sets(
        pa.array([numbered_words(0, 9000), numbered_words(3000, 12_000), "", "other"]),
        1,
    )
    signatures = minhashes(sets, 2000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.5, abs=0.04)
    assert pairwise_intersection_sizes(sets[:2], sets).tolist() == [
        [intersection_size(left, right) for right in sets] for left in sets[:2]
    ]
