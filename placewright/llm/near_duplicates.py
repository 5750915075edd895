"""Near-duplicate detection: MinHash and an LSH forest generate candidate pairs, verified on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. The forest generates a bounded number of candidates per node. The top few for each node are verified first, which
   already connects most of any near-duplicate group, regardless of its size.
3. Only pairs in different components still need checking. Candidates from the forest are verified individually.
   Pairs it skipped, in regions too dense for one leaf, are compared exactly, block by block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewright.llm.batches import (
    iter_slices,
    temp_column_name,
    sanitized_text,
    with_batch_columns,
)
from placewright.llm.corpus import make_document_key
from placewright.llm.lsh_forest import (
    PATH_DIGITS,
    matching_digits_sql,
    labels,
    search_forest,
    trees_needed,
)
from placewright.llm.shingles import (
    intersection_size,
    pairwise_intersection_sizes,
    shingle_sets,
)
from placewright.operators.components import (
    cluster_members,
    connected_components,
    smallest_connected,
)
from placewright.operators.skew import narrow_to, salted_join
from placewright.scratch import write_scratch_table

_INITIAL_CANDIDATES = 2
_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, regions array<long>, paths array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8  # Minimum Jaccard similarity for a match.
    miss: float = (
        1e-5  # LSH false negative rate for a pair at the threshold; much lower above it.
    )
    leaf_size: int = 6  # Larger tree nodes are split on the next digit.
    block_size: int = (
        512  # Approximate documents per comparison block in dense regions; fewer for long documents.
    )

    def links(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic to avoid rounding."""
        min_jaccard = Fraction(self.threshold).limit_denominator()
        return (
            overlap * min_jaccard.denominator
            >= (left_size + right_size - overlap) * min_jaccard.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's smallest id) and `kept` (it has that id).

    Shingles cover the full text; see `shingle_sets`. The threshold is inclusive. Null texts and texts without words
    have an empty shingle set and never match. Each row is evaluated on its own text, so duplicate rows get identical
    results. Null ids sort last, so `component_id` is null only if the group has no other id. Other columns are
    ignored, and empty input gives empty output.
    """
    return _assign_groups(docs, config).selectExpr(
        "document.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "document.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the first row in each group from `find_near_duplicate_groups`, with all its columns."""
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    canonical_keys, _ = write_scratch_table(
        _assign_groups(docs, config).select(F.col("first").alias(key_col)).distinct()
    )
    keyed_docs = docs.withColumn(key_col, make_document_key("text"))
    numbered = keyed_docs.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.filter(F.col(row_num_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_num_col)
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `document` key, `n_shingles`, and the key of the `first` document in its group."""
    keyed_docs = docs.select(
        make_document_key("text").alias("document"), sanitized_text().alias("text")
    )
    signatures, _ = write_scratch_table(_compute_signatures(keyed_docs, config))
    # Rows with the same fingerprint have the same shingle count and LSH labels, so F.first is safe.
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("document").alias("document"),
            *[F.first(name).alias(name) for name in ("n_shingles", "regions", "paths")],
        )
    )
    nodes, _ = write_scratch_table(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    assignments = _with_component(
        nodes.select("node", "fingerprint", "document"),
        _find_components(keyed_docs, nodes, config),
    )
    assignments, _ = write_scratch_table(assignments)
    canonical_keys = assignments.groupBy("component").agg(
        F.min("document").alias("first")
    )
    canonical_lookup = salted_join(
        assignments, canonical_keys, ["component"], spread_by=["node"]
    ).select("fingerprint", "first")
    doc_fingerprints = signatures.select("document", "n_shingles", "fingerprint")
    grouped = salted_join(
        doc_fingerprints,
        canonical_lookup,
        ["fingerprint"],
        "left",
        spread_by=["document"],
    )
    return grouped.withColumn("first", F.coalesce("first", "document"))


def _compute_signatures(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_trees = trees_needed(config.threshold, config.miss)

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, config.shingle_words)
        sizes = map(len, sets)
        fingerprints = map(xxhash.xxh3_128_digest, sets)
        return [pa.array(sizes), pa.array(fingerprints), *labels(sets, num_trees)]

    return with_batch_columns(
        keyed_docs, F.col("text"), _SIGNATURE_SCHEMA, lambda: compute_batch
    ).drop("text")


def _find_components(
    keyed_docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` with at least one edge."""
    pairs, incomplete_regions = search_forest(nodes, config.leaf_size)
    candidates, _ = write_scratch_table(_rank_candidates(pairs, nodes, config))
    candidate_nodes = (
        candidates.selectExpr("explode(array(a, b)) AS node")
        .union(incomplete_regions.select("node"))
        .distinct()
    )
    texts = _materialize_texts(
        keyed_docs, nodes.join(candidate_nodes, "node", "left_semi")
    )

    initial_edges, _ = write_scratch_table(
        _verify_pairs(
            candidates.filter(F.col("choice") <= _INITIAL_CANDIDATES), texts, config
        )
    )
    components = connected_components(initial_edges)
    remaining = candidates.filter(F.col("choice") > _INITIAL_CANDIDATES)
    remaining = _with_component(
        _with_component(remaining, components, "a", "of_a"), components, "b", "of_b"
    ).filter("of_a <> of_b")
    dense_edges = _find_dense_region_edges(
        _with_component(incomplete_regions, components), texts, config
    )
    new_edges, edge_count = write_scratch_table(
        _verify_pairs(remaining, texts, config).union(dense_edges)
    )
    return (
        connected_components(components.toDF("a", "b").union(new_edges))
        if edge_count
        else components
    )


def _with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    return df.join(components.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _rank_candidates(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop pairs with too few matching digits and rank the rest per `b` as `choice`, most similar first."""
    num_digits = trees_needed(config.threshold, config.miss) * PATH_DIGITS
    # By Hoeffding's inequality, a true match falls below this cutoff with probability at most `config.miss` / 1000.
    min_matches = num_digits * config.threshold - math.sqrt(
        num_digits * math.log(1000 / config.miss) / 2
    )
    paths = nodes.select("node", "paths")
    with_paths = pairs.join(paths.toDF("a", "paths_a"), "a").join(
        paths.toDF("b", "paths_b"), "b"
    )
    scored = with_paths.selectExpr(
        "a",
        "b",
        f"explode(array({matching_digits_sql('paths_a', 'paths_b')})) AS equal",
    )
    rank_window = Window.partitionBy("b").orderBy(F.desc("equal"), "a")
    return scored.filter(F.col("equal") >= min_matches).select(
        "a", "b", F.row_number().over(rank_window).alias("choice")
    )


def _materialize_texts(keyed_docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Write the nodes' `text` and `n_shingles` to a scratch table, so fetching them scans the corpus only once."""
    node_keys, node_count = write_scratch_table(
        nodes.select("document", "node", "n_shingles")
    )
    matched_docs = narrow_to(
        keyed_docs, node_keys, "document", node_count, stored=False
    ).dropDuplicates(["document"])
    return write_scratch_table(
        matched_docs.join(node_keys, "document").drop("document")
    )[0]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs (a, b) whose full shingle sets meet the similarity threshold."""

    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_slices(column):
            yield from shingle_sets(chunk, config.shingle_words)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                iter_shingle_sets(batch["text_a"]), iter_shingle_sets(batch["text_b"])
            )
            sizes = np.array(
                [
                    (intersection_size(left, right), len(left), len(right))
                    for left, right in set_pairs
                ]
            )
            yield batch.select(["a", "b"]).filter(config.links(*sizes.T))

    texts = texts.select("node", "text")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(
        verify_batches, "a long, b long"
    )


def _find_dense_region_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges (a, b) between components, given the members (region, node, component) of incomplete regions."""
    members, _ = write_scratch_table(members)
    candidates, row_count = write_scratch_table(
        _filter_shared_across_components(members, "region")
    )
    if row_count:
        linkable_nodes = _filter_linkable_nodes(
            candidates.select("node", "component").distinct().join(texts, "node"),
            config,
        )
        candidates, row_count = write_scratch_table(
            candidates.join(linkable_nodes, "node", "left_semi")
        )
    if not row_count:
        return candidates.select("node", "component").limit(0)
    # A dense cluster has a region in every tree. Merge overlapping regions so that no pair is compared twice.
    clusters = cluster_members(
        candidates.selectExpr("node AS member", "region"), "member", "region"
    ).toDF("node", "cluster")
    clustered_nodes, _ = write_scratch_table(
        clusters.join(candidates.select("node", "component").distinct(), "node").join(
            texts, "node"
        )
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        sets = shingle_sets(block_pair["text"].combine_chunks(), config.shingle_words)
        block, sizes, component = (
            block_pair[name].to_numpy() for name in ("block", "n_shingles", "component")
        )
        left, right = (
            np.flatnonzero(block == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        overlap = pairwise_intersection_sizes(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        left_idx, right_idx = np.nonzero(
            config.links(overlap, sizes[left, None], sizes[right])
        )
        component_ids, root_ids = smallest_connected(
            np.column_stack([component[left[left_idx]], component[right[right_idx]]])
        )
        return pa.table({"a": root_ids, "b": component_ids}).filter(
            component_ids != root_ids
        )

    block_pairs = _assign_block_pairs(clustered_nodes, config.block_size).groupBy(
        "cluster", "low", "high"
    )
    return block_pairs.applyInArrow(compare_blocks, "a long, b long")


def _filter_shared_across_components(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` value occurs in more than one component."""
    shared_flags = df.groupBy(column).agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    return salted_join(
        df,
        shared_flags.filter("is_shared").select(column),
        [column],
        spread_by=["node"],
    )


def _filter_linkable_nodes(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `node` that shares enough shingles with other components to possibly meet the threshold.

    This prunes documents that only share a template or passage, with no false negatives or pairwise comparisons.
    """

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in shingle_sets(texts, config.shingle_words)
                ]
            )
        ]

    with_sets = with_batch_columns(
        members, F.col("text"), "shingle array<long>", lambda: compute_shingles
    ).drop("text")
    shingles = write_scratch_table(with_sets)[0].withColumn(
        "shingle", F.explode("shingle")
    )
    shared_counts = (
        _filter_shared_across_components(shingles, "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    return shared_counts.filter(
        F.col("count") >= F.floor(F.col("n_shingles") * config.threshold)
    ).select("node")


def _assign_block_pairs(clustered_nodes: DataFrame, block_size: int) -> DataFrame:
    """Hash each cluster's nodes into blocks and replicate them to every block pair (low, high) containing their block.

    The largest component gets dedicated blocks, which are numbered last and never compared with each other. The
    cost is therefore linear when all but a few nodes in a cluster are already connected.
    """
    clustered_nodes = clustered_nodes.withColumn(
        "load", F.greatest(F.lit(1), F.col("n_shingles") / 1000) / block_size
    )
    layouts = (
        clustered_nodes.groupBy("cluster", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("cluster")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("largest"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
            F.ceil(F.max("load")).alias("inner_blocks"),
        )
    )
    layouts, _ = write_scratch_table(layouts.filter("outer_blocks > 0"))
    inner_sql = "outer_blocks + pmod(xxhash64(node), inner_blocks)"
    outer_sql = "pmod(xxhash64(node), outer_blocks)"
    block_sql = f"if(component = largest, {inner_sql}, {outer_sql})"
    partners_sql = (
        "sequence(0L, outer_blocks - 1 + if(component = largest, 0, inner_blocks))"
    )
    replicated = salted_join(
        clustered_nodes, layouts, ["cluster"], spread_by=["node"]
    ).selectExpr(
        "cluster",
        "component",
        "n_shingles",
        "text",
        f"{block_sql} AS block",
        f"explode({partners_sql}) AS partner",
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
