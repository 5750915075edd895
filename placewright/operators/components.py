"""Connected components, and clustering of records linked by shared keys."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.operators.skew import salted_join
from placewright.scratch import materialize, materialize_with_count, write_scratch_table
from placewright.session import pickle_modules_by_value, get_size_limit


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), label each `node` that has a neighbour with the smallest node of its `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): every node merges into its neighbour with the lowest hash. On average, each iteration removes a constant
    fraction of the nodes regardless of topology, so even long chains need few iterations. Once the remaining edges
    fit in a single task, they are labelled in memory and the labels are propagated back through the contractions.
    """
    max_edges = get_size_limit(edges.sparkSession, "edgesPerTask")
    edges, n_edges = materialize_with_count(_deduplicate_edges(edges))
    contractions: list[DataFrame] = []
    while n_edges > max_edges:
        representatives, _ = write_scratch_table(
            _choose_representatives(edges, seed=len(contractions))
        )
        edges, n_edges = write_scratch_table(
            _deduplicate_edges(_contract(edges, representatives))
        )
        contractions.append(representatives)
    labels = materialize(_label_small_graph(edges))
    if not contractions:
        return labels
    for representatives in reversed(contractions):
        propagated = salted_join(
            representatives,
            labels.toDF("leader", "component"),
            ["leader"],
            "left",
            spread_by=["node"],
        )
        labels, _ = write_scratch_table(
            propagated.selectExpr("node", "coalesce(component, leader) AS component")
        )
    components = assign_cluster_ids(
        labels.toDF("node", "cluster"), "node", name="component", size="size"
    )
    return materialize(components.drop("size"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    edge_representatives = edges.withColumn(
        "leader", F.expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    )
    candidates = edge_representatives.selectExpr(
        "explode(array(a, b)) AS node", "leader"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    a_mapped = salted_join(
        edges, representatives.toDF("a", "leader_a"), ["a"], spread_by=["b"]
    )
    both_mapped = salted_join(
        a_mapped,
        representatives.toDF("b", "leader_b"),
        ["b"],
        spread_by=["a"],
        sample_from=edges,
    )
    return both_mapped.selectExpr("leader_a AS a", "leader_b AS b")


def smallest_connected(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given an in-memory array with one edge per row, return the nodes and the smallest node in each one's component."""
    node_indices, nodes = pd.factorize(edges.ravel(), sort=True)
    a = node_indices[0::2]
    b = node_indices[1::2]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _label_small_graph(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if edge_arrays := [batch.to_numpy() for batch in batches]:
            nodes, components = smallest_connected(np.concatenate(edge_arrays))
            yield pd.DataFrame({"node": nodes, "component": components})

    pickle_modules_by_value(smallest_connected)
    return edges.coalesce(1).mapInPandas(
        label_partition, edges.toDF("node", "component").schema
    )


def cluster_members(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Assign each member a `cluster` value shared by all members transitively connected through `link_col`.

    A null link connects nothing. Members that share a link are never joined pairwise: the graph's nodes are the
    links, and a member adds edges only if it has several, so a hot link key costs no more than any other.
    """
    deduplicated = materialize(memberships.select(member_col, link_col).distinct())
    min_links = materialize(
        deduplicated.groupBy(member_col).agg(F.min(link_col).alias("node"))
    )
    edges = salted_join(
        deduplicated, min_links, [member_col], spread_by=[link_col]
    ).selectExpr(f"{link_col} AS a", "node AS b")
    labelled = salted_join(
        min_links, connected_components(edges), ["node"], "left", spread_by=[member_col]
    )
    return labelled.selectExpr(
        member_col,
        f"struct(coalesce(component, node) AS link, if(node IS NULL, {member_col}, NULL) AS loner) AS cluster",
    )


def assign_cluster_ids(df: DataFrame, id_col: str, name: str, size: str) -> DataFrame:
    """Return each row's id, the smallest id in its `cluster` as `name`, and the cluster's `size`. Scans `df` three times."""
    clusters = df.groupBy("cluster").agg(
        F.min(id_col).alias(name), F.count("*").alias(size)
    )
    return salted_join(df, clusters, ["cluster"], spread_by=[id_col]).select(
        id_col, name, size
    )
