"""Tests for connected components, using graphs whose components are known by construction."""

import random
from itertools import pairwise

import pytest

from placewright.operators.components import (
    cluster_members,
    connected_components,
    assign_cluster_ids,
)
from tests.support import collect_by_key


@pytest.mark.parametrize("edges_per_task", [40, 100_000])
def test_finds_components_of_long_chains_and_star_graphs(
    spark, configure, edges_per_task
):
    configure({"spark.placewright.edgesPerTask": edges_per_task})
    nodes = random.Random(2).sample(range(10_000), 1_000)
    chain = nodes[:600]
    star = nodes[600:998]
    pair = nodes[998:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        tuple(pair),
        tuple(reversed(pair)),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_by_key(components_df, "component", "node") == {
        node: min(group) for group in (chain, star, pair) for node in group
    }


def test_clusters_members_by_shared_link_and_ignores_null_links(spark):
    memberships = [
        (1, "x"),
        (2, "x"),
        (2, "y"),
        (3, "y"),
        (3, None),
        (4, None),
        (5, None),
        (6, "z"),
        (6, "z"),
    ]
    clustered_df = cluster_members(
        spark.createDataFrame(memberships, "id long, link string"), "id", "link"
    )
    cluster_ids_df = assign_cluster_ids(clustered_df, "id", name="name", size="size")
    assert collect_by_key(cluster_ids_df, ["name", "size"], "id") == {
        1: (1, 3),
        2: (1, 3),
        3: (1, 3),
        4: (4, 1),
        5: (5, 1),
        6: (6, 1),
    }
