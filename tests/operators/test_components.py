import random
from collections import defaultdict
from itertools import pairwise

import pytest

from monthfold.operators.components import connected_components
from tests.support import create_df


def reference_components(edges):
    components = []
    for edge in ({a, b} for a, b in edges if a != b and None not in (a, b)):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


def compute_components(spark, edges, dtype="int"):
    components = defaultdict(list)
    for row in connected_components(
        create_df(spark, f"a {dtype}, b {dtype}", edges)
    ).collect():
        components[row.component].append(row.node)
    assert all(
        label in nodes and len(set(nodes)) == len(nodes)
        for label, nodes in components.items()
    )
    return set(map(frozenset, components.values()))


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_matches_reference_for_chain_star_and_random_edges(
    spark, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    rng = random.Random(2)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1000, 1000 + n) for n in range(100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)
    ]
    edges = chain + star + random_edges + random_edges[:10]
    assert compute_components(spark, edges) == reference_components(edges)


def test_string_nodes_with_shuffle_joins_and_high_degree_node(spark, as_if_large):
    edges = [("hub", name) for name in ("", " ", "é", "é", "🙂")]
    edges += [("x", "y"), ("y", "x"), ("z", "z"), ("x", None)]
    assert compute_components(spark, edges, "string") == reference_components(edges)


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, []) == set()
