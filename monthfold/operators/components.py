"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration assigns random priorities to the nodes and merges every node into the
highest-priority node it is known to be connected to. On average this removes at least a quarter
of the non-isolated nodes, so the iteration count is logarithmic in graph size for any topology.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.skew import join_skewed
from monthfold.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    `edge_list` has two columns of the same type, the endpoints of an undirected edge.
    """
    edges = _normalize_edges(edge_list.toDF("a", "b"))
    contractions = []
    while True:
        contractions.append(_choose_leaders(edges, seed=len(contractions)))
        edges = _normalize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", contractions[-1], edges),
                "b",
                contractions[-1],
                edges,
            )
        )
        if edges.isEmpty():
            break
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(
            _replace_with_leaders(contraction, "leader", labels, contraction)
        )
    return labels.select("node", F.col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(pairs.toDF("a", "b").distinct())


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping = leaders.select("node", "leader").toDF(column, "_leader")
    joined = join_skewed(df, mapping, [column], "left", keys_like=keys_like)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Find the connected components within each Arrow batch, like a map-side combine."""
        for batch in batches:
            endpoints = pd.concat([batch["a"], batch["b"]], ignore_index=True)
            priorities = np.concatenate([batch["draw_a"], batch["draw_b"]])
            nodes = pd.DataFrame(
                {"node": endpoints, "draw": priorities}
            ).drop_duplicates("node")
            nodes = nodes.sort_values("draw", ignore_index=True)
            a, b = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            leaders = nodes.iloc[root].reset_index(drop=True)
            yield nodes.assign(leader=leaders["node"], draw=leaders["draw"])

    dtype = dict(edges.dtypes)["a"]
    hashed = edges.withColumns(
        {f"draw_{side}": F.xxhash64(side, F.lit(seed)) for side in "ab"}
    )
    candidates = hashed.mapInPandas(
        find_local_leaders, f"node {dtype}, draw bigint, leader {dtype}"
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))
    )
