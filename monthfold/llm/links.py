"""Build connected components of linked rows from candidate cells, without shuffling pairs.

A cell is a bucket of potentially similar rows. Oversized cells are split into blocks, and each pair
of blocks is compared in one tile, which bounds the rows per task without losing candidates. A tile
emits one row per linked node, with its link count and a leader that it is connected to.

Large groups of near-duplicates would still need a quadratic number of comparisons. Rows so close to
one centre that any two must link form a clique, whose internal links are counted directly and whose
members are compared only with non-members. Centres come from a sample and are only an optimisation:
a group without one is compared pairwise.

When only components are needed, not link counts, any connected group can serve as a clique.
Comparing each row of an oversized cell with a few pivots finds those groups in linear time.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.llm.tasks import checkpoint_to_storage, ship_package
from monthfold.llm.words import arrow_to_numpy
from monthfold.operators.components import connected_components
from monthfold.operators.ordered import add_row_numbers
from monthfold.operators.skew import join_skewed

NO_CLIQUE = -1

# Takes a tile and a mask of its candidate pairs, and returns the row indices of the linked pairs.
PairVerifier = Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]]

_TILE_KEY = ["cell", "low", "high"]
# A cell's pivots fill a quarter of a block; only groups of the minimum size or more become cliques.
_BLOCK_PER_PIVOTS, _SMALLEST_GROUP = 4, 16


def tally_links(df: DataFrame, load: Column, verify: PairVerifier) -> DataFrame:
    """Verify the candidate pairs in each `cell` and return `node`, `n_links` and `leader`.

    Each row is a `node` that represents `weight` original rows and fills the fraction `load` of a
    block. Pairs in the same `clique` are known to link and are counted by `tally_cliques` instead.
    """
    clique_loads = df.groupBy("cell", "clique").agg(F.sum(load).alias("load"))
    block_counts = F.map_from_entries(
        F.collect_list(F.struct("clique", F.ceil("load")))
    )
    cells = clique_loads.groupBy("cell").agg(
        F.sum("load").alias("load"), block_counts.alias("blocks")
    )
    oversized_cells = checkpoint_to_storage(
        cells.filter(F.col("load") > 2).drop("load")
    )

    def block_id(clique: Column, index: Column) -> Column:
        return F.shiftleft(clique.cast("bigint"), 32) + index

    def clique_block_ids(clique: Column, count: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count - 1), lambda index: block_id(clique, index)
        )

    clique = F.col("clique")
    row_block = block_id(clique, F.pmod(F.xxhash64("node"), F.col("blocks")[clique]))
    partner_cliques = F.map_filter(
        "blocks", lambda other, _: (other != clique) | (other == NO_CLIQUE)
    )
    partners = F.flatten(
        F.map_values(F.transform_values(partner_cliques, clique_block_ids))
    )
    replicated = (
        join_skewed(df, oversized_cells, ["cell"], "left")
        .select(
            *df.columns,
            row_block.alias("block"),
            F.explode_outer(partners).alias("partner"),
        )
        .fillna(0, ["block", "partner"])
    )
    return _tally_tiles(replicated, verify)


def tally_connections(df: DataFrame, load: Column, verify: PairVerifier) -> DataFrame:
    """Like `tally_links` for rows without cliques, but skip pairs that are already connected.

    The components are the same, but `n_links` only indicates whether a node has any links.
    """
    block_count = F.ceil(F.sum(load)).alias("blocks")
    oversized_cells = checkpoint_to_storage(
        df.groupBy("cell").agg(block_count).filter(F.col("blocks") > 2)
    )
    if oversized_cells.isEmpty():
        return tally_links(df, load, verify)

    # Block 0 holds the pivots and is compared with every other block.
    bucket = F.pmod(F.xxhash64("node"), F.col("blocks") * _BLOCK_PER_PIVOTS)
    block = (
        F.when(bucket == 0, 0).otherwise(1 + bucket % F.col("blocks")).alias("block")
    )
    partners = F.when(bucket == 0, F.sequence(F.lit(0), "blocks")).otherwise(
        F.array(F.lit(0))
    )
    members = join_skewed(df, oversized_cells, ["cell"])
    replicated = members.select(
        *df.columns, block, F.explode(partners).alias("partner")
    )
    pivot_tallies = checkpoint_to_storage(_tally_tiles(replicated, verify))

    components = connected_components(pivot_tallies.select("node", "leader"))
    large_components = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") >= _SMALLEST_GROUP)
    )
    clique_ids = add_row_numbers(large_components.select("component"), "clique")
    cliques = checkpoint_to_storage(
        join_skewed(components, clique_ids, ["component"]).drop("component")
    )
    with_cliques = join_skewed(df.drop("clique"), cliques, ["node"], "left")
    return pivot_tallies.union(
        tally_links(with_cliques.fillna(NO_CLIQUE, ["clique"]), load, verify)
    )


def tally_cliques(df: DataFrame) -> DataFrame:
    """Count each node's links within its `clique`. There is at most one clique per centre."""
    members = df.select("node", "weight", "clique").filter(F.col("clique") != NO_CLIQUE)
    leader = F.min("node").alias("leader")
    totals = members.groupBy("clique").agg(F.sum("weight").alias("all"), leader)
    n_links = (F.col("all") - F.col("weight")).alias("n_links")
    joined = members.join(F.broadcast(totals), "clique")
    return joined.select("node", n_links, "leader").filter(F.col("n_links") > 0)


def find_dense_groups(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield disjoint groups of four or more sample rows that link to a common centre row."""
    adjacency, degrees = adjacency.copy(), adjacency.sum(axis=1)
    while degrees.max(initial=0) >= 4:
        yield (group := np.flatnonzero(adjacency[degrees.argmax()]))
        degrees -= adjacency[:, group].sum(axis=1)
        degrees[group], adjacency[:, group] = 0, False


def assign_components(
    nodes: DataFrame, id_column: str, tallies: DataFrame
) -> DataFrame:
    """Return each linked `node` with `n_links` and `component_id`, its component's smallest id."""
    components = connected_components(tallies.select("node", "leader"))
    totals = tallies.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = checkpoint_to_storage(
        nodes.select("node", id_column).join(totals, "node").join(components, "node")
    )
    min_ids = checkpoint_to_storage(
        linked.groupBy("component").agg(F.min(id_column).alias("component_id"))
    )
    return join_skewed(linked, min_ids, ["component"]).select(
        "node", "n_links", "component_id"
    )


def _tally_tiles(df: DataFrame, verify: PairVerifier) -> DataFrame:
    """Repartition rows into one tile per cell and `block`/`partner` pair, and verify each tile."""
    ship_package(df.sparkSession)

    def tally_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tallies in batched(
            (_tally_tile(tile, verify) for tile in _iter_tiles(batches)), 256
        ):
            yield pa.record_batch([*np.hstack(tallies)], ["node", "n_links", "leader"])

    block_pair = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiled = (
        df.withColumns(block_pair)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    return tiled.mapInArrow(
        tally_partition, "node bigint, n_links bigint, leader bigint"
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_key_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([arrow_to_numpy(batch[name]) for name in _TILE_KEY])
            boundaries = (
                np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            ).tolist()
            for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
                yield keys[start].tolist(), batch[start:end]

    for _, runs in groupby(iter_key_runs(), lambda run: run[0]):
        yield pa.concat_batches([chunk for _, chunk in runs])


def _tally_tile(tile: pa.RecordBatch, verify: PairVerifier) -> np.ndarray:
    node, weight, block, clique = (
        arrow_to_numpy(tile[c]) for c in ("node", "weight", "block", "clique")
    )
    rank = block if tile["low"][0] != tile["high"][0] else np.arange(len(tile))
    candidate_mask = (rank[:, None] < rank) & (
        (clique[:, None] != clique) | (clique == NO_CLIQUE)
    )
    if not candidate_mask.any():
        return np.empty((3, 0), np.int64)
    a, b = verify(tile, candidate_mask)
    n_links = np.bincount(a, weight[b], len(tile)) + np.bincount(
        b, weight[a], len(tile)
    )

    root = np.arange(len(tile))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return np.vstack([node, n_links.astype(np.int64), node[root]])[:, n_links > 0]
