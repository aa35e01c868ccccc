"""Near-duplicate vector detection with random-hyperplane LSH (Charikar, 2002).

Each hash table buckets vectors by their signs against a few random hyperplanes. Candidate pairs are
verified by exact cosine similarity in the first table where they collide, and matches are grouped
into connected components. The number of hyperplanes grows with the row count to keep buckets small,
and the number of hash tables grows to keep recall constant.

By the triangle inequality, vectors within half the threshold angle of a common centre all match
each other, so a large group of duplicates needs no pairwise comparisons within the group.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.links import (
    NO_CLIQUE,
    find_dense_groups,
    assign_components,
    tally_cliques,
    tally_links,
)
from monthfold.llm.tasks import checkpoint_to_storage, ship_package, to_struct_array
from monthfold.llm.words import arrow_to_numpy

_BUCKET_ROWS = 256
_TABLES_PER_PASS = 4
_CENTRE_SAMPLE_SIZE = 2000
_ROWS_PER_BATCH = 1024


def choose_lsh_params(n_rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return the hyperplanes per table and the table count needed for `recall` at `threshold`."""
    n_planes = min(32, max(4, math.ceil(math.log2(max(n_rows, 1) / _BUCKET_ROWS))))
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** n_planes
    return n_planes, math.ceil(math.log(1 - recall) / math.log(miss_probability))


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    A pair whose `embedding` cosine similarity equals `threshold` is found with probability
    `recall`, and more similar pairs with higher probability; pairs below it never match. Vectors
    that are null, empty or zero, or contain a null or non-finite component, match nothing, and
    vectors of different dimensions never match each other. Repeated rows match like any other
    duplicates. Rows with a null id are never marked `kept`, and other columns are ignored. Empty
    input returns no rows.
    """
    if not (0.5 <= threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0.5 to below 1, and the recall within 0 and 1"
        )
    ship_package(vectors.sparkSession)
    n_rows = vectors.count()
    n_planes, n_tables = choose_lsh_params(n_rows, threshold, recall)
    centres = vectors.sparkSession.sparkContext.broadcast(
        _find_dense_centres(vectors, n_rows, threshold)
    )
    # The epsilon absorbs rounding error, so any two clique members also pass the exact cosine check.
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def hash_batch(embeddings: pa.Array) -> pa.Array:
        bucket_ids = np.zeros((len(embeddings), n_tables), np.int64)
        clique_ids = np.full(len(embeddings), NO_CLIQUE, np.int32)
        for indices, unit_vecs in _unit_vectors(embeddings):
            dim = unit_vecs.shape[1]
            normals = np.random.default_rng(seed).standard_normal(
                (dim, n_tables * n_planes)
            )
            signs = (unit_vecs @ normals > 0).reshape(
                len(unit_vecs), n_tables, n_planes
            )
            bucket_ids[indices] = signs @ (1 << np.arange(n_planes)) + (
                dim * n_tables + np.arange(n_tables) << n_planes
            )
            if dim in centres.value:
                is_near_centre = unit_vecs @ centres.value[dim].T >= clique_threshold
                centre_ids = dim * _CENTRE_SAMPLE_SIZE + is_near_centre.argmax(axis=1)
                clique_ids[indices] = np.where(
                    is_near_centre.any(axis=1), centre_ids, NO_CLIQUE
                )
        is_valid = bucket_ids[:, 0] != 0
        bucket_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *is_valid * n_tables]), bucket_ids[is_valid].ravel()
        )
        return to_struct_array(cells=bucket_lists, clique=clique_ids)

    @F.arrow_udf("cells array<bigint>, clique int")
    def hash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield hash_batch(batch[start : start + _ROWS_PER_BATCH])

    def verify_pairs(
        tile: pa.RecordBatch, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        [(_, unit_vecs)] = _unit_vectors(tile["embedding"])
        a, b = np.nonzero(candidate_mask & (unit_vecs @ unit_vecs.T >= threshold))
        for prev_bucket_ids in (
            arrow_to_numpy(tile["earlier"].flatten()).reshape(len(tile), -1).T
        ):
            is_new_pair = prev_bucket_ids[a] != prev_bucket_ids[b]
            a, b = a[is_new_pair], b[is_new_pair]
        return a, b

    with_hashes = vectors.select(
        "vec_id", "embedding", hash_udf("embedding").alias("hashes")
    )
    node_cols = {"node": F.monotonically_increasing_id(), "weight": F.lit(1)}
    nodes = checkpoint_to_storage(
        with_hashes.select("vec_id", "embedding", "hashes.*").withColumns(node_cols)
    )

    def search_tables(first_table: int) -> DataFrame:
        exploded_buckets = F.posexplode(
            F.slice("cells", first_table + 1, _TABLES_PER_PASS)
        )
        buckets = nodes.select("*", exploded_buckets.alias("table", "cell")).select(
            *("cell", "node", "weight", "clique", "embedding"),
            F.slice("cells", 1, first_table + F.col("table")).alias("earlier"),
        )
        return checkpoint_to_storage(
            tally_links(buckets, F.lit(1 / block_rows), verify_pairs)
        )

    clique_links = tally_cliques(nodes)
    links = reduce(
        DataFrame.unionByName,
        map(search_tables, range(0, n_tables, _TABLES_PER_PASS)),
        clique_links,
    )

    with_components = nodes.join(
        assign_components(nodes, "vec_id", links), "node", "left"
    )
    component_id = F.coalesce("component_id", "vec_id").cast("bigint")
    return with_components.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension, yielding their row indices and L2-normalised matrix."""
    dims = arrow_to_numpy(pc.list_value_length(embeddings).fill_null(0))
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        flat = embeddings.take(indices).flatten().cast(pa.float64(), safe=False)
        matrix = arrow_to_numpy(flat).reshape(-1, dim)
        max_abs = np.abs(matrix).max(axis=1)
        if (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
            scaled = matrix[is_valid] / max_abs[is_valid, None]
            yield indices[is_valid], scaled / np.linalg.norm(
                scaled, axis=1, keepdims=True
            )


def _find_dense_centres(
    vectors: DataFrame, n_rows: int, threshold: float
) -> dict[int, np.ndarray]:
    """Return the centres of duplicate groups large enough to appear in a sample, by dimension."""
    is_sampled = (
        F.pmod(F.xxhash64("vec_id"), max(1, math.ceil(n_rows / _CENTRE_SAMPLE_SIZE)))
        == 0
    )
    sample = (
        vectors.filter(is_sampled)
        .orderBy("vec_id")
        .limit(2 * _CENTRE_SAMPLE_SIZE)
        .select("embedding")
    )
    centres = {}
    for _, unit_vecs in _unit_vectors(sample.toArrow()["embedding"].combine_chunks()):
        groups = find_dense_groups(unit_vecs @ unit_vecs.T >= threshold)
        if sums := [unit_vecs[group].sum(axis=0) for group in groups]:
            centres[unit_vecs.shape[1]] = sums / np.linalg.norm(
                sums, axis=1, keepdims=True
            )
    return centres
