"""Exact Jaccard self-join on word shingles, using the grouped prefix filter of Bouros et al.

With shingles sorted by ascending document frequency, two similar documents must share a shingle in
their prefixes. Documents with the same prefix and set size form a group. Candidate pairs are
filtered at group level, and only the members of the remaining pairs are verified on their full sets.

Shingles unique to one document cannot match, so only their count is stored (`private`). Documents
whose prefix contains only unique shingles are pruned before the join. Documents that differ only in
which unique shingles they contain are equally similar to every other document, so they are
collapsed into one weighted node, keyed by `twin`. Any number of exact duplicates becomes one node.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.llm.gram_counts import (
    lookup_ngram_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from monthfold.llm.links import (
    NO_CLIQUE,
    find_dense_groups,
    assign_components,
    tally_cliques,
    tally_connections,
    tally_links,
)
from monthfold.llm.tasks import make_sliced_udf, checkpoint_to_storage, to_struct_array
from monthfold.llm.words import (
    Words,
    runs_to_binary,
    distinct,
    arrow_to_numpy,
    positions_in_runs,
    binary_to_runs,
)
from monthfold.operators.skew import join_skewed

_SHINGLES_PER_BLOCK = 500_000
_CENTRE_SAMPLE_SIZE = 1000
_BITSET_WORDS_PER_BATCH = 1_000_000
_SETS_SCHEMA = (
    "doc_id bigint, size bigint, private bigint, prefix array<bigint>, shared binary"
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    percent: int = 75,
    block_rows: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and optionally `n_links` for each input row.

    Counting links is quadratic in the size of a cluster of loosely similar documents. Disabling
    `count_links` gives the same components but skips already connected pairs, making it linear.

    Two rows are linked if their ASCII-lowercased shingle sets have a Jaccard similarity of at least
    `percent`. `component_id` is the smallest id in the connected component, ignoring null ids. A
    text shorter than `shingle_size` words has one shingle; a text that is null or has no words has
    no shingles and no links. Duplicate rows are linked like any other copies, and extra columns are
    ignored. Shingles are compared by 64-bit hash. Texts are never truncated, and empty input
    returns no rows.
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    shingle_sets = _build_shingle_sets(documents, shingle_size, percent)
    collapsed = (
        shingle_sets.where(F.col("twin").isNotNull())
        .groupBy("twin", "size", "private")
        .agg(
            F.count("*").alias("weight"),
            F.min("doc_id").alias("first_id"),
            *(F.any_value(name).alias(name) for name in ("prefix", "shared")),
        )
    )
    id_columns = {
        "node": F.monotonically_increasing_id(),
        "group": F.xxhash64("size", "prefix"),
    }
    shingle_load = F.least(F.lit(1.0), F.col("size") / _SHINGLES_PER_BLOCK)
    load = F.greatest(F.lit(1 / block_rows), shingle_load)
    clique = _assign_clique(shingle_sets, percent) if count_links else F.lit(NO_CLIQUE)
    nodes = checkpoint_to_storage(
        collapsed.withColumns(id_columns | {"clique": clique})
    )

    members = join_skewed(nodes, _assign_candidate_cells(nodes, percent), ["group"])
    candidates = members.select(
        "*", F.posexplode("cells").alias("place", "cell")
    ).select(
        *("cell", "node", "weight", "clique", "group", "size", "prefix", "shared"),
        F.slice("cells", 1, F.col("place")).alias("earlier"),
    )
    verify = partial(_verify, percent=percent)
    if count_links:
        tallies = checkpoint_to_storage(
            tally_links(candidates, load, verify).unionByName(tally_cliques(nodes))
        )
    else:
        tallies = checkpoint_to_storage(tally_connections(candidates, load, verify))

    members_match = _meets_jaccard_threshold(
        F.col("size") - F.col("private"), F.col("size"), F.col("size"), percent
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.when(
        members_match, F.col("weight") - 1
    ).otherwise(0)
    components = nodes.join(
        assign_components(nodes, "first_id", tallies), "node", "left"
    ).select(
        "twin",
        F.coalesce("component_id", "first_id").alias("component_id"),
        n_links.alias("n_links"),
    )
    doc_keys = shingle_sets.select("doc_id", F.col("size").alias("n_shingles"), "twin")
    linked_nodes = checkpoint_to_storage(components.where(F.col("n_links") > 0))
    joined = join_skewed(
        doc_keys.where(F.col("twin").isNotNull()), linked_nodes, ["twin"], "left"
    )
    return joined.unionByName(
        doc_keys.where(F.col("twin").isNull()), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each connected component, preserving its columns.

    A row with no links forms its own component. Rows with the same id are deduplicated by keeping
    the one whose text sorts first. Rows with a null id cannot be identified, so all are kept.
    """
    wrapped = documents.select("doc_id", "text", F.struct("*").alias("row"))
    docs_with_id = wrapped.where(F.col("doc_id").isNotNull())
    components = find_near_duplicates(
        docs_with_id, shingle_size, percent, count_links=False
    )
    id_stats = components.groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") == F.col("component_id")).alias("first"),
        F.count("*").alias("rows"),
    )
    ids_to_dedupe = checkpoint_to_storage(
        id_stats.where(~F.col("first") | (F.col("rows") > 1))
    )
    deduplicated = join_skewed(
        wrapped.drop("text"), ids_to_dedupe.select("doc_id"), ["doc_id"], "left_anti"
    )
    if not (repeated_ids := ids_to_dedupe.where("first").select("doc_id")).isEmpty():
        duplicates = join_skewed(docs_with_id, repeated_ids, ["doc_id"], "left_semi")
        first_row = F.min_by("row", F.struct("text")).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicates.groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")


def _meets_jaccard_threshold(common, size_a, size_b, percent: int):
    return 100 * common >= percent * (size_a + size_b - common)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def _extract_shingles(
    words: Words, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct hashes, and each occurrence's document and shingle index."""
    is_complete = words.places >= np.minimum(words.lengths, n)[words.owners] - 1
    hashes, shingle_idx = np.unique(
        words.gram_hashes(n)[is_complete], return_inverse=True
    )
    return hashes, words.owners[is_complete], shingle_idx


def _build_shingle_sets(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Compute each row's set `size` and, if it can match, its `shared` shingles and `twin` key."""

    def distinct_hashes_per_doc(words: Words) -> np.ndarray:
        hashes, doc_idx, shingle_idx = _extract_shingles(words, n)
        return hashes[distinct(shingle_idx << 32 | doc_idx) >> 32]

    def build_block_sets(
        doc_ids: pa.Array, words: Words, counts: list[np.ndarray]
    ) -> pa.Table:
        hashes, doc_idx, shingle_idx = _extract_shingles(words, n)
        frequency_order = np.argsort(counts[0], kind="stable")
        rank = np.empty_like(frequency_order)
        rank[frequency_order] = np.arange(len(rank))
        packed_pairs = distinct(doc_idx << 32 | rank[shingle_idx])
        doc_idx = packed_pairs >> 32
        shingle_idx = frequency_order[packed_pairs & 0xFFFFFFFF]

        is_shared = counts[0][shingle_idx] > 1
        size = np.bincount(doc_idx, minlength=len(doc_ids))
        n_private = np.bincount(doc_idx[~is_shared], minlength=len(doc_ids))
        prefix_length = size * (100 - percent) // 100 + 1
        can_link = (n_private < prefix_length) & (size > 0)
        keep_mask = is_shared & can_link[doc_idx]
        hashes = hashes.view(np.int64)
        in_prefix = keep_mask & (positions_in_runs(size) < prefix_length[doc_idx])
        offsets = np.cumsum([0, *can_link * (prefix_length - n_private)])
        return pa.table(
            {
                "doc_id": doc_ids,
                "size": size,
                "private": n_private,
                "prefix": pa.ListArray.from_arrays(
                    offsets, hashes[shingle_idx[in_prefix]]
                ),
                "shared": runs_to_binary(
                    hashes[shingle_idx[keep_mask]], can_link * (size - n_private)
                ),
            }
        )

    blocks = build_word_blocks(documents, _lower)
    shingle_sets = map_blocks_with_counts(
        blocks,
        [lookup_ngram_counts(blocks, distinct_hashes_per_doc)],
        build_block_sets,
        _SETS_SCHEMA,
    )
    fingerprint = F.unhex(F.concat(F.md5("shared"), F.lpad(F.hex("size"), 8, "0")))
    return checkpoint_to_storage(
        shingle_sets.withColumn("twin", F.when(F.size("prefix") > 0, fingerprint))
    )


def _assign_clique(shingle_sets: DataFrame, percent: int) -> Column:
    """Return each set's clique id, or NO_CLIQUE if it is not close enough to a cluster centre.

    If two sets are missing m and m' of a centre's c shingles and have e and e' extra ones, their
    intersection is at least c - m - m' and their union at most c + e + e'. Limiting each set to half
    of the slack allowed by the threshold guarantees that all pairs in a clique are linked.
    """
    centre_by_shingle = _centre_shingles(
        shingle_sets.where(F.col("twin").isNotNull()), percent
    )
    if centre_by_shingle.empty:
        return F.lit(NO_CLIQUE)
    centre_sizes = np.bincount(centre_by_shingle)
    centres_bc = shingle_sets.sparkSession.sparkContext.broadcast(centre_by_shingle)

    def find_nearest_centre(packed: pa.Array) -> pa.Array:
        shingles, lengths = binary_to_runs(packed, np.int64)
        lookup_idx = centres_bc.value.index.get_indexer(shingles)
        row_idx = np.repeat(np.arange(len(lengths)), lengths)[lookup_idx >= 0]
        overlap = np.zeros((len(lengths), len(centre_sizes)), np.int32)
        np.add.at(
            overlap,
            (row_idx, centres_bc.value.to_numpy()[lookup_idx[lookup_idx >= 0]]),
            1,
        )
        nearest = overlap.argmax(axis=1)
        return to_struct_array(
            number=nearest.astype(np.int32),
            size=centre_sizes[nearest],
            common=overlap.max(axis=1),
        )

    centre = make_sliced_udf(
        shingle_sets.sparkSession,
        find_nearest_centre,
        "number int, size bigint, common int",
    )("shared")
    n_missing = centre["size"] - centre["common"]
    n_extra = F.col("size") - centre["common"]
    in_clique = (
        2 * (100 * n_missing + percent * n_extra) <= (100 - percent) * centre["size"]
    )
    return F.when(in_clique, centre["number"]).otherwise(NO_CLIQUE)


def _centre_shingles(shingle_sets: DataFrame, percent: int) -> pd.Series:
    """Find dense groups in a bounded sample and map each group's majority shingles to its id."""
    cost = F.greatest(
        F.lit(1 / _CENTRE_SAMPLE_SIZE), F.col("size") / _SHINGLES_PER_BLOCK
    )
    sample_modulus = math.ceil(shingle_sets.agg(F.sum(cost)).first()[0] or 1)
    sample_df = shingle_sets.where(
        F.pmod(F.xxhash64("twin"), sample_modulus) == 0
    ).select("size", "shared")
    sample = sample_df.distinct().toArrow()
    size = arrow_to_numpy(sample["size"])
    shingles, lengths = binary_to_runs(sample["shared"].combine_chunks(), np.int64)
    a, b = np.triu_indices(len(size))
    adjacency = np.zeros((len(size), len(size)), bool)
    overlap = _intersection_sizes(shingles, lengths, a, b)
    adjacency[a, b] = adjacency[b, a] = _meets_jaccard_threshold(
        overlap, size[a], size[b], percent
    )
    centre_by_shingle = {}
    row_idx = np.repeat(np.arange(len(size)), lengths)
    for centre_id, group in enumerate(find_dense_groups(adjacency)):
        values, counts = np.unique(
            shingles[np.isin(row_idx, group)], return_counts=True
        )
        centre_by_shingle = (
            dict.fromkeys(values[2 * counts > len(group)].tolist(), centre_id)
            | centre_by_shingle
        )
    return pd.Series(centre_by_shingle, dtype=np.int64)


def _assign_candidate_cells(nodes: DataFrame, percent: int) -> DataFrame:
    """Return each group's sorted `cells`, the blocking keys that co-locate overlapping prefixes.

    A shingle's cell is the smallest id of a group with that shingle early in its prefix. Near
    duplicates share many shingles but few cells, so each set is replicated to a few cells instead
    of once per shingle.
    """
    groups = nodes.groupBy("group", "size", "prefix").agg(
        F.min("private").alias("private"), F.count("*").alias("members")
    )
    # The smaller of two similar sets must have a shared shingle within a shorter (indexing) prefix.
    in_index_prefix = (100 + percent) * (F.col("private") + F.col("pos")) <= (
        100 - percent
    ) * F.col("size")
    postings = checkpoint_to_storage(
        groups.select("*", F.posexplode("prefix").alias("pos", "shingle")).select(
            "shingle", "group", "members", in_index_prefix.alias("early")
        )
    )
    shingle_cells = postings.groupBy("shingle").agg(
        F.min(F.when(F.col("early"), F.col("group"))).alias("cell"),
        F.sum("members").alias("members"),
    )
    shingle_cells = checkpoint_to_storage(
        shingle_cells.where(F.col("cell").isNotNull() & (F.col("members") > 1)).drop(
            "members"
        )
    )
    joined = join_skewed(
        postings.select("shingle", "group"), shingle_cells, ["shingle"]
    )
    group_cells = joined.select("group", "cell").distinct()
    return checkpoint_to_storage(
        group_cells.groupBy("group").agg(
            F.sort_array(F.collect_list("cell")).alias("cells")
        )
    )


def _verify(
    tile: pa.RecordBatch, wanted: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Filter a tile's group pairs, then return the member pairs that meet the Jaccard threshold."""
    size, (shingles, n_shared) = arrow_to_numpy(tile["size"]), binary_to_runs(
        tile["shared"], np.int64
    )
    _, first_idx, group_idx = np.unique(
        arrow_to_numpy(tile["group"]), return_index=True, return_inverse=True
    )

    max_overlap = np.minimum.outer(n_shared[first_idx], n_shared[first_idx])
    g, h = np.nonzero(
        np.triu(
            _meets_jaccard_threshold(
                max_overlap, size[first_idx, None], size[first_idx], percent
            )
        )
    )
    # Skip group pairs that share an earlier cell, since they are compared there.
    for column, must_overlap in (("earlier", False), ("prefix", True)):
        lists = tile[column].take(first_idx)
        has_overlap = (
            _intersection_sizes(
                arrow_to_numpy(lists.flatten()),
                np.diff(arrow_to_numpy(lists.offsets)),
                g,
                h,
            )
            > 0
        )
        g = g[has_overlap == must_overlap]
        h = h[has_overlap == must_overlap]
    is_candidate = np.zeros((len(first_idx), len(first_idx)), bool)
    is_candidate[g, h] = is_candidate[h, g] = True

    a, b = np.nonzero(wanted & is_candidate[group_idx][:, group_idx])
    is_linked = _meets_jaccard_threshold(
        _intersection_sizes(shingles, n_shared, a, b), size[a], size[b], percent
    )
    return a[is_linked], b[is_linked]


def _intersection_sizes(
    values: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the intersection size of sets `a[i]` and `b[i]`, stored as consecutive runs of `values`."""
    result = np.zeros(len(a), np.int64)
    if not len(a) or not len(values):
        return result
    _, value_idx, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[value_idx] > 1
    bit_positions = np.cumsum(counts > 1)
    row_idx = np.repeat(np.arange(len(lengths)), lengths)[is_shared]
    bit_idx = bit_positions[value_idx[is_shared]]
    bitsets = np.zeros((len(lengths), bit_positions[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row_idx * bitsets.shape[1] + bit_idx // 64,
        1 << (bit_idx % 64).astype(np.uint64),
    )
    batch_size = max(1, _BITSET_WORDS_PER_BATCH // bitsets.shape[1])
    for batch in map(
        slice,
        range(0, len(a), batch_size),
        range(batch_size, len(a) + batch_size, batch_size),
    ):
        result[batch] = np.bitwise_count(bitsets[a[batch]] & bitsets[b[batch]]).sum(
            axis=1
        )
    # The bitsets omit values unique to one set, so use the full set size for self-pairs.
    return np.where(a == b, lengths[a], result)
