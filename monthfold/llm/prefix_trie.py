"""Build a trie of shared conversation prefixes and compute the tokens saved by prefix caching.

A conversation may be a fork: the head of a base conversation followed by its own suffix. Forks are
never materialized. Turns are stored once, and each prefix is represented by a fingerprint (the
product of its head and suffix fingerprints) and a reference to its last stored turn.

Prefixes with the same fingerprint form a node. If they end in different stored turns, those turns
are fetched and compared. Fingerprints are cancellative, so equal last turns imply that the parents
also share a node and, by induction, that the full prefixes are equal. A hash collision triggers a
retry with wider fingerprints, so the trie is exact.

There is no level-by-level traversal. Each node is owned by its member with the smallest id. Each
conversation computes running totals over the nodes it owns, from its last turn to the root, and
each node sums those totals over its members.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import null_to_zero
from monthfold.llm.fingerprints import FingerprintMonoid
from monthfold.llm.tasks import checkpoint_to_storage, sanitize_text
from monthfold.llm.words import WORD_PATTERN
from monthfold.operators.keyed import prefilter_by_keys
from monthfold.operators.ordered import (
    lead_value,
    previous,
    add_window_aggregates,
    total,
)
from monthfold.operators.skew import join_skewed

NODE_KEY = ["conv_id", "depth"]
_CONVERSATION = ["conv_id"]
_NODE = ["owner", "depth"]


class Trie(NamedTuple):
    """Three tables that identify a node by `conv_id` (its smallest member id) and `depth`.

    - `nodes` has `parent_conv_id` (null for the root), `n_convs` (conversations with this prefix),
      `n_children`, `n_leaves` (leaves in the subtree) and `saved_tokens` (the last turn's word
      count times `n_convs - 1`, summed over the subtree).
    - `last_turns` has the `role` and `text` that each non-root node appends to its parent.
    - `endings` maps each conversation (`member_id`) to its terminal node, with `n_ends`, the number
      of conversations that end there.
    """

    nodes: DataFrame
    last_turns: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    *,
    fingerprints: FingerprintMonoid = FingerprintMonoid(),
) -> Trie:
    """Build a trie with one node per distinct conversation prefix, including the empty prefix.

    `turns` has `conv_id`, `turn`, `role` and `text`. Each row of `forks` replaces the first
    `head_turns` turns of `conv_id` with the same number of original turns from `base_id`. A shorter
    base contributes all its turns, and a missing base contributes none.

    A null role or text is treated as empty. A null `turn` sorts first, and ties are broken by role
    and text. Duplicate rows count as separate turns, and rows with a null `conv_id` are dropped. If
    a conversation has several fork rows, the first in sort order is used. Texts are compared in full
    regardless of length, other columns are ignored, and empty input produces no rows.
    """
    stored = checkpoint_to_storage(
        turns.filter(F.isnotnull("conv_id")).select(
            F.monotonically_increasing_id().alias("reference"),
            F.col("conv_id").cast("bigint"),
            # Wrap `turn` in a struct to make it a null-safe join key.
            F.struct("turn").alias("slot"),
            *(sanitize_text(name).alias(name) for name in ("role", "text")),
        )
    )
    summaries = _summarize_conversations(stored, forks)
    while True:
        prefixes = _build_prefixes(
            _assign_turn_positions(stored, fingerprints), summaries, fingerprints
        )
        members = _assign_nodes(prefixes)
        if _last_turns_agree(members, stored):
            break
        fingerprints = replace(fingerprints, lanes=2 * fingerprints.lanes)

    # A stored turn is the last turn of at most two nodes: one in a head and one in a suffix.
    owner_rows = members.filter(F.col("owner") == F.col("conv_id")).select(
        *_NODE, "reference"
    )
    tables = (
        _aggregate_subtrees(members),
        owner_rows.join(stored.select("reference", "role", "text"), "reference").drop(
            "reference"
        ),
        members.filter("ends").select(
            *_NODE, F.col("conv_id").alias("member_id"), "n_ends"
        ),
    )
    return Trie(*(table.withColumnRenamed("owner", "conv_id") for table in tables))


def with_end_digests(trie: Trie, ids_at_a_time: int = 512) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending at each."""
    nodes = trie.nodes.join(_end_digests(trie.endings, ids_at_a_time), NODE_KEY, "left")
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def _summarize_conversations(stored: DataFrame, forks: DataFrame | None) -> DataFrame:
    """Count each conversation's replaced (`skipped`), inherited (`borrowed`) and total (`length`) turns."""
    turn_counts = stored.groupBy("conv_id").agg(F.count("*").alias("own"))
    if forks is None:
        forks = turn_counts.limit(0).selectExpr(
            "conv_id", "conv_id AS base_id", "0 AS head_turns"
        )
    fork = F.struct(
        *(F.col(name).cast("bigint").alias(name) for name in ("base_id", "head_turns"))
    )
    deduped_forks = (
        forks.groupBy("conv_id")
        .agg(F.min(fork).alias("fork"))
        .select("conv_id", "fork.*")
    )
    skipped = F.greatest("head_turns", F.lit(0))
    base_counts = turn_counts.toDF("base_id", "available")
    heads = join_skewed(
        deduped_forks, base_counts, ["base_id"], "left", keys_like=forks
    ).select(
        "conv_id",
        "base_id",
        skipped.alias("skipped"),
        F.least(skipped, null_to_zero("available")).alias("borrowed"),
    )
    summaries = turn_counts.join(heads, "conv_id", "left").fillna(
        0, ["skipped", "borrowed"]
    )
    suffix_len = F.greatest(F.col("own") - F.col("skipped"), F.lit(0))
    return checkpoint_to_storage(
        summaries.withColumn("length", F.col("borrowed") + suffix_len).drop("own")
    )


def _assign_turn_positions(
    stored: DataFrame, fingerprints: FingerprintMonoid
) -> DataFrame:
    """Assign each turn a 1-based `position` and drop its text. Only tied turns are sorted by text."""
    slot_key = ["conv_id", "slot"]
    tied_slots = checkpoint_to_storage(
        stored.groupBy(slot_key).count().filter(F.col("count") > 1)
    )
    projected = join_skewed(stored, tied_slots, slot_key, "left").select(
        *slot_key,
        "reference",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
        fingerprints.of_item("role", "text").alias("item"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words"),
    )
    order_by = ["slot", "tie", "reference"]
    position = total(F.lit(1))
    numbered = add_window_aggregates(
        projected, _CONVERSATION, order_by, keys_like=stored, position=position
    )
    return checkpoint_to_storage(numbered.drop("slot", "tie"))


def _build_prefixes(
    turns: DataFrame, summaries: DataFrame, fingerprints: FingerprintMonoid
) -> DataFrame:
    """Return one row per conversation prefix, with its fingerprint, last turn and `ends` flag."""
    position = F.col("position")
    last_turn_cols = ["reference", "words"]
    products = fingerprints.running_products(
        join_skewed(turns, summaries.select("conv_id", "skipped"), _CONVERSATION),
        _CONVERSATION,
        ["position"],
        F.col("item"),
        keys_like=turns,
        head=position,
        suffix=position - F.col("skipped"),
    )
    products = checkpoint_to_storage(products.drop("item", "skipped"))

    base_prefixes = products.select(
        F.col("conv_id").alias("base_id"), "position", "head", *last_turn_cols
    )
    head_positions = F.explode(F.sequence(F.lit(1), "borrowed"))
    head_keys = summaries.filter(F.col("borrowed") > 0).withColumn(
        "position", head_positions
    )
    heads = checkpoint_to_storage(
        join_skewed(head_keys, base_prefixes, ["base_id", "position"])
    )

    full_heads = heads.filter(position == F.col("borrowed")).select("conv_id", "head")
    fork_points = checkpoint_to_storage(
        summaries.select("conv_id", "length").join(full_heads, "conv_id", "left")
    )
    suffixes = join_skewed(
        products.filter(F.isnotnull("suffix")).drop("head"), fork_points, _CONVERSATION
    )
    prefix_fingerprint = fingerprints.product(
        F.coalesce("head", fingerprints.identity()), F.col("suffix")
    )

    roots = summaries.select(
        "conv_id", "length", fingerprints.identity().alias("prefix")
    )
    prefixes = (
        suffixes.select(
            "conv_id", "length", prefix_fingerprint.alias("prefix"), *last_turn_cols
        )
        .union(heads.select("conv_id", "length", "head", *last_turn_cols))
        .unionByName(roots, allowMissingColumns=True)
    )
    is_terminal = F.col("prefix.length") == F.col("length")
    return checkpoint_to_storage(
        prefixes.withColumn("ends", is_terminal).drop("length")
    )


def _assign_nodes(prefixes: DataFrame) -> DataFrame:
    """Assign each prefix to a node, keyed by `owner` (the smallest member id) and `depth`."""
    node_stats = prefixes.groupBy("prefix").agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        (F.min("reference") != F.max("reference")).alias("unverified"),
    )
    singleton_stats = {
        "owner": F.col("conv_id"),
        "n_convs": F.lit(1),
        "n_ends": F.col("ends").cast("bigint"),
    }
    shared_nodes = checkpoint_to_storage(node_stats.filter(F.col("n_convs") > 1))
    return checkpoint_to_storage(
        join_skewed(prefixes, shared_nodes, ["prefix"], "left")
        .withColumns(
            {name: F.coalesce(name, value) for name, value in singleton_stats.items()}
        )
        .withColumn("depth", F.col("prefix.length"))
        .drop("prefix")
    )


def _last_turns_agree(members: DataFrame, stored: DataFrame) -> bool:
    """Return whether all last turns within each node are equal, ruling out hash collisions."""
    unverified = checkpoint_to_storage(
        members.filter("unverified").select(*_NODE, "reference").distinct()
    )
    if unverified.isEmpty():
        return True
    contents = stored.select("reference", F.struct("role", "text").alias("content"))
    last_turns = prefilter_by_keys(contents, unverified, ["reference"]).join(
        unverified, "reference"
    )
    has_mismatch = (F.min("content") != F.max("content")).alias("differ")
    return last_turns.groupBy(_NODE).agg(has_mismatch).filter("differ").isEmpty()


def _aggregate_subtrees(members: DataFrame) -> DataFrame:
    is_owner = (F.col("owner") == F.col("conv_id")).cast("bigint")
    is_leaf = (F.col("n_ends") == F.col("n_convs")).cast("bigint")
    running_totals = add_window_aggregates(
        members.withColumn("height", -F.col("depth")),
        _CONVERSATION,
        ["height"],
        parent_conv_id=lead_value(F.col("owner")),
        n_children=previous(is_owner),
        n_leaves=total(is_owner * is_leaf),
        saved_tokens=total(is_owner * (F.col("n_convs") - 1) * null_to_zero("words")),
    )
    return running_totals.groupBy(_NODE).agg(
        F.min("parent_conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        *(
            F.sum(null_to_zero(name)).alias(name)
            for name in ("n_children", "n_leaves", "saved_tokens")
        ),
    )


def _end_digests(endings: DataFrame, ids_at_a_time: int) -> DataFrame:
    """Compute `ends_sha256` for each node where a conversation ends.

    Partial SHA-256 digests cannot be merged, so long id lists are sorted and serialized in parallel
    into bounded chunks, which are then hashed sequentially.
    """

    # Nested so that it is pickled by value when sent to the executors.
    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(*batch.select([*NODE_KEY, "ids"]))
        )
        for node_key, node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            hasher = hashlib.sha256()
            for i, (*_, ids) in enumerate(node_chunks):
                hasher.update(b"," * (i > 0) + ids.as_py().encode())
            columns = [[part.as_py()] for part in node_key] + [[hasher.hexdigest()]]
            yield pa.record_batch(columns, [*NODE_KEY, "ends_sha256"])

    fits_one_chunk = F.col("n_ends") <= ids_at_a_time
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("member_id")).cast("array<string>"), ","
    )
    digests = (
        endings.filter(fits_one_chunk)
        .groupBy(NODE_KEY)
        .agg(F.sha2(ids_csv, 256).alias("ends_sha256"))
    )
    if (
        skewed_endings := endings.filter(~fits_one_chunk).select(*NODE_KEY, "member_id")
    ).isEmpty():
        return digests
    return digests.union(
        add_window_aggregates(
            skewed_endings, [], [*NODE_KEY, "member_id"], place=total(F.lit(1))
        )
        .groupBy(*NODE_KEY, F.expr(f"place div {ids_at_a_time}").alias("piece"))
        .agg(ids_csv.alias("ids"))
        .repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "piece")
        .mapInArrow(hash_chunks, "conv_id bigint, depth bigint, ends_sha256 string")
    )
