"""Join document n-grams to their corpus-wide counts.

The corpus is stored once as blocks of hashed words. Each block is exploded into n-grams, which are
pre-aggregated and hash-partitioned into shards. Each shard sums its input to build its partition of
the count table and joins it to the n-grams of every block. The counts are then shuffled back to the
blocks.

Pre-aggregation emits each n-gram once per block, so no hot n-gram or document can overload a shard.
The data for each (block, shard) pair is shuffled as a single row of packed columns. When there are
so many shards that these rows would be nearly empty, a relay stage first merges rows across blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.tasks import (
    checkpoint_to_storage,
    ship_package,
    iter_slices,
    sanitize_text,
)
from monthfold.llm.words import Words, arrow_to_numpy
from monthfold.settings import SHUFFLE_PARTITIONS, Setting

# Approximate bytes of text per block. Bounds task memory and does not affect results.
BLOCK_BYTES = Setting("spark.monthfold.llm.blockBytes", 4 * 1024 * 1024)
# Above this many shards, n-grams are shuffled through a relay stage. Does not affect results.
DIRECT_SHARDS = Setting("spark.monthfold.llm.directShards", 20_000)

_GRAMS_PER_SHARD = 1_000_000
_GRAMS_SCHEMA = "shard int, block bigint, asks boolean, gaps binary, times binary"
_COUNTS_SCHEMA = "block bigint, shard int, counts binary"
_BLOCKS_SCHEMA = "doc_ids array<bigint>, n_words bigint, vocabulary binary, codes binary, lengths binary"


def build_word_blocks(
    documents: DataFrame, normalize_case: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Apply `normalize_case` to each text and checkpoint the hashed words as blocks."""
    ship_package(documents.sparkSession)
    block_bytes = BLOCK_BYTES.of(documents.sparkSession)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], block_bytes)
        ):
            words = Words.of(normalize_case(rows["text"])).hashed()
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "n_words": [len(words.codes)],
                    "vocabulary": [words.vocabulary.tobytes()],
                    "codes": [_compress_ints(words.codes)],
                    "lengths": [_compress_ints(words.lengths)],
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    blocks = texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    return checkpoint_to_storage(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def lookup_ngram_counts(
    blocks: DataFrame,
    extract_ngrams: Callable[[Words], np.ndarray],
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Count each block's distinct n-grams across all `blocks`, or across `corpus` if given.

    `extract_ngrams` returns a block's n-grams as 64-bit hashes, one per occurrence to count.
    """
    input_df = blocks.withColumns({"asks": F.lit(True), "adds": F.lit(corpus is None)})
    if corpus is not None:
        input_df = input_df.unionByName(
            corpus.withColumns({"asks": F.lit(False), "adds": F.lit(True)})
        )
    num_partitions = SHUFFLE_PARTITIONS.of(blocks.sparkSession)
    num_shards = num_partitions * max(
        1, math.ceil(total_words(input_df) / _GRAMS_PER_SHARD / num_partitions)
    )
    is_direct = num_shards <= DIRECT_SHARDS.of(blocks.sparkSession)
    num_ranges = num_shards if is_direct else math.ceil(math.sqrt(num_shards))

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            ngrams, counts = np.unique(
                extract_ngrams(_decode_block_words(block)), return_counts=True
            )
            if len(ngrams):
                counts *= block["adds"][0].as_py()
                yield _partition_grams(
                    ngrams, counts, num_ranges, block["block"][0], block["asks"][0]
                )

    ngrams_df = input_df.drop("doc_ids").mapInArrow(explode_ngrams, _GRAMS_SCHEMA)
    return (
        _join_in_shards(ngrams_df)
        if is_direct
        else _join_in_two_stages(ngrams_df, num_ranges)
    )


def map_blocks_with_counts(
    blocks: DataFrame,
    count_dfs: Sequence[DataFrame],
    func: Callable[[pa.Array, Words, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` with each block's document ids, its words, and one array per `count_dfs` entry.

    Each array holds the counts of the block's distinct n-grams, sorted by hash.
    """
    kinds = range(len(count_dfs))

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        chunks = [[np.empty(0, np.int64)] for _ in kinds]
        for kind, packed in zip(
            arrow_to_numpy(responses["kind"]), arrow_to_numpy(responses["counts"])
        ):
            chunks[kind].append(_decompress_ints(packed))
        return func(
            block["doc_ids"][0].values,
            _decode_block_words(block),
            [*map(np.concatenate, chunks)],
        )

    tagged_dfs = (count_dfs[kind].withColumn("kind", F.lit(kind)) for kind in kinds)
    responses_df = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _join_in_shards(ngrams_df: DataFrame) -> DataFrame:
    def count_and_join(rows: pa.Table) -> pa.Table:
        _, counts, indices_by_row = _aggregate_counts(rows)
        return _build_count_responses(rows, counts, indices_by_row)

    partitioned_df = ngrams_df.repartitionById(
        SHUFFLE_PARTITIONS.of(ngrams_df.sparkSession), "shard"
    )
    return checkpoint_to_storage(
        partitioned_df.groupBy("shard").applyInArrow(count_and_join, _COUNTS_SCHEMA)
    )


def _join_in_two_stages(ngrams_df: DataFrame, num_ranges: int) -> DataFrame:
    """Join via relays that merge block lookups and split each range into `num_ranges` shards."""

    def forward_requests(rows: pa.Table) -> pa.Table:
        ngrams, counts, _ = _aggregate_counts(rows)
        return pa.table(
            _partition_grams(
                ngrams, counts, num_ranges * num_ranges, rows["relay"][0], True
            )
        )

    def route_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        counts = np.concatenate(
            [
                *map(
                    _decompress_ints,
                    arrow_to_numpy(responses.sort_by("shard")["counts"]),
                )
            ]
        )
        return _build_count_responses(rows, counts, _aggregate_counts(rows)[2])

    relay_key = F.col("shard") * num_ranges + F.pmod(F.xxhash64("block"), num_ranges)
    relay_groups = checkpoint_to_storage(
        ngrams_df.withColumn("relay", relay_key)
    ).groupBy("relay")
    responses_df = _join_in_shards(
        relay_groups.applyInArrow(forward_requests, _GRAMS_SCHEMA)
    )
    return checkpoint_to_storage(
        relay_groups.cogroup(responses_df.groupBy("block")).applyInArrow(
            route_responses, _COUNTS_SCHEMA
        )
    )


def _partition_grams(
    ngrams: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    block_id: pa.Scalar,
    needs_counts: pa.Scalar | bool,
) -> pa.RecordBatch:
    """Pack sorted n-grams into one row per shard. Shards are hash ranges, so order is preserved."""
    shard_ids, offsets = np.unique((ngrams >> 32) * num_shards >> 32, return_index=True)
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "block": pa.repeat(block_id, len(shard_ids)),
            "asks": pa.repeat(needs_counts, len(shard_ids)),
            "gaps": [
                _compress_ints(_delta_encode(chunk))
                for chunk in np.split(ngrams, offsets[1:])
            ],
            "times": [*map(_compress_ints, np.split(counts, offsets[1:]))],
        }
    )


def _aggregate_counts(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct n-grams, their summed counts, and each row's indices into both."""
    ngrams = [
        np.cumsum(_decompress_ints(deltas)).view(np.uint64)
        for deltas in arrow_to_numpy(rows["gaps"])
    ]
    distinct_ngrams, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
    counts = np.zeros(len(distinct_ngrams), np.int64)
    np.add.at(
        counts,
        inverse,
        np.concatenate([*map(_decompress_ints, arrow_to_numpy(rows["times"]))]),
    )
    return (
        distinct_ngrams,
        counts,
        np.split(inverse, np.cumsum([*map(len, ngrams)])[:-1]),
    )


def _build_count_responses(
    rows: pa.Table, counts: np.ndarray, indices_by_row: list[np.ndarray]
) -> pa.Table:
    packed = pa.array([_compress_ints(counts[indices]) for indices in indices_by_row])
    responses = rows.select(["block", "shard"]).append_column("counts", packed)
    return responses.filter(rows["asks"])


def _decode_block_words(block: pa.Table | pa.RecordBatch) -> Words:
    vocabulary, codes, lengths = (
        block[c][0].as_py() for c in ("vocabulary", "codes", "lengths")
    )
    return Words(
        np.frombuffer(vocabulary, np.uint64),
        _decompress_ints(codes),
        _decompress_ints(lengths),
    )


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values.view(np.int64), prepend=0)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers, grouping their bytes by significance so that zero bytes compress well."""
    return zstandard.compress(
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
