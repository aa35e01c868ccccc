"""Pack tokenised documents into fixed-length training sequences.

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of
bounded size, so every pool reflects the corpus's length distribution, and each pool is packed by
bin completion. Pools receive lengths but no token ids; assignments are joined back afterwards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.bin_completion import complete_bins
from monthfold.llm.bpe import BytePairCodec
from monthfold.llm.tasks import release_memory, ship_package, iter_slices, sanitize_text
from monthfold.llm.words import (
    runs_to_binary,
    arrow_to_numpy,
    positions_in_runs,
    run_offsets,
)
from monthfold.operators.skew import pieces_per_key
from monthfold.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def split_into_pieces(
    documents: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Encode each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, a 0-based `piece`, `start`, `length` and `ids`. The first
    piece holds the remainder and the rest are full. Null or empty text produces one piece with only
    `end_id`. Rows with duplicate or null ids are processed normally, and other columns are ignored.
    Text is never truncated, and empty input returns no rows.
    """
    ship_package(documents.sparkSession)
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)
    release_memory()

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            ids, n_tokens = broadcast_codec.value.encode(rows["text"])
            ids = np.insert(ids, np.cumsum(n_tokens), end_id)
            n_tokens = n_tokens + 1
            n_pieces = -(-n_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(rows)), n_pieces)
            piece_idx = positions_in_runs(n_pieces)
            end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": runs_to_binary(ids, length),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(encode_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 32_768,
    max_backtracks: int = 2000,
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`, packing contiguously from offset 0.

    `pieces` has `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns pass through.
    Every row is assigned once, including duplicates. Each pool holds about `pool_size` pieces. Its
    search stops after `max_backtracks` dead ends and never uses more sequences than best fit.
    Pieces of equal length are assigned in id order, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    keys = ["length", "doc_id", "piece"]
    row_id = F.monotonically_increasing_id().alias("number")
    materialized = materialize(pieces.select(row_id, *keys, F.struct("*").alias("row")))

    def pack_pool(pool_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in (*keys, "number")])
        lengths = arrow_to_numpy(rows["length"])
        if not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens")
        bins = complete_bins(lengths.tolist(), capacity, max_backtracks)
        slot_lengths = np.concatenate(bins)
        slots_per_bin = np.array([*map(len, bins)])
        slot_starts = run_offsets(slot_lengths)
        offsets = slot_starts - np.repeat(
            slot_starts[run_offsets(slots_per_bin)], slots_per_bin
        )
        sequence_ids = np.repeat(np.arange(len(bins)), slots_per_bin) + (
            pool_key[0].as_py() << 32
        )
        # Pieces of equal length are interchangeable, so match them to slots by length.
        slot_order = np.argsort(slot_lengths, kind="stable")
        return pa.table(
            {
                "number": rows["number"],
                "sequence_id": sequence_ids[slot_order],
                "offset": offsets[slot_order],
            }
        )

    # Salt hot keys; otherwise many rows with the same id would land in one pool.
    salt_buckets = pieces_per_key(materialized, keys)
    salt = (
        F.lit(0) if salt_buckets is None else F.pmod(F.xxhash64("number"), salt_buckets)
    )
    n_pools = max(1, math.ceil(materialized.count() / pool_size))
    pooled = materialized.select(
        "number", *keys, F.pmod(F.xxhash64(*keys, salt), n_pools).alias("pool")
    )
    assignments = pooled.groupBy("pool").applyInArrow(
        pack_pool, "number bigint, sequence_id bigint, offset bigint"
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return (
        materialized.join(assignments, "number")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `ids`, `doc_ids` and their `offsets`.

    Every piece is included, even those with a duplicate or null id. Other columns are ignored, and
    empty input returns no rows.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
