import random
import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthfold.llm import queries
from monthfold.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from monthfold.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, random_text
from tests.support import to_multiset, create_df


def reference_min_bins(sizes, capacity):
    best = {0: (1, 0)}
    for mask in range(2 ** len(sizes)):
        n_bins, load = best[mask]
        for item, size in enumerate(sizes):
            if (next_mask := mask | 1 << item) != mask:
                state = (
                    (n_bins, load + size)
                    if load + size <= capacity
                    else (n_bins + 1, size)
                )
                best[next_mask] = min(best.get(next_mask, state), state)
    return best[2 ** len(sizes) - 1][0]


def validate_and_group_pieces(pieces, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(1000):
        low, high = rng.choice([(1, 30), (5, 15), (7, 17)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = complete_bins(sizes, 30)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 30
        assert (
            bin_count_lower_bound(sizes, 30)
            <= len(bins)
            == reference_min_bins(sizes, 30)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved > 5


def test_search_can_backtrack_to_first_bins():
    sizes = [331, 389, 432, 513, 571, 586, 615, 615, 714, 1276] + [682] * 210
    assert (len(best_fit_decreasing(sizes, 2048)), len(complete_bins(sizes, 2048))) == (
        74,
        73,
    )


def test_open_bin_limit_does_not_affect_results(monkeypatch):
    cases = [random.Random(seed).choices(range(20, 50), k=40) for seed in range(50)]
    expected = [complete_bins(sizes, 101) for sizes in cases]
    monkeypatch.setattr("monthfold.llm.bin_completion._OPEN_BINS", 1)
    assert [complete_bins(sizes, 101) for sizes in cases] == expected


def test_equal_length_pieces_are_packed_in_doc_id_order(spark):
    rows = [(doc_id, 0, 5) for doc_id in (7, 3, 9, 1)]
    pieces_df = create_df(
        spark, "doc_id bigint, piece int, length bigint", rows
    ).repartition(3)
    packed_df = pack_pieces(pieces_df, capacity=10).orderBy("sequence_id", "offset")
    assert [piece.doc_id for piece in packed_df.collect()] == [1, 3, 7, 9]


@pytest.mark.parametrize("effort", [0, 5, 2000])
def test_search_with_exhausted_budget_is_no_worse_than_best_fit(effort):
    sizes = random.Random(1).choices(range(300, 900, 2), k=2000)
    bins = complete_bins(sizes, 2047, effort)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2047
    assert len(bins) <= len(best_fit_decreasing(sizes, 2047))


def test_sequences_contain_every_token_exactly_once(spark, tokenizers):
    codec, reference_tokenizer = tokenizers["byte_bpe_50k.json"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n) for n in range(60)),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    input_df = documents(spark, texts).withColumn("length", F.lit("clash"))
    packed_df = pack_pieces(
        split_into_pieces(input_df, codec, capacity=64), capacity=64, pool_size=50
    )
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    assert tokens_by_sequence.keys() == validate_and_group_pieces(pieces, 64).keys()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        tokens_by_doc[piece.doc_id] += tokens_by_sequence[piece.sequence_id][
            piece.offset :
        ][: piece.length].tolist()
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_many_duplicate_rows_are_all_packed_across_multiple_pools(spark, as_if_large):
    rows = [(None, 0, 5, "mine", "mine")] * 200
    pieces_df = create_df(
        spark, "doc_id bigint, piece int, length bigint, pool string, row string", rows
    )
    packed_pieces = pack_pieces(pieces_df, capacity=10, pool_size=20).collect()
    assert to_multiset([piece[:5] for piece in packed_pieces]) == to_multiset(rows)
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id in validate_and_group_pieces(packed_pieces, 10)
            }
        )
        > 5
    )


def test_empty_input_returns_no_sequences(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_sequence_packing_query_reaches_lower_bound(spark, sample_dir, tokenizers):
    texts = dict(
        run_corpus_sql(sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents")[
            1
        ]
    )
    reference_tokenizer = tokenizers["byte_bpe_50k.json"][1]
    encodings = reference_tokenizer.encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = [piece.length for piece in pieces]
    assert sum(lengths) == sum(map(len, token_ids.values()))
    assert len(validate_and_group_pieces(pieces, 2048)) == bin_count_lower_bound(
        lengths, 2048
    )
