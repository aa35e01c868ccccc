"""N-gram language model scoring with Stupid Backoff (Brants et al., 2007).

A word's score is the relative frequency of the longest n-gram ending in it that occurs in the
corpus, multiplied by a fixed penalty per backoff step. There is no model object: each n-gram order
has a hash-partitioned count table that is joined to the documents' n-grams.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.gram_counts import (
    lookup_ngram_counts,
    map_blocks_with_counts,
    total_words,
    build_word_blocks,
)
from monthfold.llm.words import Words


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score the lowercased words of each document against the n-gram counts of a corpus.

    Without a `corpus`, each row is scored against all other rows (leave-one-out), since its own
    n-grams would otherwise always match. An out-of-vocabulary word gets a count of `backoff`.

    Returns one row per input row: `doc_id`, `n_words`, `n_backoffs` (words whose full context was
    not found), `n_unknown`, `log_score` (the sum of natural logs) and `perplexity`. Null or empty
    text has a `log_score` of 0 and a null perplexity. Duplicate rows contribute to each other's
    counts, rows with a null id are scored normally, and other columns are ignored. Text is never
    truncated, and empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be positive, and the backoff above 0 and at most 1"
        )
    blocks = build_word_blocks(documents, _lower)
    leave_one_out = corpus is None
    corpus_blocks = None if leave_one_out else build_word_blocks(corpus, _lower)
    corpus_word_count = total_words(blocks if leave_one_out else corpus_blocks)
    count_tables = [
        lookup_ngram_counts(blocks, partial(Words.gram_hashes, n=n), corpus_blocks)
        for n in range(1, order + 1)
    ]

    def score_block(
        doc_ids: pa.Array, words: Words, counts_by_order: list[np.ndarray]
    ) -> pa.Table:
        max_order = np.minimum(words.places + 1, order)
        context_count = np.maximum(
            1, corpus_word_count - leave_one_out * words.lengths
        )[words.owners]
        frequency = 1 / context_count
        matched_order = np.zeros_like(max_order)
        for n, ngram_counts in enumerate(counts_by_order, start=1):
            ngram_idx = np.unique(words.gram_hashes(n), return_inverse=True)[1]
            count = ngram_counts[ngram_idx]
            if leave_one_out:
                count -= _within_document_counts(ngram_idx, words.owners)
            found = (count > 0) & (context_count > 0) & (max_order >= n)
            frequency[found], matched_order[found] = (
                count[found] / context_count[found],
                n,
            )
            context_count = np.roll(count, 1)
        log_scores = np.log(frequency) + (max_order - matched_order) * math.log(backoff)
        sum_by_document = partial(np.bincount, words.owners, minlength=len(doc_ids))
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": words.lengths,
                "n_backoffs": sum_by_document(matched_order < max_order).astype(
                    np.int64
                ),
                "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
                "log_score": sum_by_document(log_scores).astype(float),
            }
        )

    schema = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log_score double"
    scores = map_blocks_with_counts(blocks, count_tables, score_block, schema)
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def _within_document_counts(ngram_idx: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        doc_idx << 32 | ngram_idx, return_inverse=True, return_counts=True
    )
    return counts[inverse]
