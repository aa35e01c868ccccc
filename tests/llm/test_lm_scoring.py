import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from monthfold.llm import queries, sql
from monthfold.llm.count_tables import count_ngrams, save_counts, score_with_counts
from monthfold.llm.gram_counts import BLOCK_BYTES, DIRECT_SHARDS
from monthfold.llm.lm_scoring import score_documents
from monthfold.settings import BROADCAST_BYTES
from monthfold.sources.scratch import materialize
from tests.llm.support import index_by_id, run_corpus_sql, documents, random_text
from tests.support import to_multiset, physical_plan


def grams_of(text, order):
    words = tuple((text or "").lower().encode().split())
    sizes = range(1, order + 1)
    counts = Counter(words[k : k + n] for n in sizes for k in range(len(words) - n + 1))
    counts[()] = len(words)
    return words, counts


def reference_scores(texts, corpus=None, order=3):
    counts = Counter()
    for text in texts if corpus is None else corpus:
        counts.update(grams_of(text, order)[1])
    for text in texts:
        words, held_out_counts = grams_of(text, order)
        held_out_counts = held_out_counts if corpus is None else Counter()
        score = n_backoffs = n_unknown = 0
        for end in range(1, len(words) + 1):
            ngram = full_ngram = words[max(0, end - order) : end]
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram, score = ngram[1:], score + math.log(0.4)
            ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
            score += math.log(
                ngram_count / max(1, counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            )
            n_backoffs = n_backoffs + (ngram != full_ngram)
            n_unknown = n_unknown + (not ngram)
        yield len(words), n_backoffs, n_unknown, pytest.approx(score)


def small_vocabulary_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aaabbcdeFg", k=rng.randint(0, 15))) for _ in range(count)
    ]


@pytest.mark.parametrize("order, direct_shards", [(1, 100), (4, 100), (2, 1)])
def test_leave_one_out_scores_match_reference(spark, configure, order, direct_shards):
    configure({BLOCK_BYTES.key: 200, DIRECT_SHARDS.key: direct_shards})
    texts = [None, "", " \n", "Été été", "a " * 5000, random_text(0, 30_000)]
    texts += small_vocabulary_texts(60, 0)
    input_df = documents(spark, texts).withColumns(
        {"block": F.lit(1), "n_words": F.lit("clash")}
    )
    rows = index_by_id(score_documents(input_df, order=order))
    assert [rows[n][1:5] for n in range(len(texts))] == [
        *reference_scores(texts, order=order)
    ]
    assert rows[0].perplexity is None


@pytest.mark.parametrize("size", [0, 40])
def test_scores_documents_against_separate_corpus(spark, size):
    texts = [*small_vocabulary_texts(20, 1), "never seen"]
    corpus = small_vocabulary_texts(size, 2)
    rows = index_by_id(
        score_documents(documents(spark, texts), documents(spark, corpus))
    )
    assert [rows[n][1:5] for n in range(len(texts))] == [
        *reference_scores(texts, corpus)
    ]


def test_leave_one_out_scores_from_count_table_match_reference(spark, any_size):
    texts = [None, "", " \n", "Été été", "a " * 5000, random_text(0, 30_000)]
    texts += small_vocabulary_texts(60, 0)
    input_df = documents(spark, texts).withColumns(
        {"row": F.lit(1), "n_words": F.lit("clash")}
    )
    rows = index_by_id(
        score_with_counts(input_df, materialize(count_ngrams(input_df)), leave_out=True)
    )
    assert [rows[n][1:5] for n in range(len(texts))] == [*reference_scores(texts)]


@pytest.mark.parametrize("size", [0, 40])
def test_scores_new_documents_without_shuffling_bucketed_count_table(
    spark, configure, size
):
    configure({BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [*small_vocabulary_texts(20, 1), "never seen"]
    corpus = small_vocabulary_texts(size, 2)
    save_counts(count_ngrams(documents(spark, corpus)), f"counts_{size}", buckets=8)
    scores_df = score_with_counts(
        documents(spark, texts), counts_df := spark.table(f"counts_{size}")
    )
    assert "Bucketed: true" in physical_plan(scores_df)
    assert [row[1:5] for row in sorted(scores_df.collect())] == [
        *reference_scores(texts, corpus)
    ]
    assert score_with_counts(documents(spark, []), counts_df).collect() == []


def test_perplexity_matches_manual_calculation_with_duplicates_and_null_ids(spark):
    scores_df = score_documents(
        documents(spark, [(None, "a b c"), (None, "a b c"), (1, "a b a z")])
    )
    # P(a) = 2/6 and P(b | a) = 2/2. "a" after "a b" backs off twice; "z" three times, to 1/6.
    unique_doc_score = (2 / 6) * (2 / 2) * (0.4**2 * 2 / 6) * (0.4**3 / 6)
    duplicate_score = (3 / 7) * (2 / 3) * (1 / 2)
    expected = [
        (None, duplicate_score ** (-1 / 3)),
        (None, duplicate_score ** (-1 / 3)),
        (1, unique_doc_score ** (-1 / 4)),
    ]
    assert to_multiset(scores_df, "doc_id", "perplexity") == to_multiset(expected)


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, [])).collect() == []


def test_backoff_scores_query_matches_brute_force(spark, sample_dir):
    texts = dict(run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")[1])
    rows = index_by_id(queries.backoff_scores(spark, sample_dir))
    assert [rows[doc_id][1:5] for doc_id in texts] == [
        *reference_scores([*texts.values()])
    ]


def test_backoff_scores_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.backoff_scores(spark, sample_dir)
    columns, expected = run_corpus_sql(sample_dir, sql.BACKOFF_SCORES)
    assert result_df.columns == columns
    assert sorted(map(tuple, result_df.collect())) == [
        *map(pytest.approx, sorted(expected))
    ]
