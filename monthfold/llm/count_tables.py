"""Stupid backoff scoring with an n-gram count table that can be saved, inspected and reused.

The table is a regular DataFrame, partitioned by n-gram hash. Spark joins it to the documents'
exploded n-grams and sums the scores. Count a reference corpus once, then score each new batch
against it. To score a whole corpus against itself, `lm_scoring` gives the same results with far
less shuffle, but does not produce a reusable table.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.money import null_to_zero
from monthfold.llm.tasks import checkpoint_to_storage, sanitize_text
from monthfold.llm.words import WORD_PATTERN
from monthfold.operators.skew import join_skewed


def count_ngrams(corpus: DataFrame, order: int = 3) -> DataFrame:
    """Count n-grams of up to `order` words, returning `gram` (a 64-bit hash), `n` and `count`.

    Words come from the full lowercased `text`; null text has no words. Duplicate rows are each
    counted, other columns are ignored, and empty input returns no rows.
    """
    return _explode_ngrams(_hash_words(corpus), order).groupBy("gram", "n").count()


def save_counts(counts: DataFrame, table_name: str, buckets: int) -> None:
    """Save counts as a new table, bucketed and sorted by `gram` so joins need not shuffle it."""
    writer = counts.repartition(buckets, "gram").write
    writer.bucketBy(buckets, "gram").sortBy("gram").saveAsTable(table_name)


def score_with_counts(
    documents: DataFrame,
    counts: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    leave_out: bool = False,
) -> DataFrame:
    """Score documents against `counts`, which must cover `order` and is scanned more than once.

    Set `leave_out` when the documents are part of the counted corpus to subtract each row's own
    n-grams (leave-one-out). Output and edge-case handling match `lm_scoring.score_documents`.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be positive, and the backoff above 0 and at most 1"
        )
    row_id = F.monotonically_increasing_id().alias("row")
    hashed_docs = checkpoint_to_storage(
        _hash_words(documents, row_id, F.col("doc_id").cast("bigint"))
    )
    n_corpus_words = counts.filter(F.col("n") == 1).agg(F.sum("count")).first()[0] or 0

    n, count = F.col("n"), F.col("count")
    joined = join_skewed(
        _explode_ngrams(hashed_docs.drop("doc_id"), order),
        counts.drop("n"),
        ["gram"],
        "left",
    )
    ngrams = joined.filter((n == 1) | (count > int(leave_out))).repartition("row")
    if leave_out:
        in_doc_count = F.count("*").over(Window.partitionBy("row", "gram"))
        ngrams = ngrams.withColumn("count", count - in_doc_count)
    counts_by_order = (
        F.max(F.when(n == k, count)).alias(f"c{k}") for k in range(1, order + 1)
    )
    words = ngrams.groupBy("row", "n_words", "place").agg(*counts_by_order)

    context_count = F.greatest(
        n_corpus_words - int(leave_out) * F.col("n_words"), F.lit(1)
    )
    frequency = 1 / context_count
    matched_order = F.lit(0)
    for k in range(1, order + 1):
        ngram_count = F.col(f"c{k}")
        frequency = F.when(ngram_count > 0, ngram_count / context_count).otherwise(
            frequency
        )
        matched_order = F.when(ngram_count > 0, k).otherwise(matched_order)
        context_count = F.lag(ngram_count).over(
            Window.partitionBy("row").orderBy("place")
        )
    backoff_steps = F.least(F.col("place") + 1, F.lit(order)) - matched_order
    metrics = {
        "n_backoffs": F.count_if(backoff_steps > 0),
        "n_unknown": F.count_if(matched_order == 0),
        "log_score": F.sum(F.log("frequency") + backoff_steps * math.log(backoff)),
    }
    by_doc = words.withColumn("frequency", frequency).groupBy("row")
    doc_metrics = by_doc.agg(*(metric.alias(name) for name, metric in metrics.items()))
    scores = hashed_docs.join(doc_metrics, "row", "left").select(
        "doc_id", "n_words", *(null_to_zero(name).alias(name) for name in metrics)
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _hash_words(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    words = F.regexp_extract_all(F.lower(sanitize_text("text")), F.lit(WORD_PATTERN), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word)).alias("words")
    return documents.select(*extra_cols, hashes).withColumn(
        "n_words", F.size("words").cast("bigint")
    )


def _explode_ngrams(hashed_docs: DataFrame, order: int) -> DataFrame:
    """Explode `words` into one row per n-gram, with `place` (last word's index), `n` and `gram`."""
    position, ngrams = F.col("place"), []
    for n in range(1, order + 1):
        ngram_hash = F.xxhash64(
            *(F.get("words", position - offset) for offset in range(n))
        )
        ngrams.append(F.struct(F.lit(n).alias("n"), ngram_hash.alias("gram")))
    exploded = hashed_docs.select("*", F.posexplode("words").alias("place", "word"))
    other_cols = (name for name in hashed_docs.columns if name != "words")
    return exploded.select(*other_cols, position, F.inline(F.array(*ngrams))).filter(
        F.col("n") <= position + 1
    )
