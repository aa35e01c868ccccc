"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

The SVM from `sentence_machine` computes a margin for each sentence, and logistic calibration
converts the margins into a document score. Both are fitted on a bounded sample and broadcast.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_dataframe
from monthfold.llm.linear import fit_linear, logistic, sigmoid
from monthfold.llm.sentence_machine import SentenceSVM, fit_sentence_svm
from monthfold.llm.tasks import make_sliced_udf, release_memory, sanitize_text
from monthfold.llm.words import arrow_to_numpy
from monthfold.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM (`machine`) and its document-level calibration weights (`curve`)."""

    machine: SentenceSVM | None = None
    curve: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.machine is None:
            return np.zeros(len(texts))
        return sigmoid((self.machine.evidence(texts) * self.curve).sum(axis=1))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 4000,
    max_bytes_per_class: int = 3_000_000,
    num_landmarks: int = 384,
    max_clean_sentences: int | None = 6000,
    max_toxic_sentences: int | None = 1500,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Up to `max_texts_per_class` labels per class are sampled by hash. The SVM is trained on the
    shortest sampled texts, up to `max_bytes_per_class`, since a short text's label is easiest to
    attribute to a sentence. Calibration uses the full sample, so it accounts for the false
    positives that long texts produce. Null labels are ignored, and conflicting labels for the same
    id or text resolve to toxic. Without examples of both classes, the model scores everything 0.

    The SVM training set contains the highest-scoring sentence of each selected text plus a random
    sample of other sentences: up to `max_clean_sentences` from clean texts, and up to
    `max_toxic_sentences` containing a likely toxic word from toxic texts. Pass None to disable
    either limit; training time and memory grow with the number of sentences.
    """
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    clean, toxic = (
        valid_labels.filter(class_filter)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts_per_class)
        for class_filter in (~F.col("toxic"), F.col("toxic"))
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    sample_df = materialize(
        texts.groupBy(sanitize_text("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"bytes": F.octet_length("text"), "key": F.xxhash64("text")})
    )
    training_set = _collect_shortest_texts(sample_df, max_bytes_per_class)
    svm = fit_sentence_svm(
        training_set["text"].combine_chunks(),
        arrow_to_numpy(training_set["toxic"]),
        num_landmarks,
        max_clean_sentences,
        max_toxic_sentences,
    )
    release_memory()
    if svm is None:
        logger.warning(
            "The sample lacks toxic or clean texts, so nothing will be found toxic"
        )
        return ToxicityModel()
    toxic_prior = valid_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return ToxicityModel(svm, _fit_calibration(sample_df, svm, toxic_prior))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if `score >= 0.5`, otherwise 0).

    Every sentence is scored and texts are never truncated. Null or empty texts get the same score
    as a text with no sign of toxicity. Duplicate rows get identical scores, and empty input
    returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_sliced_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    scored = documents.withColumn("score", score_udf(sanitize_text("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving columns unchanged. Does not shuffle."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped, model).filter(F.col("predicted") == 0).select("row.*")
    )


def _collect_shortest_texts(sample_df: DataFrame, max_bytes_per_class: int) -> pa.Table:
    bytes_by_class, selected_keys = Counter(), []
    for label, size, key in sorted(sample_df.select("toxic", "bytes", "key").collect()):
        bytes_by_class[label] += size
        if bytes_by_class[label] <= max_bytes_per_class:
            selected_keys.append({"key": key})
    keys_df = literal_dataframe(sample_df.sparkSession, selected_keys, "key bigint")
    return (
        sample_df.join(F.broadcast(keys_df), "key", "left_semi")
        .toArrow()
        .sort_by("key")
    )


def _fit_calibration(
    sample_df: DataFrame, svm: SentenceSVM, toxic_prior: float
) -> np.ndarray:
    """Fit monotonic logistic weights, so that increasing a feature never lowers the score."""
    broadcast_svm = sample_df.sparkSession.sparkContext.broadcast(svm)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_svm.value.evidence(texts).tolist())

    features_col = make_sliced_udf(
        sample_df.sparkSession, extract_features, "array<double>"
    )("text")
    rows = sorted(sample_df.select("key", "toxic", features_col).collect())
    _, toxic, features = map(np.array, zip(*rows))
    weights = np.zeros(features.shape[1])
    active = [*range(features.shape[1])]
    while (
        (coefficients := fit_linear(features[:, active], toxic, logistic, 0.05))[1:] < 0
    ).any():
        active = [0, *compress(active[1:], coefficients[1:] >= 0)]
    weights[active] = coefficients
    # Correct the intercept, since the sample's class balance may differ from the full label set's.
    weights[0] += np.log(toxic_prior / (1 - toxic_prior) * (~toxic).sum() / toxic.sum())
    return weights
