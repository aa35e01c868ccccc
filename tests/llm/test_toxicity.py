import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthfold.llm import queries, sentence_machine, string_kernel
from monthfold.llm.string_kernel import LandmarkKernel
from monthfold.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    run_corpus_sql,
    documents,
    random_text,
)
from tests.support import to_multiset, create_df

# Mild insults inserted into synthetic test sentences.
INSULTS = ["idiot", "stupid", "worthless", "clown"]
OBFUSCATED_INSULTS = "IDIOT!,i.d.i.o.t,s t u p i d,stu-pid,stuupid,idxiot,worthlss,1d10t,ｃｌｏｗｎ".split(
    ","
)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def text_with_word(word, seed, num_words=20):
    return f"{random_text(seed, num_words)} {word} {random_text(-seed, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [text_with_word(INSULTS[n % 4], n) for n in range(120)]
    texts = toxic_texts + [random_text(n, 26) for n in range(200, 500)]
    labels = [(n, int(n < 120)) for n in range(len(texts))] + [
        (0, 0),
        (200, None),
        (None, 1),
    ]
    return train_toxicity(
        documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    )


def reference_kernel(a, b):
    def extract_features(word):
        features, padded = Counter(), f"^{word}$"
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i < string_kernel.MAX_SPAN:
                features[
                    padded[i], padded[j], padded[k]
                ] += string_kernel.GAP_DECAY ** (k - i - 2)
        return features

    def dot(x, y):
        return sum(weight * y[key] for key, weight in x.items())

    x, y = extract_features(a), extract_features(b)
    return (dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5) ** string_kernel.DEGREE


def test_kernel_matches_subsequence_enumeration():
    landmarks = ["idiot", "a", "banana", "étéété"]
    words = [
        *landmarks,
        "idxiot",
        "nab",
        "😀中",
        "".join(random.Random(0).choices("ban", k=190)),
    ]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert np.allclose(LandmarkKernel(landmarks).matrix(words), expected, atol=1e-5)


def test_nystrom_features_reproduce_kernel_against_landmarks():
    kernel = LandmarkKernel([*INSULTS, "idiots"])
    expected = kernel.matrix(["stuupid", "clowns"])
    projection = kernel.nystrom_map()
    word_vecs = expected @ projection
    landmark_vecs = kernel.matrix(kernel.landmarks) @ projection
    assert np.allclose(word_vecs @ landmark_vecs.T, expected, atol=1e-4)


def test_scores_match_reference_implementation(model):
    classifier = model.machine

    def compute_margin(sentence):
        pairs = product(
            {*sentence.split()}, zip(classifier.kernel.landmarks, classifier.weights)
        )
        return classifier.bias + sum(
            w * reference_kernel(word, lm) for word, (lm, w) in pairs
        )

    def logistic(value):
        return 1 / (1 + math.exp(-value))

    def score(text):
        margins = [compute_margin(sentence) for sentence in text.lower().split(".")]
        prob_sum = sum(logistic(6 * margin) for margin in margins if margin > -0.5)
        max_prob = logistic(6 * max(margins))
        mean = prob_sum / len(margins)
        return logistic(
            math.sumprod(model.curve, [1, max_prob, math.log1p(prob_sum), mean**0.5])
        )

    texts = [
        "Bare anthe. On kami on",
        "Ulpe idxiot fa. Wegu. Stupid clown",
        "stup. a worthy one",
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        [*map(score, texts)], rel=1e-3
    )


def test_score_at_threshold_is_predicted_toxic(spark, model):
    neutral_model = ToxicityModel(model.machine, np.zeros_like(model.curve))
    assert score_toxicity(documents(spark, ["any"]), neutral_model).collect() == [
        (0, "any", 0.5, 1)
    ]


@pytest.mark.parametrize("word", OBFUSCATED_INSULTS)
def test_detects_obfuscated_insults(model, word):
    assert model.scores(pa.array([text_with_word(word, 900)]))[0] > 0.5


def test_passes_unseen_clean_texts_and_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.scores(pa.array([random_text(n, 200) for n in range(1000, 1100)])) < 0.5
    ).all()
    long_text = random_text(1, 30_000)
    clean, toxic = model.scores(
        pa.array([long_text, f"{long_text} stupid. Worthless clown."])
    )
    assert clean < 0.5 < toxic


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "... !!", "a b c"]),
        (None, random_text(0)),
        (None, random_text(0)),
    ]
    docs_df = documents(spark, [*rows, (99, text_with_word("clown", 1))])
    docs_df = docs_df.withColumn("score", F.lit("mine"))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        [(*row, "mine") for row in rows]
    )
    assert drop_toxic(docs_df.limit(0), model).collect() == []
    assert model.scores(pa.array(["", " "])).max() < 0.5


def test_training_sentence_limits_can_be_changed_or_disabled(spark, monkeypatch):
    def build_text(n, ending):
        return " ".join(f"{n}x{k} {ending}." for k in range(100))

    texts = [build_text(n, "idiot" if n < 30 else "fine") for n in range(100)]
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, int(n < 30)) for n in range(100)])
    original_fit = sentence_machine._separate
    sample_counts = []

    def fit_spy(kernel, toxic, clean):
        # Each toxic sentence is augmented with an obfuscated copy.
        sample_counts.append((len(clean), len(toxic) // 2))
        return original_fit(kernel, toxic, clean)

    def count_sentences_used(max_clean, max_toxic):
        limits = {"max_clean_sentences": max_clean, "max_toxic_sentences": max_toxic}
        train_toxicity(documents(spark, texts), labels_df, **limits)
        return sample_counts[-1]

    monkeypatch.setattr(sentence_machine, "_separate", fit_spy)
    assert (
        count_sentences_used(None, None)
        == count_sentences_used(7000, 3000)
        == (7000, 3000)
    )
    num_clean, num_toxic = count_sentences_used(500, 50)
    assert 500 <= num_clean < 1000 and 50 <= num_toxic <= 80


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, [random_text(0), random_text(1)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert to_multiset(scored_df, "score", "predicted") == to_multiset(
        [(0.0, 0), (0.0, 0)]
    )


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = index_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = run_corpus_sql(sample_dir, "SELECT doc_id, toxic FROM labels")[1]
    held_out = [(rows[n], toxic) for n, toxic in labels if rows[n].held_out]
    assert np.mean([row.predicted == toxic for row, toxic in held_out]) > 0.95
    toxic, clean = (
        [row.score for row, label in held_out if label == target] for target in (1, 0)
    )
    assert np.greater.outer(toxic, clean).mean() > 0.9

    flipped_labels = [
        {"doc_id": n, "toxic": toxic ^ rows[n].held_out} for n, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        [*rows.values()]
    )
