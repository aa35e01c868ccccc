import random

import pytest
from pyspark.sql import functions as F

from monthfold.llm import jaccard_join, queries, sql
from monthfold.llm.gram_counts import BLOCK_BYTES
from monthfold.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_clusters,
    run_corpus_sql,
    documents,
    random_text,
)
from tests.support import to_multiset


def reference_jaccard_clusters(texts, n=5, percent=75):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - n + 1)) if words else []
        shingle_sets.append({tuple(words[start : start + n]) for start in starts})

    def is_similar(a, b):
        return a and 100 * len(a & b) >= percent * len(a | b)

    clusters = reference_clusters(shingle_sets, is_similar)
    return to_multiset(
        [
            (k, len(shingle_sets[k]), component_id, n_links)
            for k, (n_links, component_id) in enumerate(clusters)
        ]
    )


def edit_randomly(text, rng):
    words = text.split()
    for _ in range(rng.randint(0, 2)):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choice(
            [["x"], ["y", "z"], []]
        )
    return " ".join(words)


def test_tiled_join_clusters_match_brute_force(spark, as_if_large, configure):
    configure({BLOCK_BYTES.key: 4000})
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ÉTÉ",
        "été",
        *(random_text(n, 70) for n in range(6)),
    ]
    for _ in range(150):
        texts.append(edit_randomly(rng.choice(texts[19:]), rng))
    texts += [f"{random_text(20, 40)} serial{n}" for n in range(30)]
    # These are below the similarity threshold pairwise, but each matches the shared passage alone.
    texts += [f"{random_text(21, 44)} {random_text(100 + n, 10)}" for n in range(5)] + [
        random_text(21, 44)
    ]
    texts += [f"{random_text(22, 44)} {random_text(200 + n, 10)}" for n in range(5)]
    # Nested sets of 30, 40 and 54 shingles: Jaccard similarity is exactly 75%, then just under.
    texts += [" ".join(unique_words[:length]) for length in (34, 44, 58)]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, texts), block_rows=4)
    assert to_multiset(result_df) == reference_jaccard_clusters(texts)
    without_counts_df = find_near_duplicates(
        documents(spark, texts), block_rows=4, count_links=False
    )
    assert to_multiset(without_counts_df) == to_multiset(result_df.drop("n_links"))


def generate_near_duplicates(count, seed=0):
    """Return copies of one text, each with three random word edits. Under half of the pairs match."""
    rng, texts = random.Random(seed), []
    for copy_id in range(count):
        edit_positions = rng.sample(range(200), 3)
        texts.append(
            " ".join(
                f"own{copy_id}" if n in edit_positions else f"{seed}w{n}"
                for n in range(200)
            )
        )
    return texts


def test_separates_large_clusters_sharing_cells_without_link_counts(spark):
    # Append a suffix to half of the copies so that almost none still match the other half.
    texts = [
        f"{text} {random_text(0, 60) * (n % 2)}"
        for n, text in enumerate(generate_near_duplicates(600))
    ]
    texts += generate_near_duplicates(5, seed=1)
    result_df = find_near_duplicates(
        documents(spark, texts), block_rows=32, count_links=False
    )
    assert to_multiset(result_df) == to_multiset(
        [row[:3] for row in reference_jaccard_clusters(texts)]
    )


def test_large_connected_component_scales_linearly_without_link_counts(
    spark, monkeypatch
):
    row_count, pair_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def verify_spy(tile, candidate_mask, percent):
        row_count.add(len(tile))
        pair_count.add(int(candidate_mask.sum()))
        # The module is not patched on executors, so this calls the original function.
        return jaccard_join._verify(tile, candidate_mask, percent)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    metrics = []
    for count in (3000, 24_000):
        row_count.value = pair_count.value = 0
        duplicates_df = documents(spark, generate_near_duplicates(count))
        result_df = find_near_duplicates(
            duplicates_df, block_rows=128, count_links=False
        )
        assert to_multiset(result_df, "component_id") == {(0,): count}
        metrics.append((row_count.value, pair_count.value))
    # With 8x the documents, an all-pairs comparison would do 64x the work.
    assert all(larger < 12 * smaller for smaller, larger in zip(*metrics))
    assert pair_count.value < 24_000**2 / 64


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_clusters(spark, count_links):
    assert (
        find_near_duplicates(documents(spark, []), count_links=count_links).collect()
        == []
    )


def test_distinct_texts_with_same_size_and_prefix_link_exactly_once(spark):
    def make_text(stem, length):
        return " ".join(f"{stem}{n}" for n in range(length))

    # Extra texts make the suffix shingles frequent, so each pair differs only after its prefix.
    texts = [
        f"{make_text(body, 40)} {make_text(suffix, 5)}"
        for body in "ab"
        for suffix in "xy"
    ]
    texts += [
        f"{make_text(f'own{n}-', 40)} {make_text(suffix, 5)}"
        for n, suffix in enumerate("xxyy")
    ]
    # The first pair's prefix is unique to it. Fragments of the second replicate it to several cells.
    texts += [" ".join(texts[2].split()[start : start + 5]) for start in range(36)]
    actual = to_multiset(find_near_duplicates(documents(spark, texts)))
    assert actual == reference_jaccard_clusters(texts)
    assert actual >= to_multiset(
        [(0, 41, 0, 1), (1, 41, 0, 1), (2, 41, 2, 1), (3, 41, 2, 1)]
    )


def test_counts_links_in_large_clique_without_pairwise_comparison(spark):
    texts = [f"day{n // 150} {random_text(0, 60)} item{n % 150}" for n in range(22_500)]
    result_df = find_near_duplicates(
        documents(spark, [*texts, random_text(1)]), block_rows=8
    )
    assert to_multiset(result_df, "component_id", "n_links") == {
        (0, 22_499): 22_500,
        (22_500, 0): 1,
    }


@pytest.mark.parametrize("n, percent", [(1, 60), (2, 35), (1, 100)])
def test_matches_brute_force_with_custom_shingle_size_and_threshold(spark, n, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{k}" for k in range(300)]
    weights = [1 / (k + 1) ** 1.5 for k in range(300)]
    lengths = (rng.randint(0, 12) for _ in range(300))
    texts = [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]
    result_df = find_near_duplicates(documents(spark, texts), n, percent, block_rows=32)
    assert to_multiset(result_df) == reference_jaccard_clusters(texts, n, percent)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = random_text(0, 60_000)
    expected_rows = [
        (1, long_text),
        (3, random_text(1)),
        (5, None),
        (6, None),
        (7, ""),
        (None, long_text),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, random_text(1)),
        (4, random_text(1).upper()),
        (7, ""),
    ]
    conflicting_columns = {
        "component_id": F.lit(-1),
        "row": F.lit(-2),
        "size": F.lit(-3),
    }
    input_df = documents(spark, expected_rows + duplicate_rows).withColumns(
        conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        [(*row, -1, -2, -3) for row in expected_rows]
    )


def test_repeated_rows_and_null_id_rows_link_as_duplicates(spark):
    rows = [(4, "a b"), (4, "a b"), (None, "A  B"), (None, "other")]
    expected = [(4, 1, 4, 2), (4, 1, 4, 2), (None, 1, 4, 2), (None, 1, None, 0)]
    assert to_multiset(find_near_duplicates(documents(spark, rows))) == to_multiset(
        expected
    )


def test_text_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.text_near_duplicates(spark, sample_dir)
    columns, expected = run_corpus_sql(sample_dir, sql.TEXT_NEAR_DUPLICATES)
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )
