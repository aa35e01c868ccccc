import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthfold.llm import queries
from monthfold.llm.embedding_dedup import find_embedding_duplicates, choose_lsh_params
from tests.llm.support import index_by_id, reference_clusters
from tests.support import to_multiset, create_df

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_randomly(vector, angle, rng):
    """Rotate a unit vector by `angle` radians in a random direction."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return math.cos(angle) * vector + math.sin(angle) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 32))
    return [*vectors / np.linalg.norm(vectors, axis=1, keepdims=True)]


def classes(spark, vectors, **options):
    input_df = create_df(
        spark, SCHEMA, [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    )
    rows = index_by_id(
        find_embedding_duplicates(input_df.repartition(3), **options), "vec_id"
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows.values())
    return [(rows[n].n_links, rows[n].component_id) for n in range(len(vectors))]


def test_tiled_comparison_matches_brute_force_on_duplicates_clusters_and_chains(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(60, rng)
    vectors += [vectors[0]] * 50
    vectors += [
        rotate_randomly(vectors[n % 2], rng.uniform(0, 0.35), rng) for n in range(120)
    ]
    for _ in range(30):
        vectors.append(rotate_randomly(vectors[-1], 0.3, rng))
    expected = reference_clusters(vectors, lambda a, b: a @ b >= 0.95)
    assert classes(spark, vectors, block_rows=8, recall=0.999999) == expected


def test_finds_pairs_at_similarity_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = random_unit_vectors(2000, rng)
    cosines = [0.950001] * 1000 + [0.949999] * 1000
    rotated = [
        rotate_randomly(vector, math.acos(c), rng)
        for vector, c in zip(originals, cosines)
    ]
    link_counts = [n_links for n_links, _ in classes(spark, originals + rotated)]
    assert np.mean(link_counts[:1000]) >= 0.99 and not any(link_counts[1000:2000])


@pytest.mark.parametrize("rows", [0, 10**4, 10**8, 10**12])
def test_lsh_params_meet_target_recall_at_every_size(rows):
    planes, tables = choose_lsh_params(rows, 0.95, 0.999)
    assert (1 - (1 - math.acos(0.95) / math.pi) ** planes) ** tables <= 0.001
    assert rows / 2**planes <= 256


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
    ]
    rows += [(None, [3e-320, 4e-320]), (23, [-3.0, -4.0]), *[(22, [3.0, 4.0, 0.0])] * 4]
    input_df = create_df(spark, SCHEMA, rows).withColumns(
        {"node": F.lit(1), "kept": F.lit("clash")}
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 23)]
    linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert to_multiset(find_embedding_duplicates(input_df)) == to_multiset(
        singletons + linked + [(22, 3, 22, True)] * 4
    )
    assert find_embedding_duplicates(input_df.limit(0)).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, sample_dir, tmp_path):
    sample = sorted(queries.read_table(spark, sample_dir, "embeddings").collect())
    unit_vectors = [
        np.array(row.embedding) / np.linalg.norm(row.embedding) for row in sample
    ]
    # The sample has no near-duplicates, so inject some on both sides of the threshold.
    rng = np.random.default_rng(0)
    for n, cosine in enumerate([1, 0.99, 0.96, 0.951, 0.949, 0.9] * 5):
        unit_vectors.append(
            rotate_randomly(unit_vectors[n // 3], math.acos(cosine), rng)
        )
    input_df = create_df(
        spark, SCHEMA, [(n, vector.tolist()) for n, vector in enumerate(unit_vectors)]
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    expected = reference_clusters(unit_vectors, lambda a, b: a @ b >= 0.95)
    actual = sorted(queries.embedding_near_duplicates(spark, tmp_path).collect())
    assert [(row.n_links, row.component_id) for row in actual] == expected
    assert sum(not row.kept for row in actual) >= 20
