"""Lloyd's k-means in integer arithmetic, using native Spark expressions.

Integer sums are order-independent, so the clusters are deterministic across partitionings and
retries. Centroids are embedded in the plan as literals. Each iteration scans the points once and
shuffles one row of partial sums per task and cluster, regardless of cluster size.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.sources.scratch import materialize

Centroids = Sequence[Sequence[int]]


class Clustering(NamedTuple):
    """K-means result: `members` (`vec_id`, `cluster`, squared `distance`) and per-cluster stats."""

    members: DataFrame
    centroids: Centroids
    inertias: Sequence[int]


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = 16,
    max_iterations: int = 3,
    *,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Run k-means on `embedding`, quantizing each component x to floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each
    iteration assigns vectors to the nearest centroid (lowest index on ties) and updates each
    centroid to the floor of its cluster mean; empty clusters keep their centroid. A final
    assignment produces the members. A cluster's inertia is the sum of their squared distances.

    Vectors are dropped if they are null, do not have length `dimensions`, or contain a null or
    non-finite component. All other rows are clustered, including duplicates and rows with a null
    id; null ids are picked last as initial centroids. Other columns are ignored. Input with fewer
    than `n_clusters` vectors yields fewer clusters, and empty input yields none. Choose `scale` so
    that the inertia fits in a bigint.
    """
    if min(n_clusters, dimensions, scale) < 1 or max_iterations < 0:
        raise ValueError(
            "clusters, dimensions and scale must be positive, iterations not negative"
        )
    points = materialize(quantize_vectors(vectors, dimensions, scale))
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = [
        row.point
        for row in points.orderBy(seeded_hash.asc_nulls_last(), "point").take(
            n_clusters
        )
    ]
    for _ in range(max_iterations):
        centroids, prev_centroids = (
            _update_centroids(points, centroids, dimensions),
            centroids,
        )
        if centroids == prev_centroids:
            break

    members = materialize(assign_points(points, centroids).drop("point"))
    inertias = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    return Clustering(
        members, centroids, [inertias.get(i, 0) for i in range(len(centroids))]
    )


def quantize_vectors(
    vectors: DataFrame, dimensions: int = 64, scale: int = 64
) -> DataFrame:
    """Return `vec_id` and the quantized integer `point` for each valid vector."""
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    point = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid_vectors = vectors.filter((F.size("embedding") == dimensions) & is_finite)
    return valid_vectors.select("vec_id", point.alias("point"))


def assign_points(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest `cluster` and squared `distance` to quantized points, including unseen ones."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        diffs = F.zip_with("point", centroid, lambda x, c: x - c)
        distance = F.aggregate(
            diffs, F.lit(0).cast("bigint"), lambda acc, diff: acc + diff * diff
        )
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    nearest = F.array_min(
        F.transform(literal_array(centroids, "array<bigint>"), score_centroid)
    )
    assigned = points.select("vec_id", "point", nearest.alias("nearest"))
    return assigned.select("vec_id", "point", "nearest.cluster", "nearest.distance")


def cluster_sums(assigned: DataFrame, dimensions: int) -> DataFrame:
    """Return each cluster's point count, followed by one sum column per dimension."""
    sums = (F.expr(f"sum(point[{axis}])") for axis in range(dimensions))
    return assigned.groupBy("cluster").agg(F.count("*"), *sums)


def _update_centroids(
    points: DataFrame, centroids: Centroids, dimensions: int
) -> Centroids:
    totals = cluster_sums(assign_points(points, centroids), dimensions).collect()
    means = {
        cluster: [sum_ // count for sum_ in sums] for cluster, count, *sums in totals
    }
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]
