"""Approximate nearest neighbour search using shifted space-filling curves (Liao et al., 2001).

Rows and queries get a key on each of several Hilbert curves. A range shuffle of those keys, without
the vectors, assigns their positions on each curve. A query's candidates are the rows in a window
around its position; candidates from all curves are merged and reranked by exact inner product.

The required window size depends on the data, so it is calibrated: a sample of queries is answered
by brute force, and the smallest window that reaches the target recall is used. Clustered vectors
need only a small window, while unstructured vectors need one that grows with the table.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.llm.curves import Curves, matrices_by_dimension
from monthfold.llm.tasks import checkpoint_to_storage, ship_package
from monthfold.llm.words import arrow_to_numpy, positions_in_runs
from monthfold.operators.ordered import add_window_aggregates, total
from monthfold.operators.skew import join_skewed

_PAIRS_SCHEMA = "probe bigint, id bigint, score double"
_EMPTY_PAIRS = pa.schema(
    {"probe": pa.int64(), "id": pa.int64(), "score": pa.float64()}
).empty_table()
_SCORES_PER_BATCH = 1_000_000
_MIN_BLOCK_ROWS = 256


class SearchResult(NamedTuple):
    """The neighbours and the number of positions searched on each side of a query, per curve."""

    neighbours: DataFrame
    window: int


def search_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.97,
    window: int | None = None,
    curves: int = 8,
    sample_rows: int = 256,
    tile_rows: int = 16_384,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate top `k` vectors by inner product for each query.

    Both tables have `vec_id` and `embedding`; other columns are ignored. The result has `query_id`,
    a 1-based `rank`, `vec_id` and the exact double-precision `score`. Ties go to the smaller id. A
    query never matches its own id, and gets all candidates if there are fewer than `k`.

    The grids are fitted to `sample_rows` vectors. Unless `window` is given, it is calibrated to
    reach the target `recall` on a query sample of the same size. Every row is indexed. Results do
    not depend on partitioning or on `tile_rows`, the maximum number of rows or queries per tile.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite component. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the vector that sorts first. If either table is empty, so is the
    result.
    """
    if min(k, curves, sample_rows, tile_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "the counts must be positive, and the recall above 0 and at most 1"
        )
    ship_package(vectors.sparkSession)
    # Deduplicate identical queries into one probe. Fetch k + 1 results to allow for a self-match.
    fetch_k = k + 1
    valid_queries = checkpoint_to_storage(_clean_vectors(queries))
    probes = checkpoint_to_storage(
        valid_queries.groupBy("embedding").agg(F.min("id").alias("id"))
    )
    rows = checkpoint_to_storage(_limit_duplicates(_clean_vectors(vectors), fetch_k))

    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    row_count, max_norm = rows.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
    grids = Curves(curves, max_norm or 1.0, seed)
    if row_count:
        grids = grids.fitted(_sample(rows, sample_rows, seed)["embedding"])
    positions = _curve_positions(rows, probes, grids, row_count)

    if window is None:
        ground_truth = _brute_force_neighbours(
            rows, _sample(probes, sample_rows, seed), fetch_k
        )
        window = _min_window_for_recall(recall, ground_truth, positions)
    window = max(min(window, row_count), fetch_k)
    matches = _rerank_in_windows(
        rows, probes, positions, fetch_k, window, row_count, tile_rows
    )
    return SearchResult(_rank_neighbours(valid_queries, probes, matches, k), window)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: DataFrame,
    k: int = 20,
    *,
    sample_rows: int = 256,
    seed: int = 1,
) -> float:
    """Measure the recall@k of a search on a sample of `sample_rows` queries.

    The ground truth is computed by brute force in one scan. If `seed` differs from the search's,
    the sample is independent of the one used to calibrate the window. Inputs are filtered as in the
    search. If no query has a neighbour, the recall is 1.
    """
    ship_package(vectors.sparkSession)
    exact = _brute_force_neighbours(
        _clean_vectors(vectors),
        _sample(_clean_vectors(queries), sample_rows, seed),
        k + 1,
    )
    non_self_matches = _merged(exact.filter(F.col("id") != F.col("probe")), k)
    ground_truth = checkpoint_to_storage(
        non_self_matches.select("probe", "id").toDF("query_id", "vec_id")
    )
    # The ground truth is bounded by the sample size, so it is safe to broadcast.
    hits = neighbours.join(F.broadcast(ground_truth), ground_truth.columns, "left_semi")
    return hits.count() / pair_count if (pair_count := ground_truth.count()) else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    selected = vectors.select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = selected.filter(
        F.isnotnull("id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid.groupBy("id").agg(F.min("embedding").alias("embedding"))


def _limit_duplicates(df: DataFrame, limit: int) -> DataFrame:
    """Keep the `limit` smallest ids per embedding; duplicates tie, so no others can be returned.

    Spark also applies this limit before the shuffle, so heavily duplicated vectors cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))
    return df.withColumn("copy", row_number).filter(F.col("copy") <= limit).drop("copy")


def _sample(df: DataFrame, size: int, seed: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(size).toArrow()


def _union_rows_and_probes(rows: DataFrame, probes: DataFrame) -> DataFrame:
    indexed = rows.withColumn("is_probe", F.lit(False))
    return indexed.unionByName(probes.withColumn("is_probe", F.lit(True)))


def _curve_positions(
    rows: DataFrame, probes: DataFrame, grids: Curves, row_count: int
) -> DataFrame:
    """Return each entry's running count of rows (`place`) and probes (`turn`) along the curves."""

    def add_curve_keys(vectors: DataFrame, are_queries: bool) -> DataFrame:
        @F.arrow_udf("array<bigint>")
        def keys(embeddings: pa.Array) -> pa.Array:
            offsets = np.arange(len(embeddings) + 1) * grids.count
            return pa.ListArray.from_arrays(
                offsets, grids.keys(embeddings, are_queries).ravel()
            )

        length = F.size("embedding").alias("length")
        return vectors.select("id", length, keys("embedding").alias("keys"))

    entries = checkpoint_to_storage(
        _union_rows_and_probes(
            add_curve_keys(rows, False), add_curve_keys(probes, True)
        )
    ).select("id", "is_probe", "length", F.posexplode("keys").alias("curve", "key"))
    probe_flag = F.col("is_probe").cast("bigint")
    sort_keys = ["curve", "length", "key", "id", "is_probe"]
    with_counts = add_window_aggregates(
        entries, [], sort_keys, so_far=total(1 - probe_flag), turn=total(probe_flag)
    )
    position = F.col("so_far") - F.col("curve").cast("bigint") * row_count
    return checkpoint_to_storage(
        with_counts.select("id", "is_probe", "curve", position.alias("place"), "turn")
    )


def _brute_force_neighbours(rows: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Compute the exact neighbours of a bounded sample of probes in one scan of the rows."""
    broadcast_sample = rows.sparkSession.sparkContext.broadcast(sample)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_per_probe(
                broadcast_sample.value, pa.table(batch), k
            ).to_batches()

    return checkpoint_to_storage(
        _merged(rows.mapInArrow(scan_partition, _PAIRS_SCHEMA), k)
    )


def _min_window_for_recall(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the smallest window that reaches `recall`, counting true pairs found on any curve."""
    probe_positions = (
        positions.filter("is_probe")
        .select("id", "curve", "place")
        .toDF("probe", "curve", "home")
    )
    # The sample size bounds the pairs, and therefore everything broadcast or collected here.
    pairs = probe_positions.join(
        F.broadcast(ground_truth.filter(F.col("id") != F.col("probe"))), "probe"
    )
    offset = F.col("place") - F.col("home")
    widths = (
        positions.filter(~F.col("is_probe"))
        .join(F.broadcast(pairs), ["id", "curve"])
        .groupBy("probe", "id")
        .agg(F.min(F.greatest(offset, 1 - offset)).alias("width"))
    )
    min_widths = arrow_to_numpy(widths.select("width").toArrow()["width"])
    return (
        int(np.quantile(min_widths, recall, method="higher")) if len(min_widths) else 0
    )


def _rerank_in_windows(
    rows: DataFrame,
    probes: DataFrame,
    positions: DataFrame,
    k: int,
    window: int,
    row_count: int,
    tile_rows: int,
) -> DataFrame:
    """Rerank in tiles, each pairing consecutive rows (`block`) with consecutive probes (`party`).

    If `window` fits in a tile, blocks are at least that long, so a probe spans at most three
    blocks per curve.
    """
    block_rows = min(max(window, _MIN_BLOCK_ROWS), tile_rows)

    def bucket_index(position: Column, bucket_size: int = block_rows) -> Column:
        return F.call_function("div", position - 1, F.lit(bucket_size))

    position = F.col("place")
    block_keys = ["curve", "block"]
    first = F.greatest(position - window + 1, F.lit(1))
    last = F.least(position + window, F.lit(row_count))
    tiled_probes = (
        positions.filter("is_probe")
        .withColumn("party", bucket_index(F.col("turn"), tile_rows))
        .withColumn(
            "block", F.explode(F.sequence(bucket_index(first), bucket_index(last)))
        )
    )
    probe_groups = F.sequence(F.min("party"), F.max("party")).alias("party")
    probed_blocks = checkpoint_to_storage(
        tiled_probes.groupBy(block_keys).agg(probe_groups)
    )
    row_blocks = positions.filter(~F.col("is_probe")).withColumn(
        "block", bucket_index(position)
    )
    candidates = join_skewed(row_blocks, probed_blocks, block_keys).withColumn(
        "party", F.explode("party")
    )

    def rerank(tile: pa.Table) -> pa.Table:
        is_probe = arrow_to_numpy(tile["is_probe"])
        return _top_k_per_probe(
            tile.filter(is_probe), tile.filter(~is_probe), k, window
        )

    tiles = (
        tiled_probes.unionByName(candidates)
        .drop("turn")
        .join(_union_rows_and_probes(rows, probes), ["id", "is_probe"])
    )
    return _merged(
        tiles.groupBy("curve", "block", "party").applyInArrow(rerank, _PAIRS_SCHEMA), k
    )


def _merged(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs for each probe, deduplicated across curves."""
    rank = F.dense_rank().over(
        Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _rank_neighbours(
    queries: DataFrame, probes: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    sorted_matches = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    matches_by_probe = matches.groupBy(F.col("probe").alias("id")).agg(
        sorted_matches.alias("best")
    )
    matches_by_embedding = checkpoint_to_storage(
        probes.join(matches_by_probe, "id").drop("id")
    )
    non_self_matches = F.slice(
        F.filter("best", lambda pair: pair["id"] != F.col("id")), 1, k
    )
    return (
        join_skewed(queries, matches_by_embedding, ["embedding"])
        .select(
            F.col("id").alias("query_id"),
            F.posexplode(non_self_matches).alias("before", "pair"),
        )
        .select("query_id", F.col("before") + 1, "pair.id", "pair.score")
        .toDF("query_id", "rank", "vec_id", "score")
    )


def _top_k_per_probe(
    probes: pa.Table, rows: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return the top `k` rows for each probe, restricted to its `window` if one is given."""
    if window is not None:
        probes, rows = probes.sort_by("place"), rows.sort_by("place")
    by_dimension = {
        matrix.shape[1]: (row_idx, matrix)
        for row_idx, matrix in matrices_by_dimension(rows["embedding"])
    }
    results = [_EMPTY_PAIRS]
    for probe_idx, queries in matrices_by_dimension(probes["embedding"]):
        if queries.shape[1] not in by_dimension:
            continue
        row_idx, matrix = by_dimension[queries.shape[1]]
        if window is None:
            spans = np.tile([0, len(row_idx)], (len(probe_idx), 1))
        else:
            bounds = arrow_to_numpy(probes["place"])[probe_idx, None] + [
                -window,
                window,
            ]
            spans = np.searchsorted(
                arrow_to_numpy(rows["place"])[row_idx], bounds, "right"
            )
        probe_ids = arrow_to_numpy(probes["id"])[probe_idx]
        row_ids = arrow_to_numpy(rows["id"])[row_idx]
        for i, j, scores in _top_pairs(queries, matrix, row_ids, spans, k):
            results.append(
                pa.table([probe_ids[i], row_ids[j], scores], schema=_EMPTY_PAIRS.schema)
            )
    return pa.concat_tables(results).combine_chunks()


def _top_pairs(
    queries: np.ndarray,
    matrix: np.ndarray,
    row_ids: np.ndarray,
    spans: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, row indices and scores of each query's top `k` pairs.

    Each query is scored against the rows in its half-open span. Spans are in ascending order, so
    consecutive queries share most of their rows, and rows outside a batch's range are not scored.

    Matrix multiplication rounds differently across tiles, which would break ties unpredictably. It
    is therefore only used to shortlist candidates; final scores are summed in component order.
    """
    magnitude = np.abs(queries) @ np.abs(matrix).max(axis=0)
    tolerance = 4 * matrix.shape[1] * np.finfo(float).eps * magnitude
    components = [*zip(queries.T.copy(), matrix.T.copy())]
    active_idx = np.flatnonzero(spans[:, 0] < spans[:, 1])
    batch_size = max(1, _SCORES_PER_BATCH // len(matrix))
    for batch in (
        active_idx[i : i + batch_size] for i in range(0, len(active_idx), batch_size)
    ):
        low, high = spans[batch].min(), spans[batch].max()
        approx_scores = queries[batch] @ matrix[low:high].T
        for query_scores, (start, end) in zip(
            approx_scores, (spans[batch] - low).tolist()
        ):
            query_scores[:start] = query_scores[end:] = -np.inf
        kth = max(0, high - low - k)
        threshold = np.fmax(
            np.partition(approx_scores, kth)[:, kth] - tolerance[batch],
            np.finfo(float).min,
        )
        batch_pos, span_pos = np.divmod(
            np.flatnonzero(approx_scores >= threshold[:, None]), high - low
        )
        query_idx = batch[batch_pos]
        row_idx = low + span_pos
        scores = np.zeros(len(batch_pos))
        for query_component, row_component in components:
            scores += query_component[query_idx] * row_component[row_idx]
        top_k = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            positions_in_runs(np.bincount(batch_pos)) < k
        ]
        yield query_idx[top_k], row_idx[top_k], scores[top_k]
