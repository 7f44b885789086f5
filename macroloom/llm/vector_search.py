"""Exact top-k search, pruned by segment statistics at several resolutions.

Split two vectors into the same segments and summarize each by its mean and standard deviation. The
distance between the summaries is a lower bound on the distance between the vectors, and it
tightens as the segments get shorter (Hwang et al., 2012, "A Fast Nearest Neighbor Search
Algorithm by Nonlinear Embedding"). The summaries preserve norms, so they also give an upper bound
on the inner product. A candidate is scored exactly only if it is not pruned at any resolution.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from macroloom.functions.core import finite_or_null
from macroloom.operators.ranking import top_n_per_group
from macroloom.options import parse_choice, parse_count
from macroloom.sources.scratch import materialize_with_metric

METRICS = ("inner_product", "euclidean")

# Each task holds one query block and one candidate block in memory at a time.
QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192

_SEGMENT_LENGTHS = (32, 8, 2)
_QUERIES_PER_PASS = 64
# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, metric: str = "inner_product"
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The score is the inner product
    (descending) or the squared Euclidean distance (ascending). If both inputs have integer
    embeddings, it is an exact 64-bit integer that saturates on overflow. Ties are broken by the
    smaller id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter or empty vectors are zero-padded. If
    there are fewer than ``k`` candidates, all are returned, so empty input produces no rows.

    Rows are assigned to blocks by a hash of their id, so identical vectors cannot cause skew, and
    each query block is compared with each candidate block exactly once.
    """
    parse_count(k, "k")
    by_distance = parse_choice(metric, METRICS, "metric") == "euclidean"
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, n_query_blocks = _assign_blocks(queries, dtype, QUERIES_PER_BLOCK)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, dtype, CANDIDATES_PER_BLOCK
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = ["query_block", "candidate_block"]

    def group_by_tile(
        df: DataFrame, block_col: str, other_col: str, n_other_blocks: int
    ):
        other_block = explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(
            other_col
        )
        replicated = df.select(
            "vec_id", "embedding", col("block").alias(block_col), other_block
        )
        return replicated.repartition(n_partitions, *tile_key).groupBy(*tile_key)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block, candidate_block.sort_by("vec_id"), k, by_distance
        )

    tile_results = (
        group_by_tile(queries, *tile_key, n_candidate_blocks)
        .cogroup(group_by_tile(candidates, *reversed(tile_key), n_query_blocks))
        .applyInArrow(search, f"query_id bigint, vec_id bigint, score {dtype}")
    )
    score_order = asc("score") if by_distance else desc("score")
    ranked = top_n_per_group(tile_results, ["query_id"], [score_order, "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and an embedding whose components are all finite."""
    is_finite = forall(
        "embedding", lambda component: finite_or_null(component).isNotNull()
    )
    return vectors.where(col("vec_id").isNotNull() & is_finite)


def _assign_blocks(
    vectors: DataFrame, dtype: str, block_size: int
) -> tuple[DataFrame, int]:
    deduplicated = (
        filter_valid_vectors(vectors)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(col("embedding").cast(f"array<{dtype}>")).alias("embedding"))
    )
    materialized, count = materialize_with_metric(deduplicated, F.count("*"))
    n_blocks = max(1, math.ceil((count or 0) / block_size))
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    return materialized.withColumn("block", block), n_blocks


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, by_distance: bool
) -> pa.Table:
    """Return the top ``k`` candidates per query in one tile. Candidates must be sorted by id."""
    embeddings = [
        table["embedding"].combine_chunks() for table in (queries, candidates)
    ]
    max_length = max(pc.max(array.value_lengths()).as_py() or 1 for array in embeddings)
    width = math.ceil(max_length / _SEGMENT_LENGTHS[0]) * _SEGMENT_LENGTHS[0]
    query_matrix, candidate_matrix = (_to_matrix(array, width) for array in embeddings)
    self_indices = pc.index_in(
        queries["vec_id"], candidates["vec_id"].combine_chunks()
    ).fill_null(-1)
    indices, scores = find_top_candidates(
        query_matrix, candidate_matrix, self_indices.to_numpy(), k, by_distance
    )
    flat_scores = np.concatenate([np.empty(0, query_matrix.dtype), *scores])
    return pa.table(
        {
            "query_id": np.repeat(
                queries["vec_id"].to_numpy(), [len(hits) for hits in indices]
            ),
            "vec_id": candidates["vec_id"].take(
                np.concatenate([np.empty(0, int), *indices])
            ),
            "score": (-flat_scores if by_distance else flat_scores).astype(
                query_matrix.dtype
            ),
        }
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled to preserve the vector's norm."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length).astype(
        float
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def find_top_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    self_indices: np.ndarray,
    k: int,
    by_distance: bool,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the indices and scores of each query's top ``k`` candidates.

    Each query excludes the candidate given by its entry in ``self_indices``. The score is the inner
    product or the negated squared distance. Candidates are scanned in order, and a query's current
    k-th best score is the pruning threshold for the upper bounds of later candidates.
    """
    levels = [
        (segment_statistics(queries, length), segment_statistics(candidates, length))
        for length in _SEGMENT_LENGTHS
    ]
    query_sq_norms, candidate_sq_norms = (
        np.square(stats).sum(axis=1) for stats in levels[0]
    )
    score_scale = query_sq_norms + candidate_sq_norms.max(initial=0)
    if queries.dtype.kind == "i" and score_scale.max(initial=0) >= 2**61:
        queries, candidates = queries.astype(object), candidates.astype(object)
    top_indices = [np.empty(0, int)] * len(queries)
    top_scores = [np.empty(0, queries.dtype)] * len(queries)
    thresholds = np.full(len(queries), -np.inf)
    for rows, columns in _iter_search_passes(len(queries), len(candidates), k):
        mask = self_indices[rows, None] != columns
        for query_stats, candidate_stats in levels:
            bounds = query_stats[rows] @ candidate_stats[columns].T
            if by_distance:
                bounds = (
                    2 * bounds
                    - query_sq_norms[rows, None]
                    - candidate_sq_norms[columns]
                )
            mask &= bounds >= thresholds[rows, None]
            column_mask = mask.any(axis=0)
            if not column_mask.all():
                columns = columns[column_mask]
                mask = mask[:, column_mask]
        for query, row_mask in zip(rows, mask, strict=True):
            unpruned = columns[row_mask]
            exact_scores = _merits(
                queries[query], candidates.take(unpruned, axis=0), by_distance
            )
            meets_threshold = exact_scores >= thresholds[query]
            merged_scores = np.concatenate(
                [top_scores[query], exact_scores[meets_threshold]]
            )
            best = np.argsort(-merged_scores, kind="stable")[:k]
            top_indices[query] = np.concatenate(
                [top_indices[query], unpruned[meets_threshold]]
            )[best]
            top_scores[query] = merged_scores[best]
            if len(best) == k:
                thresholds[query] = (
                    top_scores[query][-1] - _BOUND_TOLERANCE * score_scale[query]
                )
    return top_indices, top_scores


def _merits(query: np.ndarray, candidates: np.ndarray, by_distance: bool) -> np.ndarray:
    scores = (
        -np.square(candidates - query).sum(axis=1)
        if by_distance
        else candidates @ query
    )
    return scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores


def _iter_search_passes(
    queries: int, candidates: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with candidate ranges that double as thresholds stabilize."""
    for batch_start in range(0, queries, _QUERIES_PER_PASS):
        rows = np.arange(batch_start, min(batch_start + _QUERIES_PER_PASS, queries))
        start, end = 0, 8 * k
        while start < candidates:
            yield rows, np.arange(start, min(end, candidates))
            start, end = end, 2 * end
