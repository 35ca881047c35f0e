"""Exact top-k search by inner product, pruned with MaxScore (Turtle and Flood, "Query Evaluation", 1995).

Each vector dimension is treated as a term, with an upper bound on its score contribution. Terms whose
combined upper bounds stay below the current k-th score are non-essential: they cannot put a vector in the
top k on their own. Only the essential terms' postings are traversed; the others are probed, largest bound
first, for the candidates that can still reach the k-th score.
"""

import math
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, transform

from tillwatch.llm.support.vectors import (
    BLOCK_VALUES,
    Vectors,
    filter_finite_vectors,
    search_shards,
)

_QUERY_BATCH_SIZE = 128
_FIRST_RUN, _LONGEST_RUN = 64, 2048
_NO_SCORE, _LARGEST_SCORE = -(2**63), 2**63 - 1
# Bounds and thresholds can be added to scores up to this magnitude without overflowing int64.
_MAX_SAFE_SCORE = 2**60


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` integer inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. Each component x is quantised to
    floor(`scale` * x). Matches with the query's own id are excluded, ties go to the smaller id, and fewer rows
    are returned if there are fewer than `k` vectors. Shorter vectors are zero-padded and ids are deduplicated.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components and scores
    that overflow 64 bits saturate at the largest value of the same sign.
    """
    queries, vectors = (_quantise_vectors(df, scale) for df in (queries, vectors))
    return search_shards(
        queries, vectors, partial(_search_shard, k=k), k, desc("score"), block_values
    )


def _quantise_vectors(df: DataFrame, scale: int) -> DataFrame:
    return filter_finite_vectors(df).withColumn(
        "embedding", transform("embedding", lambda x: floor(x * scale))
    )


def _search_shard(
    queries: Vectors, shard: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matches = (
        _scan_postings(*pair, k)
        for pair in product(_split_by_magnitude(queries), _split_by_magnitude(shard))
    )
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _split_by_magnitude(vectors: Vectors) -> list[Vectors]:
    """Split off vectors that could overflow int64, so only their pairs need slower arbitrary-precision arithmetic."""
    limit = math.isqrt(_MAX_SAFE_SCORE // vectors.matrix.shape[1])
    may_overflow = (vectors.matrix.max(axis=1) > limit) | (
        vectors.matrix.min(axis=1) < -limit
    )
    groups = ((~may_overflow, np.int64), (may_overflow, object))
    return [
        Vectors(vectors.ids[mask], vectors.matrix[mask].astype(dtype))
        for mask, dtype in groups
        if mask.any()
    ]


def _scan_postings(
    queries: Vectors, shard: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the postings in chunks of ids with per-chunk upper bounds. Chunks start small to set a threshold early."""
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    start = 0
    dtype = np.result_type(queries.matrix, shard.matrix)
    while start < len(shard.ids):
        chunk = slice(start, start + min(start + _FIRST_RUN, _LONGEST_RUN))
        postings = np.ascontiguousarray(shard.matrix[chunk].T)
        for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            query_idx, vector_idx, score = scores_above(
                queries.matrix[batch], postings, _thresholds(scores[batch, -1], dtype)
            )
            match_ids = shard.ids[chunk][vector_idx]
            score = score.clip(-_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)
            not_self = match_ids != queries.ids[batch][query_idx]
            scores[batch], ids[batch] = _merge_top_k(
                scores[batch],
                ids[batch],
                query_idx[not_self],
                score[not_self],
                match_ids[not_self],
            )
        start = chunk.stop
    has_score = scores > _NO_SCORE
    return (
        np.repeat(queries.ids, has_score.sum(axis=1)),
        ids[has_score],
        scores[has_score],
    )


def _thresholds(kth_scores: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return each query's k-th score or, if it has none yet, a sentinel below any inner product of that dtype."""
    thresholds = kth_scores.astype(dtype)
    thresholds[kth_scores == _NO_SCORE] = (
        -4 * _MAX_SAFE_SCORE if dtype == np.int64 else _NO_SCORE**3
    )
    return thresholds


def scores_above(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and exact score of every pair that exceeds the query's threshold.

    `weights` has one row per query and `postings` one row per term. Postings are sorted by ascending id, so a
    vector that only equals the threshold would lose the tie-break.
    """
    upper_bounds = np.maximum(
        np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)), 0
    )
    sorted_terms = np.argsort(upper_bounds, axis=1)
    cumulative_bounds = np.cumsum(
        np.take_along_axis(upper_bounds, sorted_terms, axis=1), axis=1
    )
    num_non_essential = (cumulative_bounds <= thresholds[:, None]).sum(axis=1)
    is_essential = np.argsort(sorted_terms, axis=1) >= num_non_essential[:, None]
    # Column n is the partial score to exceed while the n terms with the smallest bounds remain to be probed.
    cutoffs = np.column_stack([thresholds, thresholds[:, None] - cumulative_bounds])

    partial_scores = _exact_matmul(weights * is_essential, postings)
    query_idx, vector_idx = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, num_non_essential[:, None], axis=1)
    )
    score = partial_scores[query_idx, vector_idx]
    all_queries = np.arange(len(weights))
    for num_probed in range(1, num_non_essential.max() + 1):
        num_remaining = np.maximum(num_non_essential - num_probed, 0)
        term = sorted_terms[all_queries, num_remaining]
        weight = weights[all_queries, term] * (num_non_essential >= num_probed)
        score = score + weight[query_idx] * postings[term[query_idx], vector_idx]
        competitive = np.flatnonzero(
            score > cutoffs[all_queries, num_remaining][query_idx]
        )
        query_idx = query_idx[competitive]
        vector_idx = vector_idx[competitive]
        score = score[competitive]
    return query_idx, vector_idx, score


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices exactly, using the much faster float64 path when no sum can exceed 53 bits."""
    if int(np.abs(left).sum(axis=1).max()) * int(np.abs(right).max()) < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_queries, k = scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    scores = np.concatenate([scores.ravel(), new_scores])
    ids = np.concatenate([ids.ravel(), new_ids])
    # Bitwise NOT reverses the sort order like negation, but does not overflow on `_NO_SCORE`.
    order = np.lexsort((ids, ~scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return scores[top_k_idx], ids[top_k_idx]
