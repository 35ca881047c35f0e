import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import read_parquet_rows
from tests.support import get_executed_plan
from tillwatch.llm.neighbours import LshConfig, _ShardIndex, nearest_neighbours
from tillwatch.llm.queries import best_matches, nearest_vectors
from tillwatch.llm.support.vectors import Vectors
from tillwatch.llm.top_k import scores_above, top_inner_products
from tillwatch.sources.literals import create_literal_df

MAX_INT64 = 2**63 - 1
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
    (None, [1.0, 1.0]),
]


def make_vectors_df(spark, rows):
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {name: lit("own") for name in ("score", "rank", "cell", "is_query")}
    )


def brute_force_top_k(rows, is_query, k, metric, sign):
    """Return each query's top `k` matches as (query, rank, id, score), ranked by ascending `sign` times `metric`."""
    dimension = max(len(vector) for _, vector in rows)
    vectors = {
        vec_id: np.pad(np.array(vector, float), (0, dimension - len(vector)))
        for vec_id, vector in rows
    }
    matches = []
    for query_id in filter(is_query, vectors):
        scored = sorted(
            (sign * metric(vectors[query_id], other), vec_id)
            for vec_id, other in vectors.items()
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(matches)


def inner_product(one, other):
    one, other = (
        [min(max(math.floor(256 * x), -MAX_INT64 - 1), MAX_INT64) for x in vector]
        for vector in (one, other)
    )
    return min(
        max(sum(x * y for x, y in zip(one, other, strict=True)), -MAX_INT64), MAX_INT64
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("size", [3, 10**8])
def test_pruning_keeps_exactly_the_scores_above_the_threshold(size):
    rng = np.random.default_rng(size)
    weights = rng.integers(-size, size, (30, 12))
    postings = rng.integers(-size, size, (12, 200))
    scores = weights @ postings
    thresholds = np.sort(scores)[:, -4]
    query_indices, vector_indices, actual_scores = scores_above(
        weights, postings, thresholds
    )
    assert np.array_equal(
        [query_indices, vector_indices], np.nonzero(scores > thresholds[:, None])
    )
    assert np.array_equal(actual_scores, scores[query_indices, vector_indices])


def test_top_k_is_exact_across_shards_with_ties_and_edge_cases(spark):
    rows = list(
        enumerate((np.random.default_rng(0).integers(-2, 3, (400, 4)) / 3).tolist())
    )
    rows += [(500, []), (510, [0.5]), (520, [1e6, -1e6, 3.0]), (930, [1e30])]
    vectors_df = make_vectors_df(spark, rows + rows[:30] + INVALID_VECTORS)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0 OR vec_id > 900"),
        vectors_df,
        block_values=300,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 5 == 0, 5, inner_product, -1
    )
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("k", [3, 200])
def test_top_k_is_exact_for_mixed_magnitude_vectors(spark, k):
    rng = np.random.default_rng(3)
    rows = list(
        enumerate(
            (
                rng.normal(0, 1, (150, 3)) * rng.choice([1, 2e6, 1e9, 1e30], (150, 1))
            ).tolist()
        )
    )
    # The large terms in the inner product of 200 and 201 cancel, leaving a score that double precision would lose.
    rows += [(200, [1e12, 1e12, 1.0]), (201, [1e12, -1e12, 1.0]), (202, [0.0])]
    result_df = top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), k
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, lambda vec_id: True, k, inner_product, -1
    )


def test_top_k_on_sample_vectors_matches_brute_force(spark, sample_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(sample_data, "embeddings")
    ]
    expected = brute_force_top_k(
        rows, lambda vec_id: vec_id % 50 == 0, 5, inner_product, -1
    )
    assert sorted(best_matches(spark, sample_data).collect()) == expected


def test_neighbours_of_sample_vectors_have_high_recall_and_exact_distances(
    spark, sample_data
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(sample_data, "embeddings")
    }
    actual = nearest_vectors(spark, sample_data).collect()
    expected = brute_force_top_k(
        list(vectors.items()), lambda vec_id: vec_id % 100 == 0, 10, math.dist, 1
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert all(
        math.isclose(row.score, math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )


def test_neighbour_search_handles_mixed_scales_and_duplicates(spark):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(centre, stddev, (150, 8))
        for centre, stddev in ((0, 1e-4), (5, 1), (1e4, 300), (2, 0))
    ]
    rows = [*enumerate(np.vstack(clusters).tolist()), (700, [5.0])]
    vectors_df = make_vectors_df(
        spark, rows + rows[:30] + INVALID_VECTORS + [(910, [0.0, 0.0]), (920, [])]
    )
    actual = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0 OR vec_id > 900"),
        vectors_df,
        block_values=2000,
    ).collect()
    expected = brute_force_top_k(
        rows, lambda vec_id: vec_id % 10 == 0, 10, math.dist, 1
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.97
    assert [row.vec_id for row in sorted(actual) if row.query_id == 500] == list(
        range(450, 460)
    )


def test_lsh_index_verifies_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    shard = Vectors(
        np.arange(4000),
        rng.normal(0, 1, (100, 16)).repeat(40, 0) + rng.normal(0, 0.1, (4000, 16)),
    )
    searches = _ShardIndex(shard, LshConfig()).search(
        Vectors(shard.ids[::200], shard.matrix[::200]), 10
    )
    assert max(search.verified for search in searches) <= 40


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_search_returns_all_pairs_when_fewer_than_k_vectors(spark, search):
    for count in (0, 1, 3):
        vectors_df = make_vectors_df(
            spark, [(vec_id, [1.0 + vec_id, -1e3 * vec_id]) for vec_id in range(count)]
        )
        assert search(vectors_df, vectors_df).count() == count * (count - 1)
