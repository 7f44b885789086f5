"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from macroloom.llm import jobs, vector_search
from macroloom.llm.vector_search import find_top_candidates, segment_statistics, top_k
from tests.llm.corpus import make_df, write_tables, table, with_extra_columns


def brute_force_top_k(
    queries: dict, candidates: dict, k: int, by_distance: bool = False
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(
                (a - b) ** 2 if by_distance else a * b for a, b in zip(query, vector)
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_ids = sorted(
            scores, key=lambda i: (scores[i] if by_distance else -scores[i], i)
        )[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return sorted(results)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 400)


def test_lower_bounds_converge_to_exact_distance():
    left, right = np.random.default_rng(0).normal(size=(2, 500, 64))
    distances = [
        np.square(
            segment_statistics(left, length) - segment_statistics(right, length)
        ).sum(axis=1)
        for length in (32, 8, 2, 1)
    ]
    assert np.all(np.diff(distances, axis=0) >= 0)
    assert distances[-1] == pytest.approx(np.square(left - right).sum(axis=1))


@pytest.mark.parametrize("by_distance", [False, True])
def test_prunes_most_candidates_before_exact_scoring(monkeypatch, by_distance):
    scored_counts = []
    original_scorer = vector_search._merits

    def counting_scorer(query, candidates, by_distance):
        scored_counts.append(len(candidates))
        return original_scorer(query, candidates, by_distance)

    monkeypatch.setattr(vector_search, "_merits", counting_scorer)
    random_walks = np.random.default_rng(0).integers(-9, 10, (4000, 64)).cumsum(axis=1)
    find_top_candidates(random_walks[:10], random_walks, np.arange(10), 5, by_distance)
    assert sum(scored_counts) < 0.05 * 10 * 4000


def test_job_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, tmp_path, small_blocks
):
    vectors = (
        np.random.default_rng(1).normal(0, 0.1, (900, 20)).astype(np.float32).tolist()
    )
    vectors[::3] = [vectors[0]] * 300
    invalid = {20: None, 40: [None] * 20, 41: [math.nan] * 20, 43: [1.0, -math.inf]}
    valid = {
        80: [],
        100: [0.0] * 20,
        140: [0.5],
        -20: [2.0**24, 0.25],
        -7: [2.0**24, 1 / 64],
    }
    rows = dict(enumerate(vectors)) | invalid | valid
    embeddings = table(rows.items(), "vec_id bigint, embedding array<float>")
    result_df = jobs.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=embeddings)
    )
    quantized = {
        i: [math.floor(64 * x) for x in v] for i, v in rows.items() if i not in invalid
    }
    queries = {i: vector for i, vector in quantized.items() if i % 20 == 0}
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(queries, quantized, 20)


def test_euclidean_top_k_matches_brute_force_for_float_vectors(spark, small_blocks):
    vectors = dict(
        enumerate((np.random.default_rng(2).integers(-3, 4, (600, 5)) / 4).tolist())
    )
    vectors_df = make_df(
        spark, vectors.items(), "vec_id bigint, embedding array<double>"
    )
    result_df = top_k(vectors_df.where("vec_id < 20"), vectors_df, 3, "euclidean")
    queries = {i: vectors[i] for i in range(20)}
    assert sorted(result_df.collect()) == brute_force_top_k(
        queries, vectors, 3, by_distance=True
    )


def test_handles_duplicate_ids_null_ids_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (1, [5, 5]),
        (1, [2, 2]),
        (None, [9, 9]),
        (2, [-1, 0]),
    ]
    vectors_df = make_df(spark, rows, "vec_id int, embedding array<int>")
    vectors_df = with_extra_columns(vectors_df, "score", "rank", "block", "query_id")
    queries_df = vectors_df.where("vec_id = 0")
    assert sorted(top_k(queries_df, vectors_df, 9).collect()) == [
        (0, 1, 1, 4),
        (0, 2, 2, -1),
    ]
    assert top_k(queries_df, vectors_df.limit(0), 9).collect() == []
    assert top_k(queries_df.limit(0), vectors_df, 9).collect() == []


def test_scores_saturate_on_int64_overflow(spark):
    rows = [(0, [2**40]), (1, [2**30]), (2, [2**50]), (3, [3]), (4, [-(2**60)])]
    vectors_df = make_df(spark, rows, "vec_id bigint, embedding array<bigint>")
    actual = sorted(top_k(vectors_df.where("vec_id = 0"), vectors_df, 4).collect())
    int64_max = 2**63 - 1
    assert [row[2:] for row in actual] == [
        (1, int64_max),
        (2, int64_max),
        (3, 3 * 2**40),
        (4, -int64_max),
    ]
