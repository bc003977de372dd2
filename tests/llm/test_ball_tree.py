import numpy as np

from renalflow.llm.ball_tree import Ball, BlockSearch, quantise, top_k_by_inner_product
from tests.comparison import assert_rows_equal
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int):
    for query_id in query_ids:
        candidates = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, candidate_id, -negated_score


def test_top_k_matches_brute_force_across_shards_and_blocks_with_duplicates(spark):
    points = np.random.default_rng(1).integers(-4, 5, (2400, 4))
    points[::3] = [4, 4, -4, 0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = top_k_by_inner_product(
        vectors_df, queries_df, 5, shard_rows=300, block_queries=50
    )
    assert_rows_equal(actual, brute_force_top_k(vectors, range(0, 2400, 20), 5))


def test_bounds_and_shared_score_threshold_prune_candidates():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-200, 200, (40, 16)), 100, axis=0)
    points += rng.integers(-5, 6, points.shape)
    ids, queries = np.arange(4000), points[::80]
    root = Ball.around(points, ids, 32)

    def run_search(min_scores: np.ndarray) -> BlockSearch:
        search = BlockSearch(
            np.full(50, -1), queries, min_scores, np.full(50, 10**6), 3
        )
        search.run(root, ids, points)
        return search

    baseline = run_search(np.full(50, -(10**9)))
    assert (baseline.scores == -np.sort(-(queries @ points.T))[:, :3]).all()
    assert baseline.pairs_scored < 50 * 4000 / 2
    assert (
        run_search(2 * baseline.scores[:, 0]).pairs_scored < baseline.pairs_scored / 4
    )


def test_handles_nulls_duplicate_ids_and_mixed_dimensions(spark):
    vectors = {1: [2**30, 3], 2: [2**30 + 1, 1, 5], 3: [], 4: [-1], 5: [0, 0]}
    rows = [
        *vectors.items(),
        (4, [-1]),
        (4, [-2]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
    ]
    rows = table(
        spark, f"{VECTORS_SCHEMA}, shard string", [(*row, "mine") for row in rows]
    )
    actual = top_k_by_inner_product(rows, rows, 9, shard_rows=2)
    assert_rows_equal(actual, brute_force_top_k(vectors, vectors, 9))


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])]
    )
    actual = top_k_by_inner_product(vectors_df, vectors_df.filter("vec_id = 1"), 2)
    assert_rows_equal(actual, [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)])


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    raw_vectors = [
        [0.5, -0.001],
        [],
        [float("nan")],
        [float("-inf")],
        [1.0, None],
        None,
    ]
    vectors_df = table(spark, "x array<float>", [(vector,) for vector in raw_vectors])
    actual = [row[0] for row in vectors_df.select(quantise("x", 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None]


def test_handles_empty_input(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    assert top_k_by_inner_product(empty_df, single_row_df, 3).collect() == []
    assert top_k_by_inner_product(single_row_df, empty_df, 3).collect() == []
