import math

import numpy as np

from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONF, create_df, collect_rows, settings
from tillbook.llm.nearest import top_k, build_voronoi_tiles


def create_vectors_df(spark, rows):
    return create_df(spark, "vec_id long, embedding array<double>", rows)


def brute_force_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        ranked = sorted(
            (-score, i)
            for i, score in enumerate(matrix @ matrix[query_id])
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return expected


def test_top_k_matches_brute_force_with_ties_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.integers(-3, 4, (900, 4)) * rng.integers(0, 5, (900, 1))).astype(
        float
    )
    matrix[::3] = matrix[1]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist())).repartition(3)
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_rows(
            top_k(
                vectors_df.where("vec_id % 5 = 0"),
                vectors_df,
                5,
                query_block=25,
                data_block=200,
            )
        )
    assert sorted(actual) == brute_force_top_k(matrix, range(0, 900, 5), 5)


def test_routes_clustered_vectors_only_to_relevant_query_groups(spark):
    rng = np.random.default_rng(1)
    matrix = (
        np.repeat(np.eye(8), 250, axis=0) * 1000 + rng.integers(-3, 4, (2000, 8))
    ).astype(float)
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.where("vec_id % 10 = 0")
    assignments = collect_rows(
        build_voronoi_tiles(
            queries_df, vectors_df, 3, 1024, query_block=25, data_block=500
        ).data.select("group")
    )
    assert (
        len(set(assignments)) >= 7
        and len(assignments) < 0.4 * len(set(assignments)) * 2000
    )
    assert sorted(
        collect_rows(top_k(queries_df, vectors_df, 3, query_block=25))
    ) == brute_force_top_k(matrix, range(0, 2000, 10), 3)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [(0, [1.0, 2.0]), *invalid_rows, (5, [3.0]), (5, [3.0]), (6, [])]
        )
    )
    actual = collect_rows(top_k(vectors_df.where("vec_id < 5"), vectors_df, 5))
    assert sorted(actual) == [(0, 1, 5, 3.0), (0, 2, 6, 0.0)]


def test_empty_input_on_either_side_returns_no_rows(spark):
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert [
        collect_rows(top_k(*inputs, 5))
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (empty_df, empty_df),
        )
    ] == [[], [], []]
