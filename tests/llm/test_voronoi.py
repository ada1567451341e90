"""Compare the Voronoi join with a brute-force inner product search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_tuples
from trendloom.llm.voronoi import SearchSettings, route_to_tiles, top_inner_products

SMALL_TILE_SETTINGS = SearchSettings(n_pivots=40, block_queries=10, block_vectors=60)


@pytest.fixture(scope="module")
def vectors(frame):
    def make_vectors_df(rows):
        conflicting_columns = dict.fromkeys(
            ["cell", "radius", "group", "score", "rank"], F.lit("clash")
        )
        return frame("vec_id bigint, embedding array<float>", rows).withColumns(
            conflicting_columns
        )

    return make_vectors_df


def make_clustered_vectors(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    centroids = 200 * np.vstack([np.eye(4), -np.eye(4)])
    return centroids[rng.integers(0, 8, n_rows)] + rng.integers(-3, 4, (n_rows, 4))


@pytest.mark.parametrize("settings", [SearchSettings(), SMALL_TILE_SETTINGS])
def test_search_is_exact_with_ties_duplicates_and_unequal_norms(
    vectors, as_if_large, settings
):
    rng = np.random.default_rng(16)
    parts = [make_clustered_vectors(rng, 300), [[200, 1, 0, 0]] * 200]
    parts += [rng.integers(-2, 3, (100, 4)), [[0] * 4] * 9]
    matrix = rng.permutation(np.vstack(parts))
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id, _ in rows[::3]:
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        top_inner_products(vectors(rows[::3]), vectors(rows), 5, settings), expected
    )


def test_routing_prunes_candidates_per_group(vectors):
    rows = list(
        enumerate(make_clustered_vectors(np.random.default_rng(17), 800).tolist())
    )
    queries_df, candidates_df = route_to_tiles(
        vectors(rows[::8]), vectors(rows), 5, SMALL_TILE_SETTINGS
    )
    n_blocks = queries_df.select("group", "query_block").distinct().count()
    assert n_blocks >= 8 and candidates_df.count() < n_blocks * len(rows) / 3


def test_handles_invalid_duplicate_and_variable_length_vectors(vectors):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [np.nan, 1.0]),
        (7, [np.inf, 1.0]),
        (None, [9.0]),
    ]
    queries_df = vectors(
        [valid_rows[0], valid_rows[0], (8, [1.0, 1.0, 5.0]), *invalid_rows]
    )
    result_df = top_inner_products(
        queries_df, vectors([*valid_rows, valid_rows[1], *invalid_rows]), k=5
    )
    assert collect_sorted_tuples(result_df) == [
        *[(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)],
        *[(8, 1, 1, 3.0), (8, 2, 2, 3.0), (8, 3, 2, 3.0), (8, 4, 3, 0.0)],
    ]


def test_returns_no_rows_without_queries_or_candidates(vectors):
    empty_df = vectors([])
    single_df = vectors([(1, [1.0])])
    for queries_df, data_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries_df, data_df, k=2).isEmpty()
