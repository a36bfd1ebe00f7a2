"""Test nearest neighbour search with the inverted multi-index against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from cartlake.llm.neighbours import build_index, cells_by_distance
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 5
) -> list[tuple]:
    vectors = vectors.astype(np.float64)
    norms = np.sqrt((vectors**2).sum(axis=1))
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        rows += [
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(top_k, 1)
        ]
    return rows


def test_all_cells_are_yielded_in_order_of_summed_distance():
    first, second = np.random.default_rng(0).random((2, 9))
    assert (
        list(cells_by_distance(first, second))
        == np.argsort(np.add.outer(first, second).ravel()).tolist()
    )


@pytest.mark.parametrize(
    "spread, most_visits", [(0.3, 0.15), (100, 0.7)], ids=["clustered", "uniform"]
)
def test_meets_recall_target_without_probing_all_cells(spark, spread, most_visits):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
    vectors = (centres + spread * rng.normal(size=(3000, 24))).astype("f")
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, sample_rows=1500)
    queries = df.where("vec_id % 20 = 0")
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 3000, 20)
        )
    }
    recall = len(
        exact
        & {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in collect_rows(index.search(queries))
        }
    ) / len(exact)
    assert recall >= 0.9 and index.recall(queries) == pytest.approx(recall)
    assert index.sizes.sum() == 3000 and index.visits <= most_visits * len(index.sizes)


def test_skewed_cell_is_split_into_blocks_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr("cartlake.llm.neighbours.BLOCK_ROWS", 50)
    vectors = np.random.default_rng(2).normal(size=(600, 7)).astype("f")
    vectors[1::3] = vectors[1]
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df)
    result = replace(index, visits=len(index.sizes)).search(df.where("vec_id % 4 = 0"))
    assert_rows(result, brute_force_neighbours(vectors, range(0, 600, 4)))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [-2e38, 0.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_clashing_columns(
        make_df(
            spark,
            [*valid_rows, *enumerate(invalid, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    expected = [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
        (2, 1, 1, -0.6),
        (2, 2, 0, -1.0),
    ]
    assert_rows(build_index(df).search(df), expected)


def test_single_one_dimensional_vector_has_no_neighbours(spark):
    df = make_df(spark, [(0, [2.0])], VECTORS_SCHEMA)
    assert_rows(build_index(df).search(df), [])
