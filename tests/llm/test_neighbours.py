from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from trailkeeper.llm import jobs
from trailkeeper.llm.hilbert import hilbert_keys
from trailkeeper.llm.neighbours import search_neighbours
from trailkeeper.workspace import create_small_dataframe


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    )


def validate_and_measure_recall(matrix, query_step, neighbours_df):
    """Assert that neighbours are correctly ranked with exact distances, and return recall@10."""
    matrix = matrix.astype(np.float64)
    rows = sorted(neighbours_df.collect())
    hits = []
    for query_id in range(0, len(matrix), query_step):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in rows if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(
            zip(scores, neighbour_ids)
        ) == list(zip(scores, neighbour_ids))
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        hits += np.isin(
            np.argsort(distances, kind="stable")[:10], neighbour_ids
        ).tolist()
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (7, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_window_meets_recall_target_on_clustered_vectors_with_duplicates(
    as_if_large,
):
    rng = np.random.default_rng(8)
    centres = rng.choice(rng.normal(size=(150, 32)), 6000)
    matrix = rng.normal(centres, 0.03).astype("f4")
    matrix[::3] = matrix[0]
    vectors_df = embeddings(as_if_large, list(enumerate(matrix.tolist())))
    result = search_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), block_points=100
    )
    assert result.points == 4001 and result.window < 80
    assert validate_and_measure_recall(matrix, 10, result.neighbours) >= 0.9


def test_search_breaks_ties_by_id_and_skips_invalid_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [1, 1]),
        (4, [1, -1]),
        (9, [1, 0]),
        (3, [4, 4]),
        (None, [1, 0]),
    ]
    rows += list(
        zip(
            range(10, 90, 10),
            [None, [], [0, -0.0], [1, None], [nan, 1], [-inf, 1], [1], [1, 0, 0]],
        )
    )
    vectors_df = embeddings(spark, rows)
    result_df = search_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0")
    ).neighbours
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 9, 0.0),
        (0, 2, 4, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, 3, 5.0),
    ]


def test_search_accepts_queries_outside_the_dataset(spark):
    result_df = search_neighbours(
        embeddings(spark, [(1, [1]), (2, [5])]), embeddings(spark, [(2, [4])]), k=1
    ).neighbours
    assert list(map(tuple, result_df.collect())) == [(2, 1, 2, 1.0)]


def test_search_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(0, [1, 2])])
    assert all(
        search_neighbours(*dfs).neighbours.isEmpty()
        for dfs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_nearest_embeddings_job_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matrix = np.array(
        [
            row.embedding
            for row in jobs.read_table(spark, data_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert (
        validate_and_measure_recall(
            matrix, 100, jobs.nearest_embeddings(spark, data_dir)
        )
        >= 0.9
    )
