from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.hilbert import compute_hilbert_keys
from pricewright.llm.neighbours import CurveSearchConfig, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def search(make_frame, matrix, k, config):
    """Query every 20th row, check scores and ranks, and return mean recall against brute force and the search reach."""
    matrix = matrix.astype(np.float32).astype(float)
    vectors = make_frame(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k, config
    )
    neighbours, recalls = defaultdict(list), []
    for row in sorted(result.pairs.collect()):
        neighbours[row.query_id].append(row)
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        neighbour_ids = {row.vec_id for row in neighbours[query_id]}
        expected = [
            (vec_id, scores[vec_id])
            for vec_id in exact_ranking
            if vec_id in neighbour_ids
        ]
        assert [
            (row.rank, (row.vec_id, row.score)) for row in neighbours[query_id]
        ] == list(enumerate(expected, 1))
        assert len(neighbour_ids) == k
        recalls.append(len(neighbour_ids & set(exact_ranking[:k])) / k)
    return np.mean(recalls), result.reach


def test_high_recall_with_narrow_windows_on_clustered_vectors(make_frame):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(150, 32))[rng.integers(0, 150, 6_000)] + rng.normal(
        0, 0.05, (6_000, 32)
    )
    recall, reach = search(
        make_frame,
        matrix / np.linalg.norm(matrix, axis=1)[:, None],
        10,
        CurveSearchConfig(),
    )
    assert recall >= 0.9 and reach < 100


def test_high_recall_on_random_vectors_with_varying_norms_and_duplicates(
    make_frame, no_broadcasts
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 24)) * rng.uniform(0.2, 3, (3_000, 1))
    matrix[::3] = 3 * matrix[0]
    recall, _ = search(
        make_frame,
        matrix,
        10,
        CurveSearchConfig(probe_queries=60, max_cell_rows=200, max_block_queries=30),
    )
    assert recall >= 0.9


def test_handles_edge_case_rows_and_ties(make_frame):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (7, [-1, 0]),
        (7, [9, 9]),
    ]
    rows += [(None, [5, 5]), (8, [1, 1, 1])]
    rows += [
        (20, None),
        (40, [0, 0]),
        (60, [1, None]),
        (80, [1, float("nan")]),
        (100, [float("inf"), 1]),
        (120, []),
    ]
    vectors = make_frame(rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["score", "rank", "draw", "curve"], F.lit("mine"))
    )
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20
    ).pairs
    assert sorted(map(tuple, neighbours.collect())) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 7, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_no_candidates(make_frame, rows):
    vectors = make_frame(rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors, vectors, 3).pairs.collect() == []
