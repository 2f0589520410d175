import numpy as np
import pytest

from farelens.llm.neighbours import (
    LshConfig,
    ShardIndex,
    nearest_neighbours,
    perturbations,
)
from tests.helpers import make_df, values

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def make_clustered_vectors(rng, n_rows):
    return rng.standard_normal((40, 32))[
        rng.integers(40, size=n_rows)
    ] + 0.2 * rng.standard_normal((n_rows, 32))


def test_probes_start_at_query_bucket_and_never_perturb_a_projection_both_ways():
    probe_masks = perturbations(projections=2, probes=100)
    assert probe_masks[:3].tolist() == [[0, 0, 0, 0], [1, 0, 0, 0], [0, 1, 0, 0]]
    assert len(probe_masks) == len(set(map(tuple, probe_masks))) == 3**2


@pytest.mark.parametrize("shape", ["uniform", "uneven"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(7)
    matrix = (
        rng.standard_normal((3000, 32))
        if shape == "uniform"
        else make_clustered_vectors(rng, 3000)
    )
    matrix = (
        (matrix * (rng.lognormal(0, 0.5, (3000, 1)) if shape == "uneven" else 1))
        .astype("f4")
        .astype("f8")
    )
    vectors = make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    result = values(
        nearest_neighbours(
            vectors, vectors.filter("vec_id % 50 = 0"), 10, LshConfig(shard_rows=1500)
        )
    )

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, neighbour)
        for query in range(0, 3000, 50)
        for neighbour in np.argsort(-scores[query])[:10]
    }
    assert len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in result}
    ) >= 0.93 * len(ground_truth)
    exact_scores = [scores[query, neighbour] for query, _, neighbour, _ in result]
    assert [score for *_, score in result] == pytest.approx(exact_scores, rel=1e-12)
    assert result == sorted(result, key=lambda row: (row[0], -row[3]))
    assert [rank for _, rank, _, _ in result] == list(range(1, 11)) * 60


def test_search_prunes_most_vectors_on_clustered_data():
    matrix = make_clustered_vectors(np.random.default_rng(8), 4000)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = ShardIndex(np.arange(4000), matrix, 10, LshConfig())
    hits = sum(
        len(
            set(index.search(matrix[n], n)[0])
            & set(np.argsort(matrix @ matrix[n])[-11:])
        )
        for n in range(50)
    )
    assert hits >= 0.93 * 500
    assert index.examined < 0.05 * 50 * 4000


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (4, [2, 5]),
        (3, [2, 7]),
        (3, [9, 9]),
        (5, [-1, 0]),
    ]
    rows += [(6, [1, 1, 1]), (None, [9, 9])]
    vectors = make_df(
        spark, VECTOR_SCHEMA, rows + list(enumerate(invalid_vectors, 10))
    ).selectExpr("*", "1 AS score", "2 AS shard")
    queries = vectors.filter("vec_id = 0 OR vec_id > 5")
    assert values(nearest_neighbours(vectors, queries, 20)) == [
        (0, 1, 3, 2),
        (0, 2, 4, 2),
        (0, 3, 5, -1),
    ]
    assert nearest_neighbours(vectors.limit(0), queries, 20).isEmpty()
    assert nearest_neighbours(vectors, queries.limit(0), 20).isEmpty()


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = make_df(spark, VECTOR_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(500)])
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, LshConfig(shard_rows=100)
    )
    assert values(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]
