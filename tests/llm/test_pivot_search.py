import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillworks.jobs import equivalent_sql
from tillworks.llm.jobs import nearest_vectors
from tillworks.llm.pivot_search import CandidateBlock, PivotIndex

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_EMBEDDINGS = [
    *[(0, [1.0, -0.001])] * 2,
    (-50, [0.0, 0.0]),
    (50, None),
    (100, [None, 1.0]),
    (150, [NAN, 1.0]),
    (1, [-INFINITY, 1.0]),
    (None, [9.0, 9.0]),
    (2, [0.5, 0.5]),
    (3, [0.5, 0.5]),
    (3, [0.7, 0.5]),
    (4, [-3000.0, 2.0]),
]


def vectors(spark, rows):
    return create_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("width", "largest"), [(2, 3), (3, 200), (40, 100), (4, 10**9)]
)
def test_matches_brute_force_across_blocks(spark, width, largest):
    points = np.random.default_rng(width).integers(-largest, largest, (600, width))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result = PivotIndex.build(vectors(spark, rows), pivots=8).search(
        vectors(spark, rows[::2]), 5, block_rows=200
    )
    assert_same_rows(result.collect(), brute_force_top_k(rows[::2], rows, 5))


@pytest.mark.parametrize("query_size", [1, 2**11, 2**13, 2**25, 2**29])
@pytest.mark.parametrize("size", [1, 2**11, 2**13, 2**25, 2**29])
def test_close_scores_are_exact_around_float_precision_limits(size, query_size):
    rng = np.random.default_rng(size)
    points = size + rng.integers(-2, 3, (300, 3))
    query = query_size + np.array([1, 0, -1])
    pivots = np.vstack([np.zeros(3), points[:4]])
    *distances, query_distances = np.linalg.norm(
        np.vstack([points, query])[:, None] - pivots, axis=2
    )
    block = CandidateBlock(
        pa.table(
            {"vec_id": range(300), "vector": points.tolist(), "distances": distances}
        )
    )
    top_k, _ = block.best(-1, query, query_distances, 20)
    expected = brute_force_top_k(
        [(-1, query.tolist())], list(enumerate(points.tolist())), 20
    )
    assert top_k.tolist() == [[vec_id, score] for _, _, vec_id, score in expected]


def test_bounds_prune_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 32))
    centroids *= 250 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[np.arange(4000) % 20] + rng.normal(scale=3, size=(4000, 32))
    ).astype(int)
    block = CandidateBlock(
        PivotIndex.build(vectors(spark, enumerate(points.tolist()))).table.toArrow()
    )
    top_k, num_scored = block.best(
        block.ids[0], block.vectors[0], block.distances[:, 0], 5
    )
    expected = brute_force_top_k(
        [(block.ids[0], block.vectors[0])], list(enumerate(points)), 5
    )
    assert top_k.tolist() == [[vec_id, score] for _, _, vec_id, score in expected]
    assert num_scored < 400


def test_zero_pads_short_vectors_and_excludes_oversized_norms(spark):
    rows = [(1, []), (2, [3]), (3, [1, -2])]
    queries = [(7, [1, 1, 9]), (1, [])]
    index = PivotIndex.build(
        with_conflicting_columns(vectors(spark, [*rows, (4, [2**40])]))
    )
    assert_same_rows(
        index.search(vectors(spark, queries), 5).collect(),
        brute_force_top_k(queries, rows, 5),
    )


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_EMBEDDINGS, [(0, [1.0])], [(1, [1.0])], []]
)
def test_job_matches_equivalent_sql(spark, corpus, sample_dir, rows):
    data_dir = sample_dir if rows is None else corpus(embeddings=rows)
    result = nearest_vectors(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result.collect(), run_corpus_sql(equivalent_sql(nearest_vectors), data_dir)
    )
