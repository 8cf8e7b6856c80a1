import math

import numpy as np
import pyarrow as pa

from starsift.llm.centroids import CentroidGraph, fit_balanced_centres, nearest_centres
from starsift.llm.neighbours import IndexSettings, build_index, exact_neighbours, recall
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return with_conflicting_columns(spark, pa.table(columns))


def hits(results_df):
    hits_by_query = {}
    for row in sorted(results_df.collect()):
        hits_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def make_clustered_vectors(n_vectors, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((30, 16))
    vectors = centroids[rng.integers(30, size=n_vectors)] + 0.4 * rng.standard_normal(
        (n_vectors, 16)
    )
    return (vectors * rng.uniform(0.5, 2, (n_vectors, 1))).astype(np.float32)


def test_recall_with_varying_norms_and_duplicate_vectors(spark, nothing_is_small):
    matrix = make_clustered_vectors(1800, 0)
    matrix[::3] = 2 * matrix[1]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(spark, list(vectors.items()))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    index = build_index(
        embeddings_df,
        IndexSettings(sample_values=16 * 900, shard_postings=256, block_queries=16),
    )
    approximate_df = index.search(queries_df, 10).cache()
    actual = hits(approximate_df)
    expected = brute_force.nearest_neighbors(vectors, range(0, 1800, 20), 10)

    assert index.vectors.count() == 1800 and index.list_bounds[-1] > 1800
    assert all(len(actual[query_id]) == 10 for query_id in expected)
    assert all(
        actual[query_id] == expected[query_id] for query_id in range(0, 1800, 60)
    )
    recall_at_k = np.mean(
        [
            hit in actual[query_id]
            for query_id, top_k in expected.items()
            for hit in top_k
        ]
    )
    exact_df = exact_neighbours(embeddings_df, queries_df, 10)
    assert hits(exact_df) == expected
    assert recall_at_k >= 0.9 and math.isclose(
        recall(approximate_df, exact_df), recall_at_k
    )
    approximate_df.unpersist()


def test_search_ignores_invalid_vectors_and_returns_all_valid_ones(spark):
    valid_vectors = {
        0: [1.0, 2.0],
        1: [1.0, 2.0],
        2: [-1.0, 0.5],
        3: [4.0],
        -4: [0.0, 1.0, 8.0],
    }
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    embeddings_df = embeddings(
        spark,
        [*valid_vectors.items(), *invalid_rows, (None, [1.0, 1.0]), (0, [1.0, 2.0])],
    )
    index = build_index(embeddings_df, IndexSettings(list_vectors=1))
    assert hits(index.search(embeddings_df, 20)) == brute_force.nearest_neighbors(
        valid_vectors, valid_vectors, 20
    )


def test_search_is_empty_when_index_has_no_other_vectors(spark):
    single_vector_df = embeddings(spark, [(0, [1.0])])
    assert build_index(single_vector_df).search(single_vector_df, 3).isEmpty()
    assert build_index(embeddings(spark, [])).search(single_vector_df, 3).isEmpty()


def test_posting_lists_are_balanced_and_graph_finds_nearby_centroids():
    points = make_clustered_vectors(6000, 1)
    centroids = fit_balanced_centres(points, 300, seed=0)
    cluster_sizes = np.bincount(
        nearest_centres(points, centroids, 1)[0][:, 0], minlength=len(centroids)
    )
    assert cluster_sizes.max() < 4 * cluster_sizes.mean()

    actual = set(
        zip(
            *CentroidGraph(centroids, cluster_sizes, seed=0).select(
                points[:200], 1.2, 1
            )
        )
    )
    distances = np.linalg.norm(points[:200, None] - centroids, axis=2)
    expected = set(
        zip(*np.nonzero(distances <= 1.2 * distances.min(axis=1, keepdims=True)))
    )
    assert len(actual & expected) >= 0.98 * len(actual | expected)
