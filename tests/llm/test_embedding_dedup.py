import math

import numpy as np
import pytest

from reeltally.llm import embedding_dedup
from reeltally.llm.embedding_dedup import SearchPlan, find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((3_000, 48)))
    vectors = np.vstack(
        [
            base,
            generate_vectors_at_cosine(rng, base[:2_000], 0.9501),
            generate_vectors_at_cosine(rng, base[2_000:], 0.9499),
        ]
    )
    vectors_df = create_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result = (
        find_near_duplicate_vectors(vectors_df, cell_vectors=100)
        .toArrow()
        .sort_by("vec_id")
    )
    n_links = result["n_links"].to_numpy()
    expected = np.bincount(
        np.ravel(brute_force.find_cosine_similar_pairs(vectors)), minlength=len(vectors)
    )
    assert (n_links <= expected).all()
    assert n_links.sum() / expected.sum() >= 0.985


def test_counts_each_link_once_when_cluster_exceeds_cell_size(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((400, 32)))
    cluster = generate_vectors_at_cosine(rng, np.repeat(base[:1], 200, axis=0), 0.999)
    vectors = np.vstack([base, cluster, cluster[:50], cluster[:20] * 3])
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = create_dataframe(
        spark, list(zip(ids, vectors.tolist())), VECTORS_SCHEMA
    )
    expected = zip(
        ids,
        brute_force.find_connected_components(
            ids, brute_force.find_cosine_similar_pairs(vectors)
        ),
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, cell_vectors=25),
        [
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, (component_id, n_links) in expected
        ],
    )


@pytest.mark.parametrize("max_balls", [1, embedding_dedup.MAX_BALLS])
def test_preserves_links_between_dense_clusters_and_border_points(
    spark, monkeypatch, max_balls
):
    monkeypatch.setattr(embedding_dedup, "MAX_BALLS", max_balls)
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((200, 32)))
    centroids = np.vstack([base[:2], generate_vectors_at_cosine(rng, base[:1], 0.951)])
    clusters = generate_vectors_at_cosine(
        rng, np.repeat(centroids, 150, axis=0), 0.9995
    )
    border_points = generate_vectors_at_cosine(
        rng, np.repeat(centroids, 20, axis=0), 0.97
    )
    vectors = np.vstack([base, clusters, border_points, clusters[::10]])
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = create_dataframe(
        spark, list(zip(ids, vectors.tolist())), VECTORS_SCHEMA
    )
    expected = zip(
        ids,
        brute_force.find_connected_components(
            ids, brute_force.find_cosine_similar_pairs(vectors)
        ),
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, recall=1 - 1e-9, cell_vectors=30),
        [
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, (component_id, n_links) in expected
        ],
    )


def test_skips_pairwise_search_for_large_near_duplicate_clusters(spark, monkeypatch):
    def fail_on_tile_search(tile, plan):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(embedding_dedup, "_search_tile", fail_on_tile_search)
    rng = np.random.default_rng(4)
    vectors_8d, vectors_12d = (
        1 + 0.01 * rng.standard_normal((5_000, dim)) for dim in (8, 12)
    )
    vectors_df = create_dataframe(
        spark,
        list(enumerate([*vectors_8d.tolist(), *(vectors_12d * -1e300).tolist()])),
        VECTORS_SCHEMA,
    )
    expected = [(n, 4_999, n - n % 5_000, n % 5_000 == 0) for n in range(10_000)]
    assert_rows_equal(find_near_duplicate_vectors(vectors_df), expected)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [1e300, 1e299]),
        (21, [1e-300, 0.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
        (40, [1.0] * 20_000),
        (41, [2.0] * 20_000),
    ]
    expected += [
        (30, 0, 30, True),
        (None, 0, None, True),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_dataframe(spark, rows, VECTORS_SCHEMA))
        ),
        expected,
    )


def test_empty_table(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(create_dataframe(spark, [], VECTORS_SCHEMA)), []
    )


def test_table_count_grows_sublinearly_with_vector_count():
    small_plan, large_plan = (
        SearchPlan.calibrate(n_cells, 0.95, 0.995, 0) for n_cells in (1e3, 1e6)
    )
    assert small_plan.n_tables < large_plan.n_tables < 4 * small_plan.n_tables
