import numpy as np
import pytest
from pyspark.sql.functions import lit

from pubimpact.llm import queries
from pubimpact.llm.embedding_dedup import IndexSettings, find_embedding_near_duplicates
from pubimpact.llm.multi_index import MultiIndex
from tests.llm.corpus import compute_degrees_and_components
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("other") for name in ("key", "node", "cells", "kept")}
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors):
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    return compute_degrees_and_components(
        range(len(vectors)), np.argwhere(np.triu(cosines >= 0.9, 1)).tolist()
    )


def make_vectors_at_cosines(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3
            * make_vectors_at_cosines(base_vectors, rng.uniform(0.89, 0.92, 1500), rng),
        ]
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = find_embedding_near_duplicates(
        df, settings=IndexSettings(cell_size=16)
    ).toArrow()
    degrees = actual.sort_by("vec_id")["n_links"].to_numpy()
    expected_degrees = np.array([degree for degree, _ in brute_force_dedup(vectors)])
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.97 * expected_degrees.sum() > 1500


def test_skewed_cell_is_tiled_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(1)
    center = l2_normalize(rng.normal(size=(1, 16))).repeat(150, axis=0)
    vectors = np.vstack(
        [make_vectors_at_cosines(center, rng.uniform(0.9, 1, 150), rng), center[:40]]
    )
    vectors = np.vstack([vectors, rng.normal(size=(100, 16))])
    settings = IndexSettings(1.0, recall_queries=300, tile_members=16, tile_visitors=40)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual = find_embedding_near_duplicates(df, settings=settings)
    assert_rows_equal(
        actual,
        [(i, k, c, i == c) for i, (k, c) in enumerate(brute_force_dedup(vectors))],
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [1e300, 1.1e300]),
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
        (None, None),
    ]
    rows += [(24, [2.0, 2.0, 0.1]), (25, [5.0])]
    expected = [(i, 0, i, True) for i in (*range(12), 22, 25, None)] + [
        (20, 3, 20, True)
    ] * 2
    expected += [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert_rows_equal(find_embedding_near_duplicates(embeddings(spark, rows)), expected)


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_empty_and_single_row_input(spark, rows):
    assert_rows_equal(
        find_embedding_near_duplicates(embeddings(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    table = (
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
        .toArrow()
        .sort_by("vec_id")
    )
    expected = brute_force_dedup(np.array(table["embedding"].to_pylist()))
    actual = queries.similar_embedding_groups(spark, corpus_dir)
    assert_rows_equal(actual, [(i, k, c, i == c) for i, (k, c) in enumerate(expected)])


def test_traversal_visits_cells_by_distance():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 7))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for num_cells in (1, 3, 25):
        assert (
            index.nearest_cells(vectors, num_cells) == expected_order[:, :num_cells]
        ).all()
    steps = (expected_order == expected_order[::-1, :1]).argmax(axis=1) + 1
    assert (
        index.steps_to_meet(vectors, vectors[::-1]) == np.minimum(steps, steps[::-1])
    ).all()
