import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import (
    index_by_id,
    reference_connected_components,
    create_test_df,
)
from tillroll.llm import queries
from tillroll.llm.embedding_dedup import IndexSettings, embedding_duplicates

DDL = "vec_id bigint, embedding array<double>, label int"


def reference_similar_pairs(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    return list(map(tuple, np.argwhere(np.triu(adjacency, 1)).tolist()))


def make_embedding_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_exhaustive_probing_matches_brute_force(spark, many_partitions):
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(150, 21))[np.maximum(rng.integers(-80, 150, 600), 0)]
    vectors = (centroids + rng.normal(0, 0.13, centroids.shape)) * rng.uniform(
        0.1, 9, (600, 1)
    )
    vectors[500:] = vectors[0]
    labels = rng.integers(2, size=600)
    invalid_vectors = [None, [], [0.0] * 21, [None] * 21, [np.nan] * 21, [np.inf] * 21]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[(vectors[0].tolist(), None)] * 2,
    ]
    singletons += [([*vectors[0], 0.0], 1)]
    rows = [
        *make_embedding_rows(vectors, labels),
        *((600 + i, *row) for i, row in enumerate(singletons)),
    ]
    rows += [(-1, [1e200, 2e200], 1), (-2, [1e-200, 2e-200], 1)]
    embeddings = create_test_df(spark, [*rows, rows[3], (None, *rows[4][1:])], DDL)

    settings = IndexSettings(subspaces=4, probe_deviations=5, block_vectors=32)
    actual = index_by_id(embedding_duplicates(embeddings, settings=settings))
    expected = reference_connected_components(
        [row[0] for row in rows], [*reference_similar_pairs(vectors, labels), (-1, -2)]
    )
    assert {vec_id: tuple(row.values())[1:] for vec_id, row in actual.items()} == {
        vec_id: (degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in expected.items()
    }


def test_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(2500, 64)).repeat(2, axis=0) + rng.normal(
        0, 0.135, (5000, 64)
    )
    labels = np.zeros(5000, int)
    settings = IndexSettings(max_sample=2000)
    actual = index_by_id(
        embedding_duplicates(
            create_test_df(spark, make_embedding_rows(vectors, labels), DDL),
            0.98,
            settings,
        )
    )
    pairs = {
        (row["component_id"], vec_id)
        for vec_id, row in actual.items()
        if not row["kept"]
    }
    expected = set(reference_similar_pairs(vectors, labels))
    assert pairs <= expected
    assert len(pairs) >= 0.99 * len(expected) > 1000


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_fewer_than_two_vectors(spark, rows):
    actual = embedding_duplicates(create_test_df(spark, rows, DDL)).collect()
    assert list(map(tuple, actual)) == [(1, 0, 1, True)] * len(rows)


def test_embedding_groups_query_matches_reference(spark, data_dir):
    ids, vectors, labels = zip(
        *(row.values() for row in support.read_parquet_rows(data_dir, "embeddings"))
    )
    edges = [
        (ids[a], ids[b])
        for a, b in reference_similar_pairs(np.array(vectors), np.array(labels))
    ]
    actual = queries.embedding_groups(spark, data_dir).collect()
    assert {row.vec_id: row[1:3] for row in actual} == reference_connected_components(
        ids, edges
    )
