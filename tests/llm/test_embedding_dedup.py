"""Test embedding deduplication against the full cosine similarity matrix."""

from math import inf, nan

import numpy as np
import pyarrow as pa

from mandilake.llm.embedding_dedup import EmbeddingSettings, embedding_groups
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    label_connected_components,
    table,
)


def make_embeddings_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def test_recall_near_threshold_and_exact_edge_counts_in_dense_cluster(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(900, 64))
    cluster = centres[0] + rng.normal(0, 0.03, (300, 64))
    vectors = np.float32(
        [
            *cluster,
            *cluster[:50],
            *centres[1:],
            *(centres[1:] + rng.normal(0, 0.19, (899, 64))),
        ]
    )
    labels = np.array([0] * 350 + [i % 3 for i in range(899)] * 2)
    unit_vectors = vectors / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result = (
        embedding_groups(
            make_embeddings_df(spark, rows), EmbeddingSettings(block_rows=128)
        )
        .orderBy("vec_id")
        .toPandas()
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all() and (
        result.n_links[:350] == 349
    ).all()
    assert result.n_links[350:].sum() >= 0.99 * adjacency[350:].sum() > 900
    assert (
        result.component_id
        == label_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    ).mean() >= 0.995
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_finds_all_edges_in_large_cluster_with_outliers(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + rng.normal(size=(1000, 64)) * rng.uniform(
        0.01, 0.2, (1000, 1)
    )
    vectors = np.float32([*cluster, *rng.normal(size=(1000, 64))])
    labels = np.arange(2000) % 2
    unit_vectors = vectors / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
    rows = list(zip(range(2000), vectors.tolist(), labels.tolist()))
    result = (
        embedding_groups(
            make_embeddings_df(spark, rows), EmbeddingSettings(block_rows=100)
        )
        .orderBy("vec_id")
        .toPandas()
    )
    assert (
        result.n_links
        == ((unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)).sum(
            axis=1
        )
        - 1
    ).all()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    invalid_rows = [
        (100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    singletons = [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0], 2),
        (203, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (6, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
    ]
    result = embedding_groups(
        make_embeddings_df(spark, invalid_rows + singletons + duplicates)
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in invalid_rows + singletons] + [
        (row[0], 3, 5, row[0] == 5) for row in duplicates
    ]
    actual = [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_extra_columns_preserved(result, but=["label"])
