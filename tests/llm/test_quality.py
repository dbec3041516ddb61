"""Test text statistics, monotonic tree constraints and the quality model's held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa

from mandilake.llm.boosting import fit_trees
from mandilake.llm.corpus import read_corpus_table
from mandilake.llm.quality import score_quality, compute_statistics, train_quality_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
    table,
)


def test_statistics_match_hand_computed_values():
    assert compute_statistics("a b c d e f g é#\n \na b c d e f g é#\n \n<x>".encode())[
        :5
    ] == (17, 21, 4, 1, 16)
    assert (
        compute_statistics(b"x " * 9).n_repeat_words == 9
        and compute_statistics(b"x " * 8).n_repeat_words == 0
    )
    assert not any(compute_statistics(b""))


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (3000, 3))
    increasing, decreasing, unconstrained = features.T
    labels = (
        increasing + np.sin(5 * increasing) - decreasing + 2 * np.cos(2 * unconstrained)
        > 0
    )
    model = fit_trees(features, labels.astype(int), np.array([1, -1, 0]))
    assert np.mean((model.probability(features) > 0.5) == labels) > 0.88

    def compute_probability_deltas(feature_index):
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-2, 2, 50), 40)
        return np.diff(model.probability(grid).reshape(40, 50))

    assert (
        compute_probability_deltas(0).min() > -1e-12
        and compute_probability_deltas(1).max() < 1e-12
    )
    assert (
        compute_probability_deltas(2).min()
        < -0.01
        < 0.01
        < compute_probability_deltas(2).max()
    )


def test_held_out_accuracy(spark, medium_data):
    docs, labels = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    )
    rows = (
        scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in rows]) >= 0.97


def test_edge_case_rows_fall_back_to_base_rules_without_valid_labels(spark):
    docs = documents(
        spark,
        EDGE_CASE_ROWS
        + [(1, prose(Random(0), 20)), (2, prose(Random(0), 19)), (3, "a b c " * 30)],
    )
    model = train_quality_model(
        docs,
        table(spark, [(None, 0), (1, None)], doc_id=pa.int64(), quality=pa.int32()),
    )
    rows = score_quality(docs, model).collect()
    assert len(rows) == docs.count() and all(
        row.kept != row.base_failed for row in rows
    )
    assert {row.doc_id for row in rows if row.kept} == {1, 906}
    assert_extra_columns_preserved(rows)
