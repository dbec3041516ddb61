"""Test that source mixing is deterministic and meets its targets exactly, using full blocks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from mandilake.llm.mixing import MixSettings, mixed_documents, permute_index, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)

SMALL_BLOCK_SETTINGS = MixSettings(block_size=8, shard_blocks=60)


def test_permute_index_is_bijective_and_depends_on_key(spark):
    indices = spark.range(1, 40).select(
        col("id").alias("size"), explode(expr("sequence(0L, id - 1)")).alias("at")
    )
    permuted = indices.select(
        "*", *[permute_index(col("at"), col("size"), lit(key)) for key in (1, 2)]
    ).collect()
    assert sorted((row[0], row[2]) for row in permuted) == sorted(
        row[:2] for row in permuted
    )
    assert sum(row[2] == row[3] for row in permuted) < len(permuted) / 10


def test_plan_meets_targets_with_full_blocks_shuffled_across_shards(spark):
    rng = Random(7)
    sources = ["a"] * 10 + ["b"] * 50 + ["c"] * 100 + [None] * 40
    docs = documents(
        spark,
        [(doc_id, prose(rng, 20), source) for doc_id, source in enumerate(sources)],
    )
    plan = plan_mix(docs, SMALL_BLOCK_SETTINGS)
    # With a 6,000-word budget, a and null are capped at twice their size first, then b; c gets the remainder.
    targets = {"a": 400, "b": 2000, "c": 2000, None: 1600}
    assert {row.source: row.target for row in plan.sources.collect()} == pytest.approx(
        targets
    )

    pieces = plan.pieces.drop("row").collect()
    words_per_source = Counter()
    words_per_block = Counter()
    for piece in pieces:
        words_per_source[piece.source] += piece.length
        words_per_block[piece.shard, piece.slot, piece.source] += piece.length
    assert words_per_source == targets and set(words_per_block.values()) == {8}
    b_blocks_per_shard = Counter(
        shard for shard, _, source in words_per_block if source == "b" and shard < 12
    )
    assert len(set(b_blocks_per_shard.values())) > 3 and all(
        8 <= count <= 32 for count in b_blocks_per_shard.values()
    )
    assert Counter(
        plan_mix(docs.repartition(5), SMALL_BLOCK_SETTINGS).pieces.drop("row").collect()
    ) == Counter(pieces)


def test_mixed_documents_match_planned_usage_with_edge_case_rows(spark):
    docs = documents(
        spark,
        EDGE_CASE_ROWS
        + [(doc_id, prose(Random(doc_id), 900), "c") for doc_id in range(40)],
    )
    settings = MixSettings(budget_share=1.1)
    usage = plan_mix(docs, settings).usage().collect()
    assert len(usage) == docs.count() and all(
        0 <= row.taken <= 2 * row.size for row in usage
    )
    assert {row.size for row in usage if row.doc_id in (901, 902, 903)} == {0}
    for source, target in {(row.source, row.target) for row in usage}:
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=0.5
        )

    mixed = mixed_documents(docs, settings).collect()
    word_counts = Counter(
        row.doc_id for row in mixed for _ in row.text.encode().split()
    )
    assert word_counts == Counter(row.doc_id for row in usage for _ in range(row.taken))
    assert any(0 < row.taken < row.size for row in usage)
    assert_extra_columns_preserved(mixed)
