"""Test SimHash grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from mandilake.llm.simhash import (
    SimHashSettings,
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    label_connected_components,
    prose,
    table,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() < 5
    ]


def test_grouping_and_dedup_match_reference_on_near_duplicates_and_edge_case_rows(
    spark,
):
    rng = Random(2)
    originals = [prose(rng, 400) for _ in range(4)]
    rows = [
        (i, replace_random_words(rng, originals[i % 4], i // 16)) for i in range(48)
    ] + EDGE_CASE_ROWS
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = label_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (row[0], f"{value:016x}", rows[group][0])
        for row, value, group in zip(rows, fingerprints, groups)
    ]
    assert len(set(groups)) < len(set(fingerprints))

    docs = documents(spark, rows)
    assert Counter(map(tuple, simhash_groups(docs).collect())) == Counter(expected)
    deduped = drop_near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.text) for row in deduped) == Counter(
        rows[group][:2] for group in set(groups)
    )
    assert_extra_columns_preserved(deduped)


@pytest.mark.parametrize("segments", [2, 3, 6])
def test_preserves_connected_components_across_shards_and_tiles(spark, segments):
    rng = Random(segments)
    centres = [rng.getrandbits(64) for _ in range(150)]
    centres += centres + centres[:1] * 100
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        for centre in centres
    }
    fingerprints = sorted(value - 2**63 for value in unsigned)
    settings = SimHashSettings(segments=segments, shard_rows=32, block_rows=48)
    edges = link_similar_fingerprints(
        table(spark, [(value,) for value in fingerprints], node=pa.int64()), settings
    ).collect()
    actual_pairs = [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    assert label_connected_components(
        len(fingerprints), actual_pairs
    ) == label_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints)
    )
