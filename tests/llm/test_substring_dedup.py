"""Test substring deduplication against a brute-force sliding-window reference."""

from random import Random

import numpy as np
import pytest

from mandilake.llm import suffix_arrays
from mandilake.llm.substring_dedup import SubstringDedupSettings, dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    prose,
)


def reference_substring_dedup(texts, window_size):
    seen = set()
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        is_duplicate = np.zeros(len(data), bool)
        for offset in range(len(data) - window_size + 1):
            window = data[offset : offset + window_size].tobytes()
            if window in seen:
                is_duplicate[offset : offset + window_size] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), data[
            ~is_duplicate
        ].tobytes()


def test_suffix_index_detects_seen_substrings_and_compacts_levels(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "SUFFIXES_AT_ONCE", 37)
    rng = np.random.default_rng(0)
    index = suffix_arrays.SuffixIndex(8)
    seen = set()
    for _ in range(50):
        text = rng.choice(np.uint8([0, 1, 255]), 90)
        expected = []
        for offset in range(83):
            expected.append(text[offset : offset + 8].tobytes() in seen)
            seen.add(text[offset : offset + 8].tobytes())
        assert index.add(text, np.arange(83)).tolist() == expected
        size_classes = [level.size_class() for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    assert sum(len(level.suffixes) for level in index.levels) == len(seen)


@pytest.mark.parametrize(
    "settings",
    [SubstringDedupSettings(), SubstringDedupSettings(30, 2_000, 200, 150)],
    ids=["default", "salted"],
)
def test_matches_reference_on_duplicates_shared_passages_and_periodic_text(
    spark, settings
):
    rng = Random(5)
    original = prose(rng, 300)
    passage = prose(rng, 18)
    texts = [
        replace_random_words(rng, original, num_replacements)
        for num_replacements in (0, 0, 1, 5, 20)
    ]
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(40)]
    texts += [
        "a" * 40_000,
        "a" * 99,
        "a" * 100,
        "\0" * 150,
        "abc" * 70,
        passage * 3,
        original[:150],
        original[150:400],
    ]
    result = (
        dedup_substrings(documents(spark, list(enumerate(texts))[::-1]), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept) for row in result] == list(
        reference_substring_dedup(texts, settings.min_bytes)
    )


def test_edge_case_rows(spark):
    passage = prose(Random(6), 40)
    result = dedup_substrings(
        documents(spark, EDGE_CASE_ROWS + [(None, passage), (7, passage), (7, passage)])
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 3
    assert [
        (row.doc_id, row.kept)
        for row in result
        if row.kept != (row.text or "").encode()
    ] == [(None, b"")]
    assert_extra_columns_preserved(result)
