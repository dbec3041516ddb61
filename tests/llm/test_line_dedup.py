"""Test line deduplication against exact Jaccard similarity over all pairs of lines."""

from itertools import combinations
from random import Random

from pyspark.sql.functions import udf

from mandilake.llm import line_dedup
from mandilake.llm.line_dedup import LineDedupSettings, dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    label_connected_components,
    prose,
)


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def similarity(left, right):
    return len(left & right) / len(left | right)


def reference_dedup(texts):
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [shingles(line) for _, line in lines]
    non_blank_indices = [i for i, (_, line) in enumerate(lines) if line.strip()]
    edges = [
        (i, j)
        for i, j in combinations(non_blank_indices, 2)
        if similarity(shingle_sets[i], shingle_sets[j]) >= 0.8
    ]
    components = label_connected_components(len(lines), edges)
    deduped_lines = [line for i, line in enumerate(lines) if components[i] == i]
    return [
        "\n".join(line for doc_id, line in deduped_lines if doc_id == i)
        for i in range(len(texts))
    ]


def measure_pair_dedup(spark, pairs):
    """Return each pair's Jaccard similarity and the number of its lines removed with the default settings."""
    result = (
        dedup_lines(documents(spark, list(enumerate(map("\n".join, pairs)))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        (similarity(*map(shingles, pair)), row.n_removed_lines)
        for pair, row in zip(pairs, result)
    ]


def test_matches_reference_on_clusters_chains_and_shared_passages(spark):
    rng = Random(3)
    base_line = prose(rng, 22)
    passage = prose(rng, 40)
    chain = [prose(rng, 40)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1]))
    lines = (
        [replace_random_words(rng, base_line, rng.randint(0, 2)) for _ in range(90)]
        + chain
        + ["", " ", "ok", "ok", "no"] * 2
    )
    lines += [f"{prose(rng, rng.randint(1, 12))} {passage}" for _ in range(40)]
    lines += [
        phrase * repeats
        for phrase in ("ha ", "=", "buy it now! ")
        for repeats in (150, 170)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    # Use enough LSH bands that a missed pair indicates a bug in the bucket search, not a random false negative.
    result = (
        dedup_lines(
            documents(spark, list(enumerate(texts))), LineDedupSettings(bands=24)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == reference_dedup(texts)


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = Random(4)
    pairs = [
        (
            line := prose(rng, num_words),
            replace_random_words(rng, line, num_words // 19),
        )
        for num_words in [20, 40, 120] * 200
    ]
    result = (
        dedup_lines(documents(spark, list(enumerate(map("\n".join, pairs)))))
        .orderBy("doc_id")
        .collect()
    )
    outcomes = [
        (similarity(*map(shingles, pair)), row.n_removed_lines)
        for pair, row in zip(pairs, result)
    ]
    near_threshold = [removed for jaccard, removed in outcomes if 0.8 <= jaccard < 0.85]
    assert len(near_threshold) > 200 and sum(near_threshold) >= 0.97 * len(
        near_threshold
    )
    assert not any(removed for jaccard, removed in outcomes if jaccard < 0.8)


def test_recall_of_short_lines_with_words_added_or_removed(spark):
    rng = Random(5)
    lines = [prose(rng, rng.randint(5, 16)) for _ in range(2000)]
    pairs = [
        rng.sample([line, f"{line} {prose(rng, rng.randint(1, 3))}"], 2)
        for line in lines
    ]
    outcomes = measure_pair_dedup(
        spark, [pair for pair in pairs if all(30 <= len(line) <= 110 for line in pair)]
    )
    near_threshold = [removed for jaccard, removed in outcomes if 0.8 <= jaccard < 0.85]
    assert len(near_threshold) > 300 and sum(near_threshold) >= 0.97 * len(
        near_threshold
    )
    assert not any(removed for jaccard, removed in outcomes if jaccard < 0.8)


def test_keyword_stuffed_lines_match_regardless_of_run_length(spark):
    rng = Random(6)

    # Generate synthetic keyword stuffing.
    def repeat_keywords(words):
        return " ".join(word for word in words for _ in range(rng.randint(20, 60)))

    keywords = [prose(rng, rng.randint(2, 8)).split() for _ in range(400)]
    outcomes = measure_pair_dedup(
        spark, [(repeat_keywords(words), repeat_keywords(words)) for words in keywords]
    )
    assert outcomes == [(1.0, 1)] * len(keywords)


def test_lines_match_their_own_repetitions(spark):
    rng = Random(7)
    pairs = [
        (line := prose(rng, 30), " ".join([line] * repeats))
        for repeats in [2, 3, 5, 40] * 100
    ]
    outcomes = measure_pair_dedup(spark, pairs)
    assert all(jaccard > 0.9 and removed == 1 for jaccard, removed in outcomes)


def test_skips_shingle_sets_for_most_unrelated_lines(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_shingle_set = line_dedup._shingle_set

    @udf("string")
    def count_calls(line):
        call_count.add(1)
        return line

    monkeypatch.setattr(
        line_dedup,
        "_shingle_set",
        lambda line, settings: original_shingle_set(count_calls(line), settings),
    )
    rng = Random(8)
    lines = [prose(rng, rng.randint(5, 80)) for _ in range(1000)] + [
        "ha " * 200,
        "ha " * 300,
    ]
    result = (
        dedup_lines(documents(spark, list(enumerate(lines))))
        .filter("n_removed_lines > 0")
        .collect()
    )
    assert [row.doc_id for row in result] == [1001]
    assert 2 <= call_count.value < 100


def test_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "with a second line\n\nwith a second line"),
        (2, "with a second line"),
    ]
    result = dedup_lines(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in result
    ]
    assert (
        len(result) == len(rows)
        and actual.count((904, "the same row, sent twice", 2, 1)) == 2
    )
    assert {
        (1, "with a second line\n", 3, 1),
        (2, "", 1, 1),
        (901, None, 0, 0),
        (902, "", 1, 0),
    } < set(actual)
    assert sum(row.n_removed_lines for row in result) == 4
    assert_extra_columns_preserved(result)
