"""Test the compression-based toxicity classifier on held-out documents."""

from random import Random

import pyarrow as pa

from mandilake.llm.toxicity import (
    CompressionDictionaries,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_dictionaries,
    make_window_gain_scorer,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
    table,
)

# Synthetic insults used as the toxic vocabulary.
INSULTS = ["grobfist", "snerd", "dwimpish", "clodwhump"]


def insulting(random, words):
    return " ".join(
        f"{prose(random, 50)} {random.choice(INSULTS)}," for _ in range(words // 50)
    )


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_classifies_unseen_documents_long_texts_and_edge_case_rows(spark):
    rng = Random(9)
    rows = [
        (n, (prose if n % 8 else insulting)(rng, rng.randint(100, 400)))
        for n in range(600)
    ]
    rows += [(800, f"{prose(rng, 600)} {insulting(rng, 600).upper()}")]
    train_labels = labels(
        spark,
        [(n, int(n % 8 == 0)) for n in range(400)]
        + [(None, 1), (401, None), (3, 0), (5000, 1)],
    )
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    scored = score_toxicity(docs, train_labels).collect()
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == {*range(0, 600, 8), 800}
    assert_extra_columns_preserved(scored)

    non_toxic_df = drop_toxic(docs, train_labels)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.count() == sum(
        not row.predicted for row in scored
    )


def test_predicts_non_toxic_without_labels(spark):
    assert {
        row.predicted
        for row in score_toxicity(
            documents(spark, EDGE_CASE_ROWS), labels(spark, [])
        ).collect()
    } == {0}


def test_exceeding_vocabulary_limit_does_not_mark_rare_words_toxic(spark):
    # Synthetic data: every word except the insult occurs once, and each of the 30 stems occurs in every text.
    texts = [" ".join(f"stem{stem:02}x{n}" for stem in range(30)) for n in range(400)]
    rows = [
        (n, int(n % 8 == 0), text if n % 8 else f"a{n} {INSULTS[0]} {text}")
        for n, text in enumerate(texts)
    ]
    sample = table(spark, rows, doc_id=pa.int64(), label=pa.int32(), text=pa.string())
    dictionaries = train_dictionaries(sample, ToxicitySettings(max_words=2500))
    assert (
        INSULTS[0].encode() in dictionaries.toxic and b"stem" not in dictionaries.toxic
    )


def test_matches_word_at_start_of_large_dictionary():
    insult = f" {INSULTS[3]} ".encode()
    shared_text = prose(Random(3), 250_000).encode()
    assert len(shared_text) > 1 << 20
    dictionaries = CompressionDictionaries(
        bytes(8) + insult + shared_text, bytes(8 + len(insult)) + shared_text
    )
    score_windows = make_window_gain_scorer(dictionaries, ToxicitySettings())
    assert (
        score_windows(b"what a" + insult + b"this is").max()
        > score_windows(b"what a pleasure this is").max() + 2
    )
