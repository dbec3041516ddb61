"""Test the base PII patterns against reference regexes, and the tagger on held-out text. All PII is synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from mandilake.llm import tagger as model
from mandilake.llm.pii import detect_pii, redact, train_pii_tagger, with_base_spans
from mandilake.llm.pii_rules import base_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)


def reference_spans(text):
    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def luhn_checksum(value):
        return sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(reversed_digits(value))
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(reversed_digits(value)) <= 19
            and luhn_checksum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reversed_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span(), False)
        for kind, match in matches
        if rules[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(10)
    rows = [
        (n, f"{prose(rng, 30)} user{n}@mail.example.com {prose(rng, 9)}"[: 150 + n])
        for n in range(200)
    ]
    return train_pii_tagger(with_base_spans(documents(spark, rows + EDGE_CASE_ROWS)))


def test_base_spans_match_reference_regexes_in_linear_time():
    rng = Random(11)
    fragments = ["25", "256", "007", "4242", "4242 ", "1.2", "b.c", *"1..- +()@a_é"]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=40))
        assert base_spans(text) == reference_spans(text)
    assert base_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = model.Tagger(
        *(param.astype(np.float64) for param in model.init_tagger(3, seed=0))
    )
    batch = rng.integers(95, 100, (7, 2)), rng.integers(0, 3, (7, 2))
    loss, gradients = model.loss_and_gradient(weights, *batch)
    for name, gradient in gradients._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = model.loss_and_gradient(
            weights._replace(**{name: getattr(weights, name) + delta}), *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(6, 3, 1))
    transitions = rng.normal(size=(3, 3))
    paths = product(range(3), repeat=6)
    best_path = max(
        paths,
        key=lambda p: emissions[range(6), p].sum() + transitions[p[:-1], p[1:]].sum(),
    )
    assert tuple(model.viterbi_decode(emissions, transitions).ravel()) == best_path


def test_tagger_detects_formats_missed_by_patterns_across_window_boundaries(
    spark, tagger
):
    rng = Random(12)
    pii_types = {
        "(202) 555-0143": "phone",
        "202-555-0199": "phone",
        "kim [at] example [dot] org": "email",
        "2001:db8:85a3:1f:22:8a2e:370:7334": "ip",
        "192[.]0[.]2[.]17": "ip",
        "4242.4242.4242.4242": "card",
        "2024-05-17": None,
        "4242424242424241": None,
    }
    cases = [
        (value, f"{prose(rng, 200)[:start - 1]} ")
        for value in pii_types
        for start in range(410, 455, 3)
    ]
    docs = documents(
        spark,
        [
            (n, f"{prefix}{value} {prose(rng, 50)}")
            for n, (value, prefix) in enumerate(cases)
        ],
    )
    result = detect_pii(docs, tagger).orderBy("doc_id").collect()
    exact_matches = [
        row.spans == [(pii_types[value], len(prefix), len(prefix + value), True)]
        for row, (value, prefix) in zip(result, cases)
        if pii_types[value]
    ]
    assert np.mean(exact_matches) >= 0.9
    assert not any(
        row.spans for row, (value, _) in zip(result, cases) if not pii_types[value]
    )


def test_redacts_pii_and_preserves_edge_case_rows(spark, tagger):
    text = "é\U0001f600 write to a@10.0.0.1.example or call +1 202 555 0143."
    tagged_df = detect_pii(documents(spark, EDGE_CASE_ROWS + [(1, text)]), tagger)
    rows = tagged_df.withColumn("clean", redact(col("text"), col("spans"))).collect()
    assert [row.spans for row in rows] == [[]] * len(EDGE_CASE_ROWS) + [
        reference_spans(text)
    ]
    assert [row.clean for row in rows[:-1]] == [row[1] for row in EDGE_CASE_ROWS]
    assert rows[-1].clean == "é\U0001f600 write to <email> or call <phone>."
    assert_extra_columns_preserved(rows)
