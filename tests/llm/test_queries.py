"""Test the queries end to end, against reference SQL where available and on empty tables."""

from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mandilake.llm import queries
from mandilake.llm.__main__ import COMMANDS, main
from mandilake.llm.corpus import read_corpus_table
from mandilake.llm.pieces import load_model
from mandilake.sources.scratch import materialize
from mandilake.sql_specs import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents
from tests.llm.test_pii import reference_spans
from tests.llm.test_substring_dedup import reference_substring_dedup


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_data):
    return (
        pq.read_table(Path(small_data, "documents.parquet"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "embeddings.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(small_data, name)).empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, stated",
    [
        (queries.source_mix, "source_targets"),
        (queries.quality_verdicts, "text_statistics"),
        (queries.url_verdicts, "url_rule_matches"),
    ],
)
def test_query_matches_reference_sql_on_shared_columns(
    spark, medium_data, query, stated
):
    columns, rows = run_sql(load_statement(stated), medium_data)
    assert_same_rows(query(spark, medium_data).select(*columns).collect(), rows)


def test_tokenization_digests_match_sentencepiece(spark, small_data, texts):
    tokenizer = SentencePieceProcessor(model_proto=load_model())
    encoded = tokenizer.encode(texts)
    expected = [
        (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for ids in encoded
    ]
    assert [
        row[1:] for row in sorted(queries.piece_round_trip(spark, small_data).collect())
    ] == expected


def test_substring_dedup_digests_match_reference(spark, small_data, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(removed_ranges),
            sha256(deduped).hexdigest(),
        )
        for text, (removed_ranges, deduped) in zip(
            texts, reference_substring_dedup(texts, 100)
        )
    ]
    assert [
        row[1:]
        for row in sorted(queries.repeated_passages(spark, small_data).collect())
    ] == expected


def test_pii_digests_match_reference_and_clean_documents_have_no_spans(
    spark, small_data, texts
):
    for row, text in zip(
        sorted(queries.personal_data_spans(spark, small_data).collect()),
        texts,
        strict=True,
    ):
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end, _ in reference_spans(text)
        ]
        assert row.base_sha256 == sha256_hex(",".join(base_spans)) and set(
            base_spans
        ) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            base_spans
        ) and bool(row.spans) == bool(base_spans)


def test_cli_writes_all_result_rows(spark, small_data, tmp_path):
    main(["url-verdicts", small_data, str(tmp_path / "verdicts")])
    assert (
        len(pq.read_table(tmp_path / "verdicts"))
        == read_corpus_table(spark, small_data, "pages").count()
    )


def test_toxicity_metrics_on_held_out_split_without_label_leakage(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in scored_df.collect()
    )
    held_out_df = scored_df.where("held_out")
    assert held_out_df.join(
        queries.toxicity_training_labels(spark, medium_data), "doc_id"
    ).isEmpty()
    result = held_out_df.join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    ).toPandas()
    assert (
        result.predicted[result.toxic == 1].mean() >= 0.8
        and result.predicted[result.toxic == 0].mean() <= 0.03
    )


@pytest.mark.parametrize("query", [*COMMANDS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_transforms_data_and_handles_edge_case_rows(
    spark, small_data
):
    rows = (
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    results = [documents(spark, rows + EDGE_CASE_ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], small_data)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    raw, non_toxic, trimmed, deduped, mixed, encoded = (
        result.collect() for result in results
    )

    def count_words(stage_rows):
        return sum(len((row.text or "").encode().split()) for row in stage_rows)

    assert len(raw) > len(non_toxic) == len(trimmed) > len(deduped) and count_words(
        non_toxic
    ) > count_words(trimmed)
    assert count_words(mixed) == pytest.approx(1.5 * count_words(deduped), rel=0.001)
    assert len(encoded) == len(mixed) and all(
        row.round_trips == ("▁" not in row.text) for row in encoded
    )
    assert_extra_columns_preserved(encoded)
