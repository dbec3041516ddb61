"""All documents and questions in these tests are synthetic."""

import re
import tracemalloc
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, lit

from mandilake.documents import admission, answers, clusters, library, queries, search
from mandilake.documents.embedding import embed
from mandilake.operators.reshape import create_literal_df
from mandilake.sources.layout import (
    AUDIT_LOG,
    CLUSTERED_CHUNKS,
    DOCUMENT_CHUNKS,
    DOCUMENT_CLUSTERS,
    DOCUMENT_FILES,
    DOCUMENT_REGISTER,
)
from mandilake.sources.tables import read_table
from tests import builders as b


def read_pages(data: bytes) -> list[str]:
    """Stub a PDF parser. Test files contain a header followed by pages separated by form feeds."""
    _, pages = data.split(b"%PDF ")
    return pages.decode().split("\f")


def column(warehouse, table, *columns):
    return sorted(warehouse.read(table).select(*columns).collect())


def test_enforces_upload_size_and_chunk_limits(spark):
    limits = admission.UploadLimits(
        max_bytes=13, chunk_words=3, overlap_words=1, max_chunks=3
    )
    uploads = [
        b.upload(1, content=b"a b c d e f g"),
        b.upload(2, "big.docx", b"a b c d e f gh"),
    ]
    validated_df = admission.validate_uploads(
        b.table(spark, "attachments", uploads), limits
    )
    assert sorted(validated_df.select("document_id", "error").collect()) == [
        (1, None),
        (2, "too_large"),
    ]
    chunks = admission.split_into_chunks(validated_df, limits).collect()
    assert chunks == [(1, 0, "a b c", 3), (1, 1, "c d e", 3), (1, 2, "e f g", 3)]


def test_ingest_is_idempotent_and_delete_purges_document_data(
    spark, warehouse, tmp_path, stop_before_publishing
):
    uploads = [
        b.upload(1, "../terms & more.txt", b"word " * 400),
        b.upload(2, "broken.txt", b"\xff"),
        b.upload(
            3, "policy.pdf", b"%PDF free returns\fwithin a month", delete_requested=True
        ),
        b.upload(4, "scan.pdf", b"not a pdf"),
        b.upload(5, "old.md", None, status="ready"),
    ]
    existing_chunks = [
        b.make_chunk(7, 5),
        b.make_chunk(8, 1, chunk_index=9),
        b.make_chunk(9, 77),
    ]
    library.bootstrap_library(
        warehouse,
        b.write_data_set(
            tmp_path, attachments=uploads, attachment_chunks=existing_chunks
        ),
    )
    stop_before_publishing(DOCUMENT_CHUNKS)
    with pytest.raises(InterruptedError):
        library.ingest(warehouse)
    library.ingest(warehouse)
    library.ingest(warehouse)
    library.ingest_pdfs(warehouse, read_pages)

    assert column(
        warehouse, DOCUMENT_REGISTER, "document_id", "status", "error", "content"
    ) == [
        (1, "ready", None, None),
        (2, "failed", "not_utf8", None),
        (3, "ready", None, None),
        (4, "failed", "unreadable_pdf", None),
        (5, "ready", None, None),
    ]
    stored_names = [
        name for (name,) in column(warehouse, DOCUMENT_FILES, "stored_name")
    ]
    assert stored_names == ["1_terms___more.txt", "3_policy.pdf", "4_scan.pdf"]
    chunks = column(
        warehouse,
        DOCUMENT_CHUNKS,
        "chunk_id",
        "document_id",
        "chunk_index",
        array_size("embedding"),
    )
    assert chunks == [
        (7, 5, 0, None),
        (9, 77, 0, None),
        (10, 1, 0, 384),
        (11, 1, 1, 384),
        (12, 3, 0, 384),
    ]
    assert [key for (key,) in column(warehouse, AUDIT_LOG, "row_pk")] == [
        "1",
        "2",
        "3",
        "3",
        "4",
        "4",
    ]

    stop_before_publishing(DOCUMENT_CHUNKS)
    with pytest.raises(InterruptedError):
        library.delete_marked(warehouse, also=[1])
    library.delete_marked(warehouse, also=[1])
    library.delete_marked(warehouse)
    expected_remaining = [
        (2, True, "failed", 0),
        (4, True, "failed", 0),
        (5, True, "ready", 1),
        (77, False, None, 1),
    ]
    assert (
        sorted(library.document_chunk_counts(warehouse).collect()) == expected_remaining
    )
    assert column(warehouse, DOCUMENT_FILES, "document_id", "content") == [
        (4, b"not a pdf")
    ]
    on_disk = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(warehouse.root).rglob("*.parquet")
        ]
    )
    assert (
        "not a pdf" in on_disk
        and "free returns" not in on_disk
        and "word word" not in on_disk
    )

    library.reembed(warehouse, lambda texts: [[3, 4]] * len(texts))
    assert np.allclose(column(warehouse, DOCUMENT_CHUNKS, "embedding"), [0.6, 0.8])


def test_oversized_file_does_not_fail_other_uploads(warehouse, tmp_path):
    (tmp_path / "uploads" / "2026").mkdir(parents=True)
    (tmp_path / "uploads" / "2026" / "a note.txt").write_text("short")
    (tmp_path / "uploads" / "long.txt").write_text("far too long")
    library.register_uploads(
        warehouse, str(tmp_path / "uploads"), admission.UploadLimits(max_bytes=10)
    )
    library.ingest(warehouse)
    assert column(
        warehouse, DOCUMENT_REGISTER, "filename", "size_bytes", "status", "error"
    ) == [
        ("a note.txt", 5, "ready", None),
        ("long.txt", 12, "failed", "too_large"),
    ]
    assert column(warehouse, AUDIT_LOG, "row_pk") == [("1",), ("2",)]


def test_embed_returns_unit_vector_unless_text_is_blank(spark):
    texts = create_literal_df(
        spark, [{"text": text} for text in ["", " \xa0", None, "?!", "Lamp", "lamp."]]
    )
    vectors = dict(texts.select("text", embed("text")).collect())
    assert [text for text, vector in vectors.items() if vector is None] == [
        "",
        " \xa0",
        None,
    ]
    assert vectors["Lamp"] == vectors["lamp."] != vectors["?!"]
    assert len(vectors["?!"]) == 384 and np.linalg.norm(vectors["?!"]) == pytest.approx(
        1
    )


def test_embedding_memory_is_bounded_on_large_partition(spark):
    def measure_peak_memory(texts):
        """Stub a model that encodes peak worker memory in its vectors, skipping warm-up calls that load modules."""
        if any(text.startswith("3000 ") for text in texts):
            tracemalloc.start()
        peak = tracemalloc.get_traced_memory()[1]
        if texts[-1].startswith("23999 "):
            tracemalloc.stop()
        return [[peak, 1]] * len(texts)

    text = concat(col("id").cast("string"), lit(" word" * 600))
    vectors = (
        spark.range(24_000, numPartitions=1)
        .select(embed(text, measure_peak_memory))
        .collect()
    )
    # Spark still holds one batch of 4 MB while it reads the next, which leaves 4 MB for the embedding itself.
    assert max(peak / scale for ((peak, scale),) in vectors) < 12 << 20


def test_embedding_similarity_correlates_with_word_overlap(spark, medium_data):
    chunks = read_table(spark, medium_data, "attachment_chunks").drop("embedding")
    rows = chunks.join(
        queries.chunk_embedding(spark, medium_data), "chunk_id"
    ).collect()
    pairs = list(
        combinations(
            [
                (set(row.content.lower().split()), np.array(row.embedding))
                for row in rows
            ],
            2,
        )
    )
    jaccard_scores = [
        len(left & right) / len(left | right) for (left, _), (right, _) in pairs
    ]
    assert (
        np.corrcoef(jaccard_scores, [left @ right for (_, left), (_, right) in pairs])[
            0, 1
        ]
        > 0.5
    )


def test_search_hits_have_above_average_query_term_coverage(spark, medium_data):
    def extract_terms(text):
        return set(re.findall(r"[^\W_]+", text.lower()))

    chunk_terms = {
        row[:2]: extract_terms(row.content)
        for row in queries.document_chunking(spark, medium_data).collect()
    }
    searches = read_table(spark, medium_data, "doc_searches").collect()
    query_terms = {
        row.search_id: extract_terms(row.query_text)
        for row in searches
        if row.query_text.strip()
    }
    coverage = {
        (s, *c): len(terms & chunk_terms[c]) / len(terms)
        for s, terms in query_terms.items()
        for c in chunk_terms
    }
    hits = (
        queries.document_index_and_search(spark, medium_data)
        .drop("hit_rank", "score")
        .collect()
    )
    assert len(set(hits)) == 5 * len(query_terms)
    assert (
        np.mean([coverage[hit] for hit in hits])
        > np.mean(list(coverage.values())) + 0.1
    )


def compute_recall(approx_hits, exact_hits):
    approx_hits = approx_hits.toPandas()
    exact_hits = exact_hits.toPandas()
    assert sorted(approx_hits.search_id) == sorted(exact_hits.search_id)
    return (
        approx_hits.score
        >= approx_hits.search_id.map(exact_hits.groupby("search_id").score.min())
    ).mean()


def test_cluster_index_reaches_90_percent_recall_scanning_under_10_percent(
    spark, warehouse
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 48))[rng.integers(300, size=12_100)] + rng.normal(
        0, 0.9, (12_100, 48)
    )
    vectors = pa.array(
        list(np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    )
    chunk_columns = dict.fromkeys(search.CHUNK_KEY, range(12_000)) | {
        "embedding": vectors[100:]
    }
    search_columns = {
        "search_id": range(100),
        "query_text": ["text"] * 100,
        "embedding": vectors[:100],
    }
    chunks, searches = (
        spark.createDataFrame(pa.table(columns))
        for columns in (chunk_columns, search_columns)
    )
    clusters.build_index(warehouse, chunks)
    assert (
        compute_recall(
            clusters.search_index(warehouse, searches),
            search.search_exact(searches, chunks),
        )
        >= 0.9
    )
    probed_cells_df = clusters.select_probe_cells(warehouse, searches).join(
        warehouse.read(DOCUMENT_CLUSTERS), "cell"
    )
    assert probed_cells_df.agg(F.sum("population")).first()[0] < 100 * 12_000 / 10


def test_build_index_assigns_each_chunk_once_per_pass(spark, warehouse, monkeypatch):
    assignment_count = spark.sparkContext.accumulator(0)
    original_broadcast = clusters._shared_by_size

    class CountingCentroids(np.ndarray):
        def __rmatmul__(self, vectors):
            assignment_count.add(len(vectors))
            return vectors @ np.asarray(self)

    def broadcast_with_counter(*args):
        by_dim = original_broadcast(*args).value.items()
        return SimpleNamespace(
            value={
                dim: (cells, unit_vectors.view(CountingCentroids))
                for dim, (cells, unit_vectors) in by_dim
            }
        )

    monkeypatch.setattr(clusters, "_shared_by_size", broadcast_with_counter)
    vectors = np.float32(np.random.default_rng(0).normal(size=(100, 16)))
    chunk_columns = dict.fromkeys(search.CHUNK_KEY, range(100)) | {
        "embedding": pa.array(list(vectors))
    }
    clusters.build_index(
        warehouse, spark.createDataFrame(pa.table(chunk_columns)), steps=2
    )
    assert assignment_count.value == 3 * 100
    centroids = [
        centroid for (centroid,) in column(warehouse, DOCUMENT_CLUSTERS, "centre")
    ]
    assert np.allclose(np.sum(centroids, axis=0), vectors.sum(axis=0, dtype=float))


def test_cluster_index_stays_in_sync_after_ingest_and_delete(
    spark, warehouse, medium_data
):
    def read_candidates():
        return search.searchable_chunks(
            warehouse.read(DOCUMENT_CHUNKS), warehouse.read(DOCUMENT_REGISTER)
        )

    searches = read_table(spark, medium_data, "doc_searches")
    library.bootstrap_library(warehouse, medium_data)
    clusters.build_index(warehouse, read_candidates())
    assert (
        compute_recall(
            clusters.search_index(warehouse, searches),
            search.search_exact(searches, read_candidates()),
        )
        >= 0.9
    )

    library.ingest(warehouse)
    library.delete_marked(warehouse)
    assert column(warehouse, CLUSTERED_CHUNKS, "chunk_id") == sorted(
        read_candidates().select("chunk_id").collect()
    )
    exhaustive_hits = clusters.search_index(warehouse, searches, cells=1000)
    assert sorted(exhaustive_hits.collect()) == sorted(
        search.search_exact(searches, read_candidates()).collect()
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_approximate_search_matches_exact_search_on_small_library(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_hits = queries.document_search(spark, data_dir).drop("filename")
    assert sorted(queries.document_search_approx(spark, data_dir).collect()) == sorted(
        exact_hits.collect()
    )


def test_model_receives_only_cited_excerpts_and_is_skipped_without_context(spark):
    search_rows = [
        {"search_id": 1, "query_text": "Are returns free?", "embedding": [0.5]}
    ]
    searches = b.table(
        spark, "doc_searches", search_rows + [{"search_id": 2, "query_text": ""}]
    )
    chunks = b.table(
        spark, "attachment_chunks", [b.make_chunk(5, 7, [1.0], 3, "returns are free")]
    )
    documents = b.table(
        spark, "attachments", [b.upload(7, "b.md", None, status="ready")]
    )
    contexts = answers.build_contexts(
        searches, search.search_exact(searches, chunks), chunks, documents
    )
    answers_df = answers.generate_answers(
        contexts, lambda instructions, question, excerpts: question + excerpts
    )
    assert sorted(answers_df.collect()) == [
        (
            1,
            "Are returns free?[Excerpt 1 — b.md, chunk 3]\nreturns are free",
            [(7, "b.md", 3, 0.5)],
        ),
        (2, answers.REFUSAL_MESSAGE, []),
    ]


def test_document_list_includes_metadata_for_new_and_existing_documents(
    spark, tmp_path
):
    uploads = [
        b.upload(4, "a.TXT", b"four"),
        b.upload(9, "", b"no name", delete_requested=True),
        b.upload(2, "b.pdf", b"%PDF x"),
        b.upload(7, "old.md", None, status="ready"),
        b.upload(1, None, b"xy", status="failed"),
    ]
    documents = queries.document_list(
        spark, b.write_data_set(tmp_path, attachments=uploads)
    )
    assert documents.orderBy("list_position").collect() == [
        (9, 1, "upload", None, 7, "failed", "unsupported_type"),
        (7, 2, "old.md", "text/markdown", None, "ready", None),
        (4, 3, "a.TXT", "text/plain", 4, "ready", None),
        (2, 4, "b.pdf", "application/pdf", 6, "uploaded", None),
        (1, 5, "upload", None, 2, "failed", None),
    ]


def test_document_list_limits_arrow_batch_size_for_embedding(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    documents = queries.document_list(
        spark, b.write_data_set(tmp_path, attachments=[b.upload(1, "a.txt", b"one")])
    )
    assert documents.first().status == "ready" and spark.conf.get(
        conf_key, None
    ) == str(4 << 20)
