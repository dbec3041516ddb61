"""Document jobs that run on a dataset directory. Jobs that modify the library use a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mandilake.documents import admission, answers, clusters, library, search
from mandilake.documents.admission import WAITING
from mandilake.documents.embedding import embed
from mandilake.sources.layout import DOCUMENT_CHUNKS, DOCUMENT_REGISTER
from mandilake.sources.tables import read_table
from mandilake.sources.warehouse import Warehouse


def document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending uploads and return the outcome recorded in the register for each."""
    warehouse = _create_library(spark, data_dir)
    library.ingest(warehouse)
    validated = warehouse.read(DOCUMENT_REGISTER).filter(col("size_bytes").isNotNull())
    return validated.select(
        "document_id", "mime_type", "size_bytes", "status", "error", "chunks"
    )


def document_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending uploads, then list every document with its filename, MIME type, size and outcome, newest first."""
    warehouse = _create_library(spark, data_dir)
    library.ingest(warehouse)
    return library.listing(warehouse)


def document_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the marked documents and return the status and chunk count of each remaining document."""
    warehouse = _create_library(spark, data_dir)
    library.delete_marked(warehouse)
    return library.document_chunk_counts(warehouse)


def document_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pending text uploads into overlapping chunks by word count."""
    return admission.split_into_chunks(
        admission.validate_uploads(_read_pending_uploads(spark, data_dir))
    )


def chunk_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the L2-normalised embedding of every stored chunk."""
    chunks = read_table(spark, data_dir, "attachment_chunks")
    return chunks.select(
        "chunk_id", "document_id", "chunk_index", embed("content").alias("embedding")
    )


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five stored chunks per search."""
    searches, chunks, register = _read_search_tables(spark, data_dir)
    return search.with_filenames(
        search.search_exact(searches, search.searchable_chunks(chunks, register)),
        register,
    )


def document_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five chunks per search using a cluster index."""
    searches, chunks, register = _read_search_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    clusters.build_index(warehouse, search.searchable_chunks(chunks, register))
    return clusters.search_index(warehouse, searches)


def document_index_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index only the pending uploads, then search the stored index by query text."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        library.index_chunks(warehouse, transaction, document_chunking(spark, data_dir))
    hits = search.search_by_text(
        read_table(spark, data_dir, "doc_searches"), warehouse.read(DOCUMENT_CHUNKS)
    )
    return hits.drop("chunk_id")


def document_answer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's grounding context of cited excerpts, or the refusal message if it has no hits."""
    searches, chunks, register = _read_search_tables(spark, data_dir)
    hits = search.search_exact(searches, search.searchable_chunks(chunks, register))
    return answers.build_contexts(searches, hits, chunks, register).drop(
        "query_text", "citations"
    )


def _create_library(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    library.bootstrap_library(warehouse, data_dir)
    return warehouse


def _read_pending_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attachments").filter(col("status") == WAITING)


def _read_search_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("doc_searches", "attachment_chunks", "attachments")
    ]
