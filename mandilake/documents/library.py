"""Document library storage: the upload register, the accepted files and the searchable chunks.

Each job commits its changes to all three tables and the audit log atomically. After an interruption, a document is
therefore either fully processed or still pending, and never has duplicate or partial chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    nullif,
    substring_index,
    when,
)

from mandilake.documents import admission, clusters, pdf
from mandilake.documents.admission import (
    DEFAULT_LIMITS,
    FAILED,
    PDF,
    TOO_LARGE,
    WAITING,
    UploadLimits,
)
from mandilake.documents.embedding import EmbeddingModel, embed, hashed_words
from mandilake.functions.audit import audit_entry
from mandilake.operators.ordering import with_row_number
from mandilake.operators.reshape import filter_computed
from mandilake.sources.layout import (
    AUDIT_LOG,
    CLUSTERED_CHUNKS,
    DOCUMENT_CHUNKS,
    DOCUMENT_CLUSTERS,
    DOCUMENT_FILES,
    DOCUMENT_REGISTER,
)
from mandilake.sources.schemas import FILE_SCHEMA
from mandilake.sources.scratch import materialize, scope
from mandilake.sources.tables import has_table, read_table
from mandilake.sources.warehouse import Transaction, Warehouse
from mandilake.streaming import sink

# Register columns that are populated once an upload has been validated.
OUTCOME_TYPES = {
    "mime_type": "string",
    "size_bytes": "bigint",
    "error": "string",
    "chunks": "int",
}
AUDIT_ACTOR = "document-job"


def bootstrap_library(warehouse: Warehouse, data_dir: str) -> None:
    """Seed the library with a copy of a dataset's attachments and their chunks, if any."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            DOCUMENT_REGISTER,
            _with_null_outcomes(read_table(warehouse.spark, data_dir, "attachments")),
        )
        if has_table(warehouse.spark, data_dir, "attachment_chunks"):
            transaction.replace(
                DOCUMENT_CHUNKS,
                read_table(warehouse.spark, data_dir, "attachment_chunks"),
            )


def register_uploads(
    warehouse: Warehouse, upload_dir: str, limits: UploadLimits = DEFAULT_LIMITS
) -> None:
    """Register new files under ``upload_dir`` as pending. Oversized files are marked as failed without being read."""
    files = warehouse.spark.readStream.load(
        upload_dir, "binaryFile", FILE_SCHEMA, recursiveFileLookup=True
    )
    within_size_limit = col("length") <= limits.max_bytes
    with_metadata = _with_null_outcomes(files).withColumns(
        {
            "filename": substring_index("path", "/", -1),
            "status": lit(WAITING),
            "created_at": col("modificationTime").cast("timestamp_ntz"),
            "delete_requested": lit(False),
        }
    )
    failure_columns = {
        "status": lit(FAILED),
        "error": lit(TOO_LARGE),
        "size_bytes": col("length"),
        "chunks": lit(0),
    }
    oversized = (
        with_metadata.filter(~within_size_limit)
        .drop("content")
        .withColumns(failure_columns)
    )
    uploads = with_metadata.filter(within_size_limit).unionByName(
        oversized, allowMissingColumns=True
    )

    def register_batch(batch: DataFrame, transaction: Transaction) -> None:
        with_ids = with_row_number(
            batch,
            [],
            "document_id",
            warehouse.next_id(DOCUMENT_REGISTER, "document_id"),
        )
        transaction.append(DOCUMENT_REGISTER, with_ids)
        transaction.append(
            AUDIT_LOG, _outcome_audit_entries(with_ids.filter(col("status") == FAILED))
        )

    stream_name = sink.get_stream_name(warehouse, "uploads", upload_dir)
    sink.start(
        uploads.drop("path", "modificationTime", "length"),
        warehouse,
        stream_name,
        register_batch,
    ).awaitTermination()


def ingest(
    warehouse: Warehouse,
    model: EmbeddingModel = hashed_words,
    limits: UploadLimits = DEFAULT_LIMITS,
) -> None:
    """Validate new uploads, store the accepted files and index their text. Invalid files are marked as failed."""
    new_uploads = warehouse.read(DOCUMENT_REGISTER).filter(
        (col("status") == WAITING) & col("size_bytes").isNull()
    )
    validated = admission.validate_uploads(new_uploads, limits)
    stored_name = admission.stored_name(col("document_id"), col("filename")).alias(
        "stored_name"
    )
    with scope(warehouse.spark), warehouse.transaction() as transaction:
        accepted = filter_computed(validated, col("status") != FAILED)
        transaction.append(
            DOCUMENT_FILES, accepted.select("document_id", stored_name, "content")
        )
        _write_ingest_results(warehouse, transaction, validated, model, limits)


def ingest_pdfs(
    warehouse: Warehouse,
    reader: pdf.PdfReader,
    model: EmbeddingModel = hashed_words,
    limits: UploadLimits = DEFAULT_LIMITS,
) -> None:
    """Extract and index the text of PDFs accepted by ``ingest``. An unreadable PDF fails without aborting the job."""
    pending_pdfs = warehouse.read(DOCUMENT_REGISTER).filter(
        (col("status") == WAITING) & (col("mime_type") == PDF)
    )
    with scope(warehouse.spark), warehouse.transaction() as transaction:
        _write_ingest_results(
            warehouse,
            transaction,
            materialize(pdf.extract_pdf_text(pending_pdfs, reader)),
            model,
            limits,
        )


def index_chunks(
    warehouse: Warehouse,
    transaction: Transaction,
    chunks: DataFrame,
    model: EmbeddingModel = hashed_words,
) -> DataFrame:
    """Upsert chunks by document with new IDs and embeddings, and return the chunk count per document."""
    first_id = warehouse.next_id(DOCUMENT_CHUNKS, "chunk_id")
    with_ids = with_row_number(chunks.drop("words"), [], "chunk_id", first_id)
    transaction.upsert(
        DOCUMENT_CHUNKS, with_ids.withColumn("embedding", embed("content", model))
    )
    if warehouse.has(DOCUMENT_CLUSTERS):
        clusters.upsert_index(
            transaction,
            transaction.read(DOCUMENT_CHUNKS).filter(col("chunk_id") >= first_id),
        )
    return with_ids.groupBy("document_id").agg(count("*").cast("int").alias("chunks"))


def reembed(warehouse: Warehouse, model: EmbeddingModel = hashed_words) -> None:
    """Recompute all stored embeddings, as required after a model change. Rebuild any cluster index afterwards."""
    with warehouse.transaction() as transaction:
        chunks = warehouse.read(DOCUMENT_CHUNKS)
        transaction.replace(
            DOCUMENT_CHUNKS, chunks.withColumn("embedding", embed("content", model))
        )


def delete_marked(warehouse: Warehouse, also: Sequence[int] = ()) -> list[str]:
    """Delete the documents marked for deletion or listed in ``also``, along with their files and chunks.

    Rewrites the tables and purges the superseded directories written by ``warehouse``. Directories from earlier runs
    may still contain the documents, and are returned for a retention job to remove.
    """
    should_delete = col("delete_requested") | col("document_id").isin(list(also))
    to_delete = materialize(
        warehouse.read(DOCUMENT_REGISTER)
        .filter(should_delete)
        .select("document_id", "status")
    )
    audit_columns = audit_entry(
        "documents",
        "delete",
        col("document_id"),
        {"status": col("status")},
        lit(AUDIT_ACTOR),
    )
    tables = list(
        filter(
            warehouse.has,
            (DOCUMENT_REGISTER, DOCUMENT_FILES, DOCUMENT_CHUNKS, CLUSTERED_CHUNKS),
        )
    )
    if not to_delete.isEmpty():
        with warehouse.transaction() as transaction:
            for table in tables:
                transaction.replace(
                    table,
                    warehouse.read(table).join(to_delete, "document_id", "left_anti"),
                )
            transaction.append(AUDIT_LOG, to_delete.select(*audit_columns))
            if CLUSTERED_CHUNKS in tables:
                clusters.update_cell_counts(
                    transaction, warehouse.read(DOCUMENT_CLUSTERS)
                )
    return [path for table in tables for path in warehouse.purge(table)]


def listing(warehouse: Warehouse, document_ids: Sequence[int] = ()) -> DataFrame:
    """List registered documents, optionally filtered by ID, with ``list_position`` assigned in descending ID order."""
    register = warehouse.read(DOCUMENT_REGISTER)
    filtered = (
        register.filter(col("document_id").isin(list(document_ids)))
        if document_ids
        else register
    )
    metadata = filtered.select(
        "document_id",
        coalesce(nullif("filename", lit("")), lit("upload")).alias("filename"),
        admission.mime_type(col("filename")).alias("mime_type"),
        coalesce("size_bytes", length("content")).alias("size_bytes"),
        "status",
        "error",
    )
    numbered = with_row_number(metadata, [desc("document_id")], "list_position")
    return numbered.select("document_id", "list_position", *metadata.columns[1:])


def document_chunk_counts(warehouse: Warehouse) -> DataFrame:
    """Return the status and stored chunk count of every document in the register or the chunks table."""
    register = warehouse.read(DOCUMENT_REGISTER).select(
        "document_id", lit(True).alias("registered"), "status"
    )
    chunk_counts = (
        warehouse.read(DOCUMENT_CHUNKS)
        .groupBy("document_id")
        .agg(count("*").alias("chunks"))
    )
    return register.join(chunk_counts, "document_id", "full").fillna(
        {"registered": False, "chunks": 0}
    )


def _with_null_outcomes(uploads: DataFrame) -> DataFrame:
    return uploads.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in OUTCOME_TYPES.items()}
    )


def _write_ingest_results(
    warehouse: Warehouse,
    transaction: Transaction,
    validated: DataFrame,
    model: EmbeddingModel,
    limits: UploadLimits,
) -> None:
    """Write the outcomes and chunks of validated documents. The register retains ``content`` only for pending files."""
    chunk_counts = index_chunks(
        warehouse, transaction, admission.split_into_chunks(validated, limits), model
    )
    outcomes = materialize(
        validated.drop("text", "chunks")
        .withColumn("content", when(col("status") == WAITING, col("content")))
        .join(chunk_counts, "document_id", "left")
        .fillna(0, "chunks")
    )
    transaction.upsert(DOCUMENT_REGISTER, outcomes)
    transaction.append(AUDIT_LOG, _outcome_audit_entries(outcomes))


def _outcome_audit_entries(outcomes: DataFrame) -> DataFrame:
    details = {name: col(name) for name in ("filename", "status", "error", "chunks")}
    return outcomes.select(
        *audit_entry(
            "documents", "update", col("document_id"), details, lit(AUDIT_ACTOR)
        )
    )
