"""Validate uploads and split their text into overlapping chunks, using only column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    least,
    length,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    sequence,
    size,
    substring_index,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    zeroifnull,
)

from mandilake.functions.logic import first_match
from mandilake.functions.text import is_blank, words

WAITING = "uploaded"
READY = "ready"
FAILED = "failed"
TOO_LARGE = "too_large"

# Supported file extensions and their MIME types.
PDF = "application/pdf"
MIME_TYPES = {
    "pdf": PDF,
    "md": "text/markdown",
    "markdown": "text/markdown",
    "txt": "text/plain",
    "csv": "text/csv",
}


@dataclass(frozen=True)
class UploadLimits:
    """Upload size limit and text chunking settings."""

    max_bytes: int = 20 * 1024 * 1024
    chunk_words: int = 400
    overlap_words: int = 80
    max_chunks: int = 2000

    def __post_init__(self) -> None:
        if not 0 <= self.overlap_words < self.chunk_words:
            raise ValueError("chunks must overlap by fewer words than they hold")

    @property
    def step(self) -> int:
        """The stride, in words, between the starts of consecutive chunks."""
        return self.chunk_words - self.overlap_words


DEFAULT_LIMITS = UploadLimits()


def mime_type(filename: Column) -> Column:
    """Return the MIME type for the filename's last extension. A dotfile such as ``.txt`` has no extension."""
    basename = regexp_replace(substring_index(filename, "/", -1), r"^\.+", "")
    extension = when(basename.contains("."), lower(substring_index(basename, ".", -1)))
    return try_element_at(
        map_from_arrays(lit(list(MIME_TYPES)), lit(list(MIME_TYPES.values()))),
        extension,
    )


def stored_name(document_id: Column, filename: Column) -> Column:
    """Build a unique storage filename, stripping directories and replacing special characters."""
    sanitized_name = regexp_replace(
        substring_index(filename, "/", -1), r"[^\p{L}\p{N}._-]", "_"
    )
    return concat(document_id.cast("string"), lit("_"), sanitized_name)


def validate_uploads(
    uploads: DataFrame, limits: UploadLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``mime_type``, ``size_bytes``, ``text``, ``error`` and ``status``. PDFs stay pending text extraction."""
    is_text = col("mime_type") != PDF
    within_limit = col("size_bytes") <= limits.max_bytes
    decoded = try_validate_utf8(coalesce(col("content").cast("string"), lit("")))
    error_rules = {
        TOO_LARGE: ~within_limit,
        "unsupported_type": col("mime_type").isNull(),
        "not_utf8": is_text & col("text").isNull(),
    }
    parsed_df = (
        uploads.withColumn("mime_type", mime_type(col("filename")))
        .withColumn("size_bytes", zeroifnull(length("content")).cast("bigint"))
        .withColumn(
            "text",
            when(
                is_text & within_limit,
                regexp_replace(decoded, "^\N{BYTE ORDER MARK}", ""),
            ),
        )
    )
    return with_status(parsed_df, error_rules)


def with_status(documents: DataFrame, error_rules: dict[str, Column]) -> DataFrame:
    """Set ``error`` to the first match in ``error_rules``, or 'no_text' for blank text, and derive ``status``."""
    error = first_match({**error_rules, "no_text": is_blank(col("text"))})
    status_rules = {FAILED: col("error").isNotNull(), READY: col("text").isNotNull()}
    return documents.withColumn("error", error).withColumn(
        "status", first_match(status_rules, otherwise=WAITING)
    )


def split_into_chunks(
    documents: DataFrame, limits: UploadLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per chunk of each document's ``text``, with its words joined by single spaces and a word count."""
    max_offset = least(
        array_size("words") - 1, lit((limits.max_chunks - 1) * limits.step)
    )
    offsets = when(
        array_size("words") > 0, sequence(lit(0), max_offset, lit(limits.step))
    )
    # Slice before exploding to avoid copying a long document's full word array once per chunk.
    windows = transform(
        offsets, lambda offset: F.slice("words", offset + 1, limits.chunk_words)
    )
    content = array_join("window", " ").alias("content")
    word_count = size("window").alias("words")
    return (
        documents.select("document_id", words(col("text")).alias("words"))
        .select("document_id", posexplode(windows).alias("chunk_index", "window"))
        .select("document_id", "chunk_index", content, word_count)
    )
