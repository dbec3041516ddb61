"""Shared helpers for corpus operators: word tokenisation, document keys and labels."""

from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from mandilake.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build a key that identifies and sorts documents even when ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id`` with nulls last, then by text hash. Rows with the same ID and text
    have the same key.
    """
    return struct(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(isnull("doc_id"), "text").alias("version"),
    )


def text_bytes() -> Column:
    """Encode the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def iter_values(values: pa.Array) -> Iterator:
    """Iterate lazily over an Arrow array to avoid holding a whole batch in memory as Python objects."""
    return (value.as_py() for value in values)


def enrich_by_key(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns by left joining ``lookup``, which must be unique on its ``key`` column.

    ``build_columns`` receives the lookup row as a struct, or null if unmatched. Its names cannot collide with ``df``.
    """
    key_name = _temp_column_name()
    struct_name = _temp_column_name()
    packed_lookup = lookup.select(
        col("key").alias(key_name), struct("*").alias(struct_name)
    )
    joined = df.withColumn(key_name, join_key).join(packed_lookup, key_name, "left")
    return joined.withColumns(dict(build_columns(col(struct_name)))).drop(
        key_name, struct_name
    )


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add multiple columns derived from a single expensive expression, ``expr``."""
    temp_name = _temp_column_name()
    return (
        df.withColumn(temp_name, expr)
        .withColumns(dict(build_columns(col(temp_name))))
        .drop(temp_name)
    )


def valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring nulls and other values. Conflicting labels resolve to 1."""
    valid = labels.filter(col("doc_id").isNotNull() & col(label_column).isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max(label_column).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by ID hash, returning ``doc_id``, ``label`` and ``text``."""
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"
