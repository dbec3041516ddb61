"""Queries that run each corpus operator with its production settings over a full table of a dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from mandilake.llm import (
    embedding_dedup,
    line_dedup,
    mixing,
    pieces,
    pii,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from mandilake.llm.corpus import read_corpus_table, text_bytes
from mandilake.llm.pii_rules import PII_KINDS
from mandilake.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def is_held_out() -> Column:
    """Flag the 25% of ``doc_id`` values whose toxicity labels are held out to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``labels`` that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count, its component, and whether it is the representative."""
    components = embedding_dedup.embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode_documents(docs, pieces.load_model(), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    return simhash.simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_docs = toxicity.score_toxicity(
        docs, toxicity_training_labels(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts per kind, base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    tagged_docs = pii.detect_pii(docs, pii.train_pii_tagger(pii.with_base_spans(docs)))
    base_spans = F.filter("spans", lambda span: ~span.learnt)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id",
        *map(count_base_spans, PII_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated_docs = line_dedup.dedup_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_docs.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 100+ bytes, with a digest of the remaining text."""
    n_bytes = length(text_bytes()).cast("long")
    return substring_dedup.dedup_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the model trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored_docs = quality.score_quality(docs, model)
    return scored_docs.select(
        "doc_id", *quality.REPORTED_STATISTICS, "base_failed", "kept", "quality_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, using the matching URL rule and falling back to host reputation."""
    classified_pages = url_filter.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
