"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the session, the previous stage's output and the dataset directory. All but the last preserve the input
columns. Each filter handles null and empty texts as documented by its operator, and the mixing stage drops any that
remain. Duplicate rows are removed by the near-duplicate stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from mandilake.functions.logic import alias_columns
from mandilake.llm import line_dedup, mixing, pieces, simhash, toxicity
from mandilake.llm.corpus import read_corpus_table
from mandilake.llm.queries import toxicity_training_labels
from mandilake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier, trained on the data set's ``labels``, rejects."""
    return toxicity.drop_toxic(docs, toxicity_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return _refresh_char_counts(line_dedup.drop_duplicate_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the first of each group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target word count. A document gets one row per epoch in which it is sampled."""
    return _refresh_char_counts(mixing.mixed_documents(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the original text)."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    encoded_df = pieces.encode_documents(packed_df, pieces.load_model(), decode=True)
    token_cols = {"token_ids": col("token_ids"), "n_tokens": col("n_tokens")}
    token_cols["round_trips"] = col("decoded") == coalesce("text", lit(""))
    row_struct = col("row").dropFields(*token_cols).alias("row")
    return encoded_df.select(row_struct, *alias_columns(token_cols)).select(
        "row.*", *token_cols
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
