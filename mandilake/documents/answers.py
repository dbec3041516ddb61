"""Answering from the documents alone: the cited excerpts for each search, and a model's answer drawn from them."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from mandilake.documents.search import with_filenames
from mandilake.session import get_task_count
from mandilake.sources.scratch import materialize

REFUSAL_MESSAGE = "I cannot answer from the attached documents."
MAX_ANSWER_WORDS = 120
SYSTEM_PROMPT = (
    "The excerpts below are your only source. Name the document behind each statement you make. "
    f"Use fewer than {MAX_ANSWER_WORDS} words. Where the excerpts do not settle the question, reply only: {REFUSAL_MESSAGE}"
)

# Takes the instructions, the question and the excerpts, and gives the answer. It runs on the executors.
AnswerModel = Callable[[str, str, str], str]

_EXCERPT_TEMPLATE = "[Excerpt %d — %s, chunk %d]\n%s"


def build_contexts(
    searches: DataFrame, hits: DataFrame, chunks: DataFrame, register: DataFrame
) -> DataFrame:
    """Per search, its hits as numbered excerpts in one ``context`` and as ``citations``, or else the ``refusal``."""
    # With the hits' real size known, a few hits are sent to the chunks and the chunks' text is not shuffled.
    excerpts = materialize(with_filenames(hits, register)).join(
        chunks.select("chunk_id", "content"), "chunk_id"
    )
    block = format_string(
        _EXCERPT_TEMPLATE,
        "hit_rank",
        coalesce("filename", lit("upload")),
        "chunk_index",
        "content",
    )
    citation = struct("document_id", "filename", "chunk_index", "score").alias(
        "citation"
    )
    in_order = sort_array(
        collect_list(struct("hit_rank", "chunk_id", block.alias("block"), citation))
    )
    return searches.join(
        excerpts.groupBy("search_id").agg(in_order.alias("found")), "search_id", "left"
    ).select(
        "search_id",
        "query_text",
        zeroifnull(array_size("found")).alias("hits"),
        array_join("found.block", "\n\n").alias("context"),
        coalesce("found.chunk_id", array()).alias("source_chunk_ids"),
        when(col("found").isNull(), REFUSAL_MESSAGE).alias("refusal"),
        coalesce("found.citation", array()).alias("citations"),
    )


def generate_answers(with_context: DataFrame, model: AnswerModel) -> DataFrame:
    """The model's ``answer`` to each row of ``contexts``. A search without excerpts is refused and never reaches it."""

    @pandas_udf("string")
    def answer(questions: pd.Series, excerpts: pd.Series) -> pd.Series:
        asked = zip(questions, excerpts)
        return pd.Series(
            [
                model(SYSTEM_PROMPT, question, text) if text else REFUSAL_MESSAGE
                for question, text in asked
            ]
        )

    return with_context.repartition(get_task_count(with_context.sparkSession)).select(
        "search_id",
        answer.asNondeterministic()("query_text", "context").alias("answer"),
        "citations",
    )
