"""Substring matching of texts against a large list of names, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from mandilake.functions.logic import first_match
from mandilake.sources.scratch import materialize

MAX_INLINED_NAMES = 200


def with_first_mention(
    df: DataFrame,
    row_key: str,
    text: Column,
    names: DataFrame,
    name_col: str,
    priority: Column,
    max_inlined: int = MAX_INLINED_NAMES,
) -> DataFrame:
    """Add ``name_col`` with the first of ``names`` found in ``text``, ordered by ``priority`` and then by name.

    Matching is case-insensitive. A short list of names is inlined into the expression. A long list is joined to the
    text's substrings instead, generated only for the lengths that occur in ``names``, so the cost does not grow with
    the product of texts and names.
    """
    names = names.select(
        name_col, lower(name_col).alias("_term"), priority.alias("_priority")
    )
    df = df.withColumn("_text", lower(text))
    top_names = names.orderBy("_priority", name_col).take(max_inlined + 1)
    if not top_names:
        return df.withColumn(name_col, lit(None).cast("string")).drop("_text")
    if len(top_names) <= max_inlined:
        cases = {
            row[name_col]: col("_text").contains(row["_term"]) for row in top_names
        }
        return df.withColumn(name_col, first_match(cases)).drop("_text")

    terms = materialize(
        names.groupBy("_term").agg(F.min(struct("_priority", name_col)).alias("_best"))
    )
    lengths = [
        length for (length,) in terms.select(F.length("_term")).distinct().collect()
    ]
    substrings = [
        regexp_extract_all("_text", lit(f"(?s)(?=(.{{{length}}}))"))
        for length in lengths
    ]
    mentions = (
        df.select(row_key, explode(concat(*substrings)).alias("_term"))
        .join(terms, "_term")
        .groupBy(row_key)
        .agg(F.min("_best")[name_col].alias(name_col))
    )
    return df.drop("_text").join(mentions, row_key, "left")
