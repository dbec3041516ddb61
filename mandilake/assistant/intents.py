"""Classify question intent using ordered keyword rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract, when

from mandilake.functions.logic import any_of, first_match
from mandilake.functions.text import SPACE, is_blank
from mandilake.operators.mentions import with_first_mention

# Regex that extracts the number for each intent that takes one.
NUMBER_PATTERNS = {
    "order_status": rf"order{SPACE}*#?([0-9]+)",
    "top_sellers": rf"(?<![\p{{L}}\p{{N}}_])top{SPACE}*([0-9]+)",
}


def classify_questions(questions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each question's ``intent``, the highest-revenue ``city`` it mentions, and its ``number`` as a string."""
    with_city_df = with_first_mention(
        questions, "question_id", col("question"), cities, "city", -col("revenue")
    )
    return _with_intent(with_city_df)


def filter_by_intent(questions: DataFrame, intent: str) -> DataFrame:
    """Return ``question_id`` and ``number`` for questions with ``intent``, which must not depend on city mentions."""
    classified_df = _with_intent(questions.withColumn("city", lit(None).cast("string")))
    return classified_df.filter(col("intent") == intent).select("question_id", "number")


def _with_intent(questions: DataFrame) -> DataFrame:
    number_exprs = [
        when(col("intent") == intent, regexp_extract("text", pattern, 1))
        for intent, pattern in NUMBER_PATTERNS.items()
    ]
    return (
        questions.withColumn("text", lower("question"))
        .withColumn("intent", _match_intent(col("text"), col("city").isNotNull()))
        .select(
            "question_id", "intent", "city", coalesce(*number_exprs).alias("number")
        )
    )


def _match_intent(text: Column, mentions_city: Column) -> Column:
    def contains_any(*keywords: str) -> Column:
        return any_of(text.contains(keyword) for keyword in keywords)

    # Keyword rules in priority order. The first match wins, so "revenue by category" is classified as categories.
    rules = {
        "order_status": text.rlike(NUMBER_PATTERNS["order_status"]),
        "top_sellers": contains_any("seller")
        & text.rlike(NUMBER_PATTERNS["top_sellers"]),
        "sellers_attention": contains_any("seller")
        & contains_any("attention", "worst", "flag"),
        "forecast": contains_any("forecast", "predict", "projection"),
        "stock_critical": contains_any("reorder", "restock", "inventory")
        | (
            contains_any("stock")
            & contains_any("critical", "low", "alert", "need", "products")
        ),
        "discounts": contains_any("discount"),
        "aov": contains_any("aov", "average order", "basket"),
        "return_rate": contains_any("return")
        & contains_any("rate", "how many", "%", "percent"),
        "delayed_by_city": contains_any("delay") & mentions_city,
        "delayed_rate": contains_any("delay"),
        "categories": contains_any("category", "categories", "mix"),
        "city_detail": contains_any("citi", "region") & mentions_city,
        "cities": contains_any("citi", "region"),
        "revenue": contains_any("revenue", "sales", "turnover"),
        "dq": contains_any("quality", "dq", "pipeline", "health", "gate"),
        "pareto": contains_any("pareto", "concentration", "top 20"),
        "help": contains_any("help", "what can you", "capabilit") | is_blank(text),
    }
    return first_match(rules, otherwise="unknown")
