"""Join classified questions to the facts that answer them. Unmatched questions get a fallback message, not a guess."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, col, least, lit, when

from mandilake.assistant import facts
from mandilake.assistant.intents import filter_by_intent, classify_questions
from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.logic import first_match
from mandilake.operators.reshape import union_by_name, with_summary
from mandilake.reports.sales import city_performance
from mandilake.reports.sellers import MAX_TOP_SELLERS
from mandilake.session import run_in_parallel
from mandilake.sources.scratch import checkpoint, materialize
from mandilake.sources.tables import Shop

CITY_INTENTS = ("delayed_by_city", "city_detail")
SUPPORTED_TOPICS_MESSAGE = (
    "You can ask about revenue, average order value, the return rate, delays, the top sellers, sellers that need "
    "attention, critical stock, discounts, categories, cities, customer concentration, the forecast, data quality or "
    "an order by its number."
)


def answer(
    questions: DataFrame,
    shop: Shop,
    forecasts: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each question's ``intent``, the requested ``value``, the ``answer`` text and its ``sources``.

    Only the reports needed by at least one question are computed, each once.
    """
    cities = city_performance(shop)
    classified_df = materialize(_with_subject(classify_questions(questions, cities)))
    order_ids = classified_df.filter(col("intent") == "order_status").select(
        col("number").alias("order_id")
    )

    reports = {
        "headline": partial(facts.headline, shop, cities, policy),
        "categories": partial(facts.about_categories, shop),
        "discounts": partial(facts.about_discounts, shop, policy),
        "top_sellers": partial(facts.about_top_sellers, shop),
        "sellers_attention": partial(facts.about_flagged_sellers, shop, policy),
        "pareto": partial(facts.about_concentration, shop),
        "dq": partial(facts.about_quality, shop, policy),
        "order_status": partial(facts.about_orders, shop, order_ids.distinct()),
    }
    if forecasts is not None:
        reports["forecast"] = partial(facts.about_forecasts, forecasts)
    intents = [
        intent for (intent,) in classified_df.select("intent").distinct().collect()
    ]
    topics = {
        "headline" if intent in facts.HEADLINE_INTENTS else intent for intent in intents
    }
    report_jobs = {
        topic: partial(_checkpoint_report, report)
        for topic, report in reports.items()
        if topic in topics
    }
    facts_by_topic = run_in_parallel(questions.sparkSession, report_jobs)

    # Most questions match a small, bounded set of facts, which is broadcast to avoid shuffling the questions.
    # City and order facts grow with the data, so they are joined on subject without a broadcast hint.
    join_keys = ["intent", "subject"]
    is_entity_intent = col("intent").isin("order_status", *CITY_INTENTS)
    city_facts_df = materialize(facts.city_facts(cities))
    order_fact_dfs = (
        [facts_by_topic.pop("order_status")] if "order_status" in facts_by_topic else []
    )
    summary_facts_df = union_by_name(
        [city_facts_df.filter(~is_entity_intent), *facts_by_topic.values()]
    )
    entity_facts_df = union_by_name(
        [city_facts_df.filter(is_entity_intent), *order_fact_dfs]
    )
    summary_answers_df = classified_df.filter(~is_entity_intent).join(
        broadcast(summary_facts_df), join_keys, "left"
    )
    entity_answers_df = classified_df.filter(is_entity_intent).join(
        entity_facts_df, join_keys, "left"
    )

    fallbacks = {
        SUPPORTED_TOPICS_MESSAGE: col("intent") == "help",
        f"I have no figure for that and will not guess. {SUPPORTED_TOPICS_MESSAGE}": col(
            "intent"
        )
        == "unknown",
        "There is no order with that number.": col("intent") == "order_status",
        facts.NO_FORECAST_MESSAGE: col("intent") == "forecast",
    }
    return summary_answers_df.unionByName(entity_answers_df).select(
        "question_id",
        "intent",
        "value",
        coalesce(
            "answer",
            first_match(fallbacks, otherwise="There are no sales to report yet."),
        ).alias("answer"),
        coalesce("sources", array()).alias("sources"),
    )


def answer_forecasts(questions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each forecast question with both models' totals from the stored ``forecasts`` and the answer text."""
    return with_summary(
        filter_by_intent(questions, "forecast").drop("number"),
        facts.forecast_totals(forecasts),
    )


def _with_subject(classified_df: DataFrame) -> DataFrame:
    intent = col("intent")
    number = col("number").try_cast("bigint")
    subject = (
        when(intent.isin(*CITY_INTENTS), col("city"))
        # A number that overflows bigint casts to null, which least() ignores.
        .when(
            intent == "top_sellers", least(number, lit(MAX_TOP_SELLERS)).cast("string")
        ).otherwise(number.cast("string"))
    )
    return classified_df.withColumns(
        {"subject": coalesce(subject, lit("")), "number": number}
    )


def _checkpoint_report(report: Callable[[], DataFrame]) -> DataFrame:
    return checkpoint(report())
