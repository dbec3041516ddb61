"""Named queries that run the assistant on the questions in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mandilake.assistant.answers import answer, answer_forecasts
from mandilake.assistant.intents import filter_by_intent, classify_questions
from mandilake.orders.listing import look_up_orders
from mandilake.reports.sales import city_performance
from mandilake.sources.tables import read_shop, read_table


def question_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each question's intent and extract the city and number it mentions."""
    return classify_questions(
        read_table(spark, data_dir, "questions"),
        city_performance(read_shop(spark, data_dir)),
    )


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question from freshly computed metrics and list the sources."""
    return answer(read_table(spark, data_dir, "questions"), read_shop(spark, data_dir))


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and its line items for each order status question, or mark it as not found."""
    order_questions = filter_by_intent(
        read_table(spark, data_dir, "questions"), "order_status"
    )
    requested_ids_df = order_questions.select(
        "question_id", col("number").try_cast("bigint").alias("order_id")
    )
    return look_up_orders(read_shop(spark, data_dir), requested_ids_df)
