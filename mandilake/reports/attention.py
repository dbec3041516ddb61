"""Summary of the stock, delivery and return issues that need immediate action."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.operators.reshape import union_by_name
from mandilake.reports import sales, sellers, stock
from mandilake.sources.tables import Shop


def build_attention_list(
    shop: Shop, top_n_sellers: int = 20, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return up to three issues that need action, one row per topic.

    The topics are the number of products to reorder, the city with the highest delay rate, and the seller with the
    highest return rate among the ``top_n_sellers`` by revenue.
    """
    reorder = _format_topic_row(
        stock.count_critical_stock(shop, policy), "reorder", lit(None), "stock_critical"
    )
    delays = _select_highest_rate(
        sales.city_performance(shop), "delays", "city", "delayed_rate"
    )
    top_sellers = sellers.largest(
        sellers.compute_seller_performance(shop, policy), top_n_sellers
    )
    returns = _select_highest_rate(top_sellers, "returns", "seller_id", "return_rate")
    return union_by_name(
        [reorder.filter("value > 0"), delays, returns.filter("value > 0")]
    )


def _select_highest_rate(
    df: DataFrame, topic: str, subject: str, rate: str
) -> DataFrame:
    return _format_topic_row(
        df.orderBy(desc(rate), desc("revenue"), subject).limit(1),
        topic,
        col(subject),
        rate,
    )


def _format_topic_row(
    df: DataFrame, topic: str, subject: Column, value: str
) -> DataFrame:
    return df.select(
        lit(topic).alias("topic"),
        subject.cast("string").alias("subject"),
        col(value).cast("double").alias("value"),
    )
