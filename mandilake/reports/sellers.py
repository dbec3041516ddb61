"""Seller rankings and warning flags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number, size

from mandilake.business import DEFAULT_POLICY, Policy, require_between
from mandilake.functions.logic import all_matches
from mandilake.functions.rates import delayed_rate, exact_mean, return_rate
from mandilake.lakehouse.marts import line_totals
from mandilake.operators.ordering import rank_top_n
from mandilake.sources.tables import Shop

MAX_TOP_SELLERS = 50


def largest(sellers: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` sellers by revenue, with their ``revenue_rank``. Ties are broken by ascending id."""
    return rank_top_n(sellers, [desc("revenue"), "seller_id"], limit, "revenue_rank")


def top_sellers(shop: Shop, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` sellers by revenue over all order lines, with their mean rating at the time of sale."""
    require_between("limit", limit, 1, MAX_TOP_SELLERS)
    avg_rating = exact_mean("seller_rating_at_sale").alias("avg_rating")
    seller_metrics = shop.order_items.groupBy("seller_id").agg(
        *line_totals(), avg_rating
    )
    return largest(seller_metrics, limit).select(
        "seller_id", "revenue_rank", "revenue", "lines", "avg_rating"
    )


def compute_seller_performance(
    shop: Shop, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return revenue, mean rating, line-level delay and return rates, and warning ``flags`` per seller."""
    flag_conditions = {
        "Low rating": col("avg_rating") < policy.low_seller_rating,
        "Delays": col("delayed_rate") > policy.high_delayed_rate,
        "Returns": col("return_rate") > policy.high_return_rate,
    }
    return (
        shop.order_items.join(shop.orders, "order_id")
        .groupBy("seller_id")
        .agg(
            *line_totals(),
            exact_mean("seller_rating_at_sale").alias("avg_rating"),
            delayed_rate().alias("delayed_rate"),
            return_rate().alias("return_rate"),
        )
        .select(
            "seller_id", "revenue", "lines", "avg_rating", "delayed_rate", "return_rate"
        )
        .withColumn("flags", all_matches(flag_conditions))
    )


def get_top_flagged_sellers(
    shop: Shop, limit: int = 5, among: int = 200, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top ``limit`` flagged sellers out of the top ``among`` sellers by revenue.

    ``flagged_total`` is the number of flagged sellers before ``limit`` is applied.
    """
    require_between("among", among, 1, 200)
    return (
        largest(compute_seller_performance(shop, policy), among)
        .filter(size("flags") > 0)
        .select(
            "seller_id",
            row_number().over(Window.orderBy("revenue_rank")).alias("attention_rank"),
            "revenue",
            "avg_rating",
            "delayed_rate",
            "return_rate",
            count("*").over(Window.partitionBy()).alias("flagged_total"),
        )
        .filter(col("attention_rank") <= limit)
    )
