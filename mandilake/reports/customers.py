"""Exact customer revenue concentration metrics.

Customers are grouped by revenue, and running totals are computed in partitions in descending revenue order. Any rank
can then be resolved from a single row, which avoids sorting all customers in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, sequence, when, zeroifnull

from mandilake.functions.money import MONEY_TYPE, total
from mandilake.functions.rates import ratio, ratio_or_zero
from mandilake.lakehouse.marts import with_line_totals
from mandilake.operators.ordering import with_running_totals
from mandilake.sources.tables import Shop


def pareto_share(shop: Shop) -> DataFrame:
    """Return the revenue share of the top 20% of customers, with the customer count rounded both up and down."""
    cutoffs = {"quintile": expr("(n + 4) DIV 5"), "floor": expr("greatest(n DIV 5, 1)")}
    metrics = [zeroifnull(F.max("n")).alias("customers")]
    for name, count in cutoffs.items():
        revenue = F.max(
            when(
                count.between(_higher_ranked_count() + 1, col("last_rank")),
                _top_n_revenue(count),
            )
        )
        metrics.append(zeroifnull(F.max(count)).alias(f"{name}_customers"))
        metrics.append(
            ratio_or_zero(revenue, F.max("all_revenue")).alias(f"{name}_share")
        )
    return _build_cumulative_revenue(shop).agg(*metrics)


def concentration_curve(shop: Shop) -> DataFrame:
    """Return the cumulative revenue and revenue share of the top 1%, 2%, ... 100% of customers."""
    first_pct = expr("((last_rank - peers) * 100) DIV n") + 1
    last_pct = expr("(last_rank * 100) DIV n")
    return (
        _build_cumulative_revenue(shop)
        .withColumn(
            "percentile",
            explode(when(first_pct <= last_pct, sequence(first_pct, last_pct))),
        )
        .withColumn("customers", expr("(n * percentile + 99) DIV 100"))
        .select(
            col("percentile").cast("int"),
            "customers",
            _top_n_revenue(col("customers")).alias("revenue"),
            col("spend").alias("min_customer_revenue"),
            ratio(_top_n_revenue(col("customers")), "all_revenue").alias("share"),
        )
    )


def _build_cumulative_revenue(shop: Shop) -> DataFrame:
    """Return one row per distinct ``spend``, with cumulative revenue and grand totals.

    ``peers`` is the number of customers tied at that spend, and ``last_rank`` is the rank of the last of them.
    """
    spend_groups = (
        with_line_totals(shop.orders, shop.order_items)
        .groupBy("customer_id")
        .agg(total("revenue").alias("spend"))
        .groupBy("spend")
        .agg(F.count("*").alias("peers"), total("spend").alias("peer_revenue"))
    )
    return with_running_totals(
        spend_groups,
        [desc("spend")],
        {"last_rank": "peers", "revenue_through": "peer_revenue"},
        overall={"n": F.sum("peers"), "all_revenue": F.sum("peer_revenue")},
    )


def _higher_ranked_count() -> Column:
    return col("last_rank") - col("peers")


def _top_n_revenue(count: Column) -> Column:
    """Return the revenue of the top ``count`` customers. Only valid on the row whose rank range includes ``count``."""
    excluded_count = (col("last_rank") - count).cast("decimal(17,0)")
    return (col("revenue_through") - excluded_count * col("spend")).cast(MONEY_TYPE)
