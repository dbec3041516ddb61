"""Revenue and fulfillment KPIs, with breakdowns by period, city, category and discount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
    zeroifnull,
)

from mandilake.business import (
    DEFAULT_POLICY,
    DELAYED,
    DELIVERED,
    IN_TRANSIT,
    RETURNED,
    Policy,
    require_between,
)
from mandilake.functions.dates import month_label, month_start
from mandilake.functions.money import discount_band, zero_if_null, total
from mandilake.functions.rates import (
    delayed_rate,
    exact_mean,
    has_status,
    ratio,
    ratio_or_zero,
    return_rate,
)
from mandilake.lakehouse import marts
from mandilake.operators.reshape import melt, combine_summaries, with_grand_totals
from mandilake.reports.stock import count_critical_stock
from mandilake.sources.tables import Shop


def compute_headline_metrics(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the KPIs as a single row. Each table is read once and aggregated in full, including orphaned rows."""
    statuses = {
        "in_transit": IN_TRANSIT,
        "delivered": DELIVERED,
        "delayed": DELAYED,
        "returned": RETURNED,
    }
    order_metrics = shop.orders.agg(
        count("*").alias("total_orders"),
        return_rate().alias("return_rate"),
        delayed_rate().alias("delayed_rate"),
        *[
            count_if(has_status(status)).alias(name)
            for name, status in statuses.items()
        ],
    )
    line_metrics = shop.order_items.agg(
        zero_if_null(total("final_price")).alias("revenue"),
        zeroifnull(exact_mean("discount_pct")).alias("avg_discount_pct"),
    )
    return combine_summaries(
        order_metrics, line_metrics, count_critical_stock(shop, policy)
    ).select(
        "total_orders",
        "revenue",
        ratio_or_zero("revenue", "total_orders").alias("aov"),
        "avg_discount_pct",
        "return_rate",
        "delayed_rate",
        *statuses,
        "stock_critical",
    )


def compute_revenue_breakdown(shop: Shop) -> DataFrame:
    """Return revenue in total and by category, city and month, in a single pass over the sales fact's order lines."""
    # Category tiles count an order once per category. Other tiles count only its first category to avoid duplicates.
    is_first_category = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    base_aggregates = (
        shop.order_items.join(shop.products, "product_id")
        .groupBy("order_id", "category")
        .agg(*marts.line_totals())
        .withColumn("is_first", is_first_category)
        .join(shop.orders, "order_id")
        .groupBy("category", "ship_to_city", month_start("order_date").alias("month"))
        .agg(*marts.order_totals(), count_if("is_first").alias("first_orders"))
    )
    labels = {
        "total": lit("all"),
        "category": col("category"),
        "city": col("ship_to_city"),
        "month": month_label("month"),
    }
    order_count = when(col("tile") == "category", col("orders")).otherwise(
        col("first_orders")
    )
    tiles = (
        melt(base_aggregates, labels, "tile", "label", "*")
        .groupBy("tile", "label")
        .agg(
            total("revenue").alias("revenue"),
            F.sum(order_count).alias("orders"),
            F.sum("lines").alias("lines"),
        )
    )
    total_revenue = F.max(when(col("tile") == "total", col("revenue")))
    return with_grand_totals(tiles, {"whole": total_revenue}).select(
        *tiles.columns,
        ratio("revenue", "orders").alias("aov"),
        ratio("revenue", "whole").alias("share"),
    )


def fulfillment_funnel(shop: Shop) -> DataFrame:
    """Aggregate orders, lines and revenue by delivery status, with the overall return rate, delay rate and backlog."""

    def count_orders(*statuses: str) -> Column:
        return F.sum(when(has_status(*statuses), col("orders")).otherwise(0))

    funnel = (
        marts.sold_orders(shop).groupBy("delivery_status").agg(*marts.order_totals())
    )
    overall_metrics = {
        "return_rate": ratio(count_orders(RETURNED), F.sum("orders")),
        "delayed_rate": ratio(count_orders(DELAYED), count_orders(DELIVERED, DELAYED)),
        "in_transit": count_orders(IN_TRANSIT),
    }
    return with_grand_totals(funnel, overall_metrics)


def recent_trend(shop: Shop, days: int = 30) -> DataFrame:
    """Return daily order counts, line counts and revenue for the last ``days`` days with orders."""
    require_between("days", days, 7, 365)
    orders = _filter_latest_periods(shop.orders, col("order_date"), days)
    return (
        marts.with_line_totals(orders, shop.order_items)
        .groupBy("order_date")
        .agg(*marts.order_totals())
    )


def category_trend(shop: Shop, months: int = 12) -> DataFrame:
    """Return monthly revenue per category for the last ``months`` months with orders."""
    require_between("months", months, 3, 36)
    orders = _filter_latest_periods(shop.orders, month_start("order_date"), months)
    return (
        shop.order_items.join(orders, "order_id")
        .join(shop.products, "product_id")
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(total("final_price").alias("revenue"))
        .withColumn("month", month_label("month"))
    )


def category_pivot(
    shop: Shop, months: int = 12, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot ``category_trend`` to one column per allowed category, with null where a category had no sales."""
    pivot_columns = [
        F.max(when(col("category") == category, col("revenue"))).alias(category.lower())
        for category in policy.categories
    ]
    return category_trend(shop, months).groupBy("month").agg(*pivot_columns)


def category_revenue(shop: Shop) -> DataFrame:
    """Return the line count, revenue and revenue share per category, for all order lines with a matching product."""
    category_totals = (
        shop.order_items.groupBy("product_id")
        .agg(*marts.line_totals())
        .join(shop.products, "product_id")
        .groupBy("category")
        .agg(F.sum("lines").alias("lines"), total("revenue").alias("revenue"))
    )
    totals_df = with_grand_totals(category_totals, {"whole": F.sum("revenue")})
    return totals_df.select(
        *category_totals.columns,
        ratio_or_zero("revenue", "whole").alias("revenue_share"),
    )


def city_performance(shop: Shop) -> DataFrame:
    """Return revenue, revenue share, delay rate and return rate per ship-to city, excluding orders without lines."""
    city_metrics = (
        marts.with_line_totals(shop.orders, shop.order_items)
        .groupBy(col("ship_to_city").alias("city"))
        .agg(
            *marts.order_totals(),
            delayed_rate().alias("delayed_rate"),
            return_rate().alias("return_rate"),
        )
    )
    revenue_share = ratio_or_zero("revenue", "whole").alias("revenue_share")
    return with_grand_totals(city_metrics, {"whole": F.sum("revenue")}).select(
        "city", "revenue", "orders", revenue_share, "delayed_rate", "return_rate"
    )


def discount_bands(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the order line count and revenue per discount band."""
    band = discount_band(col("discount_pct"), policy).alias("band")
    return shop.order_items.groupBy(band).agg(*marts.line_totals())


def estimate_margins(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return revenue and estimated gross margin per category and brand."""
    return (
        marts.fact_sales(shop, policy)
        .groupBy("category", "brand")
        .agg(
            *marts.line_totals(),
            total("estimated_line_margin").alias("estimated_margin"),
        )
        .withColumn("estimated_margin_rate", ratio("estimated_margin", "revenue"))
    )


def _filter_latest_periods(
    orders: DataFrame, period_start: Column, num_periods: int
) -> DataFrame:
    """Filter to the last ``num_periods`` periods with orders. The cutoff is a scalar date to allow data skipping."""
    latest_periods = (
        orders.select(period_start.alias("start"))
        .distinct()
        .orderBy(desc("start"))
        .limit(num_periods)
    )
    return orders.filter(
        col("order_date") >= latest_periods.agg(F.min("start")).scalar()
    )
