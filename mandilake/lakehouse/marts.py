"""The Gold star schema, serving marts and aggregation helpers shared with reports.

Lines are aggregated per order before joining to the orders table. The join is therefore one-to-one, which avoids
double-counting orders and prevents skew from orders with many lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lit, max_by

from mandilake.business import DEFAULT_POLICY, RETURNED, Policy
from mandilake.functions.dates import calendar_parts, month_start
from mandilake.functions.logic import alias_columns
from mandilake.functions.money import discount_band, estimated_margin, total
from mandilake.functions.rates import has_status, ratio
from mandilake.sources.tables import Shop


def line_totals() -> list[Column]:
    """Return aggregate expressions over order lines: the line count (``lines``) and ``revenue``."""
    return [count("*").alias("lines"), total("final_price").alias("revenue")]


def order_totals() -> list[Column]:
    """Return aggregate expressions over orders with line totals: ``orders``, ``lines`` and ``revenue``."""
    return [
        count("*").alias("orders"),
        F.sum("lines").alias("lines"),
        total("revenue").alias("revenue"),
    ]


def with_line_totals(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to their ``line_totals``. A left join keeps orders without lines and leaves their totals null."""
    return orders.join(lines.groupBy("order_id").agg(*line_totals()), "order_id", how)


def sold_orders(shop: Shop) -> DataFrame:
    """Return the orders in the sales fact table, with line totals for known products only."""
    return with_line_totals(
        shop.orders, shop.order_items.join(shop.products, "product_id", "left_semi")
    )


def fact_sales(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Inner join order lines to orders and products, adding the discount band and estimated margin."""
    margin = estimated_margin(
        col("final_price"), col("unit_price"), col("quantity"), policy
    )
    return (
        shop.order_items.join(shop.orders, "order_id")
        .join(shop.products, "product_id")
        .select(
            "order_item_id",
            "order_id",
            "order_date",
            month_start("order_date").alias("order_month"),
            "ship_to_city",
            "payment_method",
            "device",
            "delivery_status",
            "product_id",
            "category",
            "subcategory",
            "brand",
            "seller_id",
            "quantity",
            "unit_price",
            "discount_pct",
            "final_price",
            discount_band(col("discount_pct"), policy).alias("discount_band"),
            margin.alias("estimated_line_margin"),
        )
    )


def sales_daily(orders: DataFrame) -> DataFrame:
    """Aggregate orders with line totals into counts, revenue and average order value per day and delivery status."""
    daily = orders.groupBy("order_date", "delivery_status").agg(*order_totals())
    return daily.withColumn("aov", ratio("revenue", "orders"))


def customer_360(shop: Shop, previous_mart: DataFrame | None = None) -> DataFrame:
    """Compute lifetime metrics for every customer. Revenue is null for customers with no order lines.

    If given, ``previous_mart`` is merged into the totals. The orders it covers must not overlap those in ``shop``.
    """
    lifetime_metrics = (
        with_line_totals(shop.orders, shop.order_items, "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("lifetime_orders"),
            total("revenue").alias("lifetime_revenue"),
            F.max("order_date").alias("last_order_date"),
            count_if(has_status(RETURNED)).alias("lifetime_returns"),
        )
    )
    if previous_mart is not None:
        lifetime_metrics = (
            lifetime_metrics.unionByName(
                previous_mart.select(*lifetime_metrics.columns)
            )
            .groupBy("customer_id")
            .agg(
                F.sum("lifetime_orders").alias("lifetime_orders"),
                total("lifetime_revenue").alias("lifetime_revenue"),
                F.max("last_order_date").alias("last_order_date"),
                F.sum("lifetime_returns").alias("lifetime_returns"),
            )
        )
    return (
        dim_customer(shop)
        .join(lifetime_metrics, "customer_id", "left")
        .fillna(0, ["lifetime_orders", "lifetime_returns"])
    )


def latest_stock(inventory: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each product's latest stock snapshot and flag stock below the reorder threshold."""
    latest = inventory.groupBy("product_id").agg(
        max_by("stock", "snapshot_date").alias("latest_stock"),
        F.max("snapshot_date").alias("latest_snapshot_date"),
    )
    return latest.withColumn(
        "is_stock_critical", col("latest_stock") < policy.critical_stock
    )


def inventory_kpis(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the latest stock for every known product that has a snapshot."""
    products = shop.products.select("product_id", "category", "brand")
    return products.join(latest_stock(shop.inventory, policy), "product_id")


def dim_customer(shop: Shop) -> DataFrame:
    """Build the customer dimension."""
    return shop.customers.select("customer_id", "home_city", "first_purchase_date")


def dim_product(shop: Shop) -> DataFrame:
    """Build the product dimension."""
    return shop.products.select(
        "product_id",
        "category",
        "subcategory",
        "brand",
        "current_price",
        "product_rating",
        "review_count",
    )


def dim_date(spark: SparkSession, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the date dimension, with calendar attributes for each day in the reporting window."""
    offsets = spark.range(
        (policy.window_end - policy.window_start).days + 1, numPartitions=1
    )
    days = offsets.select(
        date_add(lit(policy.window_start), col("id").cast("int")).alias("date")
    )
    return days.select(
        "date",
        month_start("date").alias("month_start"),
        *alias_columns(calendar_parts("date"))
    )
