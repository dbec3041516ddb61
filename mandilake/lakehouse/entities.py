"""Normalise flat purchases into customers, sellers, products, inventory, orders and order lines.

Rows are always ranked by a total ordering of their values, so the results are deterministic regardless of input order
or partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, unix_date, when

from mandilake.operators.latest import (
    Criterion,
    Lowest,
    latest_per_key,
    build_ordering_key,
)
from mandilake.operators.ordering import with_row_number
from mandilake.sources.schemas import REQUIRED_COLUMNS

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "ship_to_city",
    "payment_method",
    "device",
    "delivery_status",
    "shipping_time_days",
)
LINE_COLUMNS = (
    "product_id",
    "seller_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "final_price",
    "seller_rating_at_sale",
)


@dataclass(frozen=True)
class EntitySpec:
    """The key, columns and deduplication precedence of an entity derived from purchases."""

    key: tuple[str, ...]
    columns: tuple[str, ...]
    precedence: Callable[[], list[Criterion]]

    def latest(self, purchases: DataFrame) -> DataFrame:
        """Return the highest-precedence record per key, including the date columns needed for later merges."""
        return latest_per_key(
            purchases.selectExpr(*self.columns), self.key, self.precedence()
        )

    def superseding(
        self, incoming: DataFrame, existing: DataFrame, *carry_columns: Column
    ) -> DataFrame:
        """Return ``incoming`` rows that are new or outrank their ``existing`` row, with its ``carry_columns``."""
        ordering_key = build_ordering_key(self.precedence())
        existing_versions = existing.select(
            *self.key, ordering_key.alias("_stored"), *carry_columns
        )
        should_upsert = col("_stored").isNull() | (ordering_key > col("_stored"))
        return (
            incoming.join(existing_versions, list(self.key), "left")
            .filter(should_upsert)
            .drop("_stored")
        )


SELLERS = EntitySpec(
    key=("seller_id",),
    columns=(
        "seller_id",
        "seller_rating AS current_rating",
        "purchase_date AS as_of",
        "landed_on",
    ),
    precedence=lambda: ["as_of", "landed_on", "current_rating"],
)
PRODUCTS = EntitySpec(
    key=("product_id",),
    columns=(
        "product_id",
        "category",
        "subcategory",
        "brand",
        "price AS current_price",
        "rating AS product_rating",
        "review_count",
        "purchase_date AS as_of",
        "landed_on",
    ),
    precedence=lambda: [
        "as_of",
        "landed_on",
        "current_price",
        "product_rating",
        "review_count",
        "category",
        "subcategory",
        "brand",
    ],
)
# Stock only decreases during a day, so the lowest value within a file is the most recent.
INVENTORY = EntitySpec(
    key=("product_id", "snapshot_date"),
    columns=("product_id", "purchase_date AS snapshot_date", "stock", "landed_on"),
    precedence=lambda: ["landed_on", Lowest("stock")],
)
ENTITY_SPECS = {"sellers": SELLERS, "products": PRODUCTS, "inventory": INVENTORY}


def customer_cities(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase counts and first and last dates by customer and shipping city. An unknown city is null."""
    return purchases.groupBy(
        col("user_id").alias("customer_id"), col("location").alias("city")
    ).agg(
        count("*").alias("purchases"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
    )


def merge_customer_cities(city_stats: DataFrame) -> DataFrame:
    """Merge the ``customer_cities`` aggregates from multiple loads into one row per customer and city."""
    return city_stats.groupBy("customer_id", "city").agg(
        F.sum("purchases").alias("purchases"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


def customers(city_stats: DataFrame) -> DataFrame:
    """Return each customer's first purchase date and home city, ranking cities by frequency, recency, then name."""
    ordering_key = struct(
        -col("purchases"), -unix_date("last_purchase_date"), col("city")
    )
    return city_stats.groupBy("customer_id").agg(
        min_by("city", when(col("city").isNotNull(), ordering_key)).alias("home_city"),
        F.min("first_purchase_date").alias("first_purchase_date"),
    )


def orders_with_lines(purchases: DataFrame, first_id: int = 1) -> DataFrame:
    """Convert purchases to single-line orders, numbered by date, customer, product and then the remaining columns.

    Orders and lines are both derived from this result, so their surrogate keys always match.
    """
    leading_columns = ("purchase_date", "user_id", "product_id")
    sort_columns = [
        *leading_columns,
        *(name for name in REQUIRED_COLUMNS if name not in leading_columns),
    ]
    renames = {
        "user_id": "customer_id",
        "purchase_date": "order_date",
        "location": "ship_to_city",
        "price": "unit_price",
        "discount": "discount_pct",
        "seller_rating": "seller_rating_at_sale",
    }
    tie_breakers = [
        name
        for name in sort_columns
        if renames.get(name, name) not in ORDER_COLUMNS + LINE_COLUMNS
    ]
    return (
        with_row_number(
            purchases.select(*REQUIRED_COLUMNS),
            sort_columns,
            "order_id",
            first_id,
            drop=tie_breakers,
        )
        .withColumnsRenamed(renames)
        .withColumn("quantity", lit(1))
        .select(*ORDER_COLUMNS, *LINE_COLUMNS)
    )


def split_orders(numbered_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``orders_with_lines`` into orders and lines. Each order's single line reuses its ID."""
    lines = numbered_orders.select(
        col("order_id").alias("order_item_id"), "order_id", *LINE_COLUMNS
    )
    return numbered_orders.select(*ORDER_COLUMNS), lines
