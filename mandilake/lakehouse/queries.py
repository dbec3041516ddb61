"""Compute the Silver and Gold tables directly from a dataset directory without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.lakehouse import entities, marts
from mandilake.lakehouse.staging import typed_purchases, valid_purchases
from mandilake.sources.tables import read_feed, read_shop


def silver_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast every feed row, replacing unparseable values with null."""
    return typed_purchases(read_feed(spark, data_dir))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's home city and first purchase date."""
    return entities.customers(
        entities.customer_cities(valid_purchases(read_feed(spark, data_dir)))
    )


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's most recent rating."""
    return entities.SELLERS.latest(valid_purchases(read_feed(spark, data_dir))).drop(
        "as_of", "landed_on"
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most recent attributes, price and rating."""
    return entities.PRODUCTS.latest(valid_purchases(read_feed(spark, data_dir))).drop(
        "as_of", "landed_on"
    )


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stock level per product and day."""
    return entities.INVENTORY.latest(valid_purchases(read_feed(spark, data_dir))).drop(
        "landed_on"
    )


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table, with one row per order line."""
    return marts.fact_sales(read_shop(spark, data_dir))


def gold_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per day and delivery status."""
    return marts.sales_daily(marts.sold_orders(read_shop(spark, data_dir)))


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime orders, revenue and returns."""
    return marts.customer_360(read_shop(spark, data_dir))


def gold_inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest stock and reorder flag."""
    return marts.inventory_kpis(read_shop(spark, data_dir))
