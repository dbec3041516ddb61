"""Run the lakehouse jobs against a dataset directory, writing to a temporary warehouse and returning the results."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.lakehouse.staging import quarantined_purchases, valid_purchases
from mandilake.plans import gold, silver
from mandilake.sources.layout import QUARANTINE
from mandilake.sources.tables import read_feed, read_shop
from mandilake.sources.warehouse import Warehouse


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the feed and return the row count of each stored table."""
    warehouse = Warehouse.temporary(spark)
    silver.rebuild(warehouse, read_feed(spark, data_dir))
    return warehouse.row_counts(silver.REPORTED_TABLES)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed rows that fail a quality rule and return each with the rules it violated."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            QUARANTINE, quarantined_purchases(read_feed(spark, data_dir))
        )
    return warehouse.read(QUARANTINE)


def silver_orders_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid purchases as orders and order lines with generated ids, and return each order with its line."""
    with Warehouse.temporary(spark).transaction() as transaction:
        return silver.replace_orders(
            transaction, valid_purchases(read_feed(spark, data_dir))
        )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the shop tables and return the row count and revenue of each stored table."""
    warehouse = Warehouse.temporary(spark)
    gold.rebuild(warehouse, read_shop(spark, data_dir))
    return gold.summarize_tables(warehouse)
