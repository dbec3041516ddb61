"""Data quality reports for a dataset directory. The caller decides whether violations should fail the run."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.quality import audits, gate
from mandilake.sources.tables import read_feed, read_shop, table_path


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine quality rules on the raw feed, read with its stored schema so that missing columns are detected."""
    return gate.check_feed(spark.read.parquet(table_path(data_dir, "raw_purchases")))


def shop_dq_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven live data quality checks on the shop tables."""
    return audits.run_shop_checks(read_shop(spark, data_dir))


def shop_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each column, key and foreign key constraint on the six shop tables."""
    return audits.build_constraint_report(read_shop(spark, data_dir))


def feed_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable and out-of-domain values per feed column."""
    return audits.build_feed_column_report(read_feed(spark, data_dir))


def seed_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dataset's metrics with those expected from a full load of the purchase history."""
    return audits.build_acceptance_report(
        read_feed(spark, data_dir), read_shop(spark, data_dir)
    )
