"""Entry points that run the business reports on a dataset directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.reports import attention, customers, sales, sellers, stock
from mandilake.sources.tables import read_shop


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace KPIs as a single row."""
    return sales.compute_headline_metrics(read_shop(spark, data_dir))


def revenue_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue in total and by category, city and month."""
    return sales.compute_revenue_breakdown(read_shop(spark, data_dir))


def fulfillment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status funnel with the return and delay rates."""
    return sales.fulfillment_funnel(read_shop(spark, data_dir))


def revenue_trend_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue for the last 30 days with orders."""
    return sales.recent_trend(read_shop(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue and revenue share per category."""
    return sales.category_revenue(read_shop(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, including unexpected categories, for the last 12 months with orders."""
    return sales.category_trend(read_shop(spark, data_dir))


def category_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue pivoted by category for the last 12 months with orders."""
    return sales.category_pivot(read_shop(spark, data_dir))


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delay rate and return rate per ship-to city."""
    return sales.city_performance(read_shop(spark, data_dir))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count and revenue per discount band."""
    return sales.discount_bands(read_shop(spark, data_dir))


def estimated_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated gross margin per category and brand."""
    return sales.estimate_margins(read_shop(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers by revenue."""
    return sellers.top_sellers(read_shop(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, rating, delay rate, return rate and warning flags per seller."""
    return sellers.compute_seller_performance(read_shop(spark, data_dir))


def sellers_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 flagged sellers by revenue."""
    return sellers.get_top_flagged_sellers(read_shop(spark, data_dir))


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of the top 20% of customers."""
    return customers.pareto_share(read_shop(spark, data_dir))


def customer_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share by customer percentile."""
    return customers.concentration_curve(read_shop(spark, data_dir))


def stock_critical_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 products that most urgently need reordering."""
    return stock.build_reorder_list(read_shop(spark, data_dir))


def attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock, city and seller issues that most need action."""
    return attention.build_attention_list(read_shop(spark, data_dir))
