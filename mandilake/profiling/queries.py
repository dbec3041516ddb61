"""Profiling queries and statistical tests for the purchase feed in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.lakehouse.staging import typed_purchases, valid_purchases
from mandilake.profiling import components, feed, numeric, returns
from mandilake.sources.tables import read_feed


def profile_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies of the low-cardinality columns over all rows, including invalid ones."""
    return feed.compute_value_shares(typed_purchases(read_feed(spark, data_dir)))


def profile_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, growth, return rate drift and median daily volume of the valid purchases."""
    return feed.profile_over_time(valid_purchases(read_feed(spark, data_dir)))


def profile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly orders, revenue and return rate of the valid purchases, to show growth and drift."""
    return feed.profile_by_month(valid_purchases(read_feed(spark, data_dir))).drop(
        "daily_orders"
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers, products and sellers, per month and overall."""
    return feed.estimate_distinct_ids(typed_purchases(read_feed(spark, data_dir)))


def returned_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ``is_returned`` column is redundant with the delivery status."""
    return feed.check_returned_flag_consistency(read_feed(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the eight numeric columns."""
    return numeric.describe(valid_purchases(read_feed(spark, data_dir)))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the eight numeric columns."""
    return numeric.estimate_quantiles(valid_purchases(read_feed(spark, data_dir)))


def money_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the error between paid prices and the pricing formula, over all priced rows."""
    return numeric.summarize_price_errors(typed_purchases(read_feed(spark, data_dir)))


def money_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of price errors from 0 to the money tolerance, with an overflow bin for larger errors."""
    return numeric.price_error_histogram(typed_purchases(read_feed(spark, data_dir)))


def return_rate_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for low, medium and high product ratings, with confidence intervals."""
    return returns.compute_rate_by_band(
        valid_purchases(read_feed(spark, data_dir)), "rating", (0, 3, 4, 5)
    )


def return_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate across ten dimensions, each with its margin of error."""
    return returns.compute_rate_by_dimension(
        valid_purchases(read_feed(spark, data_dir))
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the categorical columns for association with returns and with delivery status."""
    return returns.run_association_tests(valid_purchases(read_feed(spark, data_dir)))


def numeric_gap_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for differences between returned and non-returned purchases on each numeric column."""
    return returns.run_group_difference_tests(
        valid_purchases(read_feed(spark, data_dir))
    )


def return_cliff_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether six-day shipping and low ratings raise the return rate."""
    return returns.run_threshold_effect_tests(
        valid_purchases(read_feed(spark, data_dir))
    )


def pca_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run principal component analysis on the numeric columns."""
    return components.build_pca_report(valid_purchases(read_feed(spark, data_dir)))


def pca_inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20,000 purchases projected onto the first two principal components."""
    return components.sample_for_plotting(valid_purchases(read_feed(spark, data_dir)))
