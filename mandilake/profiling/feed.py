"""Feed-level profiles: completeness, key cardinality, value frequencies and trends over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    max_by,
    min_by,
    size,
    sort_array,
    trim,
    when,
    zeroifnull,
)

from mandilake.business import DEFAULT_POLICY, RETURNED, Policy
from mandilake.functions.dates import month_label, month_start
from mandilake.functions.domains import out_of_domain
from mandilake.functions.logic import alias_columns
from mandilake.functions.money import total
from mandilake.functions.parsing import clean_text, normalise_status
from mandilake.functions.rates import has_status, ratio
from mandilake.lakehouse.staging import typed_purchases
from mandilake.operators.reshape import melt, union_by_name, with_group_totals
from mandilake.quality.checks import CheckSet, count_violations, check_unique_key
from mandilake.sources.feed_files import read_feed_files
from mandilake.sources.schemas import FEED_COLUMNS
from mandilake.sources.scratch import checkpoint, materialize

ID_COLUMNS = {"users": "user_id", "products": "product_id", "sellers": "seller_id"}
LOW_CARDINALITY_COLUMNS = (
    "category",
    "location",
    "device",
    "payment_method",
    "delivery_status",
)

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14


def profile_completeness(feed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count rows, blank values, distinct ids, duplicate baskets and out-of-domain values, one row per metric."""
    blank_checks = {
        f"blank_{name}": clean_text(col(name)).isNull() for name in FEED_COLUMNS
    }
    domain_checks = {
        "invalid_date": out_of_domain(policy, "purchase_date"),
        "invalid_rating": out_of_domain(policy, "rating", "seller_rating"),
        "invalid_stock": out_of_domain(policy, "stock"),
        "invalid_shipping": out_of_domain(policy, "shipping_time_days"),
        "invalid_price": out_of_domain(policy, "price"),
    }
    # Materialise the keys and flags so the raw strings are parsed only once for all the counts below.
    typed_df = typed_purchases(feed, *alias_columns(blank_checks))
    flagged_df = materialize(
        typed_df.select(
            *ID_COLUMNS.values(),
            "purchase_date",
            *blank_checks,
            *alias_columns(domain_checks),
        )
    )

    row_checks = CheckSet(
        flagged_df,
        {
            "rows": lit(True),
            **{name: col(name) for name in blank_checks | domain_checks},
        },
    )
    distinct_id_checks = [
        CheckSet(
            flagged_df.select(name).distinct(),
            {f"distinct_{name}": col(name).isNotNull()},
        )
        for name in ID_COLUMNS.values()
    ]
    duplicate_check = check_unique_key(
        "duplicate_baskets", flagged_df, "user_id", "purchase_date", "product_id"
    )
    return count_violations([row_checks, *distinct_id_checks, duplicate_check]).toDF(
        "metric", "value"
    )


def profile_file_completeness(
    spark: SparkSession, csv_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run ``profile_completeness`` on purchase files. Fail if none exist or a header differs from the feed schema."""
    return profile_completeness(read_feed_files(spark, csv_path), policy)


def compute_value_shares(
    purchases: DataFrame, columns: tuple[str, ...] = LOW_CARDINALITY_COLUMNS
) -> DataFrame:
    """Compute each value's share of its column's non-null rows, with the column's minimum and maximum share."""
    counts = (
        melt(purchases, {name: col(name) for name in columns}, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    column_aggs = {
        "column_rows": F.sum("row_count"),
        "distinct_values": count("*"),
        "min_share": ratio(F.min("row_count"), F.sum("row_count")),
        "max_share": ratio(F.max("row_count"), F.sum("row_count")),
    }
    return with_group_totals(counts, ["column_name"], column_aggs).select(
        *counts.columns,
        ratio("row_count", "column_rows").alias("share"),
        "distinct_values",
        "min_share",
        "max_share",
    )


def profile_by_month(valid_df: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and return rate by month, with an array of daily order counts."""
    return (
        valid_df.groupBy("purchase_date")
        .agg(
            count("*").alias("orders"),
            count_if(has_status(RETURNED)).alias("returns"),
            F.sum("final_price").alias("revenue"),
        )
        .groupBy(month_label("purchase_date").alias("month"))
        .agg(
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
            ratio(F.sum("returns"), F.sum("orders")).alias("return_rate"),
            collect_list("orders").alias("daily_orders"),
        )
    )


def profile_over_time(valid_df: DataFrame) -> DataFrame:
    """Report the date range, first and last month's revenue, monthly return rate range and median daily orders."""
    # The array is bounded at one element per day of the reporting window, regardless of feed size.
    daily_orders = sort_array(flatten(collect_list("daily_orders")))
    return profile_by_month(valid_df).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").alias("months"),
        size(daily_orders).cast("bigint").alias("days"),
        min_by("revenue", "month").alias("first_month_revenue"),
        max_by("revenue", "month").alias("last_month_revenue"),
        F.min("return_rate").alias("min_return_rate"),
        F.max("return_rate").alias("max_return_rate"),
        get(daily_orders, (size(daily_orders) / 2).cast("int")).alias(
            "median_daily_orders"
        ),
    )


def estimate_distinct_ids(purchases: DataFrame) -> DataFrame:
    """Estimate distinct buyers, products and sellers per month, and for the whole feed as period ``all``.

    The overall estimates come from merging the monthly HyperLogLog sketches, so the feed is read once.
    """
    sketches = [
        hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in ID_COLUMNS.items()
    ]
    sketches_df = checkpoint(
        purchases.groupBy(month_start("purchase_date").alias("month")).agg(
            count("*").alias("row_count"), *sketches
        )
    )
    monthly_df = sketches_df.dropna(subset="month").select(
        month_label("month").alias("period"), "row_count", *ID_COLUMNS
    )
    overall_df = sketches_df.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in ID_COLUMNS],
    )
    return union_by_name([monthly_df, overall_df]).withColumns(
        {name: hll_sketch_estimate(name) for name in ID_COLUMNS}
    )


def check_returned_flag_consistency(feed: DataFrame) -> DataFrame:
    """Count rows by delivery status and ``is_returned`` flag, and mark whether the two are consistent."""
    flag = lower(trim("is_returned"))
    expected_flag = (col("status") == RETURNED).cast("string")
    return (
        feed.groupBy(
            coalesce(normalise_status(col("delivery_status")), lit("(missing)")).alias(
                "status"
            ),
            when(flag.isin("true", "false"), flag).otherwise("other").alias("flag"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn("consistent", col("flag") == expected_flag)
    )
