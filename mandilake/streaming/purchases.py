"""Streaming jobs for the purchase feed: Bronze ingestion, data quality checks and daily sales aggregation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    datediff,
    explode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.logic import alias_columns
from mandilake.functions.money import zero_if_null, total
from mandilake.functions.rates import ratio
from mandilake.lakehouse.staging import split_by_validity, valid_purchases
from mandilake.plans import bronze
from mandilake.quality.rules import purchase_rules
from mandilake.sources import layout
from mandilake.sources.schemas import FEED_COLUMNS, REQUIRED_COLUMNS
from mandilake.sources.scratch import materialize
from mandilake.sources.warehouse import Transaction, Warehouse
from mandilake.streaming import sink
from mandilake.streaming.copies import deduplicate_batch

log = logging.getLogger(__name__)

STREAM_SOURCE = "stream"
ALLOWED_LATENESS_DAYS = 30


def load_bronze(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append every streamed feed row to Bronze unchanged, adding the audit columns."""
    bronze.create_if_missing(warehouse)
    return sink.start(
        bronze.stamp(feed, STREAM_SOURCE),
        warehouse,
        "bronze-stream",
        bronze.append_batch,
        every,
    )


def summarize_bronze_by_day(warehouse: Warehouse) -> DataFrame:
    """Count total and distinct Bronze rows per landing date, for reconciliation with the source system."""
    row_counts = (
        warehouse.read(layout.BRONZE_PURCHASES)
        .groupBy("landed_on", *FEED_COLUMNS)
        .count()
    )
    return row_counts.groupBy("landed_on").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )


def check_quality(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Cast and append valid rows, and quarantine the rest. Invalid rows never block valid ones."""

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        accepted, quarantined = split_by_validity(
            batch, purchase_rules(policy), "rules"
        )
        transaction.append(layout.LIVE_PURCHASES, accepted)
        transaction.append(layout.LIVE_QUARANTINE, quarantined)
        violations = transaction.appended(layout.LIVE_QUARANTINE).select(
            explode("rules").alias("rule")
        )
        log.info(
            "rows quarantined in this batch, by rule: %s",
            dict(sorted(violations.groupBy("rule").count().collect())),
        )

    return sink.start(feed, warehouse, "quality-stream", write_batch, every)


def summarize_quality_by_day(warehouse: Warehouse) -> DataFrame:
    """Count accepted rows, quarantined rows and violations of each rule per landing date."""
    accepted = warehouse.read(layout.LIVE_PURCHASES).select("landed_on")
    quarantined = warehouse.read(layout.LIVE_QUARANTINE).select("landed_on", "rules")
    counts = {
        "accepted": count_if(col("rules").isNull()),
        "quarantined": count("rules"),
    }
    counts |= {
        rule.lower(): count_if(array_contains("rules", rule))
        for rule in purchase_rules(DEFAULT_POLICY)
    }
    return (
        accepted.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("landed_on")
        .agg(*alias_columns(counts))
    )


def track_sales(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain order counts and revenue per day and status, regardless of file arrival order.

    Duplicate purchases are counted once. Rows that land more than ``lateness_days`` after their purchase date are
    only written to a side table and counted in ``late_rows``, which limits each batch's lookback to that many days.
    """
    is_late = datediff("landed_on", "purchase_date") > lateness_days
    fingerprint = unhex(sha2(to_json(struct(*REQUIRED_COLUMNS)), 256)).alias(
        "fingerprint"
    )
    sales_columns = [
        "purchase_date",
        "delivery_status",
        "final_price",
        is_late.alias("is_late"),
    ]

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        purchases = materialize(batch, warehouse.spark)
        late_df = purchases.filter(is_late)
        on_time_df = purchases.filter(~is_late).select(fingerprint, *sales_columns)
        transaction.append(layout.LATE_PURCHASES, late_df)
        orders = deduplicate_batch(
            warehouse, transaction, on_time_df, layout.COUNTED_PURCHASES
        ).drop("fingerprint")
        transaction.upsert(
            layout.LIVE_SALES_DAILY,
            _compute_updated_daily_totals(
                warehouse, orders.unionByName(late_df.select(*sales_columns))
            ),
        )

    return sink.start(
        valid_purchases(feed, policy), warehouse, "sales-stream", write_batch, every
    )


def _compute_updated_daily_totals(
    warehouse: Warehouse, purchases: DataFrame
) -> DataFrame:
    """Return the updated totals for each date and status present in ``purchases``."""
    key_columns = list(layout.LIVE_SALES_DAILY.key)
    is_on_time = ~col("is_late")
    daily_totals = purchases.groupBy(
        col("purchase_date").alias("order_date"), "delivery_status"
    ).agg(
        count_if(is_on_time).alias("orders"),
        zero_if_null(total(when(is_on_time, col("final_price")))).alias("revenue"),
        count_if("is_late").alias("late_rows"),
    )
    if warehouse.has(layout.LIVE_SALES_DAILY):
        stored_totals = (
            warehouse.read(layout.LIVE_SALES_DAILY)
            .join(daily_totals, key_columns, "left_semi")
            .drop("aov")
        )
        sums = {
            "orders": F.sum("orders"),
            "revenue": total("revenue"),
            "late_rows": F.sum("late_rows"),
        }
        daily_totals = (
            daily_totals.unionByName(stored_totals)
            .groupBy(*key_columns)
            .agg(*alias_columns(sums))
        )
    return daily_totals.select(
        *key_columns,
        "orders",
        "revenue",
        ratio("revenue", "orders").alias("aov"),
        "late_rows"
    )
