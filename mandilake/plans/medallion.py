"""The end-to-end lakehouse pipeline from landed files to Gold, with reconciliation to detect lost or duplicate data."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.logic import all_matches
from mandilake.functions.money import zero_if_null, total
from mandilake.lakehouse.staging import valid_purchases
from mandilake.operators.reshape import combine_summaries
from mandilake.plans import bronze, gold, silver
from mandilake.quality import gate
from mandilake.quality.checks import QualityError
from mandilake.sources.layout import (
    BRONZE_PURCHASES,
    FACT_SALES,
    QUARANTINE,
    SILVER,
    read_entity_tables,
)
from mandilake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    folder: str,
    expected_revenue: Decimal | None = None,
    policy: Policy = DEFAULT_POLICY,
    *,
    incremental: bool = False,
    strict: bool = False,
) -> None:
    """Load new files from ``folder`` into Bronze, update Silver, then update Gold if Silver passes the quality gate.

    Each layer is committed atomically and depends only on the previous layer, so the job can be rerun after a failure
    at any point. If ``incremental``, Silver merges the new rows and Gold rewrites the affected months.
    """
    bronze.load_files(warehouse, folder)
    silver.update_from_bronze(warehouse, incremental, policy)
    promote_to_gold(
        warehouse, expected_revenue, policy, incremental=incremental, strict=strict
    )


def promote_to_gold(
    warehouse: Warehouse,
    expected_revenue: Decimal | None = None,
    policy: Policy = DEFAULT_POLICY,
    *,
    incremental: bool = False,
    strict: bool = False,
) -> None:
    """Update Gold from the stored Silver tables. If they fail the quality gate, raise and leave Gold unchanged.

    ``expected_revenue`` defaults to the revenue of the valid feed rows that Silver was built from. If ``strict``, the
    raw feed must also pass the gate, so a single quarantined row blocks the Gold update.
    """
    entities = read_entity_tables(warehouse, SILVER)
    if expected_revenue is None:
        expected_revenue = silver.source_revenue(warehouse)
    if strict:
        gate.enforce_quality_gate(
            gate.check_feed(warehouse.read(BRONZE_PURCHASES), expected_revenue, policy)
        )
    # The quarantine table stores raw rows, so its schema reflects the feed's columns.
    feed_columns = warehouse.read(QUARANTINE).columns
    gate.enforce_quality_gate(
        gate.check_silver(entities, feed_columns, expected_revenue, policy)
    )
    gold.update_from_silver(warehouse, incremental, policy)
    log.info("Gold is up to date in %s", warehouse.root)


def reconcile(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row with the stored layers' row counts and revenue, any ``mismatches`` and a ``passed`` flag."""
    row_count = count("*")
    revenue = zero_if_null(total("final_price"))
    feed = warehouse.read(BRONZE_PURCHASES)
    metrics = combine_summaries(
        feed.agg(row_count.alias("bronze_rows")),
        warehouse.read(QUARANTINE).agg(row_count.alias("quarantined_rows")),
        warehouse.read(SILVER["orders"]).agg(row_count.alias("order_rows")),
        warehouse.read(SILVER["order_items"]).agg(row_count.alias("item_rows")),
        warehouse.read(FACT_SALES).agg(row_count.alias("fact_rows")),
        valid_purchases(feed, policy).agg(revenue.alias("source_revenue")),
        warehouse.read(FACT_SALES).agg(revenue.alias("fact_revenue")),
    )
    expected_count = col("bronze_rows") - col("quarantined_rows")
    mismatches = {
        name: col(name) != expected_count
        for name in ("order_rows", "item_rows", "fact_rows")
    }
    mismatches["fact_revenue"] = (
        F.abs(col("fact_revenue") - col("source_revenue")) > policy.revenue_tolerance
    )
    return metrics.withColumn("mismatches", all_matches(mismatches)).withColumn(
        "passed", size("mismatches") == 0
    )


def enforce_reconciliation(report: DataFrame) -> None:
    """Raise a ``QualityError`` listing the mismatched metrics if ``reconcile`` reported any."""
    if mismatches := report.first().mismatches:
        raise QualityError("reconciliation", mismatches)
