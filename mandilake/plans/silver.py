"""Build the Silver layer from the feed, by full rebuild or incremental merge."""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.logic import first_match
from mandilake.functions.money import zero_if_null, total
from mandilake.lakehouse import entities
from mandilake.lakehouse.staging import split_by_validity
from mandilake.quality.rules import purchase_rules
from mandilake.sources.layout import (
    BRONZE_PURCHASES,
    CUSTOMER_CITIES,
    GOLD_PROGRESS_KEY,
    QUARANTINE,
    SILVER,
    SILVER_LOADS,
)
from mandilake.sources.scratch import materialize
from mandilake.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

REPORTED_TABLES = (*SILVER.values(), QUARANTINE)


def update_from_bronze(
    warehouse: Warehouse, incremental: bool = False, policy: Policy = DEFAULT_POLICY
) -> None:
    """Update Silver from Bronze with a full rebuild or, if ``incremental``, by merging rows past the watermark.

    The load id is the load's latest ingest timestamp. Falls back to a full rebuild if the new and already processed row
    counts do not reconcile with Bronze, for example when a slow load committed out of order.
    """
    feed = warehouse.read(BRONZE_PURCHASES)
    max_ingest_micros, bronze_count = feed.agg(
        zeroifnull(unix_micros(F.max("_ingest_ts"))), count("*")
    ).first()
    if incremental and warehouse.has(SILVER_LOADS):
        watermark = (
            warehouse.read(SILVER_LOADS)
            .agg(F.max(col("load_id").try_cast("bigint")))
            .first()[0]
        )
        incremental_df = feed.filter(
            col("_ingest_ts") > timestamp_micros(lit(watermark or 0))
        )
        dfs_to_reconcile = (
            incremental_df,
            warehouse.read(SILVER["orders"]),
            warehouse.read(QUARANTINE),
        )
        if sum(df.count() for df in dfs_to_reconcile) == bronze_count:
            merge_load(warehouse, incremental_df, str(max_ingest_micros), policy)
            return
    rebuild(warehouse, feed, policy, str(max_ingest_micros))


def rebuild(
    warehouse: Warehouse,
    feed: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    load_id: str = "full",
) -> None:
    """Overwrite the six entity tables and the quarantine table from ``feed`` in a single transaction."""
    purchases, quarantined_df = split_by_validity(feed, purchase_rules(policy), "rules")
    with warehouse.transaction() as transaction:
        transaction.replace(QUARANTINE, quarantined_df)
        transaction.replace(SILVER_LOADS, _summarize_load(purchases, load_id))

        lineage = {"first_load": lit(load_id), "last_load": lit(load_id)}
        for name, entity in entities.ENTITY_SPECS.items():
            transaction.replace(
                SILVER[name], entity.latest(purchases).withColumns(lineage)
            )
        transaction.replace(CUSTOMER_CITIES, entities.customer_cities(purchases))

        replace_orders(transaction, purchases)
        transaction.replace(
            SILVER["customers"], entities.customers(transaction.read(CUSTOMER_CITIES))
        )


def replace_orders(transaction: Transaction, purchases: DataFrame) -> DataFrame:
    """Overwrite Silver orders and order lines from ``purchases``, with ids from 1, and return the combined rows."""
    orders_with_lines = entities.orders_with_lines(purchases)
    orders, lines = entities.split_orders(orders_with_lines)
    transaction.replace(SILVER["orders"], orders)
    transaction.replace(SILVER["order_items"], lines)
    transaction.save_bookmark(GOLD_PROGRESS_KEY, {})
    return orders_with_lines


def merge_load(
    warehouse: Warehouse,
    load_df: DataFrame,
    load_id: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Merge an incremental load into Silver, writing only new or changed rows.

    Customers, sellers, products and inventory match a full rebuild regardless of load order, so late-arriving data
    never overwrites a newer record. Existing order ids are preserved and new orders continue the sequence.
    The merge is idempotent: ``load_id`` is committed with the changes, and an already merged load is skipped.
    """
    if not warehouse.has(SILVER_LOADS):
        rebuild(warehouse, load_df, policy, load_id)
        return
    if warehouse.contains(SILVER_LOADS, col("load_id") == load_id):
        log.info("load %s is already merged", load_id)
        return

    purchases, quarantined_df = split_by_validity(
        load_df, purchase_rules(policy), "rules"
    )
    with warehouse.transaction() as transaction:
        transaction.append(QUARANTINE, quarantined_df)
        transaction.append(SILVER_LOADS, _summarize_load(purchases, load_id))

        lineage = {
            "first_load": coalesce("first_load", lit(load_id)),
            "last_load": lit(load_id),
        }
        for name, entity in entities.ENTITY_SPECS.items():
            changes = entity.superseding(
                entity.latest(purchases),
                warehouse.read(SILVER[name]),
                col("first_load"),
            )
            transaction.upsert(SILVER[name], changes.withColumns(lineage))

        incoming_cities = entities.customer_cities(purchases)
        existing_cities = warehouse.read(CUSTOMER_CITIES).join(
            incoming_cities, "customer_id", "left_semi"
        )
        merged_cities = materialize(
            entities.merge_customer_cities(existing_cities.unionByName(incoming_cities))
        )
        transaction.upsert(CUSTOMER_CITIES, merged_cities)
        transaction.upsert(SILVER["customers"], entities.customers(merged_cities))

        next_order_id = warehouse.next_id(SILVER["orders"], "order_id")
        orders, lines = entities.split_orders(
            entities.orders_with_lines(purchases, next_order_id)
        )
        transaction.append(SILVER["orders"], orders)
        transaction.append(SILVER["order_items"], lines)


def merge_action(load_id: str) -> Column:
    """Label a seller, product or inventory row as inserted, updated or unchanged by the latest load, ``load_id``."""
    actions = {
        "inserted": col("first_load") == load_id,
        "updated": col("last_load") == load_id,
    }
    return first_match(actions, otherwise="unchanged")


def source_revenue(warehouse: Warehouse) -> Decimal:
    """Return the revenue of the valid feed rows loaded into Silver, recorded before they were split into entities."""
    return warehouse.read(SILVER_LOADS).agg(zero_if_null(total("revenue"))).first()[0]


def _summarize_load(purchases: DataFrame, load_id: str) -> DataFrame:
    return purchases.agg(
        lit(load_id).alias("load_id"),
        count("*").alias("purchases"),
        zero_if_null(total("final_price")).alias("revenue"),
    )
