"""Process create requests into orders in the core tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, to_date, when

from mandilake.business import DEFAULT_POLICY, IN_TRANSIT, Policy
from mandilake.functions.audit import audit_entry
from mandilake.functions.logic import alias_columns
from mandilake.lakehouse.entities import LINE_COLUMNS, ORDER_COLUMNS
from mandilake.lakehouse.marts import latest_stock, line_totals
from mandilake.operators.allocation import allocate_stock
from mandilake.operators.ordering import with_running_totals
from mandilake.orders.requests import (
    QUEUE_ORDER,
    filter_unprocessed,
    get_distinct_requests,
    review_request_lines,
    filter_valid_lines,
)
from mandilake.sources.layout import (
    AUDIT_LOG,
    CORE,
    INTAKE_OUTCOMES,
    read_entity_tables,
)
from mandilake.sources.scratch import materialize
from mandilake.sources.warehouse import Warehouse


def process_create_requests(
    warehouse: Warehouse, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Process the create requests that have no stored outcome yet, in the order they were received.

    A valid request becomes an order if the remaining stock covers all of its lines; otherwise no stock is deducted.
    Outcomes, orders, lines, stock and audit rows are committed atomically, so a failure never leaves a request
    partially applied and retries are idempotent.
    """
    shop = read_entity_tables(warehouse, CORE)
    create_requests = get_distinct_requests(
        filter_unprocessed(requests, warehouse, INTAKE_OUTCOMES), "create"
    )
    reviewed_lines = materialize(review_request_lines(create_requests, shop, policy))
    stock = latest_stock(shop.inventory).withColumnRenamed("latest_stock", "stock")
    deductions = materialize(
        allocate_stock(
            filter_valid_lines(reviewed_lines), stock, [*QUEUE_ORDER, "actor"]
        )
    )
    lines = materialize(
        _with_new_ids(
            warehouse, reviewed_lines.join(deductions, "request_id", "left_semi")
        )
    )
    accepted_requests = lines.groupBy(
        *QUEUE_ORDER, "actor", "order_id", "customer_id"
    ).agg(*line_totals())

    with warehouse.transaction() as transaction:
        transaction.append(
            INTAKE_OUTCOMES, _build_outcomes(reviewed_lines, accepted_requests)
        )
        transaction.append(CORE["orders"], _build_orders(lines))
        transaction.append(
            CORE["order_items"],
            lines.select("order_item_id", "order_id", *LINE_COLUMNS),
        )
        transaction.upsert(
            CORE["inventory"], _build_inventory_snapshots(deductions, stock)
        )
        transaction.append(
            AUDIT_LOG,
            _build_order_audit(accepted_requests).unionByName(
                build_stock_audit(deductions)
            ),
        )


def build_stock_audit(deductions: DataFrame) -> DataFrame:
    """Build one audit row per deduction, with the deducted quantity and remaining stock."""
    details = {name: col(name) for name in ("request_id", "quantity", "remaining")}
    return deductions.select(
        *audit_entry(
            "inventory",
            "update",
            col("product_id"),
            details,
            col("actor"),
            col("received_at"),
        )
    )


def _with_new_ids(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Assign sequential ids to the accepted lines and their orders in queue order, continuing from the stored ids."""
    increments = {"order_id": _is_first_line().cast("int"), "order_item_id": lit(1)}
    tables = {"order_id": CORE["orders"], "order_item_id": CORE["order_items"]}
    numbered = with_running_totals(lines, [*QUEUE_ORDER, "line_no"], increments)
    return numbered.withColumns(
        {
            name: col(name) - 1 + warehouse.next_id(tables[name], name)
            for name in increments
        }
    )


def _is_first_line() -> Column:
    """True for exactly one row per request, including requests with no lines."""
    return coalesce("line_no", lit(1)) == 1


def _build_orders(lines: DataFrame) -> DataFrame:
    timestamps = {"created_at": col("received_at"), "updated_at": col("received_at")}
    return (
        lines.filter(_is_first_line())
        .withColumn("delivery_status", lit(IN_TRANSIT))
        .withColumn("shipping_time_days", col("shipping_time_days").cast("smallint"))
        .select(*ORDER_COLUMNS, *alias_columns(timestamps))
    )


def _build_outcomes(
    reviewed_lines: DataFrame, accepted_requests: DataFrame
) -> DataFrame:
    join_keys = ["request_id", "received_at", "actor"]
    stock_outcome = when(col("order_id").isNotNull(), "accepted").otherwise(
        "insufficient_stock"
    )
    return (
        reviewed_lines.filter(_is_first_line())
        .join(accepted_requests, join_keys, "left")
        .select(
            *join_keys,
            coalesce("reason", stock_outcome).alias("outcome"),
            "order_id",
            col("revenue").alias("total")
        )
    )


def _build_inventory_snapshots(deductions: DataFrame, stock: DataFrame) -> DataFrame:
    """Build end-of-day stock snapshots.

    A snapshot is never dated before the product's latest existing snapshot, which would otherwise supersede it.
    """
    return (
        deductions.groupBy("product_id", to_date("received_at").alias("day"))
        .agg(F.min("remaining").alias("remaining"))
        .join(stock, "product_id")
        .groupBy(
            "product_id", greatest("day", "latest_snapshot_date").alias("snapshot_date")
        )
        .agg(F.min("remaining").cast("int").alias("stock"))
    )


def _build_order_audit(accepted_requests: DataFrame) -> DataFrame:
    details = {name: col(name) for name in ("request_id", "customer_id", "lines")}
    return accepted_requests.select(
        *audit_entry(
            "orders",
            "insert",
            col("order_id"),
            details,
            col("actor"),
            col("received_at"),
        )
    )
