"""Streaming jobs that update order statuses and stock levels from the order service's request log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from mandilake.business import DEFAULT_POLICY, FINAL_STATUSES, Policy
from mandilake.functions.logic import alias_columns
from mandilake.functions.rates import has_status
from mandilake.lakehouse.marts import latest_stock
from mandilake.operators.allocation import allocate_stock
from mandilake.orders.intake import build_stock_audit
from mandilake.orders.lifecycle import earliest_final_request
from mandilake.orders.requests import (
    QUEUE_ORDER,
    review_request_lines,
    filter_valid_lines,
)
from mandilake.sources.layout import (
    AUDIT_LOG,
    COUNTED_CREATE_REQUESTS,
    COUNTED_STATUS_REQUESTS,
    LIVE_ORDER_STATUS,
    LIVE_STOCK,
)
from mandilake.sources.scratch import materialize
from mandilake.sources.tables import Shop
from mandilake.sources.warehouse import Table, Transaction, Warehouse
from mandilake.streaming import sink
from mandilake.streaming.copies import deduplicate_batch


def track_statuses(
    warehouse: Warehouse, requests: DataFrame, shop: Shop, every: str | None = None
) -> StreamingQuery:
    """Maintain the status of each order referenced by a request, handling out-of-order arrival.

    Each order's state stores when its applied request was received, so a late-arriving request with an earlier
    ``received_at`` still takes precedence. Each batch reads only the shop orders within its order ID range.
    """

    def build_initial_state(orders: DataFrame, request_summary: DataFrame) -> DataFrame:
        defaults = {
            "applied_request_id": lit(None).cast("bigint"),
            "applied_at": lit(None).cast("timestamp_ntz"),
            "refused": lit(0).cast("bigint"),
        }
        return request_summary.join(
            orders.select("order_id", "delivery_status"), "order_id"
        ).withColumns(defaults)

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        batch_requests = materialize(batch, warehouse.spark)
        new_requests = deduplicate_batch(
            warehouse, transaction, batch_requests, COUNTED_STATUS_REQUESTS
        )
        order_id_range = batch_requests.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        orders = shop.orders.filter(col("order_id").between(*order_id_range))
        request_summary = new_requests.groupBy("order_id").agg(
            count("*").alias("requests"), earliest_final_request().alias("rival")
        )
        no_applied_request = col("applied_request_id").isNull()
        is_earlier = expr(
            "(rival.received_at, rival.request_id) < (applied_at, applied_request_id)"
        )
        request_to_apply = when(
            when(no_applied_request, ~has_status(*FINAL_STATUSES)).otherwise(
                is_earlier
            ),
            col("rival"),
        )
        statuses = _with_stored_or_initial_state(
            warehouse,
            LIVE_ORDER_STATUS,
            request_summary,
            partial(build_initial_state, orders),
        ).select(
            "order_id",
            coalesce(request_to_apply["delivery_status"], "delivery_status").alias(
                "delivery_status"
            ),
            coalesce(request_to_apply["request_id"], "applied_request_id").alias(
                "applied_request_id"
            ),
            (
                col("refused")
                + col("requests")
                - (no_applied_request & request_to_apply.isNotNull()).cast("int")
            ).alias("refused"),
            coalesce(request_to_apply["received_at"], "applied_at").alias("applied_at"),
        )
        transaction.upsert(LIVE_ORDER_STATUS, statuses)

    status_requests = requests.filter(col("kind") == "status").select(
        *QUEUE_ORDER, "order_id", "delivery_status"
    )
    return sink.start(status_requests, warehouse, "status-stream", write_batch, every)


def track_stock(
    warehouse: Warehouse,
    requests: DataFrame,
    shop: Shop,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain stock levels from create requests, which must arrive in the order they were received.

    Each line of a valid request is allocated independently: fulfilled if enough stock remains, otherwise rejected.
    """

    def build_initial_state(line_counts: DataFrame) -> DataFrame:
        latest_inventory = latest_stock(
            shop.inventory.join(line_counts, "product_id", "left_semi")
        )
        stock = zeroifnull("latest_stock")
        zero = lit(0).cast("bigint")
        levels = {
            "opening_stock": stock,
            "served_lines": zero,
            "refused_lines": zero,
            "closing_stock": stock,
        }
        return line_counts.join(latest_inventory, "product_id", "left").select(
            *line_counts.columns, *alias_columns(levels)
        )

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        new_requests = deduplicate_batch(
            warehouse,
            transaction,
            materialize(batch, warehouse.spark),
            COUNTED_CREATE_REQUESTS,
        )
        order_by = [*QUEUE_ORDER, "line_no", "actor"]
        lines = materialize(
            filter_valid_lines(review_request_lines(new_requests, shop, policy)).select(
                *order_by, "product_id", "quantity"
            )
        )
        line_counts = lines.groupBy("product_id").agg(count("*").alias("asked"))
        previous_state = materialize(
            _with_stored_or_initial_state(
                warehouse, LIVE_STOCK, line_counts, build_initial_state
            )
        )
        allocations = materialize(
            allocate_stock(
                lines,
                previous_state.withColumnRenamed("closing_stock", "stock"),
                order_by,
            )
        )
        transaction.upsert(
            LIVE_STOCK, _compute_stock_levels(previous_state, allocations, policy)
        )
        transaction.append(AUDIT_LOG, build_stock_audit(allocations))

    return sink.start(
        requests.filter(col("kind") == "create"),
        warehouse,
        "stock-stream",
        write_batch,
        every,
    )


def _with_stored_or_initial_state(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    build_initial_state: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join ``df`` to its stored state by key, applying ``build_initial_state`` only to rows that have none."""
    if not warehouse.has(table):
        return build_initial_state(df)
    stored_state = warehouse.read(table)
    key_columns = list(table.key)
    initial_state = build_initial_state(df.join(stored_state, key_columns, "left_anti"))
    return initial_state.unionByName(
        df.join(stored_state, key_columns).select(*initial_state.columns)
    )


def _compute_stock_levels(
    previous_state: DataFrame, allocations: DataFrame, policy: Policy
) -> DataFrame:
    totals = allocations.groupBy("product_id").agg(
        count("*").alias("served"), F.min("remaining").alias("remaining")
    )
    closing_stock = coalesce("remaining", "closing_stock").cast("int")
    return previous_state.join(totals, "product_id", "left").select(
        "product_id",
        "opening_stock",
        (col("served_lines") + zeroifnull("served")).alias("served_lines"),
        (col("refused_lines") + col("asked") - zeroifnull("served")).alias(
            "refused_lines"
        ),
        closing_stock.alias("closing_stock"),
        (closing_stock < policy.critical_stock).alias("is_stock_critical"),
    )
