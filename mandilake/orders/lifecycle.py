"""Apply status change requests. Only an order in transit can change status, and only once.

The earliest request for a final status therefore determines the transition, and every other request only needs to be
compared with it. No single task has to process all the requests for an order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from mandilake.business import FINAL_STATUSES, IN_TRANSIT, STATUSES
from mandilake.functions.audit import audit_entry
from mandilake.functions.logic import is_not_true, first_match
from mandilake.functions.rates import has_status
from mandilake.orders.requests import (
    QUEUE_ORDER,
    filter_unprocessed,
    get_distinct_requests,
)
from mandilake.sources.layout import AUDIT_LOG, CORE, STATUS_OUTCOMES
from mandilake.sources.scratch import materialize
from mandilake.sources.warehouse import Warehouse


def earliest_final_request() -> Column:
    """Aggregate an order's requests to the timestamp, id and status of the earliest request for a final status."""
    return F.min(
        when(has_status(*FINAL_STATUSES), struct(*QUEUE_ORDER, "delivery_status"))
    )


def resolve_status_changes(status_requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each status request, with the order's status immediately before and after it."""
    transitions = materialize(
        status_requests.groupBy("order_id")
        .agg(earliest_final_request().alias("earliest"))
        .join(orders, "order_id")
        .select(
            "order_id",
            col("delivery_status").alias("initial"),
            when(~has_status(*FINAL_STATUSES), col("earliest")).alias("deciding"),
        )
    )
    is_after_transition = struct(*QUEUE_ORDER) > col("deciding").dropFields(
        "delivery_status"
    )
    status_before = when(
        is_after_transition, col("deciding.delivery_status")
    ).otherwise(col("initial"))
    rejection_conditions = {
        "invalid": col("order_id").isNull() | is_not_true(has_status(*STATUSES)),
        "not_found": status_before.isNull(),
        "terminal": status_before.isin(*FINAL_STATUSES),
        "illegal": has_status(IN_TRANSIT),
    }
    is_transition = col("request_id") == col("deciding.request_id")
    return status_requests.join(transitions, "order_id", "left").select(
        "request_id",
        "received_at",
        "actor",
        "order_id",
        first_match(rejection_conditions, otherwise="applied").alias("outcome"),
        status_before.alias("status_before"),
        when(is_transition, col("delivery_status"))
        .otherwise(status_before)
        .alias("status_after"),
    )


def apply_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Process the status requests that have no stored outcome yet and update the core orders.

    Outcomes, updated orders and one audit row per change are committed atomically, so no request is applied twice.
    """
    orders = warehouse.read(CORE["orders"])
    outcomes = materialize(
        resolve_status_changes(
            get_distinct_requests(
                filter_unprocessed(requests, warehouse, STATUS_OUTCOMES), "status"
            ),
            orders,
        )
    )
    applied = outcomes.filter(col("outcome") == "applied")
    updated_orders = orders.join(applied, "order_id").withColumns(
        {"delivery_status": col("status_after"), "updated_at": col("received_at")}
    )
    details = {"from": col("status_before"), "to": col("status_after")}
    audit_cols = audit_entry(
        "orders", "update", col("order_id"), details, col("actor"), col("received_at")
    )
    with warehouse.transaction() as transaction:
        transaction.append(STATUS_OUTCOMES, outcomes)
        transaction.upsert(CORE["orders"], updated_orders.select(*orders.columns))
        transaction.append(AUDIT_LOG, applied.select(*audit_cols))
