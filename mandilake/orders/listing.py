"""Read models for orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from mandilake.business import require_between
from mandilake.functions.money import zero_if_null, total
from mandilake.lakehouse.entities import LINE_COLUMNS, ORDER_COLUMNS
from mandilake.lakehouse.marts import with_line_totals
from mandilake.operators.ordering import rank_top_n
from mandilake.sources.scratch import checkpoint, materialize
from mandilake.sources.tables import Shop

MAX_PAGE_SIZE = 100


def nest_order_lines(shop: Shop) -> DataFrame:
    """Return every order with a nested ``order_lines`` array, sorted by ascending line id, and its ``total``."""
    lines = shop.order_items.groupBy("order_id").agg(
        sort_array(collect_list(struct("order_item_id", *LINE_COLUMNS))).alias(
            "order_lines"
        ),
        total("final_price").alias("total"),
    )
    return shop.orders.join(lines, "order_id", "left").select(
        *ORDER_COLUMNS,
        coalesce("order_lines", array()).alias("order_lines"),
        zero_if_null("total").alias("total"),
    )


def look_up_orders(shop: Shop, lookups: DataFrame) -> DataFrame:
    """Left join ``lookups`` to the orders from ``nest_order_lines`` on ``order_id``, adding a ``found`` flag."""
    order_ids = materialize(lookups.select("order_id").distinct())
    orders, lines = (
        df.join(order_ids, "order_id", "left_semi")
        for df in (shop.orders, shop.order_items)
    )
    # Materializing drops the partitioning by id, which lets adaptive query execution split a skewed join key.
    matched = materialize(
        nest_order_lines(Shop.of(orders=orders, order_items=lines)).withColumn(
            "found", lit(True)
        )
    )
    detail_cols = matched.drop("order_id", "found").columns
    return (
        lookups.join(matched, "order_id", "left")
        .select(*lookups.columns, "found", *detail_cols)
        .fillna(False, "found")
    )


def get_orders_page(
    shop: Shop,
    customer_id: str | None = None,
    delivery_status: str | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the orders matching the filters, by descending id, each with its line count and total."""
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")

    filtered = shop.orders
    for name, value in {
        "customer_id": customer_id,
        "delivery_status": delivery_status,
    }.items():
        if value is not None:
            filtered = filtered.filter(col(name) == value)
    display_cols = ("customer_id", "order_date", "ship_to_city")
    ranked = rank_top_n(
        filtered.select("order_id", *display_cols),
        [desc("order_id")],
        offset + limit,
        "list_position",
    )
    orders = checkpoint(ranked.filter(col("list_position") > offset))

    lines = shop.order_items.join(broadcast(orders), "order_id", "left_semi")
    return with_line_totals(orders, lines, "left").select(
        "order_id",
        "list_position",
        *display_cols,
        zeroifnull("lines").alias("lines"),
        zero_if_null("revenue").alias("total"),
    )
