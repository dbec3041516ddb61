"""Validate and price order creation requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    posexplode_outer,
    to_date,
    zeroifnull,
)

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.domains import out_of_domain
from mandilake.functions.logic import first_match
from mandilake.functions.money import MONEY_TYPE, line_price
from mandilake.sources.tables import Shop
from mandilake.sources.warehouse import Table, Warehouse

# Requests are processed in the order of these columns.
QUEUE_ORDER = ("received_at", "request_id")


def get_distinct_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, deduplicated by ``request_id``."""
    return requests.filter(col("kind") == kind).dropDuplicates(["request_id"])


def filter_unprocessed(
    requests: DataFrame, warehouse: Warehouse, outcomes: Table
) -> DataFrame:
    """Return the requests that have no row in the ``outcomes`` table."""
    return (
        requests.join(warehouse.read(outcomes), "request_id", "left_anti")
        if warehouse.has(outcomes)
        else requests
    )


def validate_requests(
    create_requests: DataFrame, shop: Shop, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a ``valid`` flag and the first rejection ``reason``, if any, per ``request_id``. Stock is not checked."""
    reason = first_match(
        {
            name: bool_or(condition)
            for name, condition in _build_rejection_conditions(policy).items()
        }
    )
    return (
        _explode_and_enrich_lines(create_requests, shop)
        .groupBy("request_id")
        .agg(reason.isNull().alias("valid"), reason.alias("reason"))
    )


def review_request_lines(
    create_requests: DataFrame, shop: Shop, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Price each line of already deduplicated requests and add its request's rejection ``reason`` (null if valid)."""
    window = Window.partitionBy("request_id")
    reason = first_match(
        {
            name: bool_or(condition).over(window)
            for name, condition in _build_rejection_conditions(policy).items()
        }
    )
    price = line_price(col("unit_price"), col("quantity"), col("discount_pct")).cast(
        MONEY_TYPE
    )
    return _explode_and_enrich_lines(create_requests, shop).withColumns(
        {"reason": reason, "final_price": price}
    )


def filter_valid_lines(reviewed_lines: DataFrame) -> DataFrame:
    """Return the reviewed lines that belong to valid requests."""
    return reviewed_lines.filter(col("reason").isNull())


def _build_rejection_conditions(policy: Policy) -> dict[str, Column]:
    """Map each rejection reason, in order of precedence, to a condition on a row of ``_explode_and_enrich_lines``."""
    header_cols = (
        "customer_id",
        "ship_to_city",
        "payment_method",
        "device",
        "shipping_time_days",
    )
    return {
        "bad_header": out_of_domain(policy, *header_cols),
        "no_lines": col("line_no").isNull(),
        "bad_line": out_of_domain(
            policy, "product_id", "seller_id", "unit_price", "quantity", "discount_pct"
        ),
        "unknown_customer": col("known_customer").isNull(),
        "unknown_product": col("known_product").isNull(),
        "unknown_seller": col("known_seller").isNull(),
    }


def _explode_and_enrich_lines(create_requests: DataFrame, shop: Shop) -> DataFrame:
    """Explode requests to one row per line, apply defaults and look up the customer, product and seller.

    A request with no lines yields a single row with a null line.
    """
    match_flag = lit(True)
    rating = col("current_rating").alias("seller_rating_at_sale")
    headers = create_requests.join(
        shop.customers.select("customer_id", match_flag.alias("known_customer")),
        "customer_id",
        "left",
    )
    return (
        headers.select("*", posexplode_outer("order_lines").alias("position", "line"))
        .select(
            *headers.drop("order_lines", "order_date", "order_id").columns,
            (col("position") + 1).alias("line_no"),
            coalesce("order_date", to_date("received_at")).alias("order_date"),
            "line.product_id",
            "line.seller_id",
            coalesce("line.quantity", lit(1)).alias("quantity"),
            "line.unit_price",
            zeroifnull("line.discount_pct").cast("decimal(4,2)").alias("discount_pct"),
        )
        .join(
            shop.products.select("product_id", match_flag.alias("known_product")),
            "product_id",
            "left",
        )
        .join(
            shop.sellers.select("seller_id", match_flag.alias("known_seller"), rating),
            "seller_id",
            "left",
        )
    )
