"""Domain constraints on column values, covering the column names used in both the feed and the entity tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from mandilake.business import STATUSES, Policy
from mandilake.functions.logic import all_of, is_not_true


def in_domain(col_name: str, policy: Policy) -> Column:
    """Return true if the value satisfies the column's domain constraint, which defaults to a not-null check."""
    value = col(col_name)
    match col_name:
        case "price" | "unit_price" | "current_price" | "quantity":
            return value > 0
        case "final_price" | "review_count":
            return value >= 0
        case "discount" | "discount_pct":
            return value.between(0, policy.max_discount_pct)
        case (
            "rating"
            | "product_rating"
            | "seller_rating"
            | "current_rating"
            | "seller_rating_at_sale"
        ):
            return value.between(0, policy.max_rating)
        case "stock":
            return value.between(0, policy.max_stock)
        case "shipping_time_days":
            return value.between(1, policy.max_shipping_days)
        case "purchase_date" | "order_date":
            return value.between(policy.window_start, policy.window_end)
        case "delivery_status":
            return value.isin(*STATUSES)
        case "payment_method":
            return value.isin(*policy.payment_methods)
        case "device":
            return value.isin(*policy.devices)
        case "category":
            return value.isin(*policy.categories)
        case _:
            return value.isNotNull()


def out_of_domain(policy: Policy, *col_names: str) -> Column:
    """Return true if any of the given columns is null or violates its domain constraint."""
    return is_not_true(all_of(in_domain(col_name, policy) for col_name in col_names))
