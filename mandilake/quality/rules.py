"""Data quality rules. Each condition is true for an invalid row; a null violates every rule that uses its column."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col

from mandilake.business import Policy
from mandilake.functions.domains import out_of_domain
from mandilake.functions.logic import any_null, is_not_true
from mandilake.functions.money import price_error
from mandilake.sources.schemas import REQUIRED_COLUMNS

RULES = {
    "R1": "keys are present",
    "R2": "keys are unique",
    "R3": "every child row has its parent",
    "R4": "the paid price follows from list price and discount",
    "R5": "status, payment method, device and category are known values",
    "R6": "prices, discounts, quantities and stock are in range",
    "R7": "dates lie in the reporting window",
    "R8": "total revenue is as expected",
    "R9": "no required column is missing",
}

_KEY_COLUMNS = ("user_id", "product_id", "seller_id")
_CATEGORICAL_COLUMNS = ("delivery_status", "payment_method", "device", "category")
_AMOUNT_COLUMNS = ("price", "discount", "final_price", "stock")

# Feed columns referenced by at least one rule.
CHECKED_COLUMNS = (
    *_KEY_COLUMNS,
    *_CATEGORICAL_COLUMNS,
    *_AMOUNT_COLUMNS,
    "purchase_date",
)


@cache
def purchase_rules(policy: Policy) -> Mapping[str, Column]:
    """Return the row-level violation conditions for typed purchases, keyed by rule id."""
    return {
        "R1": any_null(*_KEY_COLUMNS),
        "R4": is_mispriced_purchase(policy),
        "R5": out_of_domain(policy, *_CATEGORICAL_COLUMNS),
        "R6": out_of_domain(policy, *_AMOUNT_COLUMNS),
        "R7": out_of_domain(policy, "purchase_date"),
    }


def core_constraints(policy: Policy) -> Mapping[str, Column]:
    """Return the stricter violation conditions for the core tables: null or out-of-domain values, and mispricing."""
    column_checks = {
        f"invalid_{name}": out_of_domain(policy, name) for name in REQUIRED_COLUMNS
    }
    return {**column_checks, "mispriced": is_mispriced_purchase(policy)}


def is_mispriced_purchase(policy: Policy) -> Column:
    """True unless a purchase's paid price is within tolerance of the pricing formula."""
    return is_not_true(
        price_error(col("final_price"), col("price"), 1, col("discount"))
        <= policy.money_tolerance
    )


def is_mispriced_line(policy: Policy) -> Column:
    """True unless an order line's paid price is within tolerance of the pricing formula."""
    error = price_error(
        col("final_price"), col("unit_price"), col("quantity"), col("discount_pct")
    )
    return is_not_true(error <= policy.money_tolerance)
