"""Price, margin and revenue expressions. Amounts use decimal types throughout and are rounded half away from zero."""

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.logic import first_match

MONEY_TYPE = "decimal(20,2)"


def line_price(
    unit_price: Column, quantity: Column | int, discount_pct: Column
) -> Column:
    """Return the discounted price of an order line, rounded once to two decimal places."""
    # Multiplying by 0.01 is exact, whereas a decimal division is rounded.
    return F.round(
        unit_price * quantity * (100 - discount_pct) * lit(Decimal("0.01")), 2
    )


def price_error(
    paid: Column, unit_price: Column, quantity: Column | int, discount_pct: Column
) -> Column:
    """Return the absolute difference between the paid amount and the expected line price."""
    return F.abs(paid - line_price(unit_price, quantity, discount_pct))


def estimated_margin(
    paid: Column, unit_price: Column, quantity: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Estimate an order line's margin, assuming cost is a fixed share of list price. Actual costs are not recorded."""
    return F.round(paid - lit(policy.unit_cost_factor) * unit_price * quantity, 2).cast(
        MONEY_TYPE
    )


def discount_band(discount_pct: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the discount's band label. Lower bounds are inclusive, and the first and last bands are open-ended."""
    *lower_bands, (top_start, top_end) = pairwise(policy.discount_band_edges)
    band_conditions = {
        f"{start}-{end}": discount_pct < end for start, end in lower_bands
    }
    return first_match(
        {**band_conditions, f"{top_start}-{top_end}": discount_pct >= top_start}
    )


def total(amount: Column | str) -> Column:
    """Sum an amount as ``MONEY_TYPE``, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)
