"""Ratio helpers that handle division by zero, and the fulfilment rates built on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from mandilake.business import DELAYED, DELIVERED, RETURNED


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or a name, to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or 0 if ``denominator`` is 0."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def exact_mean(value: Column | str) -> Column:
    """Aggregate a decimal column to its mean as a double. Spark's ``avg`` would round to the input scale plus four."""
    return ratio(F.sum(value), count(value))


def has_status(*statuses: str) -> Column:
    """Check whether ``delivery_status`` is one of ``statuses``."""
    return col("delivery_status").isin(*statuses)


def return_rate() -> Column:
    """Build an aggregate for returned rows divided by all rows, or 0 if there are none."""
    return ratio_or_zero(count_if(has_status(RETURNED)), count("*"))


def delayed_rate() -> Column:
    """Build an aggregate for delayed rows divided by delivered or delayed rows, or 0 if there are none."""
    return ratio_or_zero(
        count_if(has_status(DELAYED)), count_if(has_status(DELIVERED, DELAYED))
    )
