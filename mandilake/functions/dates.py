"""Column expressions for extracting date parts."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, dayofyear, month, trunc, weekday


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the day of week (Monday is 0), month and day of year (both 1-based)."""
    return {
        "dow": weekday(date_col),
        "month": month(date_col),
        "doy": dayofyear(date_col),
    }
