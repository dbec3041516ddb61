"""Whitespace tokenisation and number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, concat, format_number, lit, split

# Word delimiters: Unicode whitespace and the information separators U+001C to U+001F.
SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
_NOT_SPACE = r"[^\p{IsWhite_Space}\x1C-\x1F]"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(_NOT_SPACE)


def words(text: Column) -> Column:
    """Split ``text`` on whitespace and drop empty tokens."""
    return array_remove(split(text, SPACE), "")


def rupees(amount: Column | str, digits: int = 2) -> Column:
    """Format an amount in rupees, e.g. ₹1,234.50."""
    return concat(lit("₹"), format_number(amount, digits))


def percent(rate: Column, digits: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. 11.6%."""
    return concat(format_number(rate * 100, digits), lit("%"))


def format_thousands(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. 12,000."""
    return format_number(count, 0)
