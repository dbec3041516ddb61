"""Strict parsers for feed strings. Values that are invalid for the target type become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, trim, upper, when

# Spark's casts also accept tabs, non-ASCII digits and partial dates, so validate with a regex before casting.
_WHOLE_NUMBER = r"^[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"^[+-]?[0-9.]++\z"
_SCIENTIFIC = r"^[+-]?[0-9.]++[eE][+-]?[0-9]++\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_text(text: Column) -> Column:
    """Trim spaces from ``text`` and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def normalise_status(text: Column) -> Column:
    """Trim and uppercase a delivery status. Unknown statuses are kept so the quality rules can flag them."""
    return upper(clean_text(text))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign. Values that overflow ``data_type`` become null."""
    text = trim(text)
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse plain or scientific notation as ``data_type``, rounding half away from zero. Overflow yields null."""
    text = trim(text)
    # Rescaling 1e-999999999 as a decimal would stall the task, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    return (
        when(text.rlike(_PLAIN_DECIMAL), text)
        .when(text.rlike(_SCIENTIFIC), scientific)
        .try_cast(data_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is not a valid calendar date."""
    text = trim(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse(text: Column, data_type: str) -> Column:
    """Convert ``text`` using the parser for ``data_type``."""
    if data_type == "string":
        return clean_text(text)
    if data_type == "date":
        return parse_date(text)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    return parse_integer(text, data_type)
