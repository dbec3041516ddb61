"""Deduplication to the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    max_by,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

_PACKED_BITS = 63
# Spark dates range from year 1 to 9999. This bit width covers 180,000 years on either side of 1970.
_DATE_BITS = 27


@dataclass(frozen=True)
class Lowest:
    """An ordering criterion that prefers the lowest value of a numeric column. Nulls still rank last."""

    name: str


Criterion = Column | str | Lowest


def build_ordering_key(criteria: Sequence[Criterion]) -> Column:
    """Build a struct that orders rows lexicographically by ``criteria``, with nulls lowest."""
    return struct(
        *[_to_column(criterion).alias(f"_{i}") for i, criterion in enumerate(criteria)]
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], criteria: Sequence[Criterion]
) -> DataFrame:
    """Return the highest-ranked row for each key, ordered by ``criteria``.

    This uses an aggregate instead of a window, so each input partition shuffles at most one row per key. Aggregating
    a struct makes Spark sort all rows, so the criteria are packed into one ``bigint`` when they fit and cover every
    non-key column.
    """
    value_types = {
        field.name: field.dataType for field in df.schema if field.name not in key_cols
    }
    names = [_get_column_name(criterion) for criterion in criteria]
    if (
        set(names) == set(value_types)
        and sum(_get_bit_width(value_types[name]) for name in names) <= _PACKED_BITS
    ):
        return _latest_per_key_packed(df, key_cols, criteria).select(
            *key_cols, *value_types
        )
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_types), build_ordering_key(criteria)).alias("_row")
    )
    return latest.select(*key_cols, "_row.*")


def _latest_per_key_packed(
    df: DataFrame, key_cols: Sequence[str], criteria: Sequence[str | Lowest]
) -> DataFrame:
    """Pack ``criteria`` into one ``bigint``, take the maximum per key and unpack it.

    Each criterion occupies a bit field, the first being the most significant. A field holds 0 for null, and otherwise
    the value plus an offset.
    """
    packed, unpacked_cols, shift = lit(0), {}, 0
    for criterion in reversed(criteria):
        name = _get_column_name(criterion)
        sign = -1 if isinstance(criterion, Lowest) else 1
        data_type = df.schema[name].dataType
        offset = 1 << (_get_bit_width(data_type) - 1)
        packed = packed.bitwiseOR(
            shiftleft(
                zeroifnull(sign * _to_bigint(col(name), data_type) + offset), shift
            )
        )
        bit_field = shiftright("_packed", shift).bitwiseAND(2 * offset - 1)
        unpacked_cols[name] = when(
            bit_field > 0, _from_bigint(sign * (bit_field - offset), data_type)
        )
        shift += _get_bit_width(data_type)
    return (
        df.groupBy(*key_cols)
        .agg(F.max(packed).alias("_packed"))
        .withColumns(unpacked_cols)
    )


def _to_column(criterion: Criterion) -> Column:
    if isinstance(criterion, Lowest):
        return -col(criterion.name)
    return col(criterion) if isinstance(criterion, str) else criterion


def _get_column_name(criterion: Criterion) -> str | None:
    if isinstance(criterion, Lowest):
        return criterion.name
    return criterion if isinstance(criterion, str) else None


def _get_bit_width(data_type: DataType) -> int:
    """Return the number of bits needed to encode null and every value of the type.

    Types other than date, int and decimal get a width too large to pack.
    """
    if isinstance(data_type, DecimalType):
        return (2 * 10**data_type.precision).bit_length()
    return {DateType: _DATE_BITS, IntegerType: 33}.get(
        type(data_type), _PACKED_BITS + 1
    )


def _to_bigint(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return (value * 10**data_type.scale).cast("bigint")
    return (unix_date(value) if isinstance(data_type, DateType) else value).cast(
        "bigint"
    )


def _from_bigint(encoded: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return (encoded * lit(Decimal(1).scaleb(-data_type.scale))).cast(data_type)
    return (
        date_from_unix_date(encoded.cast("int"))
        if isinstance(data_type, DateType)
        else encoded.cast(data_type)
    )
