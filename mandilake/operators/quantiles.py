"""Exact order statistics from value counts, so duplicates add no cost and no task holds an entire column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from mandilake.operators.ordering import with_running_totals


def with_cumulative_counts(
    histogram: DataFrame,
    group_by: Sequence[str] = (),
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the cumulative count ``through`` and total count ``n`` to a histogram of ``value`` and ``occurrences``."""
    overall = {"n": F.sum("occurrences"), **(overall or {})}
    return with_running_totals(
        histogram, ["value"], {"through": "occurrences"}, group_by, overall
    )


def value_at(position: Column) -> Column:
    """Aggregate a cumulative histogram to the value at the 0-based ``position`` in ascending order."""
    return F.min(when(col("through") > position, col("value")))


def interpolated_value_at(position: Column) -> Column:
    """Aggregate a cumulative histogram to the linearly interpolated value at a fractional ``position``."""
    lower = value_at(floor(position)).cast("double")
    upper = value_at(ceil(position)).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))
