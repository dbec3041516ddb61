"""Count data quality violations. Checks on the same table share one scan, and all tables share one Spark query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from mandilake.operators.reshape import filter_computed, melt, union_by_name


class QualityError(Exception):
    """Raised when data fails one or more checks. ``failed`` lists their names."""

    def __init__(self, subject: str, failed: Sequence[str]):
        super().__init__(f"{subject} failed: {', '.join(failed)}")
        self.failed = list(failed)


@dataclass(frozen=True)
class CheckSet:
    """A DataFrame and its violation conditions, keyed by check name.

    If set, ``weight`` names the column that holds the number of violations each row represents.
    """

    rows: DataFrame
    conditions: Mapping[str, Column]
    weight: str | None = None


def check_unique_key(check: str, df: DataFrame, *key_columns: str) -> CheckSet:
    """Build a uniqueness check that counts one violation per duplicated key."""
    key_counts = (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return CheckSet(key_counts, {check: col("occurrences") > 1})


def check_foreign_key(
    check: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> CheckSet:
    """Build a foreign key check that counts one violation per orphaned child row.

    Child rows are aggregated by key before the join to avoid skew from hot keys.
    """
    child_counts = (
        child_df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("children"))
    )
    return CheckSet(
        child_counts.join(parent_df, key, "left_anti"),
        {check: lit(True)},
        weight="children",
    )


def count_violations(inspections: Sequence[CheckSet]) -> DataFrame:
    """Return one row per ``check_name``, with its ``violations`` summed across all check sets."""
    counts = union_by_name(
        _count_check_set_violations(check_set) for check_set in inspections
    )
    return counts.groupBy("check_name").agg(
        zeroifnull(F.sum("violations")).alias("violations")
    )


def examples(inspections: Sequence[CheckSet], check: str, count: int) -> list[dict]:
    """Collect up to ``count`` rows that violate ``check``, for logging."""
    samples: list[dict] = []
    for check_set in inspections:
        if check in check_set.conditions and len(samples) < count:
            invalid_df = filter_computed(check_set.rows, check_set.conditions[check])
            samples += [row.asDict() for row in invalid_df.take(count - len(samples))]
    return samples


def _count_check_set_violations(check_set: CheckSet) -> DataFrame:
    weight = col(check_set.weight) if check_set.weight else lit(1)
    agg_exprs = [
        F.sum(when(condition, weight)).alias(check)
        for check, condition in check_set.conditions.items()
    ]
    check_columns = {check: col(check) for check in check_set.conditions}
    return melt(
        check_set.rows.agg(*agg_exprs), check_columns, "check_name", "violations"
    )
