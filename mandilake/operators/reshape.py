"""Helpers for combining and unpivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, first, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mandilake.functions.logic import alias_columns
from mandilake.sources.scratch import checkpoint


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str | None = None
) -> DataFrame:
    """Create a DataFrame from literal rows, such as report labels. Uses Arrow, so reading it needs no Python worker."""
    if schema is None:
        return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to source rows whose join key may be skewed.

    Adaptive query execution only splits a skewed partition if the other side is not already partitioned by that key.
    """
    return aggregated.hint("rebalance")


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery to avoid a join."""
    return df.withColumn("_summary", summary.select(struct("*")).scalar()).select(
        *df.columns, "_summary.*"
    )


def with_grand_totals(df: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Add aggregates over all of ``df`` to each row, computing ``df`` only once."""
    df = checkpoint(df)
    return with_summary(df, df.agg(*alias_columns(totals)))


def with_group_totals(
    df: DataFrame, group_by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over each ``group_by`` group to its rows. Unlike a window, this uses partial aggregation."""
    df = checkpoint(df)
    return df.join(df.groupBy(*group_by).agg(*alias_columns(totals)), list(group_by))


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    label_col: str,
    value_col: str,
    *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry, with its key in ``label_col`` and value in ``value_col``."""
    pairs = [
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in values.items()
    ]
    return df.select(inline(array(*pairs)), *id_cols)


def with_all_labels(df: DataFrame, labels: Sequence[Mapping[str, object]]) -> DataFrame:
    """Return exactly one row per report label, with nulls for labels missing from ``df``."""
    return create_literal_df(df.sparkSession, labels).join(df, list(labels[0]), "left")


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark would push a plain filter below the projection, evaluating a column's expression for every reference in the
    condition and again for the output. A filter on a generator's output is not pushed down.
    """
    return (
        df.select("*", explode(array(condition)).alias("_keep"))
        .where("_keep")
        .drop("_keep")
    )
