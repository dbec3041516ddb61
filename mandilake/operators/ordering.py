"""Global ranks and running totals without the single-task bottleneck of an unpartitioned window.

Rows are split into range partitions of roughly equal size, identified by ``_slice``. Each partition is processed
independently, and only one subtotal per partition is combined across them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from mandilake.functions.logic import alias_columns
from mandilake.operators.reshape import prepare_for_skew_join, with_summary
from mandilake.sources.scratch import materialize

# Top-N results up to this size are merged in a single task; larger ones are numbered across partitions.
MAX_MERGED_ROWS = 10_000

Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: Order, name: str, first: int = 1, drop: Sequence[str] = ()
) -> DataFrame:
    """Add a gapless ``bigint`` row number column ``name``, starting at ``first`` and ordered by ``order_by``.

    The order is arbitrary if ``order_by`` is empty. Tied rows get consecutive numbers. The source partition id acts as
    a final sort key, so even heavily duplicated rows are spread across many partitions. The sorted rows are
    materialized, so pass columns that are only needed for sorting in ``drop``.
    """
    if order_by:
        df = (
            df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*order_by, "_origin")
            .sortWithinPartitions(*order_by)
            .drop("_origin")
        )
    df = df.drop(*drop)
    indexed = materialize(
        df.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = (
        indexed.groupBy("_slice")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            "_slice",
            (cumulative_count - col("_rows") - col("_first_id") + first).alias(
                "_shift"
            ),
        )
    )
    row_number = (col("_id") + col("_shift")).alias(name)
    return indexed.join(broadcast(offsets), "_slice").select(row_number, *df.columns)


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    totals: Mapping[str, Column | str],
    group_by: Sequence[str] = (),
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a cumulative sum within each group for each entry of ``totals``, including the current row.

    ``order_by`` must be unique within a group. A large group spans many partitions, so no task processes all of it.
    ``overall`` specifies additional aggregates over the whole group, such as the group total.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct(*group_by, "_slice").alias("_part")

    # A partition boundary splits at most one group, so there are fewer offset rows than partitions.
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(*[F.sum(value).alias(f"_sum_{name}") for name, value in totals.items()])
        .select(
            join_key,
            *[
                F.sum(f"_sum_{name}").over(offset_window).alias(f"_carry_{name}")
                for name in totals
            ],
        )
        .dropna(how="all", subset=[f"_carry_{name}" for name in totals])
    )

    window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = (
        partitioned.select(
            "*",
            join_key,
            *[F.sum(value).over(window).alias(name) for name, value in totals.items()],
        )
        .join(broadcast(offsets), "_part", "left")
        .select(
            *df.columns,
            *[
                (col(name) + zeroifnull(f"_carry_{name}")).alias(name)
                for name in totals
            ],
        )
    )
    if not overall:
        return result
    summary = partitioned.groupBy(*group_by).agg(*alias_columns(overall))
    return (
        result.join(prepare_for_skew_join(summary), list(group_by))
        if group_by
        else with_summary(result, summary)
    )


def rank_top_n(df: DataFrame, order_by: Order, n: int, name: str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with their 1-based rank in the ``int`` column ``name``."""
    if n > MAX_MERGED_ROWS:
        top_rows = with_row_number(df, order_by, name).filter(col(name) <= n)
        return top_rows.select(*df.columns, col(name).cast("int"))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )
