"""Stream deduplication within and across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mandilake.sources.scratch import materialize
from mandilake.sources.warehouse import Table, Transaction, Warehouse


def deduplicate_batch(
    warehouse: Warehouse, transaction: Transaction, batch: DataFrame, keys_table: Table
) -> DataFrame:
    """Return the unseen rows of a materialized micro-batch, deduplicated, and append their keys to ``keys_table``.

    The table's key is an event time, shared by all duplicates of a row, followed by the row ID. Only the batch's
    event-time range is looked up. Unlike a watermark, this keeps no state in memory and never drops late data.
    """
    event_time, _ = key_columns = list(keys_table.key)
    new_rows = batch.dropDuplicates(key_columns)
    if warehouse.has(keys_table):
        min_time, max_time = batch.agg(
            *[agg_fn(event_time).cast("string") for agg_fn in (F.min, F.max)]
        ).first()
        bounds = [
            lit(bound).cast(batch.schema[event_time].dataType)
            for bound in (min_time, max_time)
        ]
        new_rows = new_rows.join(
            warehouse.read(keys_table).filter(col(event_time).between(*bounds)),
            key_columns,
            "left_anti",
        )
    new_rows = materialize(new_rows)
    transaction.append(keys_table, new_rows.select(*key_columns))
    return new_rows
