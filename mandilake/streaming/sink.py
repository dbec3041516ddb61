"""Exactly-once streaming sink for warehouse tables."""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mandilake.sources import scratch
from mandilake.sources.folders import SharedPath
from mandilake.sources.warehouse import Transaction, Warehouse

BatchWriter = Callable[[DataFrame, Transaction], None]


def get_stream_name(warehouse: Warehouse, prefix: str, source_dir: str) -> str:
    """Return a stream name unique to ``source_dir``, so each directory tracks loaded files in its own checkpoint."""
    return f"{prefix}-{sha256(SharedPath(warehouse.spark, source_dir).canonical().encode()).hexdigest()[:16]}"


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch in a separate transaction.

    The batch ID is committed with the batch's writes, so batches that Spark replays after a restart are skipped.
    The query stops once all available data is processed, unless ``trigger_interval`` is set (e.g. ``"1 minute"``).
    """
    spark = warehouse.spark

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_commit = warehouse.bookmark(name) or {"query": query_id, "batch": -1}
        if last_commit["query"] != query_id:
            raise RuntimeError(
                f"the checkpoint of stream {name} is lost; starting over would load its rows twice"
            )
        if batch_id <= last_commit["batch"]:
            return
        with scratch.scope(spark), warehouse.transaction() as transaction:
            write_batch(batch, transaction)
            transaction.save_bookmark(name, {"query": query_id, "batch": batch_id})

    return (
        stream.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        )
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
        .start()
    )
