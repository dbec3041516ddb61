"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

# A Python operator's working memory is a multiple of the Arrow batch size, which defaults to 64 MB in Spark.
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job runs more distinct stages than the default codegen cache of 100 classes can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("mandilake").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage with little data, which AQE would otherwise coalesce."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores if its input partitions would use fewer than half."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size to ``ARROW_BATCH_BYTES`` unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], Any]
) -> Future:
    """Submit ``action`` to ``pool``, propagating the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_in_parallel(
    spark: SparkSession, actions: Mapping[Hashable, Callable[[], Any]]
) -> dict:
    """Run independent Spark actions concurrently and return their results by name."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: submit(spark, pool, action) for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
