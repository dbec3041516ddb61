"""Intermediate results, kept in the cluster's shared checkpoint folder so that they outlive a lost executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mandilake.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_setup_lock = Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in scratch space. What is written there lasts until the application or the open scope ends."""
    return (
        f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and cut their lineage. Meant for aggregates that several steps read in full."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_get_application_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once into Parquet, so that later steps can prune columns and plan joins by the real size.

    The copy is read in ``spark``, by default the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Free what is materialized inside the block when it ends, so that a long-running stream does not pile it up."""
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a step of several jobs at once and keep only its result, as a table in scratch space.

    The step's own intermediate tables go when it ends, and each job's shuffle files as soon as its table is written.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
        try:
            with scope(spark):
                result = step(rows, *args, **options)
                result.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous)
        return spark.read.schema(result.schema).parquet(path)

    return run


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    if configured := spark.conf.get("spark.checkpoint.dir", None):
        return configured
    if set_in_code := spark.sparkContext.getCheckpointDir():
        return set_in_code
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    with _setup_lock:
        if root not in _application_folders:
            _application_folders[root] = TemporaryFolder(spark, root).uri
        return _application_folders[root]
