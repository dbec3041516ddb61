"""A namespace of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory in place exposes partial writes to readers, and a job that fails between two tables
leaves them inconsistent. Each write therefore goes to a new directory, and a small versioned manifest lists the
directories that make up each table. Changes become visible only when the next manifest is committed.

Jobs may write to different tables concurrently. Each table must have a single writer at a time, except that
any number of jobs may append to it.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from mandilake.session import MAX_CONCURRENT_JOBS, submit
from mandilake.sources import scratch
from mandilake.sources.folders import UniqueFolder, SharedPath
from mandilake.sources.schemas import SchemaDriftError
from mandilake.sources.tables import create_empty_df

_KEY_RANGE_COLUMN = "key_range"

_publish_lock = Lock()

# Maps a table's current manifest entry (None for a new table) to its updated entry.
_EntryUpdate = Callable[[dict | None], dict]


@dataclass(frozen=True)
class Table:
    """A warehouse table's location and upsert key.

    ``partition_by`` names the column used for partition pruning. ``key_range`` is a SQL expression that maps the key
    to an integer; rows with the same value share a directory, and an upsert rewrites only the affected directories.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    key_range: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def folder(self) -> str:
        """The table's data directory, relative to the warehouse root."""
        return f"tables/{self.layer}/{self.name}"


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been written yet."""


class Warehouse:
    """The tables stored under ``root``, a directory on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._written: dict[Table, list[UniqueFolder]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space, to run a job without modifying real tables."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return str(table) in self._manifest()["tables"]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self._rows(table, self._manifest()["tables"].get(str(table)))

    def contains(self, table: Table, condition: Column) -> bool:
        """Return whether the table exists and has a row matching ``condition``."""
        return self.has(table) and not self.read(table).filter(condition).isEmpty()

    def next_id(self, table: Table, column: str) -> int:
        """Return the table's maximum ID plus one, or 1 if it has no IDs."""
        max_id = (
            self.read(table).agg(F.max(column)).first()[0] if self.has(table) else None
        )
        return (max_id or 0) + 1

    def bookmark(self, name: str) -> dict | None:
        """Return the progress that a job last committed with its writes, if any."""
        return self._manifest()["bookmarks"].get(name)

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the given tables."""
        counts = [
            self.read(t).agg(
                lit(t.name).alias("table_name"), count("*").alias("row_count")
            )
            for t in tables
        ]
        return reduce(DataFrame.unionByName, counts)

    def create_views(self) -> None:
        """Register each table as a temporary view, e.g. ``gold.sales_daily`` as ``gold_sales_daily``."""
        for name, entry in self._manifest()["tables"].items():
            self._rows(name, entry).createOrReplaceTempView(name.replace(".", "_"))

    def locations(self, table: Table) -> list[str]:
        """List the table's current directories (one per partition, if any) for readers that do not use manifests."""
        paths = self._paths(self._manifest()["tables"].get(str(table)))
        return [SharedPath(self.spark, path).canonical() for path in paths]

    def folders_in_use(self) -> list[str]:
        """List the directories in the current manifest. A retention job may delete any others under ``tables``."""
        entries = self._manifest()["tables"].values()
        return sorted(path for entry in entries for path in self._paths(entry))

    def purge(self, table: Table) -> list[str]:
        """Delete the table's superseded directories written by this instance, and return those left by earlier runs.

        The returned directories are left to a retention job. DataFrames read before the purge may fail after it.
        """
        in_use = {
            path.partition(f"/{table.partition_by or _KEY_RANGE_COLUMN}=")[0]
            for path in self.locations(table)
        }
        for folder in self._written.get(table, []):
            if folder.canonical() not in in_use:
                folder.remove()
        return sorted(
            set(SharedPath(self.spark, f"{self.root}/{table.folder}/*").matches())
            - in_use
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically on exit. If the block raises, no table is changed."""
        with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
            transaction = Transaction(self, pool)
            yield transaction
            transaction._publish()

    def _manifest(self) -> dict:
        latest_path = SharedPath(
            self.spark, f"{self.root}/manifests/*.json"
        ).last_match()
        if latest_path is None:
            return {"version": 0, "tables": {}, "bookmarks": {}}
        return json.loads(SharedPath(self.spark, latest_path).read_text())

    def _paths(self, entry: dict | None) -> list[str]:
        return (
            [
                *entry.get("linked", []),
                *(f"{self.root}/{folder}" for folder in entry["folders"]),
            ]
            if entry
            else []
        )

    def _rows(self, table: Table | str, entry: dict | None) -> DataFrame:
        if entry is None:
            raise MissingTableError(f"{self.root} has no table {table}")
        schema = StructType.fromJson(entry["schema"])
        if not self._paths(entry):
            return create_empty_df(self.spark, schema)
        if not entry.get("partitioned"):
            return (
                self.spark.read.schema(schema)
                .parquet(*self._paths(entry))
                .select(*schema.names)
            )
        path_groups = group_by_parent(self._paths(entry)).items()
        dfs = [
            self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, paths in path_groups
        ]
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)


class Transaction:
    """Stages at most one write per table. Writes start immediately and run concurrently; ``read`` blocks as needed."""

    def __init__(self, warehouse: Warehouse, pool: ThreadPoolExecutor):
        self._warehouse = warehouse
        self._pool = pool
        self._stored = warehouse._manifest()["tables"]
        self._changes: dict[str, Future[_EntryUpdate]] = {}
        self._bookmarks: dict[str, dict] = {}

    def create(self, table: Table, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._start(
            table,
            lambda: _make_append_update({"schema": schema.jsonValue(), "folders": []}),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._start(table, lambda: _make_replace_update(self._write(table, df)))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self._stored.get(str(table), {}).get("partitioned"):
            raise ValueError(f"{table} is not stored in partitions")
        self._require_same_columns(table, df)
        self._start(
            table, lambda: _make_partition_overwrite_update(self._write(table, df))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed. Existing rows and the schema are never modified."""
        _require_unpartitioned(table)
        self._require_same_columns(table, df)
        self._start(table, lambda: _make_append_update(self._write(table, df)))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` on the table's key, replacing matching rows and keeping all others."""
        if not table.key:
            raise ValueError(f"{table} has no key to match rows on")
        _require_unpartitioned(table)
        self._require_same_columns(table, df)
        self._start(table, lambda: _make_replace_update(self._write_upsert(table, df)))

    def link(self, table: Table, path: str, schema: StructType) -> None:
        """Initialize the table from existing Parquet files without copying them. The files are never modified."""
        source_path = SharedPath(self._warehouse.spark, path)
        entry = {
            "schema": schema.jsonValue(),
            "linked": [source_path.canonical()],
            "folders": [],
        }
        self._start(table, lambda: _make_replace_update(entry))

    def save_bookmark(self, name: str, progress: dict) -> None:
        """Record a job's progress, to be committed atomically with its writes."""
        self._bookmarks[name] = progress

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        entry = self._stored.get(str(table))
        if str(table) in self._changes:
            entry = self._changes[str(table)].result()(entry)
        return self._warehouse._rows(table, entry)

    def appended(self, table: Table) -> DataFrame:
        """Return only the rows appended by this transaction, read back from the written files."""
        return self._warehouse._rows(table, self._changes[str(table)].result()(None))

    def _start(self, table: Table, write_fn: Callable[[], _EntryUpdate]) -> None:
        if str(table) in self._changes:
            raise ValueError(f"{table} is already written in this transaction")
        self._changes[str(table)] = submit(self._warehouse.spark, self._pool, write_fn)

    def _require_same_columns(self, table: Table, df: DataFrame) -> None:
        if entry := self._stored.get(str(table)):
            expected = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(entry["schema"])
            }
            if expected != dict(df.dtypes):
                raise SchemaDriftError(
                    f"{table} has the columns {expected}, got {dict(df.dtypes)}"
                )

    def _write(self, table: Table, df: DataFrame) -> dict:
        warehouse = self._warehouse
        schema = df.schema.jsonValue()
        target = UniqueFolder(warehouse.spark, f"{warehouse.root}/{table.folder}")
        warehouse._written.setdefault(table, []).append(target)

        def write_partitioned(column: str, output_df: DataFrame) -> dict:
            output_df.write.parquet(target.uri, partitionBy=column)
            partition_names = map(
                _basename,
                SharedPath(warehouse.spark, f"{target.uri}/{column}=*").matches(),
            )
            return {
                "schema": schema,
                "folders": [
                    f"{table.folder}/{target.name}/{name}" for name in partition_names
                ],
            }

        if table.key_range:
            return write_partitioned(
                _KEY_RANGE_COLUMN,
                df.withColumn(_KEY_RANGE_COLUMN, expr(table.key_range)),
            )
        if table.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            return write_partitioned(
                table.partition_by, df.hint("rebalance", table.partition_by)
            ) | {"partitioned": True}
        df.write.parquet(target.uri)
        return {"schema": schema, "folders": [f"{table.folder}/{target.name}"]}

    def _write_upsert(self, table: Table, df: DataFrame) -> dict:
        """Write the incoming rows, then rewrite the affected key ranges without the rows they replace."""
        incoming = self._write(table, df)
        existing = self._stored.get(str(table))
        if existing is None:
            return incoming
        key_ranges = set(map(_basename, incoming["folders"]))
        affected = [
            folder
            for folder in existing["folders"]
            if not table.key_range or _basename(folder) in key_ranges
        ]
        old_df, new_df = (
            self._warehouse._rows(table, entry)
            for entry in ({**existing, "folders": affected}, incoming)
        )
        rewritten = self._write(table, _anti_join_on_key(old_df, new_df, table.key))
        unaffected = sorted(set(existing["folders"]) - set(affected))
        return {
            "schema": existing["schema"],
            "folders": unaffected + rewritten["folders"] + incoming["folders"],
        }

    def _publish(self) -> None:
        updates = {name: future.result() for name, future in self._changes.items()}
        with _publish_lock:
            while updates or self._bookmarks:
                manifest = self._warehouse._manifest()
                manifest["version"] += 1
                manifest["tables"] |= {
                    name: update(manifest["tables"].get(name))
                    for name, update in updates.items()
                }
                manifest["bookmarks"] |= self._bookmarks
                manifest_path = (
                    f"{self._warehouse.root}/manifests/{manifest['version']:012d}.json"
                )
                target = SharedPath(self._warehouse.spark, manifest_path)
                if target.create_text(json.dumps(manifest)):
                    return
                if target.last_match() is None:
                    raise OSError(f"could not publish {manifest_path}")


def group_by_parent(paths: Iterable[str]) -> dict[str, list[str]]:
    """Group partition paths by parent directory, i.e. by the write that produced them."""
    grouped = defaultdict(list)
    for path in paths:
        grouped[path.rpartition("/")[0]].append(path)
    return grouped


def _require_unpartitioned(table: Table) -> None:
    if table.partition_by:
        raise ValueError(
            f"{table} is partitioned and can only be replaced, whole or by partition"
        )


def _anti_join_on_key(
    existing_df: DataFrame, updates_df: DataFrame, key_columns: Iterable[str]
) -> DataFrame:
    """Return the rows of ``existing_df`` whose key is not in ``updates_df``, using null-safe equality."""
    changed_keys = updates_df.select(
        *[col(name).alias(f"_changed_{name}") for name in key_columns]
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_changed_{name}")) for name in key_columns
    ]
    return existing_df.join(changed_keys, join_conditions, "left_anti")


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _make_replace_update(entry: dict) -> _EntryUpdate:
    return lambda existing: entry


def _make_partition_overwrite_update(entry: dict) -> _EntryUpdate:
    def update(existing: dict) -> dict:
        latest_by_partition = {
            _basename(folder): folder
            for folder in existing["folders"] + entry["folders"]
        }
        return {**existing, "folders": list(latest_by_partition.values())}

    return update


def _make_append_update(entry: dict) -> _EntryUpdate:
    return lambda existing: (
        entry
        if existing is None
        else {**existing, "folders": existing["folders"] + entry["folders"]}
    )
