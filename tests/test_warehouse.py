from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from mandilake.operators.reshape import create_literal_df
from mandilake.session import run_in_parallel
from mandilake.sources import scratch
from mandilake.sources.schemas import SchemaDriftError
from mandilake.sources.warehouse import MissingTableError, Table, Warehouse

PRICES = Table("demo", "prices", key=("id",))
NOTES = Table("demo", "notes")


def build_key_value_df(spark, values):
    return create_literal_df(
        spark,
        [{"id": key, "value": value} for key, value in values.items()],
        "id int, value string",
    )


def write(warehouse, how, table, values):
    with warehouse.transaction() as transaction:
        getattr(transaction, how)(table, build_key_value_df(warehouse.spark, values))


def read_as_dict(warehouse, table):
    rows = warehouse.read(table).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_writes_commit_atomically_and_existing_readers_keep_their_snapshot(
    spark, warehouse
):
    write(warehouse, "replace", PRICES, {1: "old"})
    snapshot_df = warehouse.read(PRICES)
    with warehouse.transaction() as transaction:
        transaction.replace(PRICES, build_key_value_df(spark, {2: "new"}))
        transaction.append(NOTES, transaction.read(PRICES))
        assert transaction.appended(NOTES).count() == 1
        assert read_as_dict(warehouse, PRICES) == {1: "old"} and not warehouse.has(
            NOTES
        )
    reopened = Warehouse(spark, warehouse.root)
    assert read_as_dict(reopened, PRICES) == read_as_dict(reopened, NOTES) == {2: "new"}
    assert dict(snapshot_df.collect()) == {1: "old"}


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    write(warehouse, "replace", PRICES, {1: "old"})
    with pytest.raises(
        Exception, match="broken"
    ), warehouse.transaction() as transaction:
        transaction.replace(PRICES, build_key_value_df(spark, {2: "new"}))
        transaction.replace(
            NOTES, spark.range(1).select(raise_error("broken").cast("int").alias("id"))
        )
    assert read_as_dict(warehouse, PRICES) == {1: "old"}
    with pytest.raises(MissingTableError):
        warehouse.read(NOTES)


def test_upsert_replaces_rows_by_key_including_null_keys(warehouse):
    expected = {n: f"v{n}" for n in range(8)}
    write(warehouse, "upsert", PRICES, expected)
    for step in range(3):
        updates = {step: "changed", 100 + step: "new", None: f"null key {step}"}
        write(warehouse, "upsert", PRICES, updates)
        expected |= updates
        assert read_as_dict(warehouse, PRICES) == expected


def test_upsert_rewrites_only_affected_partitions(warehouse):
    partitioned_table = Table("demo", "ranged", key=("id",), key_range="id DIV 10")
    write(warehouse, "upsert", partitioned_table, {1: "a", 11: "b", 12: "c", None: "d"})
    original_dirs = set(warehouse.folders_in_use())
    write(
        warehouse,
        "upsert",
        partitioned_table,
        {11: "changed", 25: "new", None: "changed"},
    )
    assert read_as_dict(warehouse, partitioned_table) == {
        1: "a",
        11: "changed",
        12: "c",
        25: "new",
        None: "changed",
    }
    assert [
        Path(directory).name
        for directory in original_dirs & set(warehouse.folders_in_use())
    ] == ["key_range=0"]


def test_purge_deletes_superseded_dirs_from_current_run_and_only_lists_those_from_previous_runs(
    spark, warehouse
):
    write(Warehouse(spark, warehouse.root), "replace", PRICES, {1: "earlier run"})
    (previous_run_dir,) = warehouse.folders_in_use()
    write(warehouse, "replace", PRICES, {1: "superseded"})
    (superseded_dir,) = warehouse.folders_in_use()
    write(warehouse, "replace", PRICES, {1: "current"})
    assert [urlparse(uri).path for uri in warehouse.purge(PRICES)] == [previous_run_dir]
    assert (
        Path(previous_run_dir).exists()
        and not Path(superseded_dir).exists()
        and read_as_dict(warehouse, PRICES) == {1: "current"}
    )


def test_concurrent_appends_are_all_committed(spark, warehouse):
    run_in_parallel(
        spark,
        {n: partial(write, warehouse, "append", NOTES, {n: "note"}) for n in range(4)},
    )
    assert read_as_dict(warehouse, NOTES) == dict.fromkeys(range(4), "note")


def test_append_rejects_schema_drift(spark, warehouse):
    write(warehouse, "append", NOTES, {1: "a"})
    with pytest.raises(SchemaDriftError), warehouse.transaction() as transaction:
        transaction.append(
            NOTES, build_key_value_df(spark, {2: "b"}).withColumn("extra", lit(1))
        )


def test_linked_files_are_read_but_never_modified(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "export")
    source_df = build_key_value_df(spark, {1: "a", 2: "b"})
    source_df.write.parquet(source_path)
    with warehouse.transaction() as transaction:
        transaction.link(PRICES, source_path, source_df.schema)
    write(warehouse, "upsert", PRICES, {2: "c"})
    warehouse.create_views()
    assert dict(spark.sql("SELECT * FROM demo_prices").collect()) == {1: "a", 2: "c"}
    assert dict(spark.read.parquet(source_path).collect()) == {1: "a", 2: "b"}


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        inner_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
