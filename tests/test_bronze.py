import csv
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from mandilake.sources.feed_files import (
    MULTI_LINE_CONF_KEY,
    read_feed_files,
    write_files,
)
from mandilake.sources.layout import BRONZE_PURCHASES
from mandilake.sources.schemas import SchemaDriftError
from tests.builders import make_feed, write_landing_file, purchase

# Synthetic values that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    " a ",
    "  ",
    "a,b",
    '"',
    '""',
    'a"b"',
    "\\",
    '\\"',
    "#a",
    "NULL",
    "\\N",
    "🙂\t",
    '"\0',
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\n"]


def users(warehouse):
    return sorted(row.user_id for row in warehouse.read(BRONZE_PURCHASES).collect())


def test_strict_read_raises_on_missing_files_and_schema_drift(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed_files(spark, str(tmp_path / "absent"))
    write_files(make_feed(spark, purchase()), str(tmp_path / "extra_column"))
    with pytest.raises(SchemaDriftError):
        read_feed_files(spark, str(tmp_path / "extra_column"))


def test_file_is_split_across_partitions_when_multiline_is_disabled(spark, tmp_path):
    landing_dir = write_landing_file(
        spark, tmp_path / "landing", *[purchase(user_id=f"U{i}") for i in range(100)]
    )
    session = spark.newSession()
    session.conf.set(MULTI_LINE_CONF_KEY, "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    rows = (
        read_feed_files(session, landing_dir)
        .select("*", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.user_id for row in rows) == sorted(f"U{i}" for i in range(100))
    assert len({row.task for row in rows}) > 1
