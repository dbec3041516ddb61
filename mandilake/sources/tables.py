"""Readers for a dataset: a directory with one ``<table>.parquet`` file or subdirectory per table."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from mandilake.sources.folders import SharedPath
from mandilake.sources.schemas import TABLE_SCHEMAS

ENTITIES = ("customers", "sellers", "products", "inventory", "orders", "order_items")


class Shop:
    """Storage-agnostic access to the six entity tables. ``loader`` loads each by name on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader

    @classmethod
    def of(cls, **tables: DataFrame) -> "Shop":
        """Create a shop from the given DataFrames. Tables that a job does not read may be omitted."""
        return cls(tables.__getitem__)

    def __getitem__(self, entity: str) -> DataFrame:
        return getattr(self, entity)

    @cached_property
    def customers(self) -> DataFrame:
        return self._load("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._load("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self._load("products")

    @cached_property
    def inventory(self) -> DataFrame:
        return self._load("inventory")

    @cached_property
    def orders(self) -> DataFrame:
        return self._load("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._load("order_items")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the dataset contains the named table."""
    return SharedPath(spark, table_path(data_dir, name)).last_match() is not None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's raw purchase feed: string columns plus each row's landing date."""
    return read_table(spark, data_dir, "raw_purchases")


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Return a ``Shop`` that lazily reads the shop database tables from a dataset."""
    return Shop(lambda entity: read_table(spark, data_dir, f"shop_{entity}"))


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir``, oldest first, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)
