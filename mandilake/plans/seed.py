"""Seed the core tables, which the order jobs then keep up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.money import MONEY_TYPE
from mandilake.lakehouse import entities
from mandilake.lakehouse.staging import split_by_validity
from mandilake.quality.rules import core_constraints
from mandilake.session import spread
from mandilake.sources.feed_files import read_feed_files
from mandilake.sources.layout import CORE, SEED_RAW, SEED_REJECTED, SEED_STAGING
from mandilake.sources.tables import has_table, read_shop, table_path
from mandilake.sources.warehouse import Warehouse

REPORTED_TABLES = (SEED_RAW, SEED_STAGING, SEED_REJECTED, *CORE.values())


def reload_core_tables(
    warehouse: Warehouse, csv_path: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Overwrite the six core tables from the purchase files at ``csv_path`` in a single transaction.

    The unparsed values are stored in a raw table. Rows that meet every constraint are cast and written to staging, from
    which the core tables are built. Invalid rows are written to the rejected table with their rejection reasons.
    """
    raw_df = read_feed_files(warehouse.spark, csv_path)
    with warehouse.transaction() as transaction:
        transaction.replace(SEED_RAW, spread(raw_df))
        staged_df, rejected_df = split_by_validity(
            transaction.read(SEED_RAW), core_constraints(policy), "reasons"
        )
        transaction.replace(SEED_STAGING, staged_df)
        transaction.replace(SEED_REJECTED, rejected_df)

        transaction.replace(
            CORE["customers"], entities.customers(entities.customer_cities(staged_df))
        )
        for name, entity in entities.ENTITY_SPECS.items():
            transaction.replace(
                CORE[name], entity.latest(staged_df).drop("as_of", "landed_on")
            )

        orders, lines = entities.split_orders(entities.orders_with_lines(staged_df))
        order_ts = col("order_date").cast("timestamp_ntz")
        transaction.replace(
            CORE["orders"],
            orders.withColumns({"created_at": order_ts, "updated_at": order_ts}),
        )
        transaction.replace(CORE["order_items"], _widen_line_types(lines))


def init_from_shop_export(warehouse: Warehouse, data_dir: str) -> None:
    """Initialise the core tables by linking those in a shop database export, without copying or modifying it."""
    shop = read_shop(warehouse.spark, data_dir)
    exported_tables = [
        name for name in CORE if has_table(warehouse.spark, data_dir, f"shop_{name}")
    ]
    if not exported_tables:
        raise FileNotFoundError(f"no shop tables in {data_dir}")
    with warehouse.transaction() as transaction:
        for name in exported_tables:
            # Core inventory is keyed by product and date, so drop the export's surrogate key.
            df = (
                _widen_line_types(shop[name])
                if name == "order_items"
                else shop[name].drop("inventory_id")
            )
            transaction.link(
                CORE[name], table_path(data_dir, f"shop_{name}"), df.schema
            )


def _widen_line_types(lines: DataFrame) -> DataFrame:
    """Widen the order line column types to fit any requested quantity and the resulting price."""
    target_types = {"quantity": "int", "final_price": MONEY_TYPE}
    return lines.withColumns(
        {name: col(name).cast(data_type) for name, data_type in target_types.items()}
    )
