"""Build Gold from the entity tables, either as a full rebuild or incrementally from new orders."""

from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.dates import month_start
from mandilake.functions.money import MONEY_TYPE, zero_if_null, total
from mandilake.lakehouse import marts
from mandilake.operators.reshape import union_by_name
from mandilake.sources import layout
from mandilake.sources.scratch import materialize
from mandilake.sources.tables import Shop
from mandilake.sources.warehouse import Table, Transaction, Warehouse, group_by_parent

# Maps each Gold table to its revenue column, if it has one.
REVENUE_COLUMNS = {
    layout.FACT_SALES: "final_price",
    layout.SALES_DAILY: "revenue",
    layout.CUSTOMER_360: "lifetime_revenue",
    layout.INVENTORY_KPIS: None,
    layout.DIM_CUSTOMER: None,
    layout.DIM_PRODUCT: None,
    layout.DIM_DATE: None,
}


def update_from_silver(
    warehouse: Warehouse, incremental: bool = False, policy: Policy = DEFAULT_POLICY
) -> None:
    """Update Gold from the stored Silver tables, with a full rebuild or, if ``incremental``, from new orders only.

    Both modes produce the same tables. An incremental run falls back to a full rebuild if Silver has been rebuilt
    since the last run, which reassigns order ids, or if the policy has changed.
    """
    silver = layout.read_entity_tables(warehouse, layout.SILVER)
    bookmark = warehouse.bookmark(layout.GOLD_PROGRESS_KEY)
    new_bookmark = {
        "next_order_id": warehouse.next_id(layout.SILVER["orders"], "order_id"),
        "policy": repr(policy),
    }
    with warehouse.transaction() as transaction:
        if not (
            incremental and bookmark and bookmark["policy"] == new_bookmark["policy"]
        ):
            _write_all(transaction, silver, policy)
        elif bookmark != new_bookmark:
            _write_incremental(
                warehouse, transaction, silver, bookmark["next_order_id"], policy
            )
        transaction.save_bookmark(layout.GOLD_PROGRESS_KEY, new_bookmark)


def rebuild(warehouse: Warehouse, shop: Shop, policy: Policy = DEFAULT_POLICY) -> None:
    """Atomically rebuild the four marts and three dimensions from the given entity tables."""
    with warehouse.transaction() as transaction:
        _write_all(transaction, shop, policy)
        transaction.save_bookmark(layout.GOLD_PROGRESS_KEY, {})


def register_views(warehouse: Warehouse, schema: str) -> None:
    """Register a catalog view for each current Gold table, so dashboards can query e.g. ``<schema>.sales_daily``."""
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(*schema.split('.'))}"
    )
    for table in REVENUE_COLUMNS:
        view = _quote_identifier(*schema.split("."), table.name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_file_query(warehouse, table)}"
        )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the total revenue of each stored Gold table."""
    return union_by_name(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (
                zero_if_null(total(column)) if column else lit(None).cast(MONEY_TYPE)
            ).alias("revenue"),
        )
        for table, column in REVENUE_COLUMNS.items()
    )


def _write_all(transaction: Transaction, silver: Shop, policy: Policy) -> None:
    transaction.replace(layout.FACT_SALES, marts.fact_sales(silver, policy))
    transaction.replace(layout.CUSTOMER_360, marts.customer_360(silver))
    transaction.replace(layout.INVENTORY_KPIS, marts.inventory_kpis(silver, policy))
    transaction.replace(layout.DIM_CUSTOMER, marts.dim_customer(silver))
    transaction.replace(layout.DIM_PRODUCT, marts.dim_product(silver))
    transaction.replace(
        layout.DIM_DATE, marts.dim_date(silver.orders.sparkSession, policy)
    )
    transaction.replace(
        layout.SALES_DAILY, _aggregate_daily_sales(transaction.read(layout.FACT_SALES))
    )


def _write_incremental(
    warehouse: Warehouse,
    transaction: Transaction,
    silver: Shop,
    min_id: int,
    policy: Policy,
) -> None:
    """Merge the orders with ``order_id >= min_id`` into Gold. At least one such order must exist."""
    increment = _filter_shop_orders(silver, silver.orders, min_id)
    months = _find_affected_months(warehouse, increment)
    orders = silver.orders.filter(
        (col("order_date") >= min(months)) & month_start("order_date").isin(months)
    )
    affected = _filter_shop_orders(
        silver, orders, orders.agg(F.min("order_id")).first()[0]
    )
    transaction.replace_partitions(
        layout.FACT_SALES, marts.fact_sales(affected, policy)
    )
    transaction.replace(
        layout.CUSTOMER_360,
        marts.customer_360(increment, warehouse.read(layout.CUSTOMER_360)),
    )
    transaction.replace(layout.DIM_CUSTOMER, marts.dim_customer(silver))
    transaction.replace(layout.DIM_PRODUCT, marts.dim_product(silver))

    # A purchase reports stock as of its own date, so snapshots before the affected months are unchanged.
    is_recent = col("snapshot_date") >= min(months)
    latest = warehouse.read(layout.INVENTORY_KPIS).selectExpr(
        "product_id", "latest_snapshot_date AS snapshot_date", "latest_stock AS stock"
    )
    snapshots = union_by_name(
        [
            latest.filter(~is_recent),
            silver.inventory.filter(is_recent).select(*latest.columns),
        ]
    )
    kpi_inputs = Shop.of(products=silver.products, inventory=snapshots)
    transaction.replace(layout.INVENTORY_KPIS, marts.inventory_kpis(kpi_inputs, policy))

    unaffected_days = warehouse.read(layout.SALES_DAILY).filter(
        ~month_start("order_date").isin(months)
    )
    fact_sales = transaction.read(layout.FACT_SALES).filter(
        col("order_month").isin(months)
    )
    transaction.replace(
        layout.SALES_DAILY,
        union_by_name([unaffected_days, _aggregate_daily_sales(fact_sales)]),
    )


def _filter_shop_orders(silver: Shop, orders: DataFrame, min_id: int) -> Shop:
    """Restrict ``silver`` to the given ``orders`` with ``order_id >= min_id``. The bound lets scans skip old files."""
    id_filter = col("order_id") >= min_id
    filtered_tables = {
        "orders": orders.filter(id_filter),
        "order_items": silver.order_items.filter(id_filter),
    }
    return Shop.of(
        customers=silver.customers, products=silver.products, **filtered_tables
    )


def _find_affected_months(warehouse: Warehouse, increment: Shop) -> list[date]:
    """Return the months with new orders or with sales of a product whose attributes in the fact table are stale."""
    attributes = struct("category", "subcategory", "brand")
    previous = warehouse.read(layout.DIM_PRODUCT).select(
        "product_id", attributes.alias("before")
    )
    changed = increment.products.join(previous, "product_id").filter(
        attributes != col("before")
    )
    stale_sales = warehouse.read(layout.FACT_SALES).join(
        materialize(changed.select("product_id")), "product_id", "semi"
    )
    months = increment.orders.select(month_start("order_date")).union(
        stale_sales.select("order_month")
    )
    return [month for (month,) in months.distinct().collect()]


def _aggregate_daily_sales(fact_sales: DataFrame) -> DataFrame:
    """Aggregate daily sales from the fact table.

    Re-reading the fact table costs one shuffle of a few columns; starting from Silver would repeat both of its joins.
    """
    return marts.sales_daily(
        fact_sales.groupBy("order_id", "order_date", "delivery_status").agg(
            *marts.line_totals()
        )
    )


def _build_file_query(warehouse: Warehouse, table: Table) -> str:
    """Build a SQL query that reads the table directly from its current files."""
    df = warehouse.read(table)
    locations = warehouse.locations(table)
    if df.isEmpty():
        # An empty partitioned table has no files to infer the schema from.
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in df.dtypes)} LIMIT 0"
    if f"/{table.partition_by}=" not in locations[0]:
        return f"SELECT * FROM {_quote_identifier('parquet', locations[0])}"

    def build_partition_query(base_path: str, partition_paths: list[str]) -> str:
        values = ", ".join(repr(path.rpartition("=")[2]) for path in partition_paths)
        partition_expr = (
            f"coalesce(string({table.partition_by}), '__HIVE_DEFAULT_PARTITION__')"
        )
        return f"SELECT * FROM {_quote_identifier('parquet', base_path)} WHERE {partition_expr} IN ({values})"

    return " UNION ALL ".join(
        starmap(build_partition_query, group_by_parent(locations).items())
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
