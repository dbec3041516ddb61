"""Check that incremental Gold updates match a full rebuild without rewriting unchanged month partitions."""

from dataclasses import replace

import pytest

from mandilake.business import DEFAULT_POLICY
from mandilake.plans import gold, silver
from mandilake.sources import layout
from mandilake.sources.warehouse import Warehouse
from tests import builders as b


def snapshot_tables(warehouse):
    tables = {table.name: warehouse.read(table) for table in gold.REVENUE_COLUMNS}
    return {
        name: (df.dtypes, sorted(df.collect(), key=repr)) for name, df in tables.items()
    }


def test_late_arriving_rows_and_brand_change_rewrite_only_affected_partitions(
    spark, warehouse, tmp_path
):
    first_load = [
        b.purchase(user_id="U1", product_id="P1", purchase_date="2024-12-10"),
        b.purchase(user_id="U2", product_id="P2", purchase_date="2025-01-10"),
        b.purchase(user_id="U1", product_id="P3", purchase_date="2025-03-10"),
        b.purchase(
            user_id="U3", product_id="P4", purchase_date="2025-04-10", stock="90"
        ),
    ]
    second_load = [
        b.purchase(
            user_id="U1", product_id="P3", purchase_date="2025-02-20", stock="1"
        ),
        b.purchase(
            user_id="U3", product_id="P4", purchase_date="2025-04-10", stock="2"
        ),
        b.purchase(
            user_id="U4", product_id="P2", purchase_date="2025-05-10", brand="Renamed"
        ),
    ]
    silver.merge_load(warehouse, b.make_feed(spark, *first_load), "a")
    gold.update_from_silver(warehouse, incremental=True)
    initial_paths = set(warehouse.locations(layout.FACT_SALES))
    silver.merge_load(warehouse, b.make_feed(spark, *second_load), "b")
    gold.update_from_silver(warehouse, incremental=True)

    unchanged_paths = initial_paths.intersection(warehouse.locations(layout.FACT_SALES))
    assert {path.rpartition("=")[2] for path in unchanged_paths} == {
        "2024-12-01",
        "2025-03-01",
    }
    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    gold.rebuild(rebuilt, layout.read_entity_tables(warehouse, layout.SILVER))
    assert warehouse.purge(layout.FACT_SALES) == [] and snapshot_tables(
        warehouse
    ) == snapshot_tables(rebuilt)

    active_paths = warehouse.folders_in_use()
    gold.update_from_silver(warehouse, incremental=True)
    assert warehouse.folders_in_use() == active_paths

    gold.register_views(warehouse, "merged")
    assert sorted(
        row.order_id for row in spark.table("merged.fact_sales").collect()
    ) == list(range(1, 8))


def test_policy_change_or_silver_rebuild_triggers_gold_rebuild(
    spark, warehouse, stop_before_publishing
):
    high_threshold_policy = replace(DEFAULT_POLICY, critical_stock=400)
    silver.rebuild(warehouse, b.make_feed(spark, b.purchase(stock="300")))
    gold.update_from_silver(warehouse, incremental=True)
    gold.update_from_silver(warehouse, incremental=True, policy=high_threshold_policy)
    assert warehouse.read(layout.INVENTORY_KPIS).first().is_stock_critical

    silver.rebuild(warehouse, b.make_feed(spark, b.purchase(product_id="P9")))
    stop_before_publishing(layout.FACT_SALES)
    with pytest.raises(InterruptedError):
        gold.update_from_silver(
            warehouse, incremental=True, policy=high_threshold_policy
        )
    gold.update_from_silver(warehouse, incremental=True, policy=high_threshold_policy)
    assert [row.product_id for row in warehouse.read(layout.FACT_SALES).collect()] == [
        "P9"
    ]
