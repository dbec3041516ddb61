import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandilake.business import DEFAULT_POLICY
from mandilake.plans import medallion, silver
from mandilake.quality import audits, gate
from mandilake.quality.checks import QualityError
from mandilake.sources import layout
from mandilake.sources.tables import read_feed
from mandilake.sql_specs import load_statement
from tests import builders as b
from tests.comparison import assert_matches_sql


def test_merging_loads_in_any_order_matches_full_rebuild(spark, warehouse, odd_data):
    feed = read_feed(spark, odd_data)
    in_first_load = F.hash(*feed.columns) % 2 == 0
    silver.merge_load(warehouse, feed.filter(in_first_load), "a")
    silver.merge_load(warehouse, feed.filter(~in_first_load), "b")
    silver.merge_load(warehouse, feed.filter(in_first_load), "a")

    for entity in ("customers", "sellers", "products", "inventory"):
        entity_df = warehouse.read(layout.SILVER[entity]).drop(
            "as_of", "landed_on", "first_load", "last_load"
        )
        assert_matches_sql(entity_df, load_statement(f"silver_{entity}"), odd_data)
    assert_matches_sql(
        warehouse.row_counts(silver.REPORTED_TABLES),
        load_statement("silver_build"),
        odd_data,
    )
    order_ids = sorted(
        row.order_id for row in warehouse.read(layout.SILVER["orders"]).collect()
    )
    assert order_ids == list(range(1, len(order_ids) + 1))


def test_refresh_resumes_after_interruption_and_invalid_silver_is_not_promoted(
    spark, warehouse, tmp_path, stop_before_publishing
):
    landing_dir = b.write_landing_file(
        spark,
        tmp_path / "landing",
        b.purchase(),
        b.purchase(),
        b.purchase(stock="many"),
    )
    stop_before_publishing(layout.QUARANTINE)
    with pytest.raises(InterruptedError):
        medallion.refresh(warehouse, landing_dir)
    assert not warehouse.has(layout.SILVER["orders"])

    medallion.refresh(warehouse, landing_dir)
    expected_daily_sales = [(b.DEFAULT_DATE, "DELIVERED", 2, 2, Decimal(300), 150.0)]
    assert warehouse.read(layout.SALES_DAILY).collect() == expected_daily_sales
    assert warehouse.read(layout.DIM_DATE).first() == (
        date(2024, 3, 31),
        date(2024, 3, 1),
        6,
        3,
        91,
    )
    assert medallion.reconcile(warehouse).first() == (3, 1, 2, 2, 2, 300, 300, [], True)

    with warehouse.transaction() as transaction:
        transaction.replace(
            layout.SILVER["orders"],
            warehouse.read(layout.SILVER["orders"]).filter("order_id = 1"),
        )
    with pytest.raises(QualityError, match="R3"):
        medallion.promote_to_gold(warehouse)
    assert warehouse.read(layout.SALES_DAILY).collect() == expected_daily_sales
    with pytest.raises(QualityError, match="order_rows"):
        medallion.enforce_reconciliation(medallion.reconcile(warehouse))


def build_invalid_shop_tables(spark):
    return b.make_shop(
        spark,
        customers=[b.customer(), b.customer(), b.customer(None)],
        sellers=[b.seller(current_rating=Decimal("5.1"))],
        products=[b.make_product(category="Toys")],
        inventory=[
            b.make_inventory_snapshot(stock=501),
            b.make_inventory_snapshot("P2", stock=None),
        ],
        orders=[b.order(1, device=None), b.order(2, order_date=date(2023, 1, 1))],
        order_items=[
            b.line(1),
            b.line(2, 3, final_price=Decimal(1)),
            b.line(3, 3, seller_id="S2"),
        ],
    )


def test_quality_gate_counts_violations_for_all_nine_rules(spark):
    report = gate.check_silver(
        build_invalid_shop_tables(spark), list(b.purchase())[2:], Decimal(2000)
    )
    violations = {
        "R1": 1,
        "R2": 1,
        "R3": 3,
        "R4": 1,
        "R5": 2,
        "R6": 2,
        "R7": 1,
        "R8": 1,
        "R9": 2,
    }
    assert sorted(report.collect()) == [
        (rule, count, False, True) for rule, count in violations.items()
    ]


def test_quality_gate_uses_configured_window_and_revenue_and_logs_sample_violations(
    spark, caplog
):
    feed = b.make_feed(spark, *[b.purchase(purchase_date="2020-01-01")] * 7)
    gate.enforce_quality_gate(
        gate.check_feed(
            feed, Decimal(50), replace(DEFAULT_POLICY, window_start=date(2020, 1, 1))
        )
    )

    caplog.clear()
    with caplog.at_level(logging.INFO, "mandilake"), pytest.raises(
        QualityError
    ) as exc_info:
        gate.enforce_quality_gate(gate.check_feed(feed.drop("brand"), Decimal("49.99")))
    assert exc_info.value.failed == ["R7", "R8", "R9"]
    assert sum(message.startswith("R7 violation") for message in caplog.messages) == 5
    assert sum("passed" in message for message in caplog.messages) == 6


def test_constraint_report_lists_violations_by_table_and_constraint(spark):
    assert sorted(
        audits.build_constraint_report(build_invalid_shop_tables(spark))
        .filter("violations > 0")
        .collect()
    ) == [
        ("customers", "unique_key", 1),
        ("customers", "valid_customer_id", 1),
        ("inventory", "known_product_id", 1),
        ("inventory", "valid_stock", 2),
        ("order_items", "known_order_id", 2),
        ("order_items", "known_seller_id", 1),
        ("order_items", "price_adds_up", 1),
        ("orders", "valid_device", 1),
        ("orders", "valid_order_date", 1),
        ("products", "valid_category", 1),
        ("sellers", "valid_current_rating", 1),
    ]
