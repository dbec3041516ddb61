"""Compare reports with hand-calculated values, covering threshold boundaries, ties and orphan records."""

from datetime import timedelta
from decimal import Decimal

import pytest

from mandilake.quality.queries import shop_constraint_report
from mandilake.reports import customers, sales, sellers, stock
from tests import builders as b


def test_headline_metrics_count_multi_line_order_once(spark):
    statuses = ["DELIVERED", "DELIVERED", "DELAYED", "RETURNED", "IN TRANSIT"]
    orders = [
        b.order(order_id, delivery_status=status)
        for order_id, status in enumerate(statuses)
    ]
    order_items = [
        b.line(item_id, order_id) for item_id, order_id in enumerate([0, 1, 2, 3, 3, 4])
    ]
    metrics = sales.compute_headline_metrics(
        b.make_shop(spark, orders=orders, order_items=order_items)
    ).first()
    assert (
        metrics.total_orders,
        metrics.revenue,
        metrics.aov,
        metrics.return_rate,
    ) == (5, 900, 180, 0.2)
    assert metrics.delayed_rate == pytest.approx(1 / 3)


def test_seller_exactly_at_threshold_is_not_flagged(spark):
    statuses_by_seller = {
        ("on the edge", "3.5"): ["DELAYED"] * 3
        + ["DELIVERED"] * 2
        + ["RETURNED"] * 2
        + ["IN TRANSIT"] * 3,
        ("beyond it", "3.4"): ["DELAYED"] * 2 + ["DELIVERED", "RETURNED"],
    }
    rows = [
        (seller, Decimal(rating), status)
        for (seller, rating), statuses in statuses_by_seller.items()
        for status in statuses
    ]
    orders = [
        b.order(n, delivery_status=status) for n, (_, _, status) in enumerate(rows)
    ]
    order_items = [
        b.line(n, n, seller_id=seller, seller_rating_at_sale=rating)
        for n, (seller, rating, _) in enumerate(rows)
    ]
    orphan_item = b.line(
        99, 99, seller_id="on the edge", seller_rating_at_sale=Decimal(0)
    )
    flags_df = sellers.compute_seller_performance(
        b.make_shop(spark, orders=orders, order_items=[*order_items, orphan_item])
    ).select("seller_id", "flags")
    assert dict(flags_df.collect()) == {
        "on the edge": [],
        "beyond it": ["Low rating", "Delays", "Returns"],
    }


def test_top_sellers_breaks_ties_by_id_and_includes_orphan_items(spark):
    order_items = [
        b.line(item_id, 99, seller_id=seller)
        for item_id, seller in enumerate(["S2", "S3", "S1", "S3"])
    ]
    ranked_df = sellers.top_sellers(
        b.make_shop(spark, order_items=order_items), limit=2
    )
    assert [row[:4] for row in ranked_df.collect()] == [
        ("S3", 1, 300, 2),
        ("S1", 2, 150, 1),
    ]


def test_pareto_share_reports_top_quintile_rounded_up_and_down(spark):
    spends = [500, 100, 100, 100, 100, 100]
    orders = [b.order(n, customer_id=f"U{n}") for n in range(6)]
    order_items = [
        b.line(n, n, final_price=Decimal(spend)) for n, spend in enumerate(spends)
    ]
    assert customers.pareto_share(
        b.make_shop(spark, orders=orders, order_items=order_items)
    ).first() == (6, 2, 0.6, 1, 0.5)


def test_reorder_list_only_includes_known_products_with_latest_stock_below_threshold(
    spark,
):
    previous_day = b.DEFAULT_DATE - timedelta(1)
    snapshots = [
        b.make_inventory_snapshot("P1", 20),
        b.make_inventory_snapshot("P1", 0, previous_day),
        b.make_inventory_snapshot("P3", 19),
        b.make_inventory_snapshot("P2", 19),
    ]
    shop = b.make_shop(
        spark,
        products=[b.make_product(f"P{n}") for n in (1, 2, 3)],
        inventory=[*snapshots, b.make_inventory_snapshot("lost", 1)],
    )
    assert [row[:2] for row in stock.build_reorder_list(shop).collect()] == [
        ("P2", 1),
        ("P3", 2),
    ]
    assert stock.count_critical_stock(shop).first().stock_critical == 3


def test_constraint_report_validates_inventory_keys(spark, tmp_path):
    snapshots = [
        b.make_inventory_snapshot(f"P{n}") | {"inventory_id": key}
        for n, key in enumerate([1, 1, None])
    ]
    data_dir = b.write_data_set(
        tmp_path, shop_inventory=snapshots, shop_products=[b.make_product()]
    )
    report_df = shop_constraint_report(spark, data_dir)
    assert sorted(report_df.filter("violations > 0").collect()) == [
        ("inventory", "known_product_id", 2),
        ("inventory", "unique_inventory_id", 1),
        ("inventory", "valid_inventory_id", 1),
    ]
