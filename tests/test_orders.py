import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from mandilake.lakehouse.marts import latest_stock
from mandilake.orders import intake, lifecycle, listing, queries
from mandilake.plans.seed import init_from_shop_export
from mandilake.sources.layout import AUDIT_LOG, CORE, INTAKE_OUTCOMES, STATUS_OUTCOMES
from mandilake.sources.tables import read_table
from tests import builders as b
from tests import sequential
from tests.comparison import assert_same_rows


def read_audit_trail(warehouse):
    rows = warehouse.read(AUDIT_LOG).orderBy("at", "table_name").collect()
    return [
        (row.actor, row.table_name, row.row_pk, row.action, json.loads(row.details))
        for row in rows
    ]


def test_intake_matches_sequential_reference(spark, medium_data):
    assert_same_rows(
        queries.order_intake(spark, medium_data).collect(),
        sequential.simulate_order_intake(medium_data)[0],
    )


def test_intake_resumes_after_interrupted_run(
    spark, warehouse, odd_data, stop_before_publishing
):
    init_from_shop_export(warehouse, odd_data)
    requests_df = read_table(spark, odd_data, "order_requests")
    intake.process_create_requests(
        warehouse, requests_df.filter("received_at < '2026-04-02'")
    )
    stop_before_publishing(INTAKE_OUTCOMES)
    with pytest.raises(InterruptedError):
        intake.process_create_requests(warehouse, requests_df)
    intake.process_create_requests(warehouse, requests_df)

    expected_outcomes, expected_stock = sequential.simulate_order_intake(odd_data)
    assert_same_rows(
        warehouse.read(INTAKE_OUTCOMES)
        .select("request_id", "outcome", "total")
        .collect(),
        expected_outcomes,
    )
    assert {
        row[0]: row[1]
        for row in latest_stock(warehouse.read(CORE["inventory"])).collect()
    } == dict(expected_stock)
    for table in (CORE["orders"], CORE["order_items"], CORE["inventory"]):
        assert (
            warehouse.read(table)
            .groupBy(*table.key)
            .count()
            .filter("count > 1")
            .isEmpty()
        )


def test_accepted_request_writes_order_items_inventory_and_audit_rows(
    spark, warehouse, tmp_path
):
    snapshot_date = date(2026, 5, 1)
    entities = {
        "customers": b.customer(),
        "sellers": b.seller(),
        "products": b.make_product(),
        "orders": b.order(7),
    }
    entities |= {
        "order_items": b.line(20, 7),
        "inventory": b.make_inventory_snapshot("P1", 5, snapshot_date),
    }
    init_from_shop_export(
        warehouse,
        b.write_data_set(
            tmp_path, **{f"shop_{name}": [row] for name, row in entities.items()}
        ),
    )
    oversized_request = b.make_create_request(
        1, b.wanted(quantity=3), b.wanted(quantity=3)
    )
    valid_request = b.make_create_request(
        2, b.wanted(quantity=None, discount_pct=None), b.wanted(quantity=2)
    )
    intake.process_create_requests(
        warehouse,
        b.table(
            spark, "order_requests", [oversized_request, valid_request, valid_request]
        ),
    )

    (order,) = warehouse.read(CORE["orders"]).filter("order_id > 7").collect()
    assert order == (
        8,
        "U1",
        b.BASE_REQUEST_TIME.date(),
        "Northport",
        "UPI",
        "Web",
        "IN TRANSIT",
        2,
        b.BASE_REQUEST_TIME,
        b.BASE_REQUEST_TIME,
    )
    assert sorted(
        warehouse.read(CORE["order_items"]).filter("order_id > 7").collect()
    ) == [
        (21, 8, "P1", "S1", 1, 200, 0, 200, Decimal("4.4")),
        (22, 8, "P1", "S1", 2, 200, 25, 300, Decimal("4.4")),
    ]
    assert warehouse.read(CORE["inventory"]).collect() == [("P1", snapshot_date, 2)]
    assert read_audit_trail(warehouse) == [
        (
            "desk",
            "inventory",
            "P1",
            "update",
            {"request_id": 2, "quantity": 3, "remaining": 2},
        ),
        (
            "desk",
            "orders",
            "8",
            "insert",
            {"request_id": 2, "customer_id": "U1", "lines": 2},
        ),
    ]


def test_audit_trail_has_one_row_per_status_change_order_and_stock_deduction(
    spark, tmp_path
):
    entities = {
        "customers": b.customer(),
        "sellers": b.seller(),
        "products": b.make_product(),
        "inventory": b.make_inventory_snapshot(),
    }
    tables = {f"shop_{name}": [row] for name, row in entities.items()}
    requests = [
        b.make_status_request(1, 5, "DELAYED"),
        *(b.make_create_request(n, b.wanted(quantity=50)) for n in (2, 3)),
    ]
    in_transit_orders = [b.order(5, delivery_status="IN TRANSIT")]
    data_dir = b.write_data_set(
        tmp_path, order_requests=requests, shop_orders=in_transit_orders, **tables
    )
    assert sorted(
        queries.order_audit_trail(spark, data_dir).select("row_pk", "details").collect()
    ) == [
        ("5", '{"from":"IN TRANSIT","to":"DELAYED"}'),
        ("6", '{"request_id":2,"customer_id":"U1","lines":1}'),
        ("P1", '{"request_id":2,"quantity":50,"remaining":30}'),
    ]


def test_audit_trail_is_empty_without_requests(spark, empty_data):
    assert queries.order_audit_trail(spark, empty_data).collect() == []


def test_status_changes_once_and_only_applied_change_is_audited(
    spark, warehouse, tmp_path
):
    orders = [
        b.order(1, delivery_status="IN TRANSIT"),
        b.order(2, delivery_status="IN TRANSIT"),
    ]
    init_from_shop_export(warehouse, b.write_data_set(tmp_path, shop_orders=orders))
    requests = [
        b.make_status_request(1, 1, "RETURNED", 9),
        b.make_status_request(2, 1, "DELIVERED", 5),
    ]
    lifecycle.apply_requests(warehouse, b.table(spark, "order_requests", requests))
    requests += [
        b.make_status_request(3, 1, "DELAYED", 20),
        b.make_status_request(4, 2, "IN TRANSIT"),
    ]
    lifecycle.apply_requests(warehouse, b.table(spark, "order_requests", requests))

    outcomes = warehouse.read(STATUS_OUTCOMES).orderBy("request_id").collect()
    assert [row.outcome for row in outcomes] == [
        "terminal",
        "applied",
        "terminal",
        "illegal",
    ]
    updated_order = orders[0] | {
        "delivery_status": "DELIVERED",
        "updated_at": b.BASE_REQUEST_TIME + timedelta(minutes=5),
    }
    assert [
        row.asDict() for row in sorted(warehouse.read(CORE["orders"]).collect())
    ] == [updated_order, orders[1]]
    assert read_audit_trail(warehouse) == [
        ("desk", "orders", "1", "update", {"from": "IN TRANSIT", "to": "DELIVERED"})
    ]


def test_pagination_filters_by_customer_and_rejects_invalid_bounds(spark):
    shop = b.make_shop(
        spark,
        orders=[b.order(n, customer_id=f"U{n % 2}") for n in range(9)],
        order_items=[b.line(1, 5)],
    )
    page_df = listing.get_orders_page(shop, customer_id="U1", limit=2, offset=1).select(
        "list_position", "order_id", "lines", "total"
    )
    assert sorted(page_df.collect()) == [(2, 5, 1, 150), (3, 3, 0, 0)]
    for bounds in ({"limit": 0}, {"limit": 101}, {"offset": -1}):
        with pytest.raises(ValueError):
            listing.get_orders_page(shop, **bounds)
