"""Test streaming jobs by restarting them for each input file and injecting failures around batch commits."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from mandilake.sources import layout
from mandilake.sources.tables import stream_table
from mandilake.sources.warehouse import Transaction
from mandilake.streaming import orders, purchases
from tests import builders as b
from tests.comparison import assert_same_rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to an input file, starts a streaming job and waits for it to finish."""

    def run(job, table_name, *rows):
        input_dir = str(tmp_path / "arrivals")
        if rows:
            b.table(spark, table_name, list(rows)).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        job(warehouse, stream_table(spark, input_dir, table_name)).awaitTermination()

    return run


def read_sorted_rows(warehouse, table):
    return sorted(warehouse.read(table).drop("applied_at").collect())


def landing(day_offset, **overrides):
    return b.purchase(landed_on=b.DEFAULT_DATE + timedelta(day_offset), **overrides)


def test_bronze_distinguishes_null_from_empty_string(warehouse, deliver):
    deliver(
        purchases.load_bronze,
        "raw_purchases",
        b.purchase(brand=""),
        b.purchase(brand=""),
    )
    deliver(purchases.load_bronze, "raw_purchases", landing(1, brand=None))
    bronze_df = warehouse.read(layout.BRONZE_PURCHASES).select(
        "brand", "landed_on", "_source"
    )
    assert_same_rows(
        bronze_df.collect(),
        [("", b.DEFAULT_DATE, "stream")] * 2
        + [(None, b.DEFAULT_DATE + timedelta(1), "stream")],
    )
    assert sorted(purchases.summarize_bronze_by_day(warehouse).collect()) == [
        (b.DEFAULT_DATE, 2, 1),
        (b.DEFAULT_DATE + timedelta(1), 1, 1),
    ]
    assert warehouse.bookmark("bronze-stream")["query"] is not None


def test_stream_fails_when_checkpoint_is_lost(warehouse, deliver):
    with warehouse.transaction() as transaction:
        transaction.save_bookmark(
            "bronze-stream", {"query": "an earlier query", "batch": 0}
        )
    with pytest.raises(
        StreamingQueryException, match="checkpoint of stream bronze-stream is lost"
    ):
        deliver(purchases.load_bronze, "raw_purchases", b.purchase())


def test_valid_and_quarantined_rows_are_written_exactly_once(
    warehouse, deliver, stop_before_publishing
):
    run_stream = partial(deliver, purchases.check_quality, "raw_purchases")
    run_stream(b.purchase(), b.purchase(price="n/a"))
    stop_before_publishing(layout.LIVE_QUARANTINE)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(b.purchase(), b.purchase(user_id=" "))
    run_stream()
    assert [
        row.final_price for row in warehouse.read(layout.LIVE_PURCHASES).collect()
    ] == [150, 150]
    assert sorted(
        row.rules for row in warehouse.read(layout.LIVE_QUARANTINE).collect()
    ) == [["R1"], ["R4", "R6"]]
    assert purchases.summarize_quality_by_day(warehouse).collect() == [
        (b.DEFAULT_DATE, 2, 2, 1, 1, 0, 1, 0)
    ]


def test_daily_sales_deduplicate_rows_and_report_late_arrivals(
    warehouse, deliver, stop_before_publishing
):
    run_stream = partial(deliver, purchases.track_sales, "raw_purchases")
    backfill_date = b.DEFAULT_DATE - timedelta(100)
    run_stream(landing(-300, user_id="predated", brand=None))
    run_stream(
        landing(-100, purchase_date=backfill_date.isoformat()),
        landing(0),
        landing(0),
        landing(0, stock="many"),
    )
    stop_before_publishing(layout.LIVE_SALES_DAILY)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(
            landing(1, user_id="predated", brand=" "),
            landing(30, price=" 200 "),
            landing(30, user_id="U2"),
            landing(31),
            *[landing(31, delivery_status="Returned")] * 2,
        )
    backfill_rows = [
        landing(-100, purchase_date=backfill_date.isoformat(), user_id=user)
        for user in ("U1", "U7")
    ]
    run_stream(landing(-300, user_id="predated", brand=None), *backfill_rows)
    assert read_sorted_rows(warehouse, layout.LIVE_SALES_DAILY) == [
        (backfill_date, "DELIVERED", 2, 300, 150.0, 0),
        (b.DEFAULT_DATE, "DELIVERED", 3, 450, 150.0, 1),
        (b.DEFAULT_DATE, "RETURNED", 0, 0, None, 2),
    ]
    assert warehouse.read(layout.LATE_PURCHASES).count() == 3


def test_out_of_order_status_requests_resolve_by_event_time(
    spark, warehouse, deliver, monkeypatch
):
    shop = b.make_shop(
        spark, orders=[b.order(1, delivery_status="IN TRANSIT"), b.order(2), b.order(3)]
    )
    run_stream = partial(
        deliver, partial(orders.track_statuses, shop=shop), "order_requests"
    )
    first_request = b.make_status_request(1, 1, "DELIVERED", minute=9)
    original_publish = Transaction._publish

    def publish_then_fail(transaction):
        original_publish(transaction)
        raise InterruptedError("stopped before Spark learnt that the batch was stored")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Transaction, "_publish", publish_then_fail)
        run_stream(
            first_request,
            b.make_status_request(2, 2, "RETURNED"),
            b.make_status_request(3, None, "DELAYED"),
        )
    assert read_sorted_rows(warehouse, layout.LIVE_ORDER_STATUS) == [
        (1, "DELIVERED", 1, 0),
        (2, "DELIVERED", None, 1),
    ]

    late_request = b.make_status_request(4, 1, "RETURNED", minute=5)
    run_stream(
        first_request,
        late_request,
        b.make_status_request(5, 1, "lost"),
        b.make_status_request(6, 9, "DELAYED"),
    )
    assert read_sorted_rows(warehouse, layout.LIVE_ORDER_STATUS) == [
        (1, "RETURNED", 4, 2),
        (2, "DELIVERED", None, 1),
    ]
    run_stream(late_request, b.make_status_request(7, 1, "DELAYED", minute=5))
    assert read_sorted_rows(warehouse, layout.LIVE_ORDER_STATUS)[0] == (
        1,
        "RETURNED",
        4,
        3,
    )


def test_stock_persists_across_batches_and_smaller_line_is_accepted_after_rejection(
    spark, warehouse, deliver
):
    dimensions = {
        "customers": [b.customer()],
        "sellers": [b.seller()],
        "products": [b.make_product("P1"), b.make_product("P2")],
    }
    shop = b.make_shop(
        spark, **dimensions, inventory=[b.make_inventory_snapshot("P1", 25)]
    )
    run_stream = partial(
        deliver, partial(orders.track_stock, shop=shop), "order_requests"
    )
    first_request = b.make_create_request(1, b.wanted("P1", 20), b.wanted("P2"))
    run_stream(
        first_request, b.make_create_request(2, b.wanted("P1"), customer_id="unknown")
    )
    run_stream(
        first_request,
        b.make_create_request(
            3, b.wanted("P1", 4), b.wanted("P1", 2), b.wanted("P1", None), minute=1
        ),
    )
    assert read_sorted_rows(warehouse, layout.LIVE_STOCK) == [
        ("P1", 25, 3, 1, 0, True),
        ("P2", 0, 0, 1, 0, True),
    ]
    assert sorted(
        row.details for row in warehouse.read(layout.AUDIT_LOG).collect()
    ) == [
        '{"request_id":1,"quantity":20,"remaining":5}',
        '{"request_id":3,"quantity":1,"remaining":0}',
        '{"request_id":3,"quantity":4,"remaining":1}',
    ]
