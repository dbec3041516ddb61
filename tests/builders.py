"""Test data builders. Each row builder returns a valid row, so tests override only the relevant fields."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mandilake.operators.reshape import create_literal_df
from mandilake.sources.feed_files import write_files
from mandilake.sources.schemas import TABLE_SCHEMAS
from mandilake.sources.tables import Shop

DEFAULT_DATE = date(2025, 6, 15)
BASE_REQUEST_TIME = datetime(2026, 4, 1, 12)
DEFAULT_TIMESTAMPS = {
    "created_at": datetime(2025, 1, 1),
    "updated_at": datetime(2025, 1, 1),
}

_inventory_ids = count(1)


def purchase(**overrides) -> dict:
    return {
        "user_id": "U1",
        "product_id": "P1",
        "category": "Home",
        "subcategory": "Lamps",
        "brand": "Glimmo",
        "price": "200.00",
        "discount": "25",
        "final_price": "150.00",
        "rating": "4.2",
        "review_count": "31",
        "stock": "80",
        "seller_id": "S1",
        "seller_rating": "4.4",
        "purchase_date": DEFAULT_DATE.isoformat(),
        "shipping_time_days": "2",
        "location": "Northport",
        "device": "Web",
        "payment_method": "UPI",
        "is_returned": "False",
        "delivery_status": "Delivered",
        "landed_on": DEFAULT_DATE,
    } | overrides


def customer(customer_id="U1", **overrides) -> dict:
    return (
        {
            "customer_id": customer_id,
            "home_city": "Northport",
            "first_purchase_date": DEFAULT_DATE,
        }
        | DEFAULT_TIMESTAMPS
        | overrides
    )


def seller(seller_id="S1", **overrides) -> dict:
    return (
        {"seller_id": seller_id, "current_rating": Decimal("4.4")}
        | DEFAULT_TIMESTAMPS
        | overrides
    )


def make_product(product_id="P1", **overrides) -> dict:
    attributes = {
        "product_id": product_id,
        "category": "Home",
        "subcategory": "Lamps",
        "brand": "Glimmo",
    }
    metrics = {
        "current_price": Decimal(200),
        "product_rating": Decimal("4.2"),
        "review_count": 31,
    }
    return attributes | metrics | DEFAULT_TIMESTAMPS | overrides


def make_inventory_snapshot(
    product_id="P1", stock=80, snapshot_date=DEFAULT_DATE
) -> dict:
    snapshot = {
        "product_id": product_id,
        "snapshot_date": snapshot_date,
        "stock": stock,
    }
    return {"inventory_id": next(_inventory_ids)} | snapshot


def order(order_id=1, **overrides) -> dict:
    return (
        {
            "order_id": order_id,
            "order_date": DEFAULT_DATE,
            "delivery_status": "DELIVERED",
        }
        | _make_order_header()
        | DEFAULT_TIMESTAMPS
        | overrides
    )


def line(order_item_id=1, order_id=1, **overrides) -> dict:
    sale_fields = {"final_price": Decimal(150), "seller_rating_at_sale": Decimal("4.4")}
    return (
        {"order_item_id": order_item_id, "order_id": order_id}
        | wanted()
        | sale_fields
        | overrides
    )


def wanted(product_id="P1", quantity=1, **overrides) -> dict:
    pricing = {"unit_price": Decimal(200), "discount_pct": Decimal(25)}
    return (
        {"product_id": product_id, "seller_id": "S1", "quantity": quantity}
        | pricing
        | overrides
    )


def make_create_request(request_id, *order_lines, minute=0, **overrides) -> dict:
    return (
        _make_request(request_id, "create", minute)
        | _make_order_header()
        | {"order_lines": list(order_lines)}
        | overrides
    )


def make_status_request(request_id, order_id, delivery_status, minute=0) -> dict:
    return _make_request(request_id, "status", minute) | {
        "order_id": order_id,
        "delivery_status": delivery_status,
    }


def upload(
    document_id, filename="notes.txt", content=b"some words", **overrides
) -> dict:
    metadata = {
        "status": "uploaded",
        "created_at": BASE_REQUEST_TIME,
        "delete_requested": False,
    }
    return (
        {"document_id": document_id, "filename": filename, "content": content}
        | metadata
        | overrides
    )


def make_chunk(
    chunk_id, document_id, embedding=None, chunk_index=0, content="some words"
) -> dict:
    identifiers = {
        "chunk_id": chunk_id,
        "document_id": document_id,
        "chunk_index": chunk_index,
    }
    return identifiers | {"content": content, "embedding": embedding}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return create_literal_df(spark, rows, TABLE_SCHEMAS[name])


def make_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "raw_purchases", list(rows))


def make_shop(spark: SparkSession, **entities: list[dict]) -> Shop:
    return Shop(lambda name: table(spark, f"shop_{name}", entities.get(name, [])))


def write_landing_file(spark: SparkSession, folder: Path, *rows: dict) -> str:
    """Write the purchases to a landing directory as one new CSV file."""
    write_files(make_feed(spark, *rows).drop("landed_on").coalesce(1), str(folder))
    return str(folder)


def write_data_set(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _make_order_header() -> dict:
    shipping = {"ship_to_city": "Northport", "shipping_time_days": 2}
    return {"customer_id": "U1", "payment_method": "UPI", "device": "Web"} | shipping


def _make_request(request_id: int, kind: str, minute: int) -> dict:
    return {
        "request_id": request_id,
        "received_at": BASE_REQUEST_TIME + timedelta(minutes=minute),
        "actor": "desk",
        "kind": kind,
    }
