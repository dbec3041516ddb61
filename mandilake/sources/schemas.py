"""Explicit schemas for all inputs. Schemas are never inferred from text files."""

from pyspark.sql.types import StringType, StructField, StructType

# Purchase feed columns in file order, mapped to the types they are cast to in staging.
FEED_TYPES = {
    "user_id": "string",
    "product_id": "string",
    "category": "string",
    "subcategory": "string",
    "brand": "string",
    "price": "decimal(10,2)",
    "discount": "decimal(4,2)",
    "final_price": "decimal(10,2)",
    "rating": "decimal(2,1)",
    "review_count": "int",
    "stock": "int",
    "seller_id": "string",
    "seller_rating": "decimal(2,1)",
    "purchase_date": "date",
    "shipping_time_days": "smallint",
    "location": "string",
    "device": "string",
    "payment_method": "string",
    "is_returned": "string",
    "delivery_status": "string",
}
FEED_COLUMNS = tuple(FEED_TYPES)

# is_returned is redundant with delivery_status, so files may omit it and staging drops it.
REQUIRED_COLUMNS = tuple(name for name in FEED_COLUMNS if name != "is_returned")
NUMERIC_COLUMNS = tuple(
    name
    for name, data_type in FEED_TYPES.items()
    if data_type not in ("string", "date")
)

# Schema of Spark's binaryFile source.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_TIMESTAMP_FIELDS = "created_at timestamp_ntz, updated_at timestamp_ntz"

TABLE_SCHEMAS = {
    "raw_purchases": ", ".join(f"{name} string" for name in FEED_COLUMNS)
    + ", landed_on date",
    "shop_customers": f"customer_id string, home_city string, first_purchase_date date, {_TIMESTAMP_FIELDS}",
    "shop_sellers": f"seller_id string, current_rating decimal(2,1), {_TIMESTAMP_FIELDS}",
    "shop_products": f"""
        product_id string, category string, subcategory string, brand string, current_price decimal(10,2),
        product_rating decimal(2,1), review_count int, {_TIMESTAMP_FIELDS}""",
    "shop_inventory": "inventory_id bigint, product_id string, snapshot_date date, stock int",
    "shop_orders": f"""
        order_id bigint, customer_id string, order_date date, ship_to_city string, payment_method string,
        device string, delivery_status string, shipping_time_days smallint, {_TIMESTAMP_FIELDS}""",
    "shop_order_items": """
        order_item_id bigint, order_id bigint, product_id string, seller_id string, quantity smallint,
        unit_price decimal(10,2), discount_pct decimal(4,2), final_price decimal(10,2),
        seller_rating_at_sale decimal(2,1)""",
    "order_requests": """
        request_id bigint, received_at timestamp_ntz, actor string, kind string, order_id bigint,
        delivery_status string, customer_id string, order_date date, ship_to_city string, payment_method string,
        device string, shipping_time_days int,
        order_lines array<struct<
            product_id: string, seller_id: string, quantity: int, unit_price: decimal(10,2), discount_pct: decimal(4,2)
        >>""",
    "attachments": """
        document_id bigint, filename string, status string, content binary, created_at timestamp_ntz,
        delete_requested boolean""",
    "attachment_chunks": "chunk_id bigint, document_id bigint, chunk_index int, content string, embedding array<float>",
    "doc_searches": "search_id bigint, query_text string, embedding array<float>",
    "questions": "question_id bigint, asked_at timestamp_ntz, question string",
}


def build_string_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    """Build a schema that reads each of the given columns as a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def find_missing_columns(columns: tuple[str, ...] | list[str]) -> list[str]:
    """Return the required feed columns missing from ``columns``, in feed order. Extra columns are ignored."""
    return [name for name in REQUIRED_COLUMNS if name not in columns]


class SchemaDriftError(ValueError):
    """Raised when data does not match the schema that its table or job requires."""
