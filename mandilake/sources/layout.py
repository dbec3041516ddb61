"""Definitions of all warehouse tables maintained by the jobs."""

from mandilake.sources.tables import ENTITIES, Shop
from mandilake.sources.warehouse import Table, Warehouse

ENTITY_KEYS = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "inventory": ("product_id", "snapshot_date"),
    "orders": ("order_id",),
    "order_items": ("order_item_id",),
}

# Changes mostly affect recent dates and ids, so tables that grow over time are range-partitioned on those columns.
ORDER_RANGE_EXPR = "order_id DIV 100000000"
DOCUMENT_RANGE_EXPR = "document_id DIV 1000000"
ENTITY_RANGE_EXPRS = {
    "orders": ORDER_RANGE_EXPR,
    "inventory": "unix_date(snapshot_date) DIV 91",
}

# Bronze: the raw feed as ingested.
BRONZE_PURCHASES = Table("bronze", "raw_purchases")
BRONZE_DELIVERIES = Table("bronze", "deliveries")

# Silver: typed entities, quarantined rows and state for incremental merges.
SILVER = {
    name: Table(
        "silver", name, ENTITY_KEYS[name], key_range=ENTITY_RANGE_EXPRS.get(name)
    )
    for name in ENTITIES
}
QUARANTINE = Table("silver", "quarantine")
CUSTOMER_CITIES = Table("silver", "customer_cities", ("customer_id", "city"))
SILVER_LOADS = Table("silver", "loads")

# Gold: the star schema, the serving marts and model output.
FACT_SALES = Table("gold", "fact_sales", partition_by="order_month")
DIM_CUSTOMER = Table("gold", "dim_customer")
DIM_PRODUCT = Table("gold", "dim_product")
DIM_DATE = Table("gold", "dim_date")
SALES_DAILY = Table("gold", "sales_daily")
CUSTOMER_360 = Table("gold", "customer_360")
INVENTORY_KPIS = Table("gold", "inventory_kpis")
RETURN_PREDICTIONS = Table("gold", "return_predictions")
CHURN_SCORES = Table("gold", "churn_scores")
REVENUE_FORECASTS = Table("gold", "revenue_forecasts")
SELLER_FORECASTS = Table("gold", "seller_forecasts")

# Bookmark tracking how many Silver orders have been loaded into Gold. It is empty when Gold needs a full rebuild.
GOLD_PROGRESS_KEY = "gold"

# Core: the operational tables, the intermediate tables for seed loads, and the change logs.
CORE = {
    name: Table("core", name, ENTITY_KEYS[name], key_range=ENTITY_RANGE_EXPRS.get(name))
    for name in ENTITIES
}
SEED_RAW = Table("seed", "raw")
SEED_STAGING = Table("seed", "staging")
SEED_REJECTED = Table("seed", "rejected")
INTAKE_OUTCOMES = Table("core", "intake_outcomes")
STATUS_OUTCOMES = Table("core", "status_outcomes")
AUDIT_LOG = Table("core", "audit_log")

# Models: the configuration and evaluation metrics of each training run.
MODEL_RUNS = Table("models", "runs")
MODEL_CURVES = Table("models", "precision_recall_curves")

# Documents: the upload registry, accepted files, their chunks and an optional cluster index over the chunks.
DOCUMENT_REGISTER = Table(
    "documents", "register", ("document_id",), key_range=DOCUMENT_RANGE_EXPR
)
DOCUMENT_FILES = Table("documents", "files")
DOCUMENT_CHUNKS = Table(
    "documents", "chunks", ("document_id",), key_range=DOCUMENT_RANGE_EXPR
)
DOCUMENT_CLUSTERS = Table("documents", "clusters")
CLUSTERED_CHUNKS = Table(
    "documents", "clustered_chunks", ("document_id",), key_range=DOCUMENT_RANGE_EXPR
)

# Live: tables maintained by streaming jobs.
LIVE_PURCHASES = Table("live", "accepted_purchases")
LIVE_QUARANTINE = Table("live", "quarantine")
LIVE_SALES_DAILY = Table("live", "sales_daily", ("order_date", "delivery_status"))
LATE_PURCHASES = Table("live", "late_purchases")
LIVE_ORDER_STATUS = Table(
    "live", "order_status", ("order_id",), key_range=ORDER_RANGE_EXPR
)
LIVE_STOCK = Table("live", "stock_levels", ("product_id",))

# Keys already processed by the streaming jobs, used to deduplicate redelivered rows.
COUNTED_PURCHASES = Table("live", "counted_purchases", ("purchase_date", "fingerprint"))
COUNTED_STATUS_REQUESTS = Table(
    "live", "counted_status_requests", ("received_at", "request_id")
)
COUNTED_CREATE_REQUESTS = Table(
    "live", "counted_create_requests", ("received_at", "request_id")
)


def read_entity_tables(warehouse: Warehouse, layer: dict[str, Table]) -> Shop:
    """Read the entity tables of the given layer, ``SILVER`` or ``CORE``."""
    return Shop(lambda entity: warehouse.read(layer[entity]))
