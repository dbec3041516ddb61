"""Run the order jobs against a dataset directory. Jobs that modify tables use a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from mandilake.business import IN_TRANSIT
from mandilake.lakehouse.entities import LINE_COLUMNS
from mandilake.orders import intake, lifecycle, listing, requests
from mandilake.plans.seed import init_from_shop_export
from mandilake.sources.layout import AUDIT_LOG, INTAKE_OUTCOMES, STATUS_OUTCOMES
from mandilake.sources.tables import read_shop, read_table
from mandilake.sources.warehouse import Warehouse


def order_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each create request is valid and, if not, its rejection reason."""
    create_requests = requests.get_distinct_requests(
        read_table(spark, data_dir, "order_requests"), "create"
    )
    return requests.validate_requests(create_requests, read_shop(spark, data_dir))


def order_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced lines of valid requests, regardless of stock availability."""
    create_requests = requests.get_distinct_requests(
        read_table(spark, data_dir, "order_requests"), "create"
    )
    lines = requests.filter_valid_lines(
        requests.review_request_lines(create_requests, read_shop(spark, data_dir))
    )
    return lines.select("request_id", "line_no", "order_date", *LINE_COLUMNS)


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the create requests and return the stored outcome and total of each."""
    warehouse = _create_shop_warehouse(spark, data_dir)
    intake.process_create_requests(
        warehouse, read_table(spark, data_dir, "order_requests")
    )
    return warehouse.read(INTAKE_OUTCOMES).select("request_id", "outcome", "total")


def order_status_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status change requests and return the stored outcome of each."""
    warehouse = _create_shop_warehouse(spark, data_dir)
    lifecycle.apply_requests(warehouse, read_table(spark, data_dir, "order_requests"))
    return warehouse.read(STATUS_OUTCOMES).drop("received_at", "actor")


def order_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full request log and return the audit log: one row per status change, new order and stock deduction."""
    warehouse = _create_shop_warehouse(spark, data_dir)
    request_log = read_table(spark, data_dir, "order_requests")
    lifecycle.apply_requests(warehouse, request_log)
    intake.process_create_requests(warehouse, request_log)
    return warehouse.read(AUDIT_LOG)


def orders_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its lines as a nested array."""
    return listing.nest_order_lines(read_shop(spark, data_dir))


def orders_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of in-transit orders, 20 per page, newest first."""
    return listing.get_orders_page(
        read_shop(spark, data_dir), delivery_status=IN_TRANSIT, limit=20, offset=20
    )


def _create_shop_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    init_from_shop_export(warehouse, data_dir)
    return warehouse
