"""Non-blocking data quality reports and acceptance checks for a loaded dataset."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from mandilake.business import DEFAULT_POLICY, FULL_HISTORY, ExpectedFigures, Policy
from mandilake.functions.domains import in_domain, out_of_domain
from mandilake.functions.logic import any_null
from mandilake.functions.money import MONEY_TYPE, zero_if_null, total
from mandilake.functions.parsing import clean_text
from mandilake.lakehouse.staging import typed_purchases
from mandilake.operators.reshape import union_by_name
from mandilake.quality.checks import (
    CheckSet,
    QualityError,
    count_violations,
    check_foreign_key,
    check_unique_key,
)
from mandilake.quality.rules import is_mispriced_line
from mandilake.sources.layout import ENTITY_KEYS
from mandilake.sources.schemas import REQUIRED_COLUMNS
from mandilake.sources.tables import Shop

# Maps each child table to the parent tables its foreign keys reference.
PARENT_TABLES = {
    "inventory": ("products",),
    "orders": ("customers",),
    "order_items": ("orders", "products", "sellers"),
}


def run_shop_checks(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count violations of the eleven checks that monitor the live shop tables."""
    order_checks = {
        "r1_orders": any_null("order_id", "customer_id"),
        "r5_status": out_of_domain(policy, "delivery_status"),
        "r7_dates": out_of_domain(policy, "order_date"),
    }
    line_checks = {
        "r1_lines": any_null("order_id", "product_id", "seller_id"),
        "r4_money": is_mispriced_line(policy),
        "r6_ranges": out_of_domain(
            policy, "quantity", "discount_pct", "unit_price", "final_price"
        ),
    }
    return count_violations(
        [
            CheckSet(shop.customers, {"r1_customers": any_null("customer_id")}),
            CheckSet(shop.orders, order_checks),
            CheckSet(shop.order_items, line_checks),
            check_unique_key("r2_customers", shop.customers, "customer_id"),
            check_unique_key("r2_products", shop.products, "product_id"),
            check_foreign_key("r3_orders", shop.order_items, shop.orders, "order_id"),
            check_foreign_key(
                "r3_products", shop.order_items, shop.products, "product_id"
            ),
        ]
    )


def build_constraint_report(shop: Shop, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count violations of the entity table constraints that a database would enforce but Parquet does not."""
    reports = []
    for entity, key_columns in ENTITY_KEYS.items():
        df = shop[entity]
        conditions = {
            f"valid_{name}": out_of_domain(policy, name) for name in df.columns
        }
        if entity == "order_items":
            conditions["price_adds_up"] = is_mispriced_line(policy)
        check_sets = [
            CheckSet(df, conditions),
            check_unique_key("unique_key", df, *key_columns),
        ]
        if "inventory_id" in df.columns:
            check_sets.append(
                check_unique_key("unique_inventory_id", df, "inventory_id")
            )
        for parent in PARENT_TABLES.get(entity, ()):
            (parent_key,) = ENTITY_KEYS[parent]
            check_sets.append(
                check_foreign_key(f"known_{parent_key}", df, shop[parent], parent_key)
            )
        reports.append(
            count_violations(check_sets).select(lit(entity).alias("table_name"), "*")
        )
    return union_by_name(reports)


def build_feed_column_report(
    feed: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count missing, unparseable, out-of-domain and valid values per required feed column in a single pass."""
    text_columns = [
        clean_text(col(name)).alias(f"{name}_text") for name in REQUIRED_COLUMNS
    ]
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows"),
            count(f"{name}_text").alias("present"),
            count(name).alias("typed"),
            count_if(in_domain(name, policy)).alias("ok"),
        )
        for name in REQUIRED_COLUMNS
    ]
    return (
        typed_purchases(feed, *text_columns)
        .agg(array(*column_stats).alias("funnels"))
        .select(inline("funnels"))
        .select(
            "column_name",
            (col("rows") - col("present")).alias("missing"),
            (col("present") - col("typed")).alias("unparseable"),
            (col("typed") - col("ok")).alias("out_of_domain"),
            "ok",
        )
    )


def build_acceptance_report(
    feed: DataFrame,
    shop: Shop,
    expected: ExpectedFigures = FULL_HISTORY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare a load's row counts, orphans, null keys, prices and revenue with expected values. Does not fail fast."""
    lines = shop.order_items
    line_checks = {
        "null_keys": any_null("order_id", "product_id", "seller_id"),
        "money": is_mispriced_line(policy),
    }
    violations_df = count_violations(
        [
            check_foreign_key("orphan_order", lines, shop.orders, "order_id"),
            check_foreign_key("orphan_product", lines, shop.products, "product_id"),
            check_foreign_key("orphan_seller", lines, shop.sellers, "seller_id"),
            CheckSet(shop.customers, {"null_keys": any_null("customer_id")}),
            CheckSet(shop.sellers, {"null_keys": any_null("seller_id")}),
            CheckSet(shop.products, {"null_keys": any_null("product_id")}),
            CheckSet(shop.orders, {"null_keys": any_null("order_id", "customer_id")}),
            CheckSet(lines, line_checks),
        ]
    )
    row_count_checks = {
        "raw_purchases": (feed, expected.purchases),
        "shop_orders": (shop.orders, expected.orders),
        "shop_customers": (shop.customers, expected.customers),
        "shop_sellers": (shop.sellers, expected.sellers),
        "shop_products": (shop.products, expected.products),
    }
    return union_by_name(
        [
            *(
                df.agg(*_build_check_result(lit(name), count("*"), expected_count))
                for name, (df, expected_count) in row_count_checks.items()
            ),
            violations_df.select(
                *_build_check_result(col("check_name"), col("violations"), 0)
            ),
            lines.agg(
                *_build_check_result(
                    lit("revenue"),
                    total("final_price"),
                    expected.revenue,
                    policy.revenue_tolerance,
                )
            ),
        ]
    )


def enforce_acceptance(report: DataFrame) -> None:
    """Raise a ``QualityError`` that lists the failed checks of an acceptance report, if there are any."""
    failed_checks = sorted(
        row.check_name for row in report.filter(~col("passed")).collect()
    )
    if failed_checks:
        raise QualityError("acceptance", failed_checks)


def _build_check_result(
    name: Column,
    measured: Column,
    expected: int | Decimal,
    tolerance: int | Decimal = 0,
) -> list[Column]:
    return [
        name.alias("check_name"),
        zero_if_null(measured).alias("measured"),
        lit(expected).cast(MONEY_TYPE).alias("expected"),
        (F.abs(zero_if_null(measured) - expected) <= tolerance).alias("passed"),
    ]
