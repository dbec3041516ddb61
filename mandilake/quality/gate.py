"""Quality gate between Silver and Gold. All nine rules are evaluated and logged, and any violation blocks Gold."""

import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, every, inline, lit, struct, when

from mandilake.business import DEFAULT_POLICY, FULL_HISTORY, Policy
from mandilake.functions.domains import out_of_domain
from mandilake.functions.logic import any_null, any_of, alias_columns
from mandilake.functions.money import zero_if_null, total
from mandilake.lakehouse.staging import typed_purchases
from mandilake.operators.reshape import create_literal_df, with_grand_totals
from mandilake.quality.checks import (
    CheckSet,
    QualityError,
    count_violations,
    examples,
    check_foreign_key,
    check_unique_key,
)
from mandilake.quality.rules import (
    CHECKED_COLUMNS,
    RULES,
    is_mispriced_line,
    purchase_rules,
)
from mandilake.session import run_in_parallel
from mandilake.sources.schemas import REQUIRED_COLUMNS, find_missing_columns
from mandilake.sources.scratch import materialize
from mandilake.sources.tables import Shop

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 5


def check_silver(
    silver: Shop,
    feed_columns: Sequence[str],
    expected_revenue: Decimal,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the quality gate report for the Silver tables. ``feed_columns`` lists the source feed's columns."""
    order_rules = {
        "R1": any_null("order_id", "customer_id"),
        "R5": out_of_domain(policy, "delivery_status", "payment_method", "device"),
        "R7": out_of_domain(policy, "order_date"),
    }
    line_rules = {
        "R1": any_null("order_id", "product_id", "seller_id"),
        "R4": is_mispriced_line(policy),
        "R6": out_of_domain(
            policy, "quantity", "unit_price", "discount_pct", "final_price"
        ),
    }
    row_checks = [
        CheckSet(silver.customers, {"R1": any_null("customer_id")}),
        CheckSet(silver.sellers, {"R1": any_null("seller_id")}),
        CheckSet(
            silver.products,
            {"R1": any_null("product_id"), "R5": out_of_domain(policy, "category")},
        ),
        CheckSet(
            silver.inventory,
            {"R1": any_null("product_id"), "R6": out_of_domain(policy, "stock")},
        ),
        CheckSet(silver.orders, order_rules),
        CheckSet(silver.order_items, line_rules),
    ]
    feed_checks = _build_feed_checks(
        silver.order_items, feed_columns, expected_revenue, policy
    )
    return _build_report(row_checks + _build_key_checks(silver) + feed_checks)


def check_feed(
    feed: DataFrame,
    expected_revenue: Decimal = FULL_HISTORY.revenue,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the quality gate report for ``feed`` as if it were loaded into Silver with no rows quarantined.

    The feed is read once. Silver creates one parent row per distinct id in the feed, so the uniqueness (R2) and
    foreign key (R3) rules always pass.
    """
    missing_columns = {
        name: lit(None).cast("string") for name in find_missing_columns(feed.columns)
    }
    rules = purchase_rules(policy)
    flags = {rule: col(rule) for rule in rules}
    flagged_df = materialize(
        typed_purchases(feed.withColumns(missing_columns))
        .select("*", inline(array(struct(*alias_columns(rules)))))
        .select(
            "final_price",
            *rules,
            when(any_of(flags.values()), struct(*CHECKED_COLUMNS)).alias("purchase"),
        )
    )
    row_checks = CheckSet(flagged_df, flags | {"R2": lit(False), "R3": lit(False)})
    return _build_report(
        [
            row_checks,
            *_build_feed_checks(flagged_df, feed.columns, expected_revenue, policy),
        ]
    )


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise a ``QualityError`` listing the failed rules in ``report``, if there are any."""
    failed_rules = sorted(row.rule for row in report.filter(~col("passed")).collect())
    if failed_rules:
        raise QualityError("the quality gate", failed_rules)


def _build_key_checks(silver: Shop) -> list[CheckSet]:
    return [
        check_unique_key("R2", silver.customers, "customer_id"),
        check_unique_key("R2", silver.sellers, "seller_id"),
        check_unique_key("R2", silver.products, "product_id"),
        check_foreign_key("R3", silver.orders, silver.customers, "customer_id"),
        check_foreign_key("R3", silver.order_items, silver.orders, "order_id"),
        check_foreign_key("R3", silver.order_items, silver.sellers, "seller_id"),
        check_foreign_key("R3", silver.order_items, silver.products, "product_id"),
    ]


def _build_feed_checks(
    lines: DataFrame, feed_columns: Sequence[str], expected: Decimal, policy: Policy
) -> list[CheckSet]:
    revenue = lines.agg(
        zero_if_null(total("final_price")).alias("revenue"),
        lit(expected).alias("expected"),
    )
    column_presence = [
        {"column": name, "present": name in feed_columns} for name in REQUIRED_COLUMNS
    ]
    return [
        CheckSet(
            revenue,
            {"R8": F.abs(col("revenue") - col("expected")) > policy.revenue_tolerance},
        ),
        CheckSet(
            create_literal_df(revenue.sparkSession, column_presence),
            {"R9": ~col("present")},
        ),
    ]


def _build_report(check_sets: list[CheckSet]) -> DataFrame:
    results = count_violations(check_sets).select(
        col("check_name").alias("rule"),
        "violations",
        (col("violations") == 0).alias("passed"),
    )
    report = with_grand_totals(results, {"gold_blocked": ~every("passed")})
    _log_check_results(report, check_sets)
    return report


def _log_check_results(report: DataFrame, check_sets: list[CheckSet]) -> None:
    violations = dict(report.select("rule", "violations").collect())
    actions = {
        rule: partial(examples, check_sets, rule, MAX_LOGGED_EXAMPLES)
        for rule in RULES
        if violations[rule]
    }
    examples_by_rule = run_in_parallel(report.sparkSession, actions)
    for rule, description in RULES.items():
        if rule not in examples_by_rule:
            log.info("%s passed: %s", rule, description)
            continue
        log.error(
            "%s failed with %d violations: %s", rule, violations[rule], description
        )
        for row in examples_by_rule[rule]:
            log.info(
                "%s violation: %s",
                rule,
                ", ".join(f"{name}={value}" for name, value in row.items()),
            )
