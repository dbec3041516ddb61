"""Check the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, count, when

from mandilake.business import DEFAULT_POLICY
from mandilake.cli import discover_queries
from mandilake.lakehouse import entities, staging
from mandilake.operators.components import with_component_minimum
from mandilake.operators.ordering import with_running_totals
from mandilake.plans import silver
from mandilake.quality import gate
from mandilake.quality.rules import core_constraints, purchase_rules
from mandilake.sources.scratch import materialize
from mandilake.sources.tables import read_table

QUERIES = discover_queries()
JIT_LIMIT_BYTES = 8000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(spark, many_slices):
    """Simulate large data by disabling automatic broadcast joins and lowering the skewed partition threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def with_hot_key(df, **hot_values):
    """Set the given values on rows whose first column is even, and materialize the result as several files."""
    is_hot = col(df.columns[0]) % 2 == 0
    skewed_cols = {
        name: when(is_hot, value).otherwise(col(name))
        for name, value in hot_values.items()
    }
    return materialize(df.withColumns(skewed_cols).repartition(8))


def has_skew_join(df):
    df.collect()
    return "skew=true" in get_executed_plan(df)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_staging", 0),
        ("document_chunking", 0),
        ("chunk_embedding", 0),
        ("silver_products", 1),
        ("feed_constraint_report", 1),
        ("top_sellers", 1),
        ("gold_inventory_kpis", 2),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_shuffle_count(spark, small_data, name, shuffles):
    assert (
        get_executed_plan(QUERIES[name](spark, small_data)).count("Exchange ")
        == shuffles
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    assert (
        "struct<discount_pct:decimal(4,2),final_price:decimal(10,2)>"
        in get_executed_plan(QUERIES["discount_bands"](spark, small_data))
    )
    assert "EqualTo(kind,create)" in get_executed_plan(
        QUERIES["order_request_validation"](spark, small_data)
    )


def test_parse_and_split_expressions_are_not_duplicated(spark, small_data):
    assert (
        len(
            re.findall(
                r"RLIKE\(trim\(stock",
                get_executed_plan(QUERIES["silver_inventory"](spark, small_data)),
            )
        )
        == 1
    )
    assert (
        get_executed_plan(QUERIES["document_chunking"](spark, small_data)).count(
            "split("
        )
        == 1
    )


@pytest.mark.parametrize("rules", [purchase_rules, core_constraints])
def test_validation_codegen_stays_below_jit_limit(spark, small_data, capsys, rules):
    feed_df = read_table(spark, small_data, "raw_purchases")
    staging.valid_rows(feed_df, rules(DEFAULT_POLICY)).explain("codegen")
    staging.rejected_rows(feed_df, rules(DEFAULT_POLICY), "reasons").explain("codegen")
    staging.with_validation_results(feed_df, rules(DEFAULT_POLICY)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


def test_validation_does_not_copy_rows_into_structs(spark, small_data, capsys):
    feed_df = read_table(spark, small_data, "raw_purchases")
    rules = purchase_rules(DEFAULT_POLICY)
    staging.rejected_rows(feed_df, rules, "reasons").explain("formatted")
    staging.with_validation_results(feed_df, rules).explain("formatted")
    assert capsys.readouterr().out.count("struct(") == 0


def test_order_numbering_does_not_materialize_tiebreaker_columns(spark, small_data):
    numbered_df = entities.orders_with_lines(
        staging.valid_purchases(read_table(spark, small_data, "raw_purchases"))
    )
    stored_cols = spark.read.parquet(*numbered_df.inputFiles()).columns
    assert not {
        "category",
        "subcategory",
        "brand",
        "rating",
        "review_count",
        "stock",
    } & set(stored_cols)


@pytest.mark.parametrize(
    "job",
    [lambda warehouse, feed_df: gate.check_feed(feed_df), silver.rebuild],
    ids=["gate", "silver"],
)
def test_feed_is_scanned_once(spark, warehouse, small_data, job):
    feed_df = read_table(spark, small_data, "raw_purchases")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(warehouse, feed_df.mapInArrow(count_rows, feed_df.schema))
    assert rows_read.value == feed_df.count()


@pytest.mark.usefixtures("as_if_large")
def test_general_questions_use_broadcast_join(spark, small_data):
    plan = get_executed_plan(QUERIES["question_answers"](spark, small_data))
    assert plan.count("BroadcastHashJoin") == plan.count("SortMergeJoin") == 1


@pytest.mark.usefixtures("as_if_large")
def test_group_aggregates_use_skew_join_for_hot_keys(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS node", "IF(id % 2 = 0, 0, id % 50) AS root"
    )
    totals_df = with_running_totals(
        df, ["node"], {"so_far": "node"}, ["root"], {"size": count("*")}
    )
    assert has_skew_join(totals_df)
    assert has_skew_join(with_component_minimum(df.select("node"), df, "node", "least"))
