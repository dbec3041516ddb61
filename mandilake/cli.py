"""Command-line interface. Each command is a function whose parameter names determine its CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from mandilake.assistant.answers import answer
from mandilake.business import DEFAULT_POLICY, FULL_HISTORY, ExpectedFigures, Policy
from mandilake.documents import answers, library, search
from mandilake.forecasting import refresh as forecasts
from mandilake.forecasting.fitting import HORIZON
from mandilake.learning import churn, return_risk
from mandilake.learning.encoding import SPLIT_DATE
from mandilake.learning.features import CHURN_CUT
from mandilake.operators.reshape import create_literal_df
from mandilake.orders import intake, lifecycle, listing
from mandilake.plans import bronze, gold, medallion, seed, silver
from mandilake.profiling.feed import profile_file_completeness
from mandilake.quality import audits, gate
from mandilake.quality.checks import QualityError
from mandilake.session import build_session
from mandilake.sources import layout
from mandilake.sources.database import DatabaseTable
from mandilake.sources.scratch import checkpoint
from mandilake.sources.tables import Shop, read_feed, read_shop, stream_table
from mandilake.sources.warehouse import MissingTableError, Warehouse
from mandilake.streaming import orders as order_streams
from mandilake.streaming import purchases as purchase_streams

log = logging.getLogger("mandilake")

MAX_DISPLAY_ROWS = 100
QUERY_PACKAGES = "lakehouse plans quality reports profiling learning forecasting orders documents assistant".split()
PURCHASE_STREAMS = {
    "bronze": purchase_streams.load_bronze,
    "quality": purchase_streams.check_quality,
    "sales": purchase_streams.track_sales,
}
REQUEST_STREAMS = {
    "statuses": order_streams.track_statuses,
    "stock": order_streams.track_stock,
}


def refresh(
    source: str,
    warehouse: Warehouse,
    expected_revenue: Decimal | None,
    incremental: bool,
    strict: bool,
    policy: Policy,
) -> None:
    """Process the CSV files in a landing directory through Bronze, Silver and the quality gate to Gold."""
    medallion.refresh(
        warehouse,
        source,
        expected_revenue,
        policy,
        incremental=incremental,
        strict=strict,
    )
    _show(gold.summarize_tables(warehouse))


def release(
    source: str, warehouse: Warehouse, expected_revenue: Decimal | None, policy: Policy
) -> None:
    """Run the refresh, then fail unless row counts and revenue reconcile across the stored layers."""
    medallion.refresh(warehouse, source, expected_revenue, policy)
    medallion.enforce_reconciliation(
        _show(checkpoint(medallion.reconcile(warehouse, policy)))
    )


def load_files(source: str, warehouse: Warehouse) -> None:
    """Append the CSV files in a landing directory to Bronze, skipping files already loaded."""
    print(f"Bronze holds {bronze.load_files(warehouse, source)} rows")


def load_delivery(source: str, warehouse: Warehouse) -> None:
    """Append CSV files with schema drift to Bronze, and fail if a required column is missing."""
    delivery = bronze.load_delivery(warehouse, source)
    if delivery.missing:
        raise QualityError("the check for required columns", delivery.missing)
    print(f"loaded {delivery.rows_loaded} of {delivery.rows_offered} rows")


def load_database(url: str, table: str, warehouse: Warehouse) -> None:
    """Append to Bronze the rows of a database table that are newer than its high-water mark."""
    print(
        f"appended {bronze.load_database(warehouse, DatabaseTable(url, table)).appended} rows"
    )


def build_silver(warehouse: Warehouse, incremental: bool, policy: Policy) -> None:
    """Update the Silver and quarantine tables from Bronze."""
    silver.update_from_bronze(warehouse, incremental, policy)
    _show(warehouse.row_counts(silver.REPORTED_TABLES))


def check_feed(
    warehouse: Warehouse, expected_revenue: Decimal | None, policy: Policy
) -> None:
    """Run the nine data quality rules on Bronze without quarantining rows, and fail on any violation."""
    expected = FULL_HISTORY.revenue if expected_revenue is None else expected_revenue
    gate.enforce_quality_gate(
        _show(
            gate.check_feed(
                warehouse.read(layout.BRONZE_PURCHASES), expected, policy
            ).orderBy("rule")
        )
    )


def build_gold(
    warehouse: Warehouse,
    data: str | None,
    expected_revenue: Decimal | None,
    incremental: bool,
    policy: Policy,
) -> None:
    """Update Gold from Silver if the quality gate passes, or rebuild it from a dataset's shop tables with no gate."""
    if data:
        gold.rebuild(warehouse, read_shop(warehouse.spark, data), policy)
    else:
        medallion.promote_to_gold(
            warehouse, expected_revenue, policy, incremental=incremental
        )
    _show(gold.summarize_tables(warehouse))


def expose_gold(schema: str, warehouse: Warehouse) -> None:
    """Register catalog views over the current Gold tables. Run this after each refresh."""
    gold.register_views(warehouse, schema)


def seed_core(source: str, warehouse: Warehouse, policy: Policy) -> None:
    """Reload the six core tables from purchase CSV files."""
    seed.reload_core_tables(warehouse, source, policy)
    _show(warehouse.row_counts(seed.REPORTED_TABLES))


def adopt_shop(source: str, warehouse: Warehouse) -> None:
    """Initialize the core tables from a dataset's shop tables."""
    seed.init_from_shop_export(warehouse, source)


def accept(
    warehouse: Warehouse, data: str | None, expected: ExpectedFigures, policy: Policy
) -> None:
    """Validate the seeded tables, or a dataset, against the expected counts and revenue, and fail on any mismatch."""
    feed = read_feed(warehouse.spark, data) if data else warehouse.read(layout.SEED_RAW)
    report = checkpoint(
        audits.build_acceptance_report(
            feed, _load_shop(warehouse, data), expected, policy
        )
    )
    audits.enforce_acceptance(_show(report))


def profile(source: str, spark: SparkSession, policy: Policy) -> None:
    """Count the blanks, distinct ids, duplicate baskets and invalid values in purchase CSV files."""
    _show(profile_file_completeness(spark, source, policy).orderBy("metric"))


def apply_requests(source: str, warehouse: Warehouse, policy: Policy) -> None:
    """Apply a Parquet log of order requests to the core tables: status changes, then new orders."""
    requests = warehouse.spark.read.parquet(source)
    lifecycle.apply_requests(warehouse, requests)
    intake.process_create_requests(warehouse, requests, policy)
    for outcome_table in (layout.STATUS_OUTCOMES, layout.INTAKE_OUTCOMES):
        _show(warehouse.read(outcome_table).groupBy("outcome").count())


def list_orders(
    warehouse: Warehouse,
    data: str | None,
    customer: str | None,
    status: str | None,
    limit: int,
    offset: int,
) -> None:
    """Show one page of orders, newest first."""
    _show(
        listing.get_orders_page(
            _load_shop(warehouse, data), customer, status, limit, offset
        ).orderBy("list_position")
    )


def show_orders(order_ids: list[int], warehouse: Warehouse, data: str | None) -> None:
    """Show the given orders and their line items, and fail if any id is not found."""
    requested_ids_df = create_literal_df(
        warehouse.spark, [{"order_id": str(order_id)} for order_id in order_ids]
    )
    orders = listing.look_up_orders(
        _load_shop(warehouse, data),
        requested_ids_df.selectExpr("try_cast(order_id AS bigint) AS order_id"),
    )
    _show(orders.drop("order_lines"))
    _show(orders.selectExpr("order_id", "inline(order_lines)"))
    _require_found("orders", order_ids, orders.filter("found").select("order_id"))


def forecast(warehouse: Warehouse, data: str | None, horizon: int) -> None:
    """Retrain the marketplace's revenue models and replace the stored forecasts."""
    forecasts.refresh_marketplace(warehouse, _load_shop(warehouse, data), horizon)
    _show(warehouse.read(layout.REVENUE_FORECASTS).orderBy("model", "horizon_d"))


def forecast_sellers(warehouse: Warehouse, data: str | None, horizon: int) -> None:
    """Replace the stored revenue forecast of every seller with enough history."""
    forecasts.refresh_sellers(warehouse, _load_shop(warehouse, data), horizon)


def train_returns(warehouse: Warehouse, data: str | None, split_date: date) -> None:
    """Train the return-risk models, save the better one and store its scores."""
    return_risk.train_and_score(warehouse, _load_shop(warehouse, data), split_date)


def train_churn(warehouse: Warehouse, data: str | None, cut_date: date) -> None:
    """Train the churn models and store every customer's scores."""
    churn.train_and_score(warehouse, _load_shop(warehouse, data), cut_date)


def ingest_documents(source: str, warehouse: Warehouse) -> None:
    """Register new files under a directory, then validate, chunk and embed them. PDFs stay pending text extraction."""
    library.register_uploads(warehouse, source)
    library.ingest(warehouse)
    _show(warehouse.read(layout.DOCUMENT_REGISTER).groupBy("status", "error").count())


def list_documents(document_ids: list[int], warehouse: Warehouse) -> None:
    """Show the latest registered documents, or those with the given ids, and fail if any id is not found."""
    documents = _show(library.listing(warehouse, document_ids).orderBy("list_position"))
    if document_ids:
        _require_found("documents", document_ids, documents.select("document_id"))


def delete_documents(document_ids: list[int], warehouse: Warehouse) -> None:
    """Delete the given documents and any already marked for deletion, including their content and chunks."""
    for folder in library.delete_marked(warehouse, document_ids):
        print(f"superseded, to be removed by retention: {folder}")


def ask_documents(question: str, warehouse: Warehouse) -> None:
    """Show excerpts from the stored documents that are relevant to a question, with citations."""
    searches = create_literal_df(
        warehouse.spark, [{"search_id": 1, "query_text": question}]
    )
    chunks = warehouse.read(layout.DOCUMENT_CHUNKS)
    registry = warehouse.read(layout.DOCUMENT_REGISTER)
    hits = search.search_by_text(searches, search.searchable_chunks(chunks, registry))
    result = answers.build_contexts(searches, hits, chunks, registry).first()
    print(result.context or result.refusal)
    for number, citation in enumerate(result.citations, 1):
        print(
            f"[{number}] document {citation.document_id}, chunk {citation.chunk_index}, score {citation.score}"
        )


def ask(question: str, warehouse: Warehouse, data: str | None) -> None:
    """Answer a business question from freshly computed metrics."""
    forecasts_df = (
        warehouse.read(layout.REVENUE_FORECASTS)
        if warehouse.has(layout.REVENUE_FORECASTS)
        else None
    )
    questions = create_literal_df(
        warehouse.spark, [{"question_id": 1, "question": question}]
    )
    result = answer(questions, _load_shop(warehouse, data), forecasts_df).first()
    print(result.answer, *(f"[{source}]" for source in result.sources))


def stream(
    job: str, source: str, warehouse: Warehouse, data: str | None, every: str | None
) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    if job in PURCHASE_STREAMS:
        stream_query = PURCHASE_STREAMS[job](
            warehouse, stream_table(warehouse.spark, source, "raw_purchases"), every
        )
    else:
        requests = stream_table(warehouse.spark, source, "order_requests")
        stream_query = REQUEST_STREAMS[job](
            warehouse, requests, _load_shop(warehouse, data), every
        )
    stream_query.awaitTermination()


def query(name: str, source: str, spark: SparkSession, output: str | None) -> None:
    """Run a named query on a dataset directory, and show its first rows or write the full result."""
    result = discover_queries()[name](spark, source)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def queries() -> None:
    """List the named queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name}: {function.__doc__}")


COMMANDS = (
    refresh,
    release,
    load_files,
    load_delivery,
    load_database,
    build_silver,
    check_feed,
    build_gold,
    expose_gold,
    seed_core,
    adopt_shop,
    accept,
    profile,
    apply_requests,
    list_orders,
    show_orders,
    forecast,
    forecast_sellers,
    train_returns,
    train_churn,
    ingest_documents,
    list_documents,
    delete_documents,
    ask_documents,
    ask,
    stream,
    query,
    queries,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"mandilake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a check fails or the input is missing or invalid."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    factories = {
        "spark": build_session,
        "warehouse": lambda: Warehouse(build_session(), options["namespace"]),
        "policy": lambda: replace(
            DEFAULT_POLICY, window_start=options["since"], window_end=options["until"]
        ),
        "expected": lambda: ExpectedFigures(
            *(options[f"expected_{field.name}"] for field in fields(FULL_HISTORY))
        ),
    }
    command = options["command"]
    try:
        command(
            *(
                factories[name]() if name in factories else options[name]
                for name in inspect.signature(command).parameters
            )
        )
    except (QualityError, FileNotFoundError, MissingTableError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mandilake", description="Marketplace analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = _argument_specs()
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            for flag, kwargs in arg_specs[parameter].items():
                subparser.add_argument(flag, **kwargs)
    return parser


def _argument_specs() -> dict[str, dict[str, dict]]:
    """Map each command parameter name to its argparse argument definitions."""

    def date_option(default: date, help_text: str) -> dict:
        return {
            "type": date.fromisoformat,
            "default": default,
            "help": f"{help_text} (default {default})",
        }

    return {
        "spark": {},
        "warehouse": {
            "--namespace": {
                "required": True,
                "help": "the folder or URI that holds the tables",
            }
        },
        "policy": {
            "--since": date_option(
                DEFAULT_POLICY.window_start, "first day of the reporting window"
            ),
            "--until": date_option(
                DEFAULT_POLICY.window_end, "last day of the reporting window"
            ),
        },
        "expected": {
            f"--expected-{f.name}": {"type": f.type, "default": f.default}
            for f in fields(FULL_HISTORY)
        },
        "expected_revenue": {
            "--expected-revenue": {
                "type": Decimal,
                "help": "the total that rule R8 expects",
            }
        },
        "incremental": {
            "--incremental": {
                "action": "store_true",
                "help": "merge new rows instead of rebuilding",
            }
        },
        "strict": {
            "--strict": {
                "action": "store_true",
                "help": "block Gold if any feed row breaks a rule",
            }
        },
        "source": {"source": {"help": "the file or folder to read"}},
        "data": {
            "--data": {
                "help": "a data set folder whose shop tables to use instead of the namespace's"
            }
        },
        "schema": {
            "schema": {"help": "the schema for the views, such as gold or main.gold"}
        },
        "url": {"url": {"help": "a JDBC URL"}},
        "table": {"table": {"help": "the purchase staging table"}},
        "customer": {"--customer": {}},
        "status": {"--status": {}},
        "limit": {"--limit": {"type": int, "default": 20}},
        "offset": {"--offset": {"type": int, "default": 0}},
        "horizon": {
            "--horizon": {"type": int, "default": HORIZON, "help": "days to forecast"}
        },
        "split_date": {
            "--split-date": date_option(SPLIT_DATE, "first day of the test orders")
        },
        "cut_date": {"--cut-date": date_option(CHURN_CUT, "last day of the history")},
        "document_ids": {"document_ids": {"type": int, "nargs": "*"}},
        "order_ids": {"order_ids": {"type": int, "nargs": "+"}},
        "question": {"question": {}},
        "job": {"job": {"choices": [*PURCHASE_STREAMS, *REQUEST_STREAMS]}},
        "every": {
            "--every": {
                "help": "keep running with this trigger interval, such as '1 minute'"
            }
        },
        "name": {
            "name": {
                "choices": sorted(discover_queries()),
                "metavar": "name",
                "help": "see the queries command",
            }
        },
        "output": {
            "--output": {"help": "a new folder to write the result to as Parquet"}
        },
    }


def _load_shop(warehouse: Warehouse, data: str | None) -> Shop:
    """Load the shop tables from ``data`` if given, otherwise from the core tables, falling back to Silver."""
    if data:
        return read_shop(warehouse.spark, data)
    return layout.read_entity_tables(
        warehouse,
        layout.CORE if warehouse.has(layout.CORE["orders"]) else layout.SILVER,
    )


def _require_found(
    entity_name: str, requested_ids: Sequence[int], found_ids_df: DataFrame
) -> None:
    if missing_ids := sorted(
        set(requested_ids) - {key for (key,) in found_ids_df.collect()}
    ):
        raise ValueError(f"{entity_name} not found: {missing_ids}")


def _show(df: DataFrame) -> DataFrame:
    df.show(MAX_DISPLAY_ROWS, truncate=80)
    return df
