"""Run CLI commands as a scheduler would and check their exit codes and output tables."""

import pytest

from mandilake.cli import main
from mandilake.sources import layout
from tests import builders as b


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--namespace", warehouse.root])


def test_seed_acceptance_and_order_commands(spark, warehouse, run, tmp_path, caplog):
    assert run("seed-core", tmp_path / "absent.csv") == 1
    seed_dir = b.write_landing_file(
        spark,
        tmp_path / "seed",
        b.purchase(),
        b.purchase(),
        b.purchase(rating="7", brand=None),
    )
    assert run("seed-core", seed_dir) == 0
    assert warehouse.read(layout.SEED_REJECTED).first().reasons == [
        "invalid_brand",
        "invalid_rating",
    ]

    expected_totals = {
        "purchases": 3,
        "orders": 2,
        "customers": 1,
        "sellers": 1,
        "products": 1,
        "revenue": 1300,
    }
    acceptance_args = [
        f"--expected-{name}={value}" for name, value in expected_totals.items()
    ]
    assert run("accept", *acceptance_args) == 0
    assert run("accept", *acceptance_args[:-2]) == 1
    assert "acceptance failed: revenue, shop_products" in caplog.text

    b.table(
        spark, "order_requests", [b.make_create_request(1, b.wanted())]
    ).write.parquet(str(tmp_path / "requests"))
    assert run("apply-requests", tmp_path / "requests") == 0
    assert sorted(
        row.order_id for row in warehouse.read(layout.CORE["orders"]).collect()
    ) == [1, 2, 3]
    assert run("forecast", "--horizon", 7) == 1
    assert run("list-orders", "--limit", 101) == 1
    assert run("show-orders", 1, 3) == 0
    assert run("show-orders", 3, 4) == 1 and "orders not found: [4]" in caplog.text


def test_quality_gate_failure_stops_release_before_gold(
    spark, warehouse, run, tmp_path, caplog
):
    landing_dir = b.write_landing_file(
        spark, tmp_path / "landing", b.purchase(), b.purchase(device="Watch")
    )
    assert run("release", landing_dir, "--expected-revenue", 5000) == 1
    assert "the quality gate failed: R8" in caplog.text and not warehouse.has(
        layout.FACT_SALES
    )
    assert run("refresh", landing_dir, "--incremental", "--strict") == 1
    assert "the quality gate failed: R5" in caplog.text and not warehouse.has(
        layout.FACT_SALES
    )
    assert run("check-feed", "--expected-revenue", 300, "--until", "2025-01-01") == 1
    assert "the quality gate failed: R5, R7" in caplog.text


def test_layers_build_separately_and_gold_is_queryable_by_name(
    spark, run, tmp_path, empty_data
):
    assert run("build-silver") == 1
    assert (
        run("build-gold", "--data", empty_data)
        == run("expose-gold", "spark_catalog.marts")
        == 0
    )
    assert spark.table("marts.fact_sales").isEmpty()

    assert (
        run(
            "load-files",
            b.write_landing_file(spark, tmp_path / "landing", b.purchase()),
        )
        == 0
    )
    assert (
        run(
            "load-delivery",
            b.write_landing_file(spark, tmp_path / "delivery", b.purchase()),
        )
        == 0
    )
    assert run("build-silver") == run("build-gold") == run("expose-gold", "marts") == 0
    monthly_revenue_df = spark.sql(
        "SELECT order_month, sum(final_price) FROM marts.fact_sales GROUP BY order_month"
    )
    assert monthly_revenue_df.collect() == [(b.DEFAULT_DATE.replace(day=1), 300)]


def test_ingests_lists_and_queries_documents_from_directory(
    warehouse, run, tmp_path, capsys
):
    # Synthetic business documents.
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "returns policy.md").write_text(
        "Returns are free within thirty days."
    )
    assert run("ingest-documents", upload_dir) == 0
    (upload_dir / "couriers.txt").write_text("Parcels leave the depot at noon.")
    assert run("ingest-documents", upload_dir) == 0
    assert sorted(
        row.document_id for row in warehouse.read(layout.DOCUMENT_CHUNKS).collect()
    ) == [1, 2]

    assert (
        run("list-documents") == run("list-documents", 2) == 0
        and run("list-documents", 2, 3) == 1
    )
    assert "returns policy.md" in capsys.readouterr().out
    assert run("ask-documents", "When do parcels leave?") == 0
    assert "at noon" in capsys.readouterr().out


def test_named_query_writes_full_result(spark, small_data, tmp_path):
    assert (
        main(
            ["query", "discount_bands", small_data, "--output", str(tmp_path / "bands")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "bands")).count() == 4
