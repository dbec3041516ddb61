"""Check that selecting the latest seller and inventory records matches a pairwise comparison and avoids a sort."""

from datetime import date
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest

from mandilake.lakehouse.entities import INVENTORY, SELLERS
from mandilake.operators.latest import Lowest, latest_per_key

# Each list is ordered from lowest to highest precedence.
BOUNDARY_DATES = [None, date.min, date(1970, 1, 1), date.max]
BOUNDARY_RATINGS = [None, *map(Decimal, ["-9.9", "0.0", "9.9"])]
BOUNDARY_STOCK_LEVELS = [None, 2**31 - 1, 0, -(2**31)]


@pytest.mark.parametrize(
    ("schema", "criteria", "values"),
    [
        (
            "day date, landed date, rating decimal(2,1)",
            ["day", "landed", "rating"],
            [BOUNDARY_DATES, BOUNDARY_DATES, BOUNDARY_RATINGS],
        ),
        (
            "landed date, stock int",
            ["landed", Lowest("stock")],
            [BOUNDARY_DATES, BOUNDARY_STOCK_LEVELS],
        ),
        (
            "stock int, other int",
            [Lowest("stock"), "other"],
            [BOUNDARY_STOCK_LEVELS[:3], [None, -1, 5]],
        ),
    ],
)
def test_latest_per_key_returns_later_row_of_each_pair_unchanged(
    spark, schema, criteria, values
):
    pairs = {
        i or None: pair
        for i, pair in enumerate(combinations_with_replacement(product(*values), 2))
    }
    df = spark.createDataFrame(
        [(key, *row) for key, pair in pairs.items() for row in pair],
        f"key int, {schema}",
    )
    latest_df = latest_per_key(df, ["key"], criteria)
    assert latest_df.dtypes == df.dtypes
    assert {row.key: row[1:] for row in latest_df.collect()} == {
        key: later_row for key, (_, later_row) in pairs.items()
    }


@pytest.mark.parametrize("entity", [SELLERS, INVENTORY])
def test_latest_record_physical_plan_has_no_sort(spark, entity):
    schema = (
        "seller_id string, product_id string, seller_rating decimal(2,1), stock int"
    )
    row = ("S1", "P1", Decimal("4.5"), 3, date(2025, 1, 1), date(2025, 1, 2))
    latest_df = entity.latest(
        spark.createDataFrame([row], f"{schema}, purchase_date date, landed_on date")
    )
    assert "Sort" not in latest_df._jdf.queryExecution().executedPlan().toString()
