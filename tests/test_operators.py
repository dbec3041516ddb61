"""Compare the distributed operators with plain Python references, using hot keys and many partitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from mandilake.operators import ordering
from mandilake.operators.allocation import allocate_stock
from mandilake.operators.mentions import with_first_mention
from mandilake.operators.nearest import find_nearest_neighbors
from mandilake.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def test_row_numbers_are_contiguous_and_duplicate_keys_spread_across_partitions(spark):
    df = spark.range(9000, numPartitions=30).select(
        when(col("id") % 3 == 0, col("id")).alias("value")
    )
    numbered_df = ordering.with_row_number(df, ["value"], "number", first=5)
    assert sorted(numbered_df.collect()) == list(
        enumerate([None] * 6000 + list(range(0, 9000, 3)), 5)
    )

    slice_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 2000


def test_row_numbers_are_unique_without_sort_keys(spark):
    numbered_df = ordering.with_row_number(
        spark.range(100, numPartitions=7), [], "number"
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 101))


def test_row_number_can_order_by_dropped_column(spark):
    df = spark.range(100, numPartitions=7).withColumn("place", 100 - col("id"))
    numbered_df = ordering.with_row_number(df, ["place"], "number", drop=["place"])
    assert sorted(numbered_df.collect()) == [
        (number, 100 - number) for number in range(1, 101)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        {
            "group": rng.choice(["hot"] * 5 + ["a", None]),
            "turn": i,
            "amount": rng.randrange(9),
        }
        for i in range(900)
    ]
    totals, expected = Counter(), []
    for row in reversed(rows):
        totals[row["group"]] += row["amount"]
        expected.append((*row.values(), totals[row["group"]]))
    result_df = ordering.with_running_totals(
        create_literal_df(spark, rows), [desc("turn")], {"sum": "amount"}, ["group"]
    )
    assert_same_rows(result_df.collect(), expected)


def test_rank_top_n_above_merge_limit(spark):
    limit = ordering.MAX_MERGED_ROWS + 1
    ranked_df = ordering.rank_top_n(spark.range(2 * limit), [desc("id")], limit, "rank")
    assert sorted(ranked_df.collect()) == [
        (value, 2 * limit - value) for value in range(limit, 2 * limit)
    ]


def allocate_stock_sequentially(claims, stock):
    requests = defaultdict(Counter)
    remaining = Counter(stock)
    allocations = []
    for seq, product, quantity in claims:
        requests[seq][product] += quantity
    for seq, requested in sorted(requests.items()):
        if all(
            remaining[product] >= quantity for product, quantity in requested.items()
        ):
            remaining.subtract(requested)
            allocations += [
                (seq, product, quantity, remaining[product])
                for product, quantity in requested.items()
            ]
    return allocations


def contended_claims():
    rng = random.Random(3)
    products = ["hot"] * 6 + [f"p{i}" for i in range(12)]
    claims = [
        (seq, rng.choice(products), rng.randint(1, 6))
        for seq in range(200)
        for _ in range(rng.randint(1, 3))
    ]
    return claims, {
        "hot": 60,
        "p0": -1,
        **{f"p{i}": rng.randrange(40) for i in range(1, 11)},
    }


def chained_claims():
    claims = [(seq, f"p{seq + offset}", 1) for seq in range(40) for offset in (0, 1)]
    return claims, {f"p{i}": 1 for i in range(41)}


def many_small_shops():
    """Interleave hundreds of small, independent request queues to cover most contention patterns."""
    rng = random.Random(9)
    claims = [
        (position * 300 + shop, f"{shop}/{product}", rng.randint(1, 4))
        for shop in range(300)
        for position in range(10)
        for product in rng.choices(range(4), k=rng.randint(1, 3))
    ]
    return claims, {
        f"{shop}/{product}": rng.randrange(12)
        for shop in range(300)
        for product in range(4)
    }


@pytest.mark.parametrize("case", [contended_claims, chained_claims, many_small_shops])
def test_allocation_matches_sequential_reference(spark, case):
    claims, stock = case()
    allocations_df = allocate_stock(
        create_literal_df(
            spark,
            [dict(zip(("turn", "product_id", "quantity"), claim)) for claim in claims],
        ),
        create_literal_df(
            spark,
            [
                {"product_id": product, "stock": quantity}
                for product, quantity in stock.items()
            ],
        ),
        ["turn"],
        replayed_requests=15,
    )
    assert_same_rows(
        allocations_df.collect(), allocate_stock_sequentially(claims, stock)
    )


@pytest.mark.parametrize("block_rows", [100, 7], ids=["broadcast", "blocks"])
def test_nearest_neighbors_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    items = [
        rng.normal(size=rng.choice([33, 5])).astype(np.float32).tolist()
        for _ in range(60)
    ]
    items += [items[0]] * 30
    queries = [*items[:15], [1.0]]

    def build_embedding_df(id_col, vectors):
        rows = [{id_col: i, "embedding": vector} for i, vector in enumerate(vectors)]
        return create_literal_df(
            spark, rows, f"{id_col} bigint, embedding array<float>"
        )

    expected = []
    for query_id, query in enumerate(queries):
        scores = [
            (-sum(np.multiply(query, v).tolist()), item_id)
            for item_id, v in enumerate(items)
            if len(v) == len(query)
        ]
        expected += [
            (query_id, item_id, -score, rank)
            for rank, (score, item_id) in enumerate(sorted(scores)[:4], 1)
        ]
    neighbors_df = find_nearest_neighbors(
        build_embedding_df("probe", queries),
        build_embedding_df("item", items),
        "probe",
        ["item"],
        4,
        block_rows,
    )
    assert_same_rows(neighbors_df.collect(), expected)


@pytest.mark.parametrize("max_inlined", [10, 1], ids=["inlined", "joined"])
def test_first_mention_orders_by_priority_then_name(spark, max_inlined):
    priorities = {"Port": 3, "Northport": 2, "Northpole": 1, "Eastby": 2, "São": 4}
    expected = {
        "to NORTHPORT\n": "Northport",
        "northport or eastby": "Eastby",
        "a report": "Port",
        "🙂SÃO": "São",
        "northpo": None,
        "": None,
    }
    cities_df = create_literal_df(
        spark, [{"city": city, "rank": rank} for city, rank in priorities.items()]
    )
    texts_df = create_literal_df(
        spark, [{"id": i, "text": text} for i, text in enumerate(expected)]
    )
    result_df = with_first_mention(
        texts_df, "id", col("text"), cities_df, "city", col("rank"), max_inlined
    )
    assert dict(result_df.select("text", "city").collect()) == expected
