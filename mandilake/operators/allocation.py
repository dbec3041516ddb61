"""First come, first served allocation of stock to requests, all or nothing per request.

The result is identical to processing the requests sequentially: a request is granted if the stock left by earlier
grants covers every product it claims, and otherwise gets nothing. The algorithm repeats two steps.

1. Resolve in parallel every request whose outcome is guaranteed. A request is granted if stock suffices even when all
   earlier pending requests are granted, and dropped if it is insufficient even when none are. This needs only running
   totals, which stay distributed for a hot product, and resolves all products that do not sell out in one pass.
2. Partition the pending requests into groups that share no product. A bounded number of each group's earliest
   requests are replayed in order, one task per group. This resolves chains in which each request depends on the last.

Stock may be deducted for a request while earlier ones are pending, because step 1 grants it only if it leaves enough
for all of them.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mandilake.operators.components import find_roots, with_root
from mandilake.operators.ordering import with_running_totals
from mandilake.operators.reshape import prepare_for_skew_join, union_by_name
from mandilake.sources.scratch import materialize

MAX_REPLAYED_REQUESTS = 10_000


def allocate_stock(
    claims: DataFrame,
    stock: DataFrame,
    request_key: Sequence[str],
    replayed_requests: int = MAX_REPLAYED_REQUESTS,
) -> DataFrame:
    """Return one row per granted request and product, with the allocated ``quantity`` and the ``remaining`` stock.

    ``claims`` has ``product_id``, a positive ``quantity`` and the non-null ``request_key`` columns, which both
    identify and order the requests. ``stock`` has ``product_id`` and ``stock``; unlisted products have zero stock.
    """
    totals = claims.groupBy(*request_key, "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    with_stock = totals.join(
        prepare_for_skew_join(stock.select("product_id", "stock")), "product_id", "left"
    )
    pending = _filter_feasible_requests(
        with_stock.withColumn("available", zeroifnull("stock").cast("bigint")),
        request_key,
    )
    grants = []
    while True:
        decisions = _grant_guaranteed_requests(pending, request_key)
        grants.append(decisions.filter("granted"))
        pending = materialize(_get_pending_requests(decisions, request_key))
        if not (pending_count := pending.count()):
            break
        if pending_count <= replayed_requests:
            # With so few claims left, replaying them in a single task is faster than computing their groups.
            single_group = _group_claims_by_request(
                pending.withColumn("group", lit(0)), request_key
            )
            grants.append(
                _replay_requests(pending, single_group, request_key).filter("granted")
            )
            break
        queues = with_running_totals(
            _group_claims_by_request(
                _with_product_groups(pending, request_key), request_key
            ),
            request_key,
            {"place": lit(1)},
            ["group"],
        )
        decisions = materialize(
            _replay_requests(
                pending, queues.filter(col("place") <= replayed_requests), request_key
            )
        )
        grants.append(decisions.filter("granted"))
        pending = materialize(_get_pending_requests(decisions, request_key))
        if pending.isEmpty():
            break

    granted = with_running_totals(
        union_by_name(grants), request_key, {"taken": "quantity"}, ["product_id"]
    )
    return granted.select(
        *request_key,
        "product_id",
        "quantity",
        (col("stock") - col("taken")).alias("remaining"),
    )


def _filter_feasible_requests(
    claims: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Drop requests that exceed the available stock of any product."""
    is_feasible = every(col("quantity") <= col("available")).over(
        Window.partitionBy(*request_key)
    )
    return claims.withColumn("fits", is_feasible).filter("fits").drop("fits")


def _grant_guaranteed_requests(
    pending: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Set ``granted`` to true for requests that can be filled even if all earlier ones are, and to null otherwise."""
    with_demand = with_running_totals(
        pending, request_key, {"demand": "quantity"}, ["product_id"]
    )
    is_guaranteed = every(col("demand") <= col("available")).over(
        Window.partitionBy(*request_key)
    )
    return materialize(
        with_demand.withColumn("granted", when(is_guaranteed, True)).drop("demand")
    )


def _with_product_groups(claims: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Add a ``group`` column identifying each connected component of products linked by shared requests."""
    claims = claims.withColumn("node", xxhash64("product_id"))
    links = claims.select(
        col("node").alias("a"),
        F.min("node").over(Window.partitionBy(*request_key)).alias("b"),
    )
    return with_root(claims, find_roots(links), name="group")


def _group_claims_by_request(
    claims: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    claim_list = collect_list(struct("product_id", "quantity", "available"))
    return claims.groupBy("group", *request_key).agg(claim_list.alias("claims"))


def _replay_requests(
    pending: DataFrame, requests: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Set ``granted`` by processing ``requests`` sequentially within each group. Other pending claims get null."""
    request_key = list(request_key)

    def replay_group(queue: pa.Table) -> pa.Table:
        queue = queue.sort_by([(name, "ascending") for name in request_key])
        remaining: dict[str, int] = {}
        granted = []
        for claims in queue["claims"].to_pylist():
            updated = {
                c["product_id"]: remaining.get(c["product_id"], c["available"])
                - c["quantity"]
                for c in claims
            }
            granted.append(min(updated.values()) >= 0)
            if granted[-1]:
                remaining |= updated
        return queue.select(request_key).append_column("granted", pa.array(granted))

    schema = pending.select(*request_key, lit(True).alias("granted")).schema
    return pending.join(
        requests.groupBy("group").applyInArrow(replay_group, schema),
        request_key,
        "left",
    )


def _get_pending_requests(
    decisions: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Return the undecided requests that are still feasible after deducting the stock of the granted ones."""
    allocated = (
        decisions.filter("granted")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("taken"))
    )
    undecided = decisions.filter(col("granted").isNull()).join(
        prepare_for_skew_join(allocated), "product_id", "left"
    )
    deducted = undecided.withColumn("available", col("available") - zeroifnull("taken"))
    return _filter_feasible_requests(deducted.drop("taken", "granted"), request_key)
