"""Sequential reference implementation of order intake, used to verify the distributed jobs."""

from collections import Counter, defaultdict
from itertools import groupby

from mandilake.sql_specs import prepend_dependencies, load_statement
from tests.comparison import run_sql

QUEUED_LINES_SQL = """
-- uses: order_line_pricing, requested_lines
SELECT request_id, priced.product_id, priced.quantity, final_price
FROM order_line_pricing AS priced JOIN requested_lines USING (request_id, line_no)
ORDER BY received_at, request_id, line_no
"""


def opening_stock(data_dir: str) -> Counter:
    return Counter(
        {
            product: stock
            for product, stock, _ in run_sql(
                load_statement("latest_snapshots"), data_dir
            )[1]
        }
    )


def simulate_order_intake(data_dir: str) -> tuple[list[tuple], Counter]:
    """Return each create request's outcome and total, along with the remaining stock."""
    stock = opening_stock(data_dir)
    validation_results = run_sql(load_statement("order_request_validation"), data_dir)[
        1
    ]
    outcomes = [
        (request_id, reason, None)
        for request_id, is_valid, reason in validation_results
        if not is_valid
    ]
    for request_id, lines in groupby(
        run_sql(prepend_dependencies(QUEUED_LINES_SQL), data_dir)[1],
        key=lambda line: line[0],
    ):
        requested_quantities, total = Counter(), 0
        for _, product, quantity, price in lines:
            requested_quantities[product] += quantity
            total += price
        if all(
            stock[product] >= quantity
            for product, quantity in requested_quantities.items()
        ):
            stock.subtract(requested_quantities)
            outcomes.append((request_id, "accepted", total))
        else:
            outcomes.append((request_id, "insufficient_stock", None))
    return outcomes, stock


def stock_levels(data_dir: str) -> list[tuple]:
    """Return stock metrics for each requested product, allocating per line rather than per request."""
    initial_stock = opening_stock(data_dir)
    fulfilled_flags = defaultdict(list)
    stock = initial_stock.copy()
    for _, product, quantity, _ in run_sql(
        prepend_dependencies(QUEUED_LINES_SQL), data_dir
    )[1]:
        fulfilled_flags[product].append(stock[product] >= quantity)
        stock[product] -= quantity * fulfilled_flags[product][-1]
    return [
        (
            p,
            initial_stock[p],
            flags.count(True),
            flags.count(False),
            stock[p],
            stock[p] < 20,
        )
        for p, flags in fulfilled_flags.items()
    ]
