"""Marketplace domain constants and the business rules that jobs take as parameters."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Delivery statuses. An order starts in transit and may transition once, to one of the final statuses.
IN_TRANSIT = "IN TRANSIT"
DELIVERED = "DELIVERED"
DELAYED = "DELAYED"
RETURNED = "RETURNED"
FINAL_STATUSES = (DELIVERED, DELAYED, RETURNED)
STATUSES = (IN_TRANSIT, *FINAL_STATUSES)


@dataclass(frozen=True)
class Policy:
    """Allowed values and thresholds for the business rules. Ranges are inclusive; amounts are in rupees."""

    payment_methods: tuple[str, ...] = (
        "UPI",
        "Credit Card",
        "Debit Card",
        "Cash on Delivery",
    )
    devices: tuple[str, ...] = ("Mobile App", "Web", "Tablet")
    categories: tuple[str, ...] = (
        "Electronics",
        "Home",
        "Sports",
        "Beauty",
        "Clothing",
    )

    window_start: date = date(2024, 3, 31)
    window_end: date = date(2026, 3, 31)
    max_discount_pct: int = 70
    max_stock: int = 500
    max_rating: int = 5
    max_shipping_days: int = 6

    money_tolerance: Decimal = Decimal("5.00")
    revenue_tolerance: Decimal = Decimal("1000.00")
    unit_cost_factor: Decimal = Decimal("0.65")
    discount_band_edges: tuple[int, ...] = (0, 10, 30, 50, 70)
    critical_stock: int = 20

    low_seller_rating: float = 3.5
    high_delayed_rate: float = 0.6
    high_return_rate: float = 0.2


@dataclass(frozen=True)
class ExpectedFigures:
    """Expected row counts and revenue for a full load of the purchase history."""

    purchases: int = 1_000_000
    orders: int = 1_000_000
    customers: int = 603_815
    sellers: int = 9_000
    products: int = 89_999
    revenue: Decimal = Decimal("9938876985")


DEFAULT_POLICY = Policy()
FULL_HISTORY = ExpectedFigures()


def require_between(name: str, value: int, low: int, high: int) -> None:
    """Raise ``ValueError`` if a parameter is out of range, to fail fast before any Spark job starts."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be from {low} to {high}, got {value}")
