"""A small synthetic test dataset with ties, boundary values, orphan records and malformed text."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

from tests import builders as b

STATUSES = [
    "IN TRANSIT",
    "IN TRANSIT",
    "DELIVERED",
    "DELAYED",
    "RETURNED",
    "returned",
    "LOST",
]
CITY_VALUES = [
    "Northport",
    "northport",
    "São Miguel",
    "Port",
    " Eastby",
    "𝔸ville",
    "ｚton",
]
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in "2024-03-30 2024-03-31 2025-09-30 2025-10-01 2025-12-31 2026-01-01".split()
]

# Deliberately corrupted feed values, by column.
DIRTY_VALUES_BY_COLUMN = {
    "user_id": [None, "", "  ", " U1 ", "u1", "\tU1"],
    "product_id": [None, " ", " P1"],
    "seller_id": [None, "", "s1"],
    "category": [None, "home", "Toys", " Home "],
    "subcategory": [None, 'say "hi", twice', "two\nlines", "back\\slash\\", "x" * 3000],
    "brand": [None, "NULL", "Žluť", "#hash"],
    "price": [
        None,
        "n/a",
        "NaN",
        "2e2",
        "+200.",
        "199.995",
        "0",
        "-200",
        "1,200",
        "123456789.00",
        "200\t",
        "1.2.3",
    ],
    "discount": [None, "25%", "24.995", "70", "70.01", "-1", "99.995", ".25E2"],
    "final_price": [None, "155.00", "155.01", "145.00", "144.99", "-0.01"],
    "rating": [None, "good", "-1", "2.95", "5.05", "9.96", "0"],
    "review_count": [None, "-3", "1.0", "2147483647", "2147483648", "+007", "٣"],
    "stock": [None, "0", "19", "20", "100", "101", "500", "501", "-1", "8e1"],
    "seller_rating": [None, "5.1", " 3 "],
    "purchase_date": [
        None,
        "2025-02-29",
        "2025-6-15",
        "2025-06-15 10:00",
        "2026-03-31",
        "2026-04-01",
        " 2025-06-15 ",
    ],
    "shipping_time_days": [None, "0", "6", "7", "32768", "3-5"],
    "location": [None, "", "Northport\xa0"],
    "device": [None, "web", "Watch"],
    "payment_method": [None, "Barter"],
    "is_returned": [None, " TRUE ", "yes", "true"],
    "delivery_status": [None, " in transit ", "Lost", "Delivered\t"],
}

QUESTIONS = [
    *(
        "",
        " \t\xa0",
        "hello",
        "HELP",
        "what can you do",
        "revenue by category",
        "total sales?",
        "AOV",
        "basket size",
    ),
    *(
        "order 1",
        "order\xa0#0002 and order 3",
        "order # 4",
        "reorder 5 lamps",
        "order " + "9" * 20,
        "order 119",
    ),
    *(
        "top 3 sellers",
        "top0 sellers",
        "TOP 99999999999999999999 sellers",
        "laptop 5 sellers",
        "étop 5 sellers",
    ),
    *(
        "top 20 customers",
        "worst seller",
        "predict sales",
        "is stock low",
        "is it in stock",
        "discounts",
        "return %",
    ),
    *(
        "returns",
        "delays",
        "delays in SÃO MIGUEL",
        "delays in northport or 𝔸ville",
        "cities",
        "the Port region",
        "dq",
    ),
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "raw_purchases": _build_purchases(rng),
        **_build_shop_tables(rng),
        "order_requests": _build_order_requests(rng),
        **_build_document_tables(rng),
        "questions": [
            {"question_id": i, "asked_at": b.BASE_REQUEST_TIME, "question": text}
            for i, text in enumerate(QUESTIONS)
        ],
    }


def _build_purchases(rng: random.Random) -> list[dict]:
    def make_random_purchase() -> dict:
        day = rng.choice(BOUNDARY_DATES)
        price = rng.choice([200, 5000, 12000])
        discount = rng.choice([0, 10, 25])
        return b.purchase(
            user_id=f"U{rng.randrange(12)}",
            product_id=f"P{rng.randrange(9)}",
            seller_id=f"S{rng.randrange(9)}",
            brand=rng.choice(["Glimmo", "glimmo", None]),
            price=str(price),
            discount=str(discount),
            final_price=str(
                price * (100 - discount) / 100 + rng.choice([0, 0.01, 0.02])
            ),
            rating=rng.choice(["2.9", "3", "4.5", None]),
            review_count=str(rng.randrange(40)),
            stock=str(rng.randrange(4)),
            seller_rating=rng.choice(["3.5", "4", None]),
            purchase_date=day.isoformat(),
            shipping_time_days=rng.choice("136"),
            location=rng.choice([*CITY_VALUES, None]),
            device=rng.choice(["Web", "Tablet"]),
            delivery_status=rng.choice(STATUSES).title(),
            landed_on=day + timedelta(rng.choice([0, 0, 1, 30, 31, 95])),
        )

    rows = [make_random_purchase() for _ in range(200)]
    rows += [
        b.purchase(**{name: value})
        for name, values in DIRTY_VALUES_BY_COLUMN.items()
        for value in values
    ]
    rows += [
        b.purchase(user_id="U99", location=None),
        b.purchase(**dict.fromkeys(DIRTY_VALUES_BY_COLUMN)),
    ]
    return rows + rows[::9]


def _build_shop_tables(rng: random.Random) -> dict[str, list[dict]]:
    orders = [
        b.order(
            order_id,
            customer_id=f"U{rng.randrange(14)}",
            order_date=rng.choice(
                [*BOUNDARY_DATES, *[date(2024, 6, 1) + timedelta(5 * order_id)] * 20]
            ),
            ship_to_city=rng.choice(CITY_VALUES),
            payment_method=(
                rng.choice(["UPI", "upi", "Debit Card"])
                if order_id < 110
                else "Voucher"
            ),
            delivery_status=rng.choice(STATUSES),
        )
        for order_id in range(1, 120)
    ]
    order_items = [
        b.line(
            1000 - n,
            rng.randrange(116),
            product_id=f"P{rng.randrange(13)}",
            seller_id=f"S{rng.choice([1, 1, 1, rng.randrange(12)])}",
            quantity=rng.choice([0, 1, 1, 3]),
            unit_price=Decimal(rng.choice(["200", "200", "0.10", "-1", "-3"])),
            discount_pct=Decimal(
                rng.choice(["-1", "9.99", "10", "25", "30", "50", "70", "70.01"])
            ),
            final_price=Decimal(rng.choice(["0", "150", "150", "155.01", "-2"])),
            seller_rating_at_sale=Decimal(rng.choice(["3.4", "3.5", "3.6"])),
        )
        for n in range(330)
    ]
    categories = ["Home", "Sports", "home", "Toys"]
    return {
        "shop_customers": [b.customer(f"U{n}") for n in range(1, 16)],
        "shop_sellers": [b.seller(f"S{n}") for n in range(1, 10)],
        "shop_products": [
            b.make_product(f"P{n}", category=categories[n % 4], brand=f"B{n % 5}")
            for n in range(1, 13)
        ],
        "shop_inventory": [
            b.make_inventory_snapshot(f"P{n}", rng.choice([0, 7, 19, 20]), day)
            for n in range(11)
            for day in rng.sample(BOUNDARY_DATES, 2)
        ],
        "shop_orders": orders,
        "shop_order_items": order_items,
    }


def _build_order_requests(rng: random.Random) -> list[dict]:
    def make_random_lines() -> list[dict]:
        return [
            b.wanted(f"P{rng.randrange(1, 13)}", rng.choice([None, 1, 2, 9]))
            for _ in range(rng.randint(1, 3))
        ]

    header_overrides = [
        *(
            {name: None}
            for name in (
                "customer_id",
                "ship_to_city",
                "device",
                "shipping_time_days",
                "order_lines",
            )
        ),
        *(
            {"ship_to_city": ""},
            {"customer_id": ""},
            {"payment_method": " UPI"},
            {"shipping_time_days": 70_000},
        ),
        *(
            {"order_lines": []},
            {"order_date": b.DEFAULT_DATE},
            {"customer_id": "U0", "order_lines": [b.wanted("P0")]},
        ),
    ]
    edge_case_lines = [
        *(
            None,
            b.wanted(None),
            b.wanted("P0"),
            b.wanted(quantity=0),
            b.wanted(quantity=2_000_000_000),
        ),
        *(
            b.wanted(seller_id="S0"),
            b.wanted(unit_price=None),
            b.wanted(unit_price=Decimal(0)),
        ),
        b.wanted(discount_pct=None),
        *(
            b.wanted(unit_price=Decimal("0.05"), discount_pct=Decimal(pct))
            for pct in ("10", "70", "70.01", "-1")
        ),
    ]
    rows = [
        b.make_create_request(i, *make_random_lines(), minute=rng.randrange(4) * 900)
        for i in range(60)
    ]
    rows += [
        b.make_create_request(i, b.wanted(), **overrides)
        for i, overrides in enumerate(header_overrides, 100)
    ]
    rows += [
        b.make_create_request(i, b.wanted("P2"), line)
        for i, line in enumerate(edge_case_lines, 200)
    ]
    rows += [
        b.make_status_request(
            i,
            rng.choice([None, 0, *range(1, 25)]),
            rng.choice([None, *STATUSES]),
            rng.randrange(4),
        )
        for i in range(300, 450)
    ]
    return rows + rows[::7]


def _build_document_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_text(word_count: int) -> bytes:
        return " ".join(f"w{n}" for n in range(word_count)).encode()

    def make_vector(dimensions: int = 4) -> list[float]:
        return [rng.randint(-2, 2) / 4 for _ in range(dimensions)]

    bom = b"\xef\xbb\xbf"
    filenames = [
        None,
        "",
        "a.txt\n",
        *"a .txt ..md .a.TXT a.txt.bak a.b.Markdown a. x.csv/y x/.md a.PDF".split(),
    ]
    unicode_spaces = "a\xa0b\x1cc\N{ZERO WIDTH SPACE}d\x85e".encode()
    contents = [
        None,
        b"",
        b" \n",
        bom,
        bom * 2,
        bom + b"a",
        b"\xff",
        b"\xed\xa0\x80",
        unicode_spaces,
    ]
    uploads = [b.upload(i, filename=name) for i, name in enumerate(filenames)]
    uploads += [
        b.upload(i, content=data)
        for i, data in enumerate([*contents, *map(make_text, (320, 321, 1000))], 20)
    ]
    uploads += [
        b.upload(50, "ready.md", None, status="ready"),
        b.upload(51, None, None, status="ready", delete_requested=True),
        b.upload(52, "failed.md", None, status="failed"),
        b.upload(53, "empty.pdf", None, delete_requested=True),
    ]
    vectors = [
        None,
        [],
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [math.inf, 0.0, 0.0, 0.0],
        make_vector(3),
        make_vector(3),
    ]
    vectors += [make_vector() for _ in range(30)]
    query_texts = [
        "what",
        "what",
        "what",
        "what",
        "what",
        "what",
        "",
        "\xa0\n",
        *["what"] * 6,
    ]
    return {
        "attachments": uploads,
        "attachment_chunks": [
            b.make_chunk(100 - i, [50, 51, 50, 52, 99][i % 5], vector, i, f"text {i}")
            for i, vector in enumerate(vectors)
        ],
        "doc_searches": [
            {"search_id": i, "query_text": query_text, "embedding": vectors[i]}
            for i, query_text in enumerate(query_texts)
        ],
    }
