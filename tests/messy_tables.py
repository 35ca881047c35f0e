"""Small random tables with frequent nulls, ties, duplicates, orphan keys and window boundary values.

All names, addresses and malformed strings are synthetic test data.
"""

import random
from datetime import datetime, timedelta

RUN_TIMESTAMP = datetime(2024, 7, 1)
STATES = ["WA", "WA", "OR", "wa", ""]
CATEGORIES = ["Flower", "Flower", "Edible", "Oil", "Seeds", "flower"]
BRANDS = [
    "Acme",
    "acme ",
    "Émile",
    "ÉMILE",
    "Birch",
    "Cedar",
    "Dune",
    "House Brand",
    "house brand",
    "",
    "  ",
]
TEXTS = [
    "Blue Haze 1g",
    " blue haze ",
    'Say "hi", ok',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf\r",
    "NULL",
    "N/A",
    "",
    "🌿é",
]
UNITS = [
    "1g",
    " 1.00 G",
    "1000mg",
    "3.5g",
    "3500 mg",
    "1 ml",
    "1ct",
    "1/8 oz",
    "each",
    "1g\n",
    "1.g",
    "0.0000001g",
    "",
]
USER_IDENTIFIERS = [
    "AutoLinker v2",
    "the-AUTOLINKER",
    "ann@Internal.Example",
    "bo@shop.example",
    "cy@internalXexample",
    "",
]
# Days before the run date: most fall on or next to a window boundary.
DAYS_BACK = [
    -1,
    0,
    1,
    1,
    2,
    3,
    5,
    6,
    7,
    7,
    8,
    9,
    11,
    13,
    14,
    15,
    21,
    29,
    30,
    31,
    36,
    50,
    63,
]
TIMES_OF_DAY = [
    timedelta(minutes=minutes) for minutes in (0, 0, 300, 330, 360, 375, 720)
]
TIMESTAMP_JITTER = [timedelta(microseconds=offset) for offset in (0, 0, 0, 0, 1, -1)]


def generate_messy_rows(seed):
    """Generate rows for all twelve tables. Only unique key constraints and load timestamps are guaranteed."""
    rng = random.Random(seed)

    def pick(options, null_rate=0.07):
        return None if rng.random() < null_rate else rng.choice(options)

    def random_timestamp(null_rate=0.05):
        if rng.random() < null_rate:
            return None
        if rng.random() < 0.04:
            # Around the daylight saving time gap in the test session's time zone.
            return datetime(2024, 3, 10, 1, 45) + timedelta(
                minutes=rng.choice([0, 30, 45, 90])
            )
        return (
            RUN_TIMESTAMP
            - timedelta(rng.choice(DAYS_BACK))
            + rng.choice(TIMES_OF_DAY)
            + rng.choice(TIMESTAMP_JITTER)
        )

    def random_load_time(event_time):
        delay = timedelta(hours=rng.choice([-24, 0, 5, 29, 48, 53, 197, 500]))
        return (event_time or RUN_TIMESTAMP) + delay + rng.choice(TIMESTAMP_JITTER)

    def add_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_receipt_line():
        sold_at = random_timestamp()
        return {
            "state": pick(STATES),
            "store_id": pick([*range(1, 13), *[1, 2, 3] * 6]),
            "company_id": pick([1, 1, 1, 2, 9]),
            "insights_product_key": pick(range(1, 45)),
            "customer_key": pick(range(1, 24), null_rate=0.2),
            "receipt_id": pick(range(14)),
            "base_price": pick([10, 10, 20, 12.34, 0, -10]),
            "discount": pick([0, 0, 0.0001, 10, 30]),
            "is_delivery": pick([0, 0, 0, 0, 0, 1, 2]),
            "exclude_from_insights": pick([0, 0, 0, 0, 1, 2]),
            "transaction_date_local": sold_at,
            "loaded_at": random_load_time(sold_at),
        }

    def make_daily_sales_row():
        days_back = pick(
            [*DAYS_BACK * 4, *range(7, 180, 7), *range(7, 100, 7), *range(100)],
            null_rate=0.03,
        )
        sold_at = None if days_back is None else RUN_TIMESTAMP - timedelta(days_back)
        return {
            "state": pick(STATES),
            "insights_product_key": pick(range(1, 45)),
            "sold_on": sold_at and sold_at.date(),
            "sales": pick([10, 10, 20, 40, 33.3333, 0, -10], null_rate=0.15),
            "quantity": pick([1, 1, 2, 0, -1], null_rate=0.15),
            "loaded_at": random_load_time(sold_at),
        }

    def make_store(store_id):
        created_at = random_timestamp()
        return {
            "store_id": store_id,
            "state": pick(STATES),
            "company_id": pick([1, 1, 2, 3, 4, 5, 6]),
            "active": pick([1, 1, 1, 1, 0]),
            "date_created": created_at and created_at.date(),
        }

    def make_menu_item(item_id):
        linked_at = random_timestamp(null_rate=0.2)
        return {
            "imported_product_id": item_id * 9_000 - 40_000,
            "store_id": pick(range(1, 17)),
            "product_id": pick(range(1, 44), null_rate=0.2),
            "predicted_category_id": pick(range(1, 7)),
            "name": pick(TEXTS),
            "brand": pick(BRANDS),
            "vendor": pick(TEXTS),
            "category": pick(CATEGORIES),
            "product_type": pick(TEXTS),
            "unit": pick(UNITS),
            "flagged": pick([True, False]),
            "flagged_date": random_timestamp(),
            "flag_comments": pick(TEXTS),
            "flagged_by": pick(USER_IDENTIFIERS),
            "linked_by": pick(USER_IDENTIFIERS),
            "link_date": linked_at if rng.random() < 0.4 else None,
            "link_date_filled": linked_at,
        }

    def make_product(product_id):
        brand_id = pick(range(1, 33))
        return {
            "product_id": product_id,
            "product": pick(TEXTS),
            "category": pick(CATEGORIES),
            "segment": pick(TEXTS),
            "brand_id": brand_id,
            "original_brand_id": brand_id if rng.random() < 0.8 else pick(range(1, 36)),
            "primary_trait_value_number": pick([1, 3.5, 1000, 0.5, -1]),
            "primary_trait_name": pick(["g", "g", "mg", "ml", "ct", "oz"]),
            "primary_trait_value": pick(UNITS),
        }

    def make_link_event():
        is_hot_key = rng.random() < 0.6
        return {
            "userid": pick(range(1, 9)),
            "action": pick(
                ["Link", "Link", "Link", "Unlink", "Unlink", "unlink", "Approve"]
            ),
            "eventdatepst": random_timestamp(),
            "unlinksource": pick(["menu", "audit"]),
            "importedproductid": pick(
                [n * 9_000 - 40_000 for n in (range(4) if is_hot_key else range(45))]
            ),
            "productid": pick(range(1, 3) if is_hot_key else range(3, 44)),
        }

    birth_dates = [
        "2006-07-01",
        "2006-07-02",
        "1994-07-01",
        "1994-07-02",
        "1964-02-29",
        "1900-01-01",
    ]
    rows = {
        "product_sales": add_duplicates([make_receipt_line() for _ in range(1200)]),
        "fact_daily_product_sales": add_duplicates(
            [make_daily_sales_row() for _ in range(2000)]
        ),
        "dim_product": [
            {
                "insights_product_key": key,
                "category": pick(CATEGORIES),
                "brand": pick(BRANDS),
            }
            for key in range(1, 41)
        ],
        "stores": add_duplicates(
            [make_store(store_id) for store_id in [*range(2, 16), 2, 3, 3, 4, 5]]
        ),
        "customers": [
            {
                "customer_key": key,
                "gender": pick(["M", "F", "F ", "m", "X"]),
                "dob": pick(birth_dates, null_rate=0.2),
            }
            for key in range(1, 21)
        ],
        "imported_products": [make_menu_item(item_id) for item_id in range(1, 500)],
        "products": [make_product(product_id) for product_id in range(1, 41)],
        "link_events": add_duplicates([make_link_event() for _ in range(900)]),
        "categories": [
            {"category_id": key, "category": name}
            for key, name in enumerate(["Flower", "Flower", "Oil", None, "Edible"], 1)
        ],
        "brands": [{"brand_id": key, "name": pick(BRANDS)} for key in range(1, 28)],
        "dim_brand": [
            {"brand_id": key, "name": pick([*BRANDS, *"FGHIJKLMNOP"])}
            for key in range(3, 31)
        ],
        "app_users": [
            {"id": key, "name": name}
            for key, name in enumerate([*USER_IDENTIFIERS, None], 1)
        ],
    }
    duplicate_products = enumerate(rows["products"][:12] * 2, 41)
    rows["products"] += [
        {**row, "product_id": key, "product": f" {row['product']}"}
        for key, row in duplicate_products
    ]
    rows["link_events"] += add_duplicates(
        [{**row, "action": "Flag"} for row in rows["link_events"][::9]]
    )
    return rows
