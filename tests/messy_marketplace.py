"""Generate a small synthetic marketplace dataset with exaggerated data quality issues.

The data has frequent nulls in every optional column, orphaned foreign keys, duplicate rows, tied
amounts on bucket boundaries, heavy skew towards one order, and timestamps in Brazil's daylight
saving time gap on 2017-10-15.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from freightlens.sources import schemas
from freightlens.sources.schemas import TableSpec
from tests.builders import make_item, order, make_payment, review, update

STATUSES = ["delivered"] * 16 + [
    *(
        "created",
        "approved",
        "processing",
        "invoiced",
        "shipped",
        "canceled",
        "unavailable",
    ),
    *("Delivered", "canceled ", ""),
]
STATES = ["SP", "SP", "SP", "RJ", "BA", "AM", "DF", "RS", "sp", "XX"]
CITIES = [
    "São Paulo",
    "Sao Paulo",
    "São Paulo",
    "SÃO PAULO ",
    "Recife",
    'Vila "Nova", Sul',
]
ZIP_CODES = ["01037", "1037", "20000", "40000", "69000", "99999"]
AMOUNTS = [0, -5, 0.01, 10.05, 49.99, 50, 120.5, 199.99, 200, 500]
WEIGHTS = [0, 199.99, 200, 999.99, 1000, 5000, 14999.99, 15000]
DST_TRANSITION = datetime(2017, 10, 15)


def generate_messy_marketplace(
    seed: int, num_orders: int = 400
) -> dict[TableSpec, list[dict]]:
    rng = random.Random(seed)

    def random_id(prefix: str, count: int) -> str:
        """Return an ID skewed towards the first of ``count`` IDs and occasionally out of range."""
        return f"{prefix}{0 if rng.random() < 0.1 else rng.randrange(count + 1 + count // 20)}"

    def add_random_offset(
        timestamp: datetime, min_days: float, max_days: float
    ) -> datetime:
        return timestamp + timedelta(
            minutes=30 * round(48 * rng.uniform(min_days, max_days))
        )

    def random_order(order_id: str) -> dict:
        purchased_at = (
            DST_TRANSITION
            if rng.random() < 0.05
            else add_random_offset(DST_TRANSITION, -110, 110)
        )
        return order(
            order_id,
            rng.choice(STATUSES),
            purchased_at,
            add_random_offset(purchased_at, -2, 35),
            add_random_offset(purchased_at, -1, 40).date(),
            customer=random_id("c", 150),
            approved=add_random_offset(purchased_at, 0, 2),
            handed_off=add_random_offset(purchased_at, -1, 8),
        )

    def random_item(position: int) -> dict:
        price = 90_000 if position % 200 == 7 else rng.choice(AMOUNTS)
        item = make_item(
            random_id("o", num_orders),
            position,
            random_id("s", 45),
            random_id("p", 30),
            price,
        )
        deadline = add_random_offset(DST_TRANSITION, -110, 110)
        return item | {
            "freight_value": rng.choice(AMOUNTS[:4]),
            "shipping_limit_date": deadline,
        }

    def random_update(update_id: int) -> dict:
        updated_at = add_random_offset(DST_TRANSITION, -0.2, 0.2)
        return update(
            update_id,
            updated_at,
            random_order(random_id("o", num_orders)),
            add_random_offset(updated_at, 0, 1.5),
        )

    def random_address(prefix: str, states: list[str]) -> dict:
        choices = {"zip_code": ZIP_CODES, "city": CITIES, "state": states}
        return {
            f"{prefix}_{field}": rng.choice(values) for field, values in choices.items()
        }

    translations = {
        "a": "tools",
        "b": "tools",
        "c": None,
        "d": 'toys, "large"',
        "unused": "x",
    }
    tables = {
        schemas.CUSTOMERS: [
            {"customer_id": f"c{n}", "customer_unique_id": random_id("u", 90)}
            | random_address("customer", STATES)
            for n in range(150)
        ],
        schemas.SELLERS: [
            {"seller_id": f"s{n}"} | random_address("seller", [*STATES[:5], "ZZ"])
            for n in range(45)
        ],
        schemas.PRODUCTS: [
            {
                "product_id": f"p{n}",
                "product_category_name": rng.choice([*"aabbcdefg", "Uncategorized"]),
                "product_weight_g": rng.choice(WEIGHTS),
                "product_length_cm": 10,
            }
            for n in range(30)
        ],
        schemas.ORDERS: [random_order(f"o{n}") for n in range(num_orders)],
        schemas.ITEMS: [random_item(n) for n in range(num_orders * 5 // 2)],
        schemas.PAYMENTS: [
            make_payment(random_id("o", num_orders), rng.choice(AMOUNTS), n)
            for n in range(num_orders * 2)
        ],
        schemas.REVIEWS: [
            review(
                random_id("o", num_orders),
                rng.randrange(7),
                f"r{n}",
                add_random_offset(DST_TRANSITION, -110, 110),
            )
            for n in range(num_orders)
        ],
        schemas.GEOLOCATION: [
            {
                "geolocation_zip_code": ZIP_CODES[n % 5],
                "geolocation_lat": rng.gauss(-5 * (n % 5), 0.01),
                "geolocation_lng": rng.choice([0, -45, rng.gauss(-45, 1)]),
            }
            for n in range(80)
        ],
        schemas.ORDER_UPDATES: [random_update(n) for n in range(num_orders)],
    }
    for spec, rows in tables.items():
        optional_columns = sorted({*spec.columns} - {*spec.required})
        for row in rows[1:]:
            row.update(
                {column: None for column in optional_columns if rng.random() < 0.08}
            )
        if spec.foreign_keys or spec in (schemas.GEOLOCATION, schemas.ORDER_UPDATES):
            rows += rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 5
        rng.shuffle(rows)
    tables[schemas.CATEGORIES] = [
        dict(zip(schemas.CATEGORIES.columns, names)) for names in translations.items()
    ]
    return tables
