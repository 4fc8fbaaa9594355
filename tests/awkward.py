"""Synthetic marketplace data, sampled from small value pools to hit every rule's edge cases.

The malformed text is intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Ann Lee",
    "ann lee",
    " Ann Lee",
    "Ann Le",
    "Änn Lee",
    "Анна Ли",
    "Bo 🎁",
    "Bo ～",
    "",
    None,
]
EMAILS = [
    "a@example.com",
    "A@example.com ",
    "b@example.com",
    "c@example.com",
    "",
    " ",
    None,
]
TEXTS = [
    "1 Row",
    '2, "Row"\\',
    "a\nb",
    "a\r\nb\r",
    " outer ",
    "🎁",
    "～",
    "n/a",
    "#",
    "",
    " ",
    None,
]
BIRTHDAYS = [
    date(1900, 1, 1),
    date(2004, 2, 29),
    date(1994, 3, 1),
    date(2024, 6, 1),
    None,
]
TYPES = ["toys", "toys ", "Toys", "керамика", "🎁", "～", "", None]
PRICES = ["0", "-2.50", "0.05", "1.25", "2.50", "10.01", "9999999999.99", None]
STATUSES = [
    "created",
    "in progress",
    "delivery",
    "done",
    "done",
    "Done",
    "cancelled",
    "",
    None,
]
DAYS = [
    date(2023, 2, 28),
    date(2023, 12, 31),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 4, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 7, 31),
    date(2024, 8, 1),
    date(2024, 11, 15),
    date(2024, 11, 16),
    None,
]
OLD_TIMESTAMP = datetime(2024, 1, 1, 5)
LOAD_TIMESTAMPS = [
    datetime(2024, 7, 1, 5),
    datetime(2024, 10, 1, 6),
    datetime(2024, 11, 1, 5),
    datetime(2024, 11, 1, 5, 0, 0, 1),
    datetime(2024, 11, 15, 5, 3),
]


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables."""
    rng = random.Random(seed)

    def sample_value(options):
        """Sample from ``options``, giving the last one (the null) half the weight of the others."""
        return rng.choices(options, [2] * (len(options) - 1) + [1])[0]

    def make_person(role):
        pools = {
            "name": NAMES,
            "address": TEXTS,
            "birthday": BIRTHDAYS,
            "email": EMAILS,
        }
        return {
            f"{role}_{attribute}": sample_value(pool)
            for attribute, pool in pools.items()
        }

    def make_product():
        price = sample_value(PRICES)
        return {
            "product_name": sample_value(["mug", "Mug", "", "bowl", None]),
            "product_description": sample_value(
                ["x" * 5000, TEXTS[1], TEXTS[3], "", None]
            ),
            "product_type": sample_value(TYPES),
            "product_price": price and Decimal(price),
        }

    def make_order_state():
        created = sample_value(DAYS)
        duration_days = rng.choice([None, -3, 0, 1, 4, 45])
        completed = (
            None
            if duration_days is None
            else (created or DAYS[0]) + timedelta(duration_days)
        )
        return {
            "order_created_date": created,
            "order_completion_date": completed,
            "order_status": sample_value(STATUSES),
        }

    base_rows = {
        "craftsman": [make_person("craftsman") for _ in range(6)],
        "customer": [make_person("customer") for _ in range(36)],
        "product": [make_product() for _ in range(16)],
    }
    dimensions = {
        name: [
            row
            | {
                f"{name}_id": row_id,
                "load_dttm": rng.choice([OLD_TIMESTAMP] * 12 + LOAD_TIMESTAMPS),
            }
            for row_id, row in enumerate([*rows, *rows[:2]], start=-1)
        ]
        for name, rows in base_rows.items()
    }

    def make_fact_row(order_id):
        ids = {
            f"{name}_id": rng.randrange(-1, len(rows))
            for name, rows in dimensions.items()
        }
        if order_id % 3 == 0:
            ids = {name: rng.choice([-1, value]) for name, value in ids.items()}
            ids["customer_id"] = 0
        return {
            "order_id": order_id,
            **ids,
            **make_order_state(),
            "load_dttm": rng.choice([OLD_TIMESTAMP, *LOAD_TIMESTAMPS]),
        }

    facts = [make_fact_row(order_id) for order_id in range(-5, 260)]

    def make_unified_row():
        """Build a row from an existing order, with a new state and occasional attribute changes."""
        existing_order = rng.choice(facts)
        row = make_order_state() | {
            "order_created_date": existing_order["order_created_date"]
        }
        for name, rows in dimensions.items():
            new_attributes = make_product() if name == "product" else make_person(name)
            dimension_row = rows[(existing_order[f"{name}_id"] + 1) % len(rows)]
            row |= {
                key: value if rng.random() < 0.08 else dimension_row[key]
                for key, value in new_attributes.items()
            }
            row[f"{name}_id"] = rng.randrange(40)
        return row | {"order_id": rng.randrange(60)}

    def make_feed(shared_rows=()):
        rows = [*(make_unified_row() for _ in range(50)), *shared_rows]
        return [*rows, *rows[:6], *(row | make_order_state() for row in rows[:4])]

    def corrupt_foreign_keys(rows):
        foreign_keys = ("product_id", "craftsman_id", "customer_id")
        return [
            row
            | {
                name: sample_value([row[name]] * 9 + [99, None])
                for name in foreign_keys
            }
            for row in rows
        ]

    src1 = corrupt_foreign_keys(make_feed())
    overlapping_rows = [row for row in src1[:15] if row["customer_id"] is not None]
    src2 = make_feed()
    ext = make_feed(overlapping_rows)
    src3 = make_feed(row | {"order_id": 77} for row in src2[:8])
    return {
        "src1_orders_wide": src1,
        "src2_orders_customers": corrupt_foreign_keys(src2),
        "src2_masters_products": src2,
        "src3_orders": corrupt_foreign_keys(src3),
        "src3_craftsmen": src3,
        "src3_customers": src3,
        "ext_orders": corrupt_foreign_keys(ext),
        "ext_customers": ext,
        "f_order": facts,
        **{f"d_{name}": rows for name, rows in dimensions.items()},
    }
