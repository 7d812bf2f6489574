"""A small shop dataset covering the edge cases that the feeds may contain.

All names, addresses and malformed values are synthetic. Low cardinality produces many ties, and
foreign keys are skewed so that a third reference a single customer, order or product.
"""

import random
from datetime import UTC, datetime, timedelta

from shoplake import vocabulary
from shoplake.sources.schemas import FEEDS, Feed

RECORD_COUNTS = {
    "customers": 60,
    "products": 25,
    "orders": 400,
    "payments": 700,
    "inventory": 60,
    "clickstream": 900,
    "shipments": 250,
}
MALFORMED_VALUES = ("", "N/A", "12,50", "$19.99", "31/12/2023", "2024-13-45")

_PARENT_FEED_BY_KEY = {
    "customer_id": "customers",
    "product_id": "products",
    "order_id": "orders",
}
_EDGE_CASE_TEXTS = (
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "ÉLAN vital",
    "жук-two  words",
)
_CATEGORICAL_VALUES = {
    "segment": vocabulary.SEGMENTS,
    "gender": vocabulary.GENDERS,
    "preferred_channel": vocabulary.CONTACT_CHANNELS,
    "country": ("US", "CA", "~", "__HIVE_DEFAULT_PARTITION__"),
    "category": ("Toys/Games", "Sound & Vision"),
    "channel": ("web", "mobile_app", "in_store", "phone"),
    "payment_method": (
        "credit_card",
        "debit_card",
        "paypal",
        "apple_pay",
        "bank_transfer",
    ),
    "payment_status": ("success", "success", *vocabulary.PAYMENT_STATUSES),
    "warehouse_id": (*vocabulary.WAREHOUSES[:2], "007"),
    "origin_warehouse": vocabulary.WAREHOUSES,
    "carrier": vocabulary.CARRIERS,
    "status": ("delivered",) * 6 + vocabulary.ORDER_STATUSES,
    "event_type": (
        "product_view",
        "add_to_cart",
        "checkout_start",
        "purchase",
        "search",
    ),
    "device_type": ("desktop", "mobile", "tablet"),
}

_AUDIT_EVENT_TYPES = (
    "pipeline_start",
    "pipeline_end",
    "step_start",
    "step_complete",
    "step_failed",
    "STEP_FAILED",
    "table_stats",
    "table_stats_error",
    "quality_result",
)
_AUDIT_FIELDS = {
    "layer": ("gold", ""),
    "table_name": ("orders", "daily_revenue"),
    "status": ("success", "failed", "FAIL", "fail"),
    "duration_s": (0.0, 1.25, 30.001),
    "row_count": (0, 7, 10**12),
    "error_message": ("two\nlines", "жук"),
}


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled raw rows for all seven feeds, with duplicates and conflicting versions."""
    rng = random.Random(seed)
    return {name: _generate_rows(feed, rng) for name, feed in FEEDS.items()}


def generate_edge_case_audit_events(seed: int = 7) -> list[dict]:
    """Generate audit events with tied timestamps and null fields, a third of them from one run."""
    rng = random.Random(seed)
    return [
        {
            "id": event_id,
            "run_id": rng.choice(("busy", *(f"run-{rng.randrange(25)}",) * 2)),
            "event_type": rng.choice(_AUDIT_EVENT_TYPES),
            "ts": datetime(2024, 1, 1, rng.randrange(6), tzinfo=UTC),
            **{
                name: rng.choice((None, *values))
                for name, values in _AUDIT_FIELDS.items()
            },
        }
        for event_id in rng.sample(range(5000), 400)
    ]


def _generate_rows(feed: Feed, rng: random.Random) -> list[dict]:
    rows = []
    for index in range(RECORD_COUNTS[feed.name]):
        num_versions = 1 if feed.name == "clickstream" else rng.choice((1, 1, 2, 4))
        for _ in range(num_versions):
            row = {
                column: _generate_value(feed, column, rng)
                for column in feed.columns[1:]
            }
            rows += [{feed.key: _id(feed.name, index), **row}] * rng.choice(
                (1, 1, 1, 2)
            )
    rng.shuffle(rows)
    return rows


def _id(feed: str, index: int) -> str:
    return f"{feed[:3].upper()}_{index}"


def _generate_foreign_key(feed: str, rng: random.Random) -> str:
    return _id(
        feed, 1 if rng.random() < 1 / 3 else rng.randrange(RECORD_COUNTS[feed] + 3)
    )


def _generate_value(feed: Feed, column: str, rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return None
    if data_type := feed.typed_columns.get(column):
        text = (
            rng.choice(MALFORMED_VALUES)
            if rng.random() < 0.05
            else _generate_typed_value(column, data_type, rng)
        )
        return f" {text} " if rng.random() < 0.05 else text
    if column in _PARENT_FEED_BY_KEY:
        return _generate_foreign_key(_PARENT_FEED_BY_KEY[column], rng)
    if column in _CATEGORICAL_VALUES:
        category = rng.choice(_CATEGORICAL_VALUES[column])
        return rng.choices(
            (category, category.swapcase(), f"{category} ", ""), (30, 1, 1, 1)
        )[0]
    if column == "product_ids":
        product_ids = [
            _generate_foreign_key("products", rng) for _ in range(rng.randrange(5))
        ]
        return "|".join(product_ids + rng.choice(([], [], [], [""], [" PRO_1"])))
    if column == "session_id":
        return rng.choice(("", "long-visit", *(f"visit-{rng.randrange(60)}",) * 3))
    if column == "email":
        return rng.choice(("{}@mail.example", " {}@MAIL.example")).format(
            rng.randrange(70)
        )
    if column == "phone":
        return rng.choice(("+999 {}", "999-{}", "({})", "none")).format(
            rng.randrange(40)
        )
    return rng.choice(_EDGE_CASE_TEXTS)


def _generate_typed_value(column: str, data_type: str, rng: random.Random) -> str:
    if data_type == "int":
        return str(rng.choice((-3, 0, 0, 1, 5, 30, rng.randrange(600))))
    if data_type == "double":
        return rng.choice(
            ("0", "-4.5", "35", "100", *(f"{rng.uniform(1, 900):.2f}",) * 6)
        )
    if data_type == "boolean":
        return rng.choice(("1", "TRUE", "y", "0", "0", "0", "f", "No"))
    if column == "updated_at":
        return rng.choice(
            (
                "2024-06-01",
                "2024-06-01T00:00:00Z",
                "2024-05-31 19:00:00-05:00",
                "2024-12-05",
            )
        )
    days_ago = rng.choice((-2, 0, 0, 7, 8, 30, 31, 90, 180, *(rng.randrange(400),) * 3))
    timestamp = datetime(2024, 12, 31, 22) + timedelta(
        -days_ago, minutes=10 * rng.randrange(24)
    )
    if data_type == "date":
        return rng.choice((f"{timestamp:%Y-%m-%d}",) * 5 + (timestamp.isoformat(),))
    return timestamp.isoformat(rng.choice("T ")) + rng.choice(
        ("", "", "Z", ".250", "+02:00")
    )
