"""Standard rule suites, each mapping table names to their data quality rules."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoplake import vocabulary
from shoplake.quality.evaluation import Suite, TableReader, evaluate
from shoplake.quality.rules import (
    Limits,
    ParentKey,
    Rule,
    in_range,
    min_rows,
    not_null,
    one_of,
    foreign_key,
    unique,
)
from shoplake.sources.schemas import FEEDS

REPORT_COLUMNS = (
    "table_name",
    "rule_name",
    "column_name",
    "status",
    "metric",
    "threshold",
    "message",
)


def _build_base_rules(key: str, *required_columns: str) -> list[Rule]:
    return [min_rows(), unique(key), *map(not_null, (key, *required_columns))]


def _merge_suites(*suites: Suite) -> Suite:
    tables = dict.fromkeys(table for suite in suites for table in suite)
    return {
        table: [rule for suite in suites for rule in suite.get(table, ())]
        for table in tables
    }


# Blocking rules: any failure fails the pipeline run.
GATE_RULES = {
    "customers_clean": [
        *_build_base_rules("customer_id", "email", "signup_date"),
        one_of("segment", (*vocabulary.SEGMENTS, vocabulary.UNKNOWN)),
    ],
    "orders_enriched": [
        *_build_base_rules("order_id", "customer_id", "order_date", "total_amount"),
        one_of("status", (*vocabulary.ORDER_STATUSES, vocabulary.UNKNOWN)),
    ],
    "payments_validated": _build_base_rules("payment_id", "order_id", "amount"),
    "shipments_enriched": _build_base_rules("shipment_id", "order_id", "carrier"),
}

FEED_RULES = _merge_suites(
    {name: _build_base_rules(*feed.columns) for name, feed in FEEDS.items()},
    {
        "customers": [one_of("segment", vocabulary.SEGMENTS)],
        "orders": [one_of("status", vocabulary.ORDER_STATUSES)],
        "payments": [one_of("payment_status", vocabulary.PAYMENT_STATUSES)],
        "clickstream": [one_of("event_type", vocabulary.EVENT_TYPES)],
        "shipments": [one_of("status", vocabulary.SHIPMENT_STATUSES)],
    },
)

# (table, column, min_value, max_value); bounds are inclusive.
EXPECTED_RANGES = (
    ("customers_clean", "age", 18, 75),
    ("products_clean", "unit_cost", 2, 800),
    ("products_clean", "weight_kg", 0.1, 20),
    ("orders_enriched", "num_items", 1, 6),
    ("orders_enriched", "subtotal", 10, 15000),
    ("inventory_clean", "quantity_on_hand", 0, 500),
    ("clickstream_sessions", "session_duration_s", 5, 1800),
    ("shipments_enriched", "weight_kg", 0.1, 30),
    ("shipments_enriched", "shipping_cost", 3.99, 49.99),
)
RANGE_RULES = _merge_suites(
    *({table: [in_range(*range_args)]} for table, *range_args in EXPECTED_RANGES)
)

_PRODUCT_PARENT_KEY = ParentKey("products_clean", "product_id")
_CUSTOMER_FK_RULE = foreign_key(
    "customer_id", ParentKey("customers_clean", "customer_id")
)
_ORDER_FK_RULE = foreign_key("order_id", ParentKey("orders_enriched", "order_id"))
_PRODUCT_FK_RULE = foreign_key("product_id", _PRODUCT_PARENT_KEY)

REFERENTIAL_RULES = {
    "orders_enriched": [
        _CUSTOMER_FK_RULE,
        foreign_key("product_ids", _PRODUCT_PARENT_KEY, is_basket=True),
    ],
    "payments_validated": [_CUSTOMER_FK_RULE, _ORDER_FK_RULE],
    "shipments_enriched": [_CUSTOMER_FK_RULE, _ORDER_FK_RULE],
    "inventory_clean": [_PRODUCT_FK_RULE],
    "clickstream_sessions": [_CUSTOMER_FK_RULE, _PRODUCT_FK_RULE],
}

SILVER_RULES = _merge_suites(GATE_RULES, RANGE_RULES, REFERENTIAL_RULES)

# Example of a custom suite and thresholds, spanning multiple layers and using composite keys.
EXAMPLE_RULES = {
    "payments_validated": [
        min_rows(),
        unique("order_id", "payment_status"),
        not_null("paid_at"),
    ],
    "inventory_clean": [min_rows(), unique("product_id", "warehouse_id")],
    "customer_ltv": [
        *_build_base_rules("email", "gender", "phone"),
        not_null("last_order_date", max_pct=50),
    ],
}
EXAMPLE_THRESHOLDS = Limits(min_rows=1000, max_null_pct=7, max_duplicate_pct=0.5)


def build_suite_report(
    read_table: TableReader, suite: Suite, limits: Limits = Limits()
) -> DataFrame:
    """Evaluate a suite and return its results with a ``checked_at`` timestamp."""
    now = lit(datetime.now(UTC).isoformat(timespec="microseconds"))
    return evaluate(read_table, suite, limits).select(
        *REPORT_COLUMNS, now.alias("checked_at")
    )


def quality_report(*gated_tables: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Build the quality gate report. Tables must be passed in ``GATE_RULES`` order."""
    tables = dict(zip(GATE_RULES, gated_tables, strict=True))
    return build_suite_report(tables.__getitem__, GATE_RULES, limits)
