"""Table definitions and their upstream dependencies.

Besides stored tables, this module defines projections: a table's rows with only the columns that
certain consumers need. Projections are never stored. A lake returns the full table and relies on
Parquet column pruning; when built from raw feeds, a projection avoids computing unused columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoplake.clickstream import activity, funnel, sessions
from shoplake.features import customers, deliveries, orders, products
from shoplake.gold import tables as gold
from shoplake.quality.suites import GATE_RULES, quality_report
from shoplake.silver import tables as silver
from shoplake.sources.schemas import CLICKSTREAM, FEEDS


class TableDefinition(NamedTuple):
    """A table's build function, its input tables, and whether it takes the as-of date.

    For a projection, ``part_of`` names the table or wider projection that contains all its columns.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    dated: bool = False
    part_of: str | None = None


def _define_clean_table(
    feed: str, columns: Sequence[str] = (), part_of: str | None = None
) -> TableDefinition:
    return TableDefinition(
        partial(silver.clean, feed=FEEDS[feed], columns=columns), [feed], True, part_of
    )


# Columns of the silver projections, excluding the ID. Add a column here when a consumer needs it.
_CUSTOMER_CONTACT_COLUMNS = ("email", "phone")
_CUSTOMER_SEGMENT_COLUMNS = ("state", "signup_date", "segment", "customer_tenure_days")
_ORDER_BASKET_COLUMNS = ("order_date", "status", "channel", "product_ids")
_ORDER_TOTAL_COLUMNS = (
    *_ORDER_BASKET_COLUMNS,
    "customer_id",
    "num_items",
    "subtotal",
    "total_amount",
)
_ORDER_TIME_COLUMNS = ("order_timestamp", "order_hour", "order_dow", "is_weekend")
_ORDER_FACT_COLUMNS = (
    *_ORDER_TOTAL_COLUMNS,
    *_ORDER_TIME_COLUMNS,
    "discount_amount",
    "tax_amount",
    "promo_code",
    "is_anomaly",
)
_PAYMENT_OUTCOME_COLUMNS = (
    "order_id",
    "customer_id",
    "payment_method",
    "payment_status",
    "amount",
    "is_failed",
)
_SHIPMENT_DETAIL_COLUMNS = (
    "order_id",
    "customer_id",
    "carrier",
    "origin_warehouse",
    "weight_kg",
    "shipping_cost",
)
_SHIPMENT_TRACKING_COLUMNS = (
    "status",
    "shipped_at",
    "estimated_delivery",
    "actual_delivery",
)
_SHIPMENT_DELAY_COLUMNS = ("is_delayed", "delay_days", "transit_days", "on_time")
_EVENT_ACTIVITY_COLUMNS = ("customer_id", "product_id", "session_duration_s")

_BUYER_INPUT_TABLES = ("customers_clean", "order_facts", "payment_outcomes")

_PROJECTIONS = {
    "customer_contacts": _define_clean_table(
        "customers", _CUSTOMER_CONTACT_COLUMNS, part_of="customers_clean"
    ),
    "customer_segments": _define_clean_table(
        "customers", _CUSTOMER_SEGMENT_COLUMNS, part_of="customers_clean"
    ),
    "order_baskets": _define_clean_table(
        "orders", _ORDER_BASKET_COLUMNS, part_of="order_totals"
    ),
    "order_totals": _define_clean_table(
        "orders", _ORDER_TOTAL_COLUMNS, part_of="order_facts"
    ),
    "order_facts": _define_clean_table(
        "orders", _ORDER_FACT_COLUMNS, part_of="segmented_orders"
    ),
    "segmented_orders": TableDefinition(
        silver.with_customer,
        ["order_facts", "customer_segments"],
        part_of="orders_enriched",
    ),
    "payment_outcomes": _define_clean_table(
        "payments", _PAYMENT_OUTCOME_COLUMNS, part_of="payments_validated"
    ),
    "shipment_facts": _define_clean_table(
        "shipments",
        _SHIPMENT_DETAIL_COLUMNS + _SHIPMENT_TRACKING_COLUMNS + _SHIPMENT_DELAY_COLUMNS,
        part_of="shipments_enriched",
    ),
    "browsing": _define_clean_table(
        "clickstream", customers.EVENT_COLUMNS, "clickstream_sessions"
    ),
    "customer_moments": _define_clean_table(
        "clickstream", sessions.EVENT_COLUMNS, "clickstream_sessions"
    ),
    "daily_visitors": _define_clean_table(
        "clickstream", activity.VISITOR_COLUMNS, "clickstream_sessions"
    ),
    "event_links": _define_clean_table(
        "clickstream", _EVENT_ACTIVITY_COLUMNS, "clickstream_sessions"
    ),
    # Unlike the others, this projection is not deduplicated: duplicates do not affect the funnel.
    "visit_steps": TableDefinition(
        partial(silver.refine, feed=CLICKSTREAM, columns=funnel.EVENT_COLUMNS),
        ["clickstream"],
        part_of="clickstream_sessions",
    ),
    "product_sales": TableDefinition(
        gold.product_sales,
        ["order_totals", "products_clean"],
        part_of="product_performance",
    ),
    "account_features": TableDefinition(
        customers.account_features, ["customer_segments"], part_of="buyer_features"
    ),
    "buyer_features": TableDefinition(
        customers.buyer_features,
        _BUYER_INPUT_TABLES,
        dated=True,
        part_of="customer_features",
    ),
}

_QUALITY_CHECK_PROJECTIONS = {
    "orders_enriched": "order_totals",
    "payments_validated": "payment_outcomes",
    "shipments_enriched": "shipment_facts",
    "clickstream_sessions": "event_links",
}


def get_quality_check_projection(table: str) -> str:
    """Return the projection that covers a table's standard quality rules, or the table itself."""
    return _QUALITY_CHECK_PROJECTIONS.get(table, table)


TABLE_DEFINITIONS = {
    "customers_clean": _define_clean_table("customers"),
    "products_clean": _define_clean_table("products"),
    "orders_enriched": TableDefinition(
        silver.enriched_orders, ["orders", "customer_segments"], dated=True
    ),
    "payments_validated": _define_clean_table("payments"),
    "inventory_clean": _define_clean_table("inventory"),
    "clickstream_sessions": _define_clean_table("clickstream"),
    "shipments_enriched": _define_clean_table("shipments"),
    "daily_revenue": TableDefinition(
        gold.daily_revenue, ["segmented_orders", "payment_outcomes"]
    ),
    "customer_ltv": TableDefinition(gold.customer_ltv, _BUYER_INPUT_TABLES, dated=True),
    "product_performance": TableDefinition(
        gold.product_performance, ["order_totals", "products_clean"]
    ),
    "inventory_health": TableDefinition(
        gold.inventory_health, ["inventory_clean", "products_clean"]
    ),
    "fulfillment_kpis": TableDefinition(
        gold.fulfillment_kpis, ["shipment_facts", "order_baskets"]
    ),
    "customer_features": TableDefinition(
        customers.customer_features, [*_BUYER_INPUT_TABLES, "browsing"], dated=True
    ),
    "product_features": TableDefinition(
        products.product_features,
        ["products_clean", "order_baskets", "inventory_clean"],
        dated=True,
    ),
    "order_risk_features": TableDefinition(
        orders.order_risk_features,
        ["order_facts", "payments_validated", "account_features"],
    ),
    "delivery_features": TableDefinition(
        deliveries.delivery_features, ["shipment_facts", "order_totals"]
    ),
    "quality_report": TableDefinition(
        quality_report, [get_quality_check_projection(table) for table in GATE_RULES]
    ),
    **_PROJECTIONS,
}


def iter_projection_chain(name: str) -> Iterator[str]:
    """Yield ``name``, then each successively wider projection, ending with the stored table."""
    yield name
    if name in _PROJECTIONS:
        yield from iter_projection_chain(_PROJECTIONS[name].part_of)


def resolve_stored_table(name: str) -> str:
    """Resolve a table or projection name to its underlying stored table."""
    return list(iter_projection_chain(name))[-1]


def get_upstream_tables(tables: Iterable[str]) -> list[str]:
    """Return the other stored tables that the given tables directly depend on."""
    targets = list(tables)
    upstream = (
        resolve_stored_table(name)
        for table in targets
        for name in TABLE_DEFINITIONS[table].inputs
    )
    return [table for table in dict.fromkeys(upstream) if table not in targets]
