"""Transformations from raw feeds to silver tables.

``refine`` is a row-level transformation shared by batch builds, merges and streams. Columns outside
the feed schema, such as lineage, pass through.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shoplake import vocabulary
from shoplake.functions.categories import bucketize, replace_unknown
from shoplake.functions.dates import DEFAULT_AS_OF, days_since, is_weekend
from shoplake.functions.expressions import ColumnExpr, derive_columns, select_columns
from shoplake.functions.parsing import parse_column
from shoplake.operators.joins import join_skewed
from shoplake.operators.sieves import split_duplicate_candidates
from shoplake.operators.versions import VERSION_COLUMN, get_latest_versions
from shoplake.sources import schemas
from shoplake.sources.schemas import Feed

# Lower bounds of the product margin buckets (percent) and price tiers (dollars).
MARGIN_THRESHOLDS = {"high": 60, "medium": 35}
PRICE_THRESHOLDS = {"premium": 500, "mid": 100}

# Age columns (days up to the as-of date), mapped to their source date columns.
_AGE_COLUMNS_BY_FEED = {
    schemas.CUSTOMERS: {"customer_tenure_days": "signup_date"},
    schemas.ORDERS: {"days_since_order": "order_date"},
    schemas.INVENTORY: {"days_since_restock": "last_restocked"},
}

_MAX_INT = 2**31 - 1


def clean(
    raw: DataFrame,
    feed: Feed,
    as_of: date = DEFAULT_AS_OF,
    columns: Sequence[str] = (),
    sift: bool = False,
) -> DataFrame:
    """Deduplicate and refine a feed, optionally selecting only its key and the given columns.

    Passing ``columns`` prunes the rest from the scan and the shuffle. For versioned feeds, it must
    include the source columns of any derived column requested. With ``sift``, keys are counted
    first so that rows with a unique key skip the shuffle.
    """
    if feed.has_versions:
        latest = get_latest_versions(raw, feed.key, columns, sift=sift)
        return refine(latest.drop(VERSION_COLUMN), feed, as_of, columns)
    # Rows with the same key are exact duplicates, so distinct() works on any projection.
    if not sift:
        return refine(raw, feed, as_of, columns).distinct()
    unique_rows, duplicate_candidates = (
        refine(df, feed, as_of, columns)
        for df in split_duplicate_candidates(raw, feed.key)
    )
    return unique_rows.union(duplicate_candidates.distinct())


def refine(
    raw: DataFrame, feed: Feed, as_of: date = DEFAULT_AS_OF, columns: Sequence[str] = ()
) -> DataFrame:
    """Cast and normalise feed columns and derive silver columns. Invalid values become null."""
    column_types = {
        name: dtype for name, dtype in feed.typed_columns.items() if name in raw.columns
    }
    typed = raw.withColumns(
        {name: parse_column(name, dtype) for name, dtype in column_types.items()}
    )
    formulas = _FORMULAS_BY_FEED[feed]() | get_age_formulas(feed, as_of)
    if not columns:
        return derive_columns(typed, **formulas)
    selected_formulas = {
        name: formula for name, formula in formulas.items() if name in columns
    }
    return select_columns(
        derive_columns(typed, **selected_formulas), feed.key, *columns
    )


def get_age_formulas(feed: Feed, as_of: date) -> dict[str, ColumnExpr]:
    """Return expressions for the age columns, the only silver columns that depend on ``as_of``."""
    return {
        name: days_since(date_column, as_of)
        for name, date_column in _AGE_COLUMNS_BY_FEED.get(feed, {}).items()
    }


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add segment and state from silver customers to orders. Unmatched orders get nulls."""
    attributes = customers.selectExpr(
        "customer_id", "segment AS customer_segment", "state AS customer_state"
    )
    return join_skewed(orders, attributes, "customer_id")


def enriched_orders(
    raw_orders: DataFrame, customers: DataFrame, as_of: date, sift: bool = False
) -> DataFrame:
    """Build the silver orders table by enriching cleaned orders with customer attributes."""
    return with_customer(clean(raw_orders, schemas.ORDERS, as_of, sift=sift), customers)


def _get_customer_formulas() -> dict[str, ColumnExpr]:
    return {
        "email": "lower(trim(email))",
        "segment": replace_unknown(
            "lower(segment)", vocabulary.SEGMENTS, vocabulary.UNKNOWN
        ),
        "gender": replace_unknown("gender", vocabulary.GENDERS, None),
        "preferred_channel": replace_unknown(
            "lower(preferred_channel)", vocabulary.CONTACT_CHANNELS, "none"
        ),
        "full_name": "initcap(concat_ws(' ', first_name, last_name))",
    }


def _get_product_formulas() -> dict[str, ColumnExpr]:
    return {
        "category": "initcap(trim(category))",
        "brand": "initcap(trim(brand))",
        "margin_bucket": bucketize("margin_pct", MARGIN_THRESHOLDS, "low"),
        "price_tier": bucketize("unit_price", PRICE_THRESHOLDS, "value"),
    }


def _get_order_formulas() -> dict[str, ColumnExpr]:
    return {
        "status": replace_unknown(
            "lower(status)", vocabulary.ORDER_STATUSES, vocabulary.UNKNOWN
        ),
        "total_amount": "if(total_amount > 0, total_amount, NULL)",
        "order_hour": "hour(order_timestamp)",
        "order_dow": "dayofweek(order_date)",
        "order_month": "month(order_date)",
        "is_weekend": is_weekend("order_date"),
    }


def _get_payment_formulas() -> dict[str, ColumnExpr]:
    return {
        "is_failed": "payment_status = 'failed'",
        "is_refunded": "payment_status = 'refunded'",
        "payment_lag_minutes": "(unix_seconds(paid_at) - unix_seconds(created_at)) / 60",
    }


def _get_inventory_formulas() -> dict[str, ColumnExpr]:
    available = f"int(least(greatest(bigint(quantity_on_hand) - quantity_reserved, 0), {_MAX_INT}))"
    return {
        "quantity_available": available,
        "stock_status": f"""CASE WHEN {available} = 0 THEN 'out_of_stock'
                                 WHEN {available} <= reorder_point THEN 'low_stock'
                                 ELSE 'in_stock' END""",
        "needs_reorder": f"{available} <= reorder_point",
    }


def _get_clickstream_formulas() -> dict[str, ColumnExpr]:
    return {
        "event_date": "date(event_timestamp)",
        "event_hour": "hour(event_timestamp)",
        "is_purchase": "event_type = 'purchase'",
        "is_add_to_cart": "event_type = 'add_to_cart'",
        "device_category": "if(device_type IN ('mobile', 'tablet'), 'mobile', 'desktop')",
    }


def _get_shipment_formulas() -> dict[str, ColumnExpr]:
    return {
        "transit_days": "datediff(actual_delivery, date(shipped_at))",
        "on_time": "actual_delivery <= estimated_delivery",
    }


# Expressions over each feed's typed columns for its normalised and derived columns, excluding ages.
_FORMULAS_BY_FEED: dict[Feed, Callable[[], dict[str, ColumnExpr]]] = {
    schemas.CUSTOMERS: _get_customer_formulas,
    schemas.PRODUCTS: _get_product_formulas,
    schemas.ORDERS: _get_order_formulas,
    schemas.PAYMENTS: _get_payment_formulas,
    schemas.INVENTORY: _get_inventory_formulas,
    schemas.CLICKSTREAM: _get_clickstream_formulas,
    schemas.SHIPMENTS: _get_shipment_formulas,
}
