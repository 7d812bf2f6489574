"""Delivery delay features and historical carrier and warehouse performance metrics.

Metrics are computed from totals per carrier and warehouse, which are materialized first to give
Spark accurate size statistics. They are usually small enough to broadcast, which avoids shuffling
shipments on the low-cardinality carrier key. Otherwise Spark falls back to a skew join.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from shoplake.functions.categories import to_flag, ordinal_encode
from shoplake.functions.dates import is_weekend
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize
from shoplake.vocabulary import CARRIERS, WAREHOUSES

# Channels encoded individually; all others share the next ordinal code.
ENCODED_CHANNELS = ("web", "mobile_app")

_IS_DELIVERED = "status = 'delivered'"


class _MetricSpec(NamedTuple):
    """A grouping column, its delivery count column, and the expression each metric averages."""

    column: str
    deliveries: str
    means: dict[str, str]


_CARRIER_SPEC = _MetricSpec(
    "carrier",
    "carrier_deliveries",
    {
        "carrier_ontime_rate": "int(on_time)",
        "carrier_avg_transit": "transit_days",
        "carrier_avg_delay": "delay_days",
    },
)
_WAREHOUSE_SPEC = _MetricSpec(
    "origin_warehouse", "wh_deliveries", {"wh_delay_rate": "int(is_delayed)"}
)


def compute_carrier_metrics(shipments: DataFrame) -> DataFrame:
    """Compute each carrier's on-time rate and mean transit and delay over delivered shipments."""
    return _compute_metrics(
        _aggregate_totals(shipments, delivered=_IS_DELIVERED).filter("delivered"),
        _CARRIER_SPEC,
    )


def compute_warehouse_metrics(shipments: DataFrame) -> DataFrame:
    """Compute each warehouse's delay rate over shipments of any status."""
    return _compute_metrics(_aggregate_totals(shipments), _WAREHOUSE_SPEC)


def delivery_features(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build order, calendar, carrier and warehouse features per shipment, labelled is_delayed.

    Carrier and warehouse metrics cover the full history, including the shipment itself; use
    ``add_point_in_time_metrics`` to avoid label leakage. Numeric nulls are set to 0.
    """
    totals = materialize(_aggregate_totals(shipments, delivered=_IS_DELIVERED))
    order_details = orders.select("order_id", "num_items", "total_amount", "channel")
    enriched = join_skewed(shipments, order_details, "order_id")
    enriched = join_skewed(
        enriched, _compute_metrics(totals.filter("delivered"), _CARRIER_SPEC), "carrier"
    )
    enriched = join_skewed(
        enriched, _compute_metrics(totals, _WAREHOUSE_SPEC), "origin_warehouse"
    )
    return enriched.select(
        "shipment_id",
        "order_id",
        "customer_id",
        "num_items",
        "total_amount",
        "weight_kg",
        "shipping_cost",
        *to_aliased_columns(
            ship_hour="hour(shipped_at)",
            ship_dow="dayofweek(shipped_at)",
            ship_month="month(shipped_at)",
            is_weekend_ship=to_flag(is_weekend("shipped_at")),
        ),
        *_CARRIER_SPEC.means,
        *_WAREHOUSE_SPEC.means,
        *to_aliased_columns(
            carrier_encoded=ordinal_encode("carrier", CARRIERS),
            warehouse_encoded=ordinal_encode("origin_warehouse", WAREHOUSES),
            channel_encoded=ordinal_encode(
                "channel", ENCODED_CHANNELS, len(ENCODED_CHANNELS)
            ),
            is_delayed=to_flag("is_delayed"),
        ),
        "delay_days",
    ).fillna(0)


def add_point_in_time_metrics(shipments: DataFrame) -> DataFrame:
    """Return each shipment with carrier and warehouse metrics as of its ship date.

    A delivery outcome becomes available the day after the later of its ship and delivery dates.
    Each shipment emits a row for its ship date, and a delivered one also contributes its values on
    its availability date. Aggregating by day keeps the running-total window at one row per key and
    day, regardless of shipment volume.
    """
    with_ship_date = derive_columns(shipments, ship_date="date(shipped_at)")
    is_complete = (
        f"{_IS_DELIVERED} AND ship_date IS NOT NULL AND actual_delivery IS NOT NULL"
    )
    available_date = (
        f"if({is_complete}, date_add(greatest(ship_date, actual_delivery), 1), NULL)"
    )
    stack_expr = f"stack(2, ship_date, FALSE, {available_date}, TRUE) AS (day, known)"
    events = with_ship_date.selectExpr("*", stack_expr).filter("day IS NOT NULL")
    daily_totals = materialize(
        _aggregate_totals(events, ship_date="day", known="known")
    )

    enriched = with_ship_date.select(
        "shipment_id", "carrier", "origin_warehouse", "ship_date"
    )
    for spec in (_CARRIER_SPEC, _WAREHOUSE_SPEC):
        enriched = join_skewed(
            enriched,
            _compute_cumulative_metrics(daily_totals, spec),
            [spec.column, "ship_date"],
        )
    return enriched.fillna(0, [_CARRIER_SPEC.deliveries, _WAREHOUSE_SPEC.deliveries])


def _aggregate_totals(shipments: DataFrame, **extra_keys: str) -> DataFrame:
    """Aggregate the sum and count for each mean by carrier, warehouse and any extra keys."""
    aggs = {"shipments": "count(*)"}
    for name, expr in (_CARRIER_SPEC.means | _WAREHOUSE_SPEC.means).items():
        aggs |= {f"{name}_sum": f"sum({expr})", f"{name}_n": f"count({expr})"}
    return summarize(
        shipments,
        _CARRIER_SPEC.column,
        _WAREHOUSE_SPEC.column,
        *to_aliased_columns(**extra_keys),
        **aggs,
    )


def _compute_metrics(totals: DataFrame, spec: _MetricSpec) -> DataFrame:
    means = {name: f"try_divide(sum({name}_sum), sum({name}_n))" for name in spec.means}
    return summarize(totals.dropna(subset=spec.column), spec.column, **means)


def _compute_cumulative_metrics(
    daily_totals: DataFrame, spec: _MetricSpec
) -> DataFrame:
    total_columns = [
        "shipments",
        *(f"{name}_{suffix}" for name in spec.means for suffix in ("sum", "n")),
    ]
    daily_aggs = {
        column: f"sum({column}) FILTER (WHERE known)" for column in total_columns
    }
    cumulative_window = Window.partitionBy(spec.column).orderBy("ship_date")
    running_totals = {
        column: F.sum(column).over(cumulative_window) for column in total_columns
    }

    metrics = {spec.deliveries: running_totals["shipments"]}
    for name in spec.means:
        metrics[name] = try_divide(
            running_totals[f"{name}_sum"], running_totals[f"{name}_n"]
        )
    daily_increments = summarize(daily_totals, spec.column, "ship_date", **daily_aggs)
    return daily_increments.select(
        spec.column, "ship_date", *to_aliased_columns(**metrics)
    )
