"""Stock and shipping reports. ``source`` is any source supported by ``plans.tables.open_tables``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from shoplake.functions.dates import DEFAULT_AS_OF, in_last_days
from shoplake.functions.expressions import derive_columns, round_columns, summarize
from shoplake.operators.breakdowns import aggregate_by_dimensions, build_sum_measures
from shoplake.plans.tables import open_tables

_IS_ALERT = "overall_stock_status != 'healthy'"
_ALERT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "overall_stock_status",
    "total_qty_available",
    "total_qty_on_hand",
    "warehouses_needing_reorder",
)


def stockout_alerts(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all active products that are out of stock or low on stock."""
    inventory = open_tables(spark, source, as_of).read("inventory_health")
    alerts = inventory.filter(f"is_active AND {_IS_ALERT}").select(
        *_ALERT_COLUMNS,
        "num_warehouses",
        "total_inventory_value",
        "avg_days_since_restock",
    )
    return round_columns(alerts, total_inventory_value=2, avg_days_since_restock=1)


def stock_alerts_top30(spark: SparkSession, source: str, limit: int = 30) -> DataFrame:
    """Return the most urgent stock alerts and the total alert count, including inactive products."""
    alerts = open_tables(spark, source).read("inventory_health").filter(_IS_ALERT)
    # Out-of-stock products have no available quantity, so they sort first.
    top_alerts = alerts.orderBy(
        "total_qty_available", asc_nulls_last("product_id")
    ).limit(limit)
    return derive_columns(
        top_alerts.select(*_ALERT_COLUMNS, "total_inventory_value"),
        total_alerts=alerts.selectExpr("count(*)").scalar(),
    )


def inventory_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate product count and inventory value by stock status and by category."""
    return aggregate_by_dimensions(
        open_tables(spark, source).read("inventory_health"),
        {"stock_status": "overall_stock_status", "category": "category"},
        products="count(*)",
        **build_sum_measures("total_inventory_value"),
    )


def carrier_scorecard(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute carrier KPIs for the last 12 weeks, using unweighted averages of weekly gold rows."""
    weekly_kpis = open_tables(spark, source, as_of).read("fulfillment_kpis")
    return summarize(
        weekly_kpis.filter(in_last_days("week", 12 * 7, as_of)),
        "carrier",
        total_shipments="sum(total_shipments)",
        delayed_shipments="sum(delayed_shipments)",
        avg_on_time_rate_pct="round(avg(on_time_rate_pct), 2)",
        avg_transit_days="round(avg(avg_transit_days), 2)",
        avg_delay_days="round(avg(avg_delay_days), 2)",
        total_shipping_cost="round(sum(total_shipping_cost), 2)",
        avg_cost_per_shipment="round(avg(avg_shipping_cost), 2)",
    )


def fulfillment_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate all-time shipment counts, on-time rate and transit time by carrier and by week."""
    on_time_count = "coalesce(sum(on_time_shipments), 0)"
    return aggregate_by_dimensions(
        open_tables(spark, source).read("fulfillment_kpis"),
        {"carrier": "carrier", "week": "week"},
        **build_sum_measures(
            "total_shipments", "on_time_shipments", "delayed_shipments"
        ),
        on_time_rate_pct=f"round(100 * {on_time_count} / sum(total_shipments), 1)",
        avg_transit_days="avg(avg_transit_days)",
    )
