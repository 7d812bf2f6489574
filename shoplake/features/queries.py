"""Queries for feature tables and their components. ``source`` is a lake or a folder of feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.features import customers, deliveries, orders, products
from shoplake.features.backfill import backfill_snapshots
from shoplake.features.rfm import compute_rfm_scores
from shoplake.functions.dates import DEFAULT_AS_OF, month_ends
from shoplake.plans.tables import open_tables
from shoplake.sources.scratch import create_scratch_folder


def features_customer(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the churn feature table: one row per customer, labelled is_churned."""
    return open_tables(spark, source, as_of).read("customer_features")


def features_product(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the demand feature table: one row per product, labelled orders_30d."""
    return open_tables(spark, source, as_of).read("product_features")


def features_order_risk(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the fraud feature table: one row per order and payment, labelled is_anomaly."""
    return open_tables(spark, source, as_of).read("order_risk_features")


def features_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Return the delay feature table: one row per shipment, labelled is_delayed."""
    return open_tables(spark, source).read("delivery_features")


def customer_order_history(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each buyer's lifetime and 7-, 30-, 90- and 180-day paid order metrics."""
    tables = open_tables(spark, source, as_of)
    return customers.aggregate_order_history(
        *tables.many("order_facts", "payment_outcomes"), as_of
    )


def customer_activity_stats(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return payment failure metrics and 30-day clickstream metrics for every customer."""
    tables = open_tables(spark, source, as_of)
    customer_ids = tables.read("customer_contacts").select("customer_id")
    return customers.add_activity_stats(
        customer_ids, *tables.many("payment_outcomes", "browsing"), as_of
    )


def customer_order_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order amount mean and standard deviation, used to score new orders."""
    return orders.compute_customer_baseline(
        open_tables(spark, source).read("order_totals")
    )


def customer_rfm_scores(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary quintile scores."""
    return compute_rfm_scores(open_tables(spark, source, as_of).read("customer_ltv"))


def customer_lookback_backfill(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Backfill and return the lookback features for every month end of the as-of year."""
    inputs = open_tables(spark, source, as_of).many("order_totals", "payment_outcomes")
    return backfill_snapshots(
        *inputs,
        month_ends(as_of.year),
        target or create_scratch_folder(spark, "snapshots")
    )


def product_sales_velocity(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return 7-, 30- and 90-day units sold per product id, including ids not in the catalogue."""
    return products.compute_sales_velocity(
        open_tables(spark, source, as_of).read("order_baskets"), as_of
    )


def order_lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with lag features from the customer's previous order."""
    return orders.compute_lag_features(open_tables(spark, source).read("order_totals"))


def carrier_track_records(spark: SparkSession, source: str) -> DataFrame:
    """Return each carrier's on-time rate, mean transit time and mean delay over all deliveries."""
    return deliveries.compute_carrier_metrics(
        open_tables(spark, source).read("shipment_facts")
    )


def warehouse_delay_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return each warehouse's shipment delay rate."""
    return deliveries.compute_warehouse_metrics(
        open_tables(spark, source).read("shipment_facts")
    )


def delivery_history_point_in_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each shipment with carrier and warehouse metrics as of its ship date."""
    return deliveries.add_point_in_time_metrics(
        open_tables(spark, source).read("shipment_facts")
    )
