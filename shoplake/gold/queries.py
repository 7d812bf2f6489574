"""Queries for the gold tables. ``source`` is a lake or a folder of raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans.tables import open_tables


def gold_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, discounts, tax and buyers by day, channel, segment and payment method."""
    return open_tables(spark, source).read("daily_revenue")


def gold_customer_ltv(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's lifetime orders, spend, LTV tier and recency."""
    return open_tables(spark, source, as_of).read("customer_ltv")


def gold_product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's monthly sales, estimated profit and rank within its category."""
    return open_tables(spark, source).read("product_performance")


def gold_inventory_health(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each product's stock levels, inventory value and status across warehouses."""
    return open_tables(spark, source, as_of).read("inventory_health")


def gold_fulfillment_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly shipments, on-time rate and cost by carrier, warehouse and order channel."""
    return open_tables(spark, source).read("fulfillment_kpis")
