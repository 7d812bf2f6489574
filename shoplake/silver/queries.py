"""Queries for the silver tables. ``source`` is a lake or a directory of raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans.tables import open_tables
from shoplake.silver.identity import resolve_identities


def silver_customers(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest record per account, typed and normalised, with full name and tenure."""
    return open_tables(spark, source, as_of).read("customers_clean")


def silver_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record per product, with its margin bucket and price tier."""
    return open_tables(spark, source).read("products_clean")


def silver_orders(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest record per order, with calendar fields and customer attributes."""
    return open_tables(spark, source, as_of).read("orders_enriched")


def silver_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record per payment, with status flags and payment lag in minutes."""
    return open_tables(spark, source).read("payments_validated")


def silver_inventory(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest version of each inventory record, with availability and a reorder flag."""
    return open_tables(spark, source, as_of).read("inventory_clean")


def silver_clickstream(spark: SparkSession, source: str) -> DataFrame:
    """Return typed, deduplicated clickstream events with date, hour, flags and device category."""
    return open_tables(spark, source).read("clickstream_sessions")


def silver_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record per shipment, with transit days and an on-time flag."""
    return open_tables(spark, source).read("shipments_enriched")


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each account to a person by matching emails and phone numbers."""
    return resolve_identities(
        *open_tables(spark, source).many("customer_contacts", "customer_ltv")
    )
