"""Clickstream queries. ``source`` is a lake root or a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.clickstream import activity, funnel, sessions
from shoplake.plans.tables import open_tables


def sessionize_clickstream(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each identified customer's events, splitting on gaps of more than 30 minutes."""
    return sessions.sessionize(open_tables(spark, source).read("customer_moments"))


def session_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions that reach product view, cart, checkout and purchase, by day and device."""
    return funnel.build_daily_funnel(open_tables(spark, source).read("visit_steps"))


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each day with events."""
    return activity.estimate_active_customers(
        open_tables(spark, source).read("daily_visitors")
    )
