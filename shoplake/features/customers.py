"""Customer features for churn prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from shoplake import vocabulary
from shoplake.functions.categories import ordinal_encode
from shoplake.functions.dates import days_since, in_last_days
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.gold.tables import ORDERS_PER_MONTH, get_paid_orders

LOOKBACK_DAYS = (7, 30, 90, 180)

# Event columns required by add_activity_stats.
EVENT_COLUMNS = (
    "customer_id",
    "session_id",
    "event_date",
    "is_purchase",
    "is_add_to_cart",
    "session_duration_s",
)


def aggregate_order_history(
    orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute lifetime and lookback metrics of each customer's paid orders in one aggregation."""
    lookback_aggs = {}
    for days in LOOKBACK_DAYS:
        is_recent = in_last_days("order_date", days, as_of)
        recent_amount = when(is_recent, col("total_amount"))
        lookback_aggs[f"orders_{days}d"] = count_if(is_recent)
        lookback_aggs[f"spend_{days}d"] = F.sum(recent_amount)
        lookback_aggs[f"avg_order_{days}d"] = avg(recent_amount)
    return summarize(
        get_paid_orders(orders.filter("customer_id IS NOT NULL"), payments),
        "customer_id",
        total_orders="count(*)",
        total_spend="sum(total_amount)",
        avg_order_value="avg(total_amount)",
        last_order_date="max(order_date)",
        first_order_date="min(order_date)",
        stddev_order_value="stddev_samp(total_amount)",
        n_anomalous_orders="count_if(is_anomaly)",
        **lookback_aggs,
    )


def add_activity_stats(
    customers: DataFrame, payments: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Add payment failure metrics and 30-day clickstream metrics to each customer."""
    payment_stats = summarize(
        payments,
        "customer_id",
        n_payments="count(*)",
        n_failed_payments="count_if(is_failed)",
        payment_failure_rate="avg(int(is_failed))",
    )
    event_stats = summarize(
        events.filter(in_last_days("event_date", 30, as_of)),
        "customer_id",
        clicks_30d="count(*)",
        sessions_30d="count(DISTINCT session_id)",
        purchases_30d="count_if(is_purchase)",
        add_to_cart_30d="count_if(is_add_to_cart)",
        avg_session_duration_30d="avg(session_duration_s)",
    )
    count_columns = [
        name
        for name, dtype in payment_stats.dtypes + event_stats.dtypes
        if dtype == "bigint"
    ]
    joined = customers.join(payment_stats, "customer_id", "left").join(
        event_stats, "customer_id", "left"
    )
    return joined.fillna(0, count_columns)


def account_features(customers: DataFrame) -> DataFrame:
    """Build the tenure and segment columns of ``customer_features`` used for order risk."""
    segment = ordinal_encode("segment", vocabulary.SEGMENTS).alias("segment_encoded")
    return customers.select("customer_id", "customer_tenure_days", segment).fillna(0)


def buyer_features(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Build the profile and order history columns of ``customer_features``."""
    return _add_derived_features(
        _join_order_history(customers, orders, payments, as_of), as_of
    )


def customer_features(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    events: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build profile, order, payment and clickstream features per customer, labelled is_churned.

    Each input is aggregated to one row per customer before joining. Numeric nulls are set to 0.
    """
    with_history = _join_order_history(customers, orders, payments, as_of)
    return _add_derived_features(
        add_activity_stats(with_history, payments, events, as_of), as_of
    )


def _join_order_history(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    profiles = customers.select(
        "customer_id",
        "age",
        "segment",
        "gender",
        "preferred_channel",
        "customer_tenure_days",
        "is_churned",
        "signup_date",
    )
    return profiles.join(
        aggregate_order_history(orders, payments, as_of), "customer_id", "left"
    )


def _add_derived_features(customers: DataFrame, as_of: date) -> DataFrame:
    return derive_columns(
        customers,
        days_since_last_order=days_since("last_order_date", as_of),
        order_frequency_per_month=ORDERS_PER_MONTH,
        segment_encoded=ordinal_encode("segment", vocabulary.SEGMENTS),
        gender_encoded=ordinal_encode("gender", vocabulary.GENDERS),
        channel_encoded=ordinal_encode(
            "preferred_channel", vocabulary.CONTACT_CHANNELS
        ),
    ).fillna(0)
