"""Order-level fraud and lag features."""

from pyspark.sql import DataFrame

from shoplake.functions.categories import to_flag, ordinal_encode
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.frames import union_all
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import add_previous_row

# Channels and payment methods encoded individually; all others share the next ordinal code.
ENCODED_CHANNELS = ("web", "mobile_app", "in_store")
ENCODED_PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "apple_pay")

HIGH_DISCOUNT_SHARE = 0.30

# Floating-point error can make the standard deviation of identical amounts slightly nonzero.
_FLOAT_TOLERANCE = 1e-9


def compute_customer_baseline(orders: DataFrame) -> DataFrame:
    """Compute the count, mean amount and stddev of each customer's non-cancelled orders."""
    return summarize(
        orders.filter("status != 'cancelled' AND customer_id IS NOT NULL"),
        "customer_id",
        cust_avg_order="avg(total_amount)",
        cust_stddev_order="stddev_samp(total_amount)",
        cust_total_orders="count(*)",
    )


def order_risk_features(
    orders: DataFrame, payments: DataFrame, customer_features: DataFrame
) -> DataFrame:
    """Build fraud features per order and payment against customer baselines, labelled is_anomaly.

    An order without payments appears once. Numeric nulls are set to 0.
    """
    profiles = customer_features.select(
        "customer_id", "segment_encoded", "customer_tenure_days"
    )
    # The payments join implies this filter. Applying it to both branches lets them reuse a shuffle.
    valid_orders = orders.filter("order_id IS NOT NULL")
    customers = compute_customer_baseline(valid_orders).join(
        profiles, "customer_id", "full"
    )
    # Encode strings before joining to reduce shuffle size.
    encoded_orders = derive_columns(
        valid_orders,
        has_promo=to_flag("promo_code IS NOT NULL"),
        channel_encoded=ordinal_encode(
            "channel", ENCODED_CHANNELS, len(ENCODED_CHANNELS)
        ),
    )
    enriched = join_skewed(
        _join_payments(encoded_orders, payments), customers, "customer_id"
    )
    z_score = "(total_amount - cust_avg_order) / cust_stddev_order"
    return enriched.select(
        "order_id",
        "payment_id",
        "customer_id",
        "order_date",
        "total_amount",
        "num_items",
        "discount_amount",
        "tax_amount",
        "subtotal",
        "payment_lag_minutes",
        *to_aliased_columns(
            amount_z_score=f"if(cust_stddev_order > {_FLOAT_TOLERANCE}, {z_score}, 0)"
        ),
        "cust_avg_order",
        "cust_stddev_order",
        "cust_total_orders",
        "customer_tenure_days",
        "order_hour",
        "order_dow",
        "is_weekend",
        *to_aliased_columns(
            is_first_order=to_flag("cust_total_orders = 1"),
            is_night_order=to_flag("order_hour < 6"),
            has_promo="has_promo",
            high_discount=to_flag(
                f"try_divide(discount_amount, subtotal) > {HIGH_DISCOUNT_SHARE}"
            ),
            is_failed="is_failed",
            channel_encoded="channel_encoded",
            payment_method_encoded=f"coalesce(method_code, {len(ENCODED_PAYMENT_METHODS)})",
        ),
        "segment_encoded",
        "is_anomaly",
    ).fillna(0)


def _join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Emulate a left join with an inner join by adding a null payment for each unmatched order.

    Spark cannot split a hot key, such as a placeholder order id, on the right side of a left join.
    """
    method_code = ordinal_encode("payment_method", ENCODED_PAYMENT_METHODS, None).alias(
        "method_code"
    )
    attempts = payments.select(
        "order_id", "payment_id", method_code, "payment_lag_minutes", "is_failed"
    )
    payment_order_ids = attempts.select("order_id").distinct()
    unmatched_order_ids = orders.select("order_id").join(
        payment_order_ids, "order_id", "left_anti"
    )
    return join_skewed(
        orders, union_all([attempts, unmatched_order_ids]), "order_id", "inner"
    )


def compute_lag_features(orders: DataFrame) -> DataFrame:
    """Compute each dated order's sequence number and previous-order features per customer."""
    columns = ["order_id", "customer_id", "order_date", "total_amount"]
    valid_orders = orders.select(*columns).dropna(subset=["customer_id", "order_date"])
    return add_previous_row(
        valid_orders, group=["customer_id"], order=["order_date", "order_id"]
    ).select(
        *columns,
        *to_aliased_columns(
            order_seq="position",
            prev_order_id="previous.order_id",
            prev_total_amount="previous.total_amount",
            days_since_prev_order="datediff(order_date, previous.order_date)",
            amount_change="total_amount - previous.total_amount",
        ),
    )
