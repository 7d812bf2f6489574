"""Customer reports. ``source`` is any source supported by ``plans.tables.open_tables``."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lead,
    lit,
    months_between,
    posexplode,
    trunc,
)

from shoplake.functions.categories import label_by_condition, ordinal_encode
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import (
    ColumnExpr,
    derive_columns,
    to_aliased_columns,
    round_columns,
    summarize,
)
from shoplake.gold.tables import get_ltv_orders
from shoplake.operators.breakdowns import aggregate_by_dimensions
from shoplake.operators.distributions import (
    unpivot_to_series,
    compute_dense_histogram,
    add_bin_edges,
)
from shoplake.plans.tables import open_tables
from shoplake.vocabulary import LTV_TIERS

_IS_ACTIVE_HIGH_VALUE = "ltv_tier IN ('top', 'high') AND NOT is_churned"


def top_customers_by_ltv(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, limit: int = 20
) -> DataFrame:
    """Return the buyers with the highest lifetime spend."""
    buyers = (
        open_tables(spark, source, as_of)
        .read("customer_ltv")
        .filter("total_orders > 0")
    )
    top_spenders = _get_top_spenders(buyers, limit).select(
        "customer_id",
        "full_name",
        "email",
        "segment",
        "state",
        "total_orders",
        "total_spend",
        "avg_order_value",
        "ltv_tier",
        "days_since_last_order",
        "orders_per_month",
        "is_churned",
        "customer_tenure_days",
    )
    return round_columns(
        top_spenders, total_spend=2, avg_order_value=2, orders_per_month=3
    )


def churn_risk_cohort(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all non-churned, high-value customers who last ordered 60 to 180 days ago."""
    customers = open_tables(spark, source, as_of).read("customer_ltv")
    cohort = customers.filter(
        f"{_IS_ACTIVE_HIGH_VALUE} AND days_since_last_order BETWEEN 60 AND 180"
    )
    return round_columns(cohort, total_spend=2).select(
        "customer_id",
        "full_name",
        "email",
        "segment",
        "total_spend",
        "ltv_tier",
        "days_since_last_order",
        "total_orders",
        "is_churned",
    )


def churn_risk_top20(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, limit: int = 20
) -> DataFrame:
    """Return the top non-churned, high-value customers with no order in 60 days, for outreach."""
    customers = open_tables(spark, source, as_of).read("customer_ltv")
    at_risk = customers.filter(
        f"{_IS_ACTIVE_HIGH_VALUE} AND (days_since_last_order <= 60) IS NOT TRUE"
    )
    return _get_top_spenders(at_risk, limit).select(
        "customer_id",
        "full_name",
        "segment",
        "total_spend",
        "total_orders",
        "days_since_last_order",
        "ltv_tier",
    )


def customer_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by LTV tier and by segment, including a sort order for the tiers."""
    customer_counts = aggregate_by_dimensions(
        open_tables(spark, source).read("customer_ltv"),
        {"ltv_tier": "ltv_tier", "segment": "segment"},
        customers="count(*)",
    )
    return derive_columns(
        customer_counts, tier_order=ordinal_encode("member", LTV_TIERS, otherwise=None)
    )


def customer_spend_histogram(
    spark: SparkSession, source: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of buyers' lifetime spend, including empty bins."""
    buyers = open_tables(spark, source).read("customer_ltv").filter("total_orders > 0")
    histogram = compute_dense_histogram(
        unpivot_to_series(buyers, ["total_spend"]), bins
    )
    counts = histogram.select(
        "*", posexplode("bin_counts").alias("position", "customers")
    )
    numbered_bins = derive_columns(counts, bin_no="position + 1")
    return add_bin_edges(numbered_bins).select(
        "bin_no", "bin_low", "bin_high", "customers"
    )


def customer_scatter_sample(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, limit: int = 2000
) -> DataFrame:
    """Return a deterministic sample for scatter plots of spend vs. recency and spend vs. clicks."""
    tables = open_tables(spark, source, as_of)

    def sample_points(
        chart: str, customers: DataFrame, x_column: str, series: ColumnExpr
    ) -> DataFrame:
        columns = to_aliased_columns(
            chart=lit(chart),
            customer_id="customer_id",
            x=col(x_column).cast("double"),
            y="total_spend",
            series=series,
        )
        return customers.select(*columns).orderBy("customer_id").limit(limit)

    buyers = tables.read("customer_ltv").filter("days_since_last_order IS NOT NULL")
    recency = sample_points(
        "recency_spend", buyers, "days_since_last_order", "ltv_tier"
    )
    clicks = sample_points(
        "clicks_spend", tables.read("customer_features"), "clicks_30d", churn_label()
    )
    return recency.union(clicks)


def churn_label() -> Column:
    """Map ``is_churned`` to the chart label 'Churned' or 'Active'."""
    return label_by_condition("is_churned", "Churned", "Active")


def _get_top_spenders(customers: DataFrame, limit: int) -> DataFrame:
    return customers.orderBy(desc("total_spend"), "customer_id").limit(limit)


def customer_cohort_retention(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first order month."""
    customers, orders, payments = open_tables(spark, source, as_of).many(
        "customer_segments", "order_totals", "payment_outcomes"
    )
    # Aggregate per customer and month so both windows below have at most one row per month in
    # each partition.
    monthly_activity = summarize(
        get_ltv_orders(orders.filter(col("order_date") <= as_of), payments),
        "customer_id",
        trunc("order_date", "month").alias("month"),
        orders="count(*)",
        spend="sum(total_amount)",
    ).join(customers, "customer_id", "left_semi")
    with_cohort = derive_columns(
        monthly_activity, cohort_month="min(month) OVER (PARTITION BY customer_id)"
    )
    cohort_activity = summarize(
        derive_columns(
            with_cohort, months_since="int(months_between(month, cohort_month))"
        ),
        "cohort_month",
        "months_since",
        active_customers="count(*)",
        orders="sum(orders)",
        spend="coalesce(sum(spend), 0)",
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_age_months = months_between(lit(as_of.replace(day=1)), "cohort_month").cast(
        "int"
    )
    cohort_metrics = derive_columns(
        cohort_activity,
        cohort_customers=first("active_customers").over(cohort_window),
        spend_so_far=F.sum("spend").over(cohort_window),
        quiet_until=coalesce(
            lead("months_since").over(cohort_window) - 1, cohort_age_months
        ),
    )
    # Fill gaps by generating rows for the inactive months that follow each active month.
    gap_filled = cohort_metrics.selectExpr(
        "*", "explode(sequence(0, quiet_until - months_since)) AS quiet"
    )
    activity_columns = ("active_customers", "orders", "spend")
    return gap_filled.selectExpr(
        "cohort_month",
        "months_since + quiet AS months_since",
        "cohort_customers",
        *(f"if(quiet = 0, {name}, 0) AS {name}" for name in activity_columns),
        "if(quiet = 0, active_customers / cohort_customers, 0) AS retention_rate",
        "spend_so_far / cohort_customers AS cumulative_spend_per_customer",
    )
