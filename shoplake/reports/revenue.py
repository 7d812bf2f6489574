"""Revenue reports. ``source`` is any source accepted by ``plans.tables.open_tables``.

Average order values and discount rates are simple averages of gold rows, not weighted by orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, try_divide

from shoplake.functions.categories import label_by_condition
from shoplake.functions.dates import DEFAULT_AS_OF, in_last_days, year_month
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.breakdowns import aggregate_by_dimensions, build_sum_measures
from shoplake.operators.frames import union_all
from shoplake.plans.tables import open_tables

_MEAN_ORDER_VALUE = "round(avg(avg_order_value), 2)"
_MEAN_DISCOUNT_RATE = "round(avg(discount_rate_pct), 2)"
_REVENUE = "round(sum(gross_revenue), 2)"


def revenue_last_30_days(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily revenue, order and discount metrics for the last 30 days."""
    revenue = open_tables(spark, source, as_of).read("daily_revenue")
    return summarize(
        revenue.filter(in_last_days("order_date", 30, as_of)),
        "order_date",
        daily_gross_revenue="sum(gross_revenue)",
        daily_net_revenue="sum(net_revenue)",
        daily_orders="sum(total_orders)",
        avg_order_value=_MEAN_ORDER_VALUE,
        daily_active_customers="sum(unique_customers)",
        avg_discount_rate_pct=_MEAN_DISCOUNT_RATE,
    )


def revenue_by_channel_90_days(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate revenue metrics by sales channel over the last 90 days."""
    revenue = open_tables(spark, source, as_of).read("daily_revenue")
    return summarize(
        revenue.filter(in_last_days("order_date", 90, as_of)),
        "channel",
        active_days="count(DISTINCT order_date)",
        total_orders="sum(total_orders)",
        total_revenue=_REVENUE,
        avg_order_value=_MEAN_ORDER_VALUE,
        total_discounts="round(sum(total_discounts), 2)",
        avg_discount_pct=_MEAN_DISCOUNT_RATE,
    )


def weekend_revenue_split(spark: SparkSession, source: str) -> DataFrame:
    """Compare all-time weekend and weekday revenue. Orders with a null date form a third row."""
    return summarize(
        open_tables(spark, source).read("daily_revenue"),
        "is_weekend",
        days="count(DISTINCT order_date)",
        total_orders="sum(total_orders)",
        total_revenue=_REVENUE,
        avg_order_value=_MEAN_ORDER_VALUE,
        avg_discount_pct=_MEAN_DISCOUNT_RATE,
    )


def revenue_month_over_month(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue and orders, with growth over the previous month that had sales."""
    monthly_totals = summarize(
        open_tables(spark, source).read("daily_revenue"),
        *to_aliased_columns(year_month=year_month("order_date")),
        gross_revenue=_REVENUE,
        total_orders="sum(total_orders)",
    )

    # An unpartitioned window is safe here because there is only one row per calendar month.
    def lag_by_month(column: str) -> Column:
        return lag(column).over(Window.orderBy("year_month"))

    def compute_growth_pct(column: str) -> Column:
        previous = lag_by_month(column)
        return F.round(try_divide(100 * (col(column) - previous), previous), 2)

    return derive_columns(
        monthly_totals,
        prev_revenue=lag_by_month("gross_revenue"),
        revenue_growth_pct=compute_growth_pct("gross_revenue"),
        order_growth_pct=compute_growth_pct("total_orders"),
    )


def revenue_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by day, month, channel, customer segment and day type (weekend/weekday)."""
    return aggregate_by_dimensions(
        open_tables(spark, source).read("daily_revenue"),
        {
            "day": "order_date",
            "month": year_month("order_date"),
            "channel": "channel",
            "segment": "customer_segment",
            "day_type": label_by_condition("is_weekend", "Weekend", "Weekday"),
        },
        **build_sum_measures(
            "gross_revenue", "net_revenue", "total_discounts", "total_orders"
        ),
        avg_discount_rate_pct="avg(discount_rate_pct)",
    )


def executive_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return all-time revenue, customer and delivery KPIs in a single row."""
    tables = open_tables(spark, source)
    sales_kpis = summarize(
        tables.read("daily_revenue"),
        **build_sum_measures(
            "gross_revenue", "net_revenue", "total_orders", "total_discounts"
        ),
        avg_order_value="avg(avg_order_value)",
        discount_rate_pct="coalesce(try_divide(sum(total_discounts), sum(gross_revenue)) * 100, 0)",
    )
    customer_kpis = summarize(
        tables.read("customer_ltv"),
        total_customers="count(*)",
        paying_customers="count_if(total_orders > 0)",
        churn_rate_pct="avg(int(is_churned)) * 100",
    )
    delivery_kpis = summarize(
        tables.read("fulfillment_kpis"), on_time_rate_pct="avg(on_time_rate_pct)"
    )
    kpis = union_all([sales_kpis, customer_kpis, delivery_kpis])
    return summarize(kpis, **{column: f"max({column})" for column in kpis.columns})
