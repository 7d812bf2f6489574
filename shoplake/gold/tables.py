"""The five gold KPI tables, built from the silver layer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shoplake.functions.categories import bucketize, is_in
from shoplake.functions.dates import days_since, year_month
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.functions.parsing import explode_basket
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import rank_descending
from shoplake.vocabulary import SOLD_STATUSES

# Minimum lifetime spend in dollars for each LTV tier; any lower positive spend is 'low'.
LTV_TIER_THRESHOLDS = {"top": 5000, "high": 1000, "medium": 200}

# Floating-point sums vary slightly with summation order. Limiting precision to nine decimals makes
# equal revenues tie and keeps integer quotients from being truncated down, in every run.
REVENUE_SORT_KEY = "rint(attributed_revenue * 1e9)"
_ESTIMATED_UNITS = "try_cast(attributed_revenue / unit_price + 5e-10 AS bigint)"

SHIPPING_WEEK = "trunc(date(shipped_at), 'week')"
ORDERS_PER_MONTH = (
    "if(customer_tenure_days > 0, total_orders / (customer_tenure_days / 30), NULL)"
)


def get_paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order and successful payment, including the payment method."""
    successful_payments = payments.filter("payment_status = 'success'").select(
        "order_id", "payment_method"
    )
    return join_skewed(orders, successful_payments, "order_id", "inner")


def get_ltv_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the paid orders that count towards lifetime value, including returned orders."""
    return get_paid_orders(
        orders.filter(is_in("status", (*SOLD_STATUSES, "returned"))), payments
    )


def explode_sold_items(orders: DataFrame) -> DataFrame:
    """Explode sold orders into one row per line item, keeping all order columns."""
    sold_orders = orders.filter(is_in("status", SOLD_STATUSES))
    return sold_orders.select("*", explode_basket().alias("product_id"))


def daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate revenue of sold, paid orders by day, channel, customer segment and payment method.

    net_revenue subtracts the discount even though the order total is already net of it. This
    matches the established definition of the metric.
    """
    daily_totals = summarize(
        get_paid_orders(orders.filter(is_in("status", SOLD_STATUSES)), payments),
        "order_date",
        "channel",
        "customer_segment",
        "payment_method",
        "is_weekend",
        total_orders="count(*)",
        gross_revenue="sum(total_amount)",
        total_discounts="sum(discount_amount)",
        total_tax="sum(tax_amount)",
        net_revenue="sum(total_amount - discount_amount)",
        avg_order_value="avg(total_amount)",
        unique_customers="count(DISTINCT customer_id)",
        total_items_sold="sum(num_items)",
        anomalous_orders="sum(int(is_anomaly))",
    )
    discount_rate = "round(total_discounts / gross_revenue * 100, 2)"
    return derive_columns(
        daily_totals,
        revenue_per_customer="if(unique_customers > 0, gross_revenue / unique_customers, 0)",
        discount_rate_pct=f"if(gross_revenue > 0, {discount_rate}, 0)",
    )


def customer_ltv(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute lifetime orders, spend, LTV tier and recency for every customer."""
    lifetime_stats = summarize(
        get_ltv_orders(orders, payments),
        "customer_id",
        total_orders="count(*)",
        total_spend="sum(total_amount)",
        avg_order_value="avg(total_amount)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
        active_days="count(DISTINCT order_date)",
        anomalous_orders="count_if(is_anomaly)",
    )
    profiles = customers.select(
        "customer_id",
        "full_name",
        "email",
        "segment",
        "state",
        "signup_date",
        "customer_tenure_days",
        "is_churned",
        "churn_date",
        "preferred_channel",
        "age",
        "gender",
    )
    joined = profiles.join(lifetime_stats, "customer_id", "left")
    spend_tier = bucketize("total_spend", LTV_TIER_THRESHOLDS, "low")
    return derive_columns(
        joined.fillna(0, ["total_orders", "total_spend", "anomalous_orders"]),
        ltv_tier=when(col("total_spend") > 0, spend_tier).otherwise("no_purchase"),
        days_since_last_order=days_since("last_order_date", as_of),
        orders_per_month=ORDERS_PER_MONTH,
    )


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly demand, revenue and estimated profit for each product sold.

    Orders have no line-item prices, so the full order total is attributed to each line item, and
    units are estimated from that revenue and the list price.
    """
    return _join_products(_aggregate_monthly_sales(orders), products)


def _aggregate_monthly_sales(orders: DataFrame) -> DataFrame:
    return summarize(
        explode_sold_items(derive_columns(orders, year_month=year_month("order_date"))),
        "product_id",
        "year_month",
        times_ordered="count(*)",
        unique_buyers="count(DISTINCT customer_id)",
        attributed_revenue="sum(total_amount)",
        avg_basket_value="avg(total_amount)",
    )


def _join_products(monthly_sales: DataFrame, products: DataFrame) -> DataFrame:
    catalogue = products.select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "brand",
        "unit_price",
        "unit_cost",
        "margin_pct",
        "margin_bucket",
        "price_tier",
        "is_active",
    )
    sales = derive_columns(
        monthly_sales.join(catalogue, "product_id", "left"),
        estimated_units_sold=f"if(unit_price > 0, {_ESTIMATED_UNITS}, 0)",
    )
    return derive_columns(
        sales,
        estimated_cogs="estimated_units_sold * unit_cost",
        estimated_gross_profit="attributed_revenue - estimated_units_sold * unit_cost",
    )


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``product_sales`` with each product's revenue rank within its category and month."""
    categories = products.select("product_id", "category")
    rank_column = "category_revenue_rank"
    monthly_sales = _aggregate_monthly_sales(orders).join(
        categories, "product_id", "left"
    )
    ranked = rank_descending(
        monthly_sales, rank_column, ["category", "year_month"], REVENUE_SORT_KEY
    )
    sales = _join_products(ranked.drop("category"), products)
    return sales.selectExpr(f"* EXCEPT ({rank_column})", rank_column)


def inventory_health(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stock, value at catalogue cost and status per stocked product across warehouses."""
    inventory_stats = summarize(
        inventory,
        "product_id",
        total_qty_on_hand="sum(quantity_on_hand)",
        total_qty_available="sum(quantity_available)",
        total_qty_reserved="sum(quantity_reserved)",
        num_warehouses="count(DISTINCT warehouse_id)",
        warehouses_needing_reorder="sum(int(needs_reorder))",
        avg_days_since_restock="avg(days_since_restock)",
    )
    catalogue = products.select(
        "product_id", "product_name", "category", "unit_price", "unit_cost", "is_active"
    )
    return derive_columns(
        catalogue.join(inventory_stats, "product_id", "right"),
        total_inventory_value="total_qty_on_hand * unit_cost",
        overall_stock_status="""CASE WHEN total_qty_available = 0 THEN 'out_of_stock'
                                     WHEN warehouses_needing_reorder > 0 THEN 'low_stock'
                                     ELSE 'healthy' END""",
    )


def fulfillment_kpis(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute weekly volume, on-time performance and cost by carrier, warehouse and order channel.

    The on-time and delay rates use all shipments as the denominator, including undelivered ones.
    """
    with_week = derive_columns(shipments, week=SHIPPING_WEEK)
    weekly_totals = summarize(
        join_skewed(with_week, orders.select("order_id", "channel"), "order_id"),
        "week",
        "carrier",
        "origin_warehouse",
        "channel",
        total_shipments="count(*)",
        delayed_shipments="sum(int(is_delayed))",
        on_time_shipments="sum(int(on_time))",
        avg_transit_days="avg(transit_days)",
        avg_delay_days="avg(delay_days)",
        total_shipping_cost="sum(shipping_cost)",
        avg_shipping_cost="avg(shipping_cost)",
    )
    return derive_columns(
        weekly_totals,
        on_time_rate_pct="round(100 * on_time_shipments / total_shipments, 2)",
        delay_rate_pct="round(100 * delayed_shipments / total_shipments, 2)",
    )
