"""Product features for demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from shoplake.functions.categories import to_flag, ordinal_encode
from shoplake.functions.dates import in_last_days
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.gold.tables import explode_sold_items
from shoplake.vocabulary import MARGIN_BUCKETS

VELOCITY_DAYS = (7, 30, 90)

# Days of supply reported for products with no sales in the last 30 days.
DAYS_OF_SUPPLY_SENTINEL = 999


def compute_sales_velocity(orders: DataFrame, as_of: date) -> DataFrame:
    """Count units sold in the last 7, 30 and 90 days for each product with recent sales."""
    recent_orders = orders.filter(in_last_days("order_date", max(VELOCITY_DAYS), as_of))
    velocity_aggs = {
        f"orders_{days}d": count_if(in_last_days("order_date", days, as_of))
        for days in VELOCITY_DAYS
    }
    return summarize(explode_sold_items(recent_orders), "product_id", **velocity_aggs)


def product_features(
    products: DataFrame, orders: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Build sales velocity, trend and inventory features per product, labelled orders_30d.

    Numeric nulls are set to 0.
    """
    inventory_stats = summarize(
        inventory,
        "product_id",
        total_available="sum(quantity_available)",
        total_on_hand="sum(quantity_on_hand)",
        num_warehouses="count(DISTINCT warehouse_id)",
        avg_days_since_restock="avg(days_since_restock)",
        n_reorder_flags="count_if(needs_reorder)",
    )
    catalogue = products.select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "brand",
        "unit_price",
        "unit_cost",
        "margin_pct",
        "weight_kg",
        "is_active",
        "margin_bucket",
        "price_tier",
    )
    with_velocity = catalogue.join(
        compute_sales_velocity(orders, as_of), "product_id", "left"
    )
    return derive_columns(
        with_velocity.join(inventory_stats, "product_id", "left"),
        velocity_trend_30_90="try_divide(orders_30d, orders_90d / 3)",
        daily_sales_rate_30d="orders_30d / 30",
        days_of_supply=f"if(orders_30d > 0, 30 * total_available / orders_30d, {DAYS_OF_SUPPLY_SENTINEL})",
        is_active_int=to_flag("is_active"),
        margin_bucket_encoded=ordinal_encode(
            "margin_bucket", MARGIN_BUCKETS, otherwise=0
        ),
    ).fillna(0)
