"""Product reports. ``source`` is any source supported by ``plans.tables.open_tables``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import derive_columns, round_columns, summarize
from shoplake.gold.tables import REVENUE_SORT_KEY, explode_sold_items
from shoplake.operators.breakdowns import build_sum_measures
from shoplake.operators.joins import join_skewed
from shoplake.plans.tables import open_tables
from shoplake.sources.scratch import materialize


def top_products_this_month(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, limit: int = 10
) -> DataFrame:
    """Return the top products by attributed revenue in the month of the as-of date."""
    sales = open_tables(spark, source, as_of).read("product_sales")
    top_products = _get_top_products(
        sales.filter(col("year_month") == f"{as_of:%Y-%m}"), limit
    )
    # Ranking after the limit is safe: any product with higher revenue is also in the top N.
    category_window = Window.partitionBy("category").orderBy(
        expr(REVENUE_SORT_KEY).desc()
    )
    ranked = top_products.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "times_ordered",
        "unique_buyers",
        "attributed_revenue",
        "estimated_units_sold",
        "estimated_gross_profit",
        "margin_bucket",
        "price_tier",
        rank().over(category_window).alias("category_revenue_rank"),
    )
    return round_columns(
        _get_top_products(ranked, limit), attributed_revenue=2, estimated_gross_profit=2
    )


def top_products_all_time(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return the top catalog products by all-time attributed revenue."""
    sales = open_tables(spark, source).read("product_sales")
    revenue_by_product = summarize(
        sales.filter("product_name IS NOT NULL AND category IS NOT NULL"),
        "product_id",
        "product_name",
        "category",
        **build_sum_measures("attributed_revenue"),
    )
    return _get_top_products(revenue_by_product, limit)


def product_revenue_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate attributed revenue by category, by margin bucket, and by category and month."""
    sales = open_tables(spark, source).read("product_sales")
    unpivoted = sales.selectExpr(
        "attributed_revenue",
        """stack(3,
                 'category', category, NULL,
                 'margin_bucket', margin_bucket, NULL,
                 'category_month', if(year_month IS NULL, NULL, category), year_month
           ) AS (dimension, member, year_month)""",
    )
    return summarize(
        unpivoted.filter("member IS NOT NULL"),
        "dimension",
        "member",
        "year_month",
        **build_sum_measures("attributed_revenue"),
    )


def top_velocity_products(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, limit: int = 20
) -> DataFrame:
    """Return the top products by 30-day order count, with velocity trend and days of supply."""
    products = open_tables(spark, source, as_of).read("product_features")
    velocity_metrics = products.select(
        "product_id",
        "product_name",
        "category",
        "orders_7d",
        "orders_30d",
        "orders_90d",
        "velocity_trend_30_90",
        "days_of_supply",
    )
    return velocity_metrics.orderBy(desc("orders_30d"), "product_id").limit(limit)


def _get_top_products(products: DataFrame, limit: int) -> DataFrame:
    return products.orderBy(expr(REVENUE_SORT_KEY).desc(), "product_id").limit(limit)


def product_basket_affinity(
    spark: SparkSession, source: str, min_baskets: int = 2
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_baskets`` baskets."""
    orders, products = open_tables(spark, source).many(
        "order_baskets", "products_clean"
    )
    order_items = explode_sold_items(orders).select("order_id", "product_id").distinct()
    valid_items = materialize(
        join_skewed(order_items, products.select("product_id"), "product_id", "inner")
    )
    basket_count = valid_items.selectExpr("count(DISTINCT order_id)").scalar()
    # Apriori pruning: an infrequent product cannot be part of a frequent pair.
    frequent_products = summarize(valid_items, "product_id", n="count(*)").filter(
        col("n") >= min_baskets
    )
    frequent_items = join_skewed(valid_items, frequent_products, "product_id", "inner")
    join_sides = (
        frequent_items.toDF("order_id", f"product_{side}", f"orders_{side}")
        for side in "ab"
    )
    product_pairs = join_skewed(*join_sides, "order_id", "inner").filter(
        "product_a < product_b"
    )
    pair_counts = product_pairs.groupBy(
        "product_a", "product_b", "orders_a", "orders_b"
    ).count()
    pair_orders = col("pair_orders")
    return derive_columns(
        pair_counts.selectExpr(
            "product_a", "product_b", "count AS pair_orders", "orders_a", "orders_b"
        ),
        support=pair_orders / basket_count,
        confidence_a_to_b="pair_orders / orders_a",
        confidence_b_to_a="pair_orders / orders_b",
        lift=expr("pair_orders / orders_a / orders_b") * basket_count,
    ).filter(pair_orders >= min_baskets)
