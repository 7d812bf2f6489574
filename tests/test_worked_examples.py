"""Check gold and feature tables against hand-computed results for a small synthetic dataset."""

from datetime import date

import pytest

from shoplake.plans.tables import open_tables
from tests.support import assert_matches_worked_example, parse_rows, write_feeds

FEEDS = {
    "customers": parse_rows(
        "customer_id segment signup_date",
        "ann GOLD 2024-11-01",
        "bob - 2024-12-31",
        "cy silver -",
    ),
    "products": parse_rows(
        "product_id category unit_price unit_cost margin_pct",
        "pen office 30 10 60",
        "ink office 0 4 35",
        "mat office 5 2 34.9",
    ),
    "orders": parse_rows(
        "order_id customer_id order_date order_timestamp status channel product_ids "
        "subtotal discount_amount total_amount",
        "twice ann 2024-12-24 2024-12-24T05:59:59 shipped web pen|ink 100 30 100",
        "edge ann 2024-12-23 2024-12-23T06:00:00 returned web mat 100 31 800",
        "old bob 2024-11-30 - delivered - pen|pen 0 5 199.99",
        "unpaid - - - confirmed phone gone - - 7",
    ),
    "payments": parse_rows(
        "payment_id order_id customer_id payment_method payment_status",
        "p1 twice ann paypal success",
        "p2 twice ann paypal success",
        "p3 edge ann paypal success",
        "p4 edge ann paypal failed",
        "p5 old bob - success",
    ),
    "inventory": parse_rows(
        "inventory_id product_id warehouse_id quantity_on_hand quantity_reserved reorder_point",
        "i1 pen WH_EAST 10 4 6",
        "i2 pen WH_WEST 3 0 2",
        "i3 ink WH_EAST 2 5 0",
        "i4 mat - 9 0 8",
    ),
    "shipments": parse_rows(
        "shipment_id order_id carrier origin_warehouse status shipped_at estimated_delivery "
        "actual_delivery is_delayed",
        "s1 twice UPS WH_WEST delivered 2024-12-23T00:00:00 2024-12-26 2024-12-26 no",
        "s2 twice UPS WH_WEST delivered 2024-12-24T10:00:00 2024-12-27 2024-12-28 yes",
        "s3 edge UPS WH_WEST lost 2024-12-29T23:59:59 2025-01-02 - no",
        "s4 none - - lost - - - -",
    ),
}

# Table name -> (key columns, checked columns, expected values for every row by key).
EXPECTED_RESULTS = {
    "daily_revenue": (
        "order_date channel customer_segment payment_method",
        "is_weekend total_orders gross_revenue net_revenue unique_customers discount_rate_pct",
        {
            (date(2024, 12, 24), "web", "gold", "paypal"): (False, 2, 200, 140, 1, 30),
            (date(2024, 11, 30), None, "unknown", None): (
                True,
                1,
                199.99,
                194.99,
                1,
                2.5,
            ),
        },
    ),
    "customer_ltv": (
        "customer_id",
        "total_orders total_spend active_days ltv_tier days_since_last_order orders_per_month",
        {
            "ann": (3, 1000, 2, "high", 7, 1.5),
            "bob": (1, 199.99, 1, "low", 31, None),
            "cy": (0, 0, None, "no_purchase", None, None),
        },
    ),
    "product_performance": (
        "product_id year_month",
        "times_ordered attributed_revenue estimated_units_sold estimated_cogs "
        "category_revenue_rank",
        {
            ("pen", "2024-12"): (1, 100, 3, 30, 1),
            ("ink", "2024-12"): (1, 100, 0, 0, 1),
            ("pen", "2024-11"): (2, 399.98, 13, 130, 1),
            ("gone", None): (1, 7, 0, None, 1),
        },
    ),
    "inventory_health": (
        "product_id",
        "total_qty_available num_warehouses total_inventory_value overall_stock_status",
        {
            "pen": (9, 2, 130, "low_stock"),
            "ink": (0, 1, 8, "out_of_stock"),
            "mat": (9, 0, 18, "healthy"),
        },
    ),
    "fulfillment_kpis": (
        "week carrier channel",
        "total_shipments on_time_shipments avg_transit_days on_time_rate_pct delay_rate_pct",
        {
            (date(2024, 12, 23), "UPS", "web"): (3, 1, 3.5, 33.33, 33.33),
            (None, None, None): (1, None, None, None, None),
        },
    ),
    "customer_features": (
        "customer_id",
        "orders_7d orders_30d orders_90d payment_failure_rate segment_encoded",
        {"ann": (2, 3, 3, 0.25, 2), "bob": (0, 0, 1, 0, -1), "cy": (0, 0, 0, 0, 1)},
    ),
    "product_features": (
        "product_id",
        "orders_30d orders_90d velocity_trend_30_90 days_of_supply margin_bucket_encoded",
        {"pen": (1, 3, 1, 270, 2), "ink": (1, 1, 3, 0, 1), "mat": (0, 0, 0, 999, 0)},
    ),
    "order_risk_features": (
        "payment_id",
        "order_id amount_z_score is_first_order is_night_order high_discount channel_encoded",
        {
            **dict.fromkeys(("p1", "p2"), ("twice", -(0.5**0.5), 0, 1, 0, 0)),
            **dict.fromkeys(("p3", "p4"), ("edge", 0.5**0.5, 0, 0, 1, 0)),
            "p5": ("old", 0, 1, 0, 0, 3),
            None: ("unpaid", 0, 0, 0, 0, 3),
        },
    ),
    "delivery_features": (
        "shipment_id",
        "ship_dow is_weekend_ship carrier_ontime_rate wh_delay_rate carrier_encoded is_delayed",
        {
            "s1": (2, 0, 0.5, 1 / 3, 2, 0),
            "s2": (3, 0, 0.5, 1 / 3, 2, 1),
            "s3": (1, 1, 0.5, 1 / 3, 2, 0),
            "s4": (0, 0, 0, 0, -1, 0),
        },
    ),
}

# Each table's columns, in order. A type applies to all columns listed since the previous type.
EXPECTED_SCHEMAS = {
    "daily_revenue": """order_date DATE, channel customer_segment payment_method STRING, is_weekend
        BOOLEAN, total_orders BIGINT, gross_revenue total_discounts total_tax net_revenue
        avg_order_value DOUBLE, unique_customers total_items_sold anomalous_orders BIGINT,
        revenue_per_customer discount_rate_pct DOUBLE""",
    "customer_ltv": """customer_id full_name email segment state STRING, signup_date DATE,
        customer_tenure_days INT, is_churned BOOLEAN, churn_date DATE, preferred_channel STRING, age
        INT, gender STRING, total_orders BIGINT, total_spend avg_order_value DOUBLE,
        first_order_date last_order_date DATE, active_days anomalous_orders BIGINT, ltv_tier STRING,
        days_since_last_order INT, orders_per_month DOUBLE""",
    "product_performance": """product_id year_month STRING, times_ordered unique_buyers BIGINT,
        attributed_revenue avg_basket_value DOUBLE, product_name category sub_category brand STRING,
        unit_price unit_cost margin_pct DOUBLE, margin_bucket price_tier STRING, is_active BOOLEAN,
        estimated_units_sold BIGINT, estimated_cogs estimated_gross_profit DOUBLE,
        category_revenue_rank INT""",
    "inventory_health": """product_id product_name category STRING, unit_price unit_cost DOUBLE,
        is_active BOOLEAN, total_qty_on_hand total_qty_available total_qty_reserved num_warehouses
        warehouses_needing_reorder BIGINT, avg_days_since_restock total_inventory_value DOUBLE,
        overall_stock_status STRING""",
    "fulfillment_kpis": """week DATE, carrier origin_warehouse channel STRING, total_shipments
        delayed_shipments on_time_shipments BIGINT, avg_transit_days avg_delay_days
        total_shipping_cost avg_shipping_cost on_time_rate_pct delay_rate_pct DOUBLE""",
    "customer_features": """customer_id STRING, age INT, segment gender preferred_channel STRING,
        customer_tenure_days INT, is_churned BOOLEAN, signup_date DATE, total_orders BIGINT,
        total_spend avg_order_value DOUBLE, last_order_date first_order_date DATE,
        stddev_order_value DOUBLE, n_anomalous_orders orders_7d BIGINT, spend_7d avg_order_7d
        DOUBLE, orders_30d BIGINT, spend_30d avg_order_30d DOUBLE, orders_90d BIGINT, spend_90d
        avg_order_90d DOUBLE, orders_180d BIGINT, spend_180d avg_order_180d DOUBLE, n_payments
        n_failed_payments BIGINT, payment_failure_rate DOUBLE, clicks_30d sessions_30d purchases_30d
        add_to_cart_30d BIGINT, avg_session_duration_30d DOUBLE, days_since_last_order INT,
        order_frequency_per_month DOUBLE, segment_encoded gender_encoded channel_encoded INT""",
    "product_features": """product_id product_name category sub_category brand STRING, unit_price
        unit_cost margin_pct weight_kg DOUBLE, is_active BOOLEAN, margin_bucket price_tier STRING,
        orders_7d orders_30d orders_90d total_available total_on_hand num_warehouses BIGINT,
        avg_days_since_restock DOUBLE, n_reorder_flags BIGINT, velocity_trend_30_90
        daily_sales_rate_30d days_of_supply DOUBLE, is_active_int margin_bucket_encoded INT""",
    "order_risk_features": """order_id payment_id customer_id STRING, order_date DATE, total_amount
        DOUBLE, num_items INT, discount_amount tax_amount subtotal payment_lag_minutes
        amount_z_score cust_avg_order cust_stddev_order DOUBLE, cust_total_orders BIGINT,
        customer_tenure_days order_hour order_dow INT, is_weekend BOOLEAN, is_first_order
        is_night_order has_promo high_discount INT, is_failed BOOLEAN, channel_encoded
        payment_method_encoded segment_encoded INT, is_anomaly BOOLEAN""",
    "delivery_features": """shipment_id order_id customer_id STRING, num_items INT, total_amount
        weight_kg shipping_cost DOUBLE, ship_hour ship_dow ship_month is_weekend_ship INT,
        carrier_ontime_rate carrier_avg_transit carrier_avg_delay wh_delay_rate DOUBLE,
        carrier_encoded warehouse_encoded channel_encoded is_delayed delay_days INT""",
}


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("tiny"), **FEEDS)


@pytest.mark.parametrize("table", EXPECTED_RESULTS)
def test_table_matches_expected_schema_and_values(spark, tiny_shop, table):
    assert_matches_worked_example(
        open_tables(spark, tiny_shop).read(table),
        EXPECTED_SCHEMAS[table],
        *EXPECTED_RESULTS[table]
    )
