"""Check reports against hand-computed results for two small synthetic datasets.

Dates fall on both sides of each lookback window boundary, relative to the as-of date 2024-12-31.
"""

from datetime import date

import pytest

from shoplake.queries import QUERIES
from tests.support import assert_matches_worked_example, parse_rows, write_feeds


def _make_successful_payments(order_ids: str) -> list[dict]:
    lines = (f"p{i} {order_id} success" for i, order_id in enumerate(order_ids.split()))
    return parse_rows("payment_id order_id payment_status", *lines)


SALES_FEEDS = {
    "customers": parse_rows(
        "customer_id segment is_churned",
        "ann gold no",
        "bob silver yes",
        "cy gold -",
        "dee - no",
    ),
    "products": parse_rows(
        "product_id product_name category unit_price unit_cost margin_pct is_active",
        "pen Pen Office 30 10 60 yes",
        "ink Ink Office 100 4 35 no",
        "mat Mat Home 5 2 34.9 yes",
    ),
    "orders": parse_rows(
        "order_id customer_id order_date status channel product_ids discount_amount total_amount",
        "twice ann 2024-12-01 delivered web pen|ink 10 100",
        "day30 bob 2024-12-01 shipped web pen 0 50",
        "day31 ann 2024-11-30 delivered phone ink 5 40",
        "day90 ann 2024-10-02 delivered web gone 0 80",
        "day91 bob 2024-10-01 delivered - mat 2 20",
        "undated - - confirmed web pen 0 10",
        "cancelled cy 2024-12-05 cancelled web pen 0 999",
        "returned dee 2024-12-06 returned web pen 0 70",
    ),
    "payments": _make_successful_payments(
        "twice twice day30 day31 day90 day91 undated cancelled returned"
    ),
    "inventory": parse_rows(
        "inventory_id product_id warehouse_id quantity_on_hand quantity_reserved reorder_point",
        "i1 pen WH_EAST 10 4 6",
        "i2 pen WH_WEST 3 0 2",
        "i3 ink WH_EAST 2 5 0",
        "i4 mat WH_EAST 9 0 8",
        "i5 gone WH_EAST 0 0 0",
    ),
    "shipments": parse_rows(
        "shipment_id order_id carrier status shipped_at estimated_delivery actual_delivery "
        "is_delayed shipping_cost",
        "s1 twice UPS delivered 2024-10-14 2024-10-17 2024-10-16 no 4",
        "s2 twice UPS delivered 2024-10-20 2024-10-22 2024-10-24 yes 6",
        "s3 day30 UPS delivered 2024-12-02 2024-12-09 2024-12-08 no 20",
        "s4 day31 DHL delivered 2024-10-13 2024-10-14 2024-10-15 yes 9",
    ),
}

# Report name -> (schema, key columns, checked columns, expected values for every row by key).
EXPECTED_SALES_REPORTS = {
    "revenue_last_30_days": (
        """order_date DATE, daily_gross_revenue daily_net_revenue DOUBLE, daily_orders BIGINT,
        avg_order_value DOUBLE, daily_active_customers BIGINT, avg_discount_rate_pct DOUBLE""",
        "order_date",
        "daily_gross_revenue daily_net_revenue daily_orders avg_order_value avg_discount_rate_pct",
        {date(2024, 12, 1): (250, 230, 3, 75, 5)},
    ),
    "revenue_by_channel_90_days": (
        """channel STRING, active_days total_orders BIGINT,
        total_revenue avg_order_value total_discounts avg_discount_pct DOUBLE""",
        "channel",
        "active_days total_orders total_revenue avg_order_value total_discounts avg_discount_pct",
        {"web": (2, 4, 330, 76.67, 20, 3.33), "phone": (1, 1, 40, 40, 5, 12.5)},
    ),
    "weekend_revenue_split": (
        """is_weekend BOOLEAN, days total_orders BIGINT,
        total_revenue avg_order_value avg_discount_pct DOUBLE""",
        "is_weekend",
        "days total_orders total_revenue avg_order_value avg_discount_pct",
        {
            True: (2, 4, 290, 63.33, 7.5),
            False: (2, 2, 100, 50, 5),
            None: (0, 1, 10, 10, 0),
        },
    ),
    "revenue_month_over_month": (
        """year_month STRING, gross_revenue DOUBLE, total_orders BIGINT,
        prev_revenue revenue_growth_pct order_growth_pct DOUBLE""",
        "year_month",
        "gross_revenue total_orders prev_revenue revenue_growth_pct order_growth_pct",
        {
            None: (10, 1, None, None, None),
            "2024-10": (100, 2, 10, 900, 100),
            "2024-11": (40, 1, 100, -60, -50),
            "2024-12": (250, 3, 40, 525, 200),
        },
    ),
    "revenue_breakdowns": (
        """dimension member STRING, gross_revenue net_revenue total_discounts DOUBLE,
        total_orders BIGINT, avg_discount_rate_pct DOUBLE""",
        "dimension member",
        "gross_revenue net_revenue total_discounts total_orders avg_discount_rate_pct",
        {
            ("day", "2024-10-01"): (20, 18, 2, 1, 10),
            ("day", "2024-10-02"): (80, 80, 0, 1, 0),
            ("day", "2024-11-30"): (40, 35, 5, 1, 12.5),
            ("day", "2024-12-01"): (250, 230, 20, 3, 5),
            ("month", "2024-10"): (100, 98, 2, 2, 5),
            ("month", "2024-11"): (40, 35, 5, 1, 12.5),
            ("month", "2024-12"): (250, 230, 20, 3, 5),
            ("channel", "web"): (340, 320, 20, 5, 2.5),
            ("channel", "phone"): (40, 35, 5, 1, 12.5),
            ("segment", "gold"): (320, 295, 25, 4, 7.5),
            ("segment", "silver"): (70, 68, 2, 2, 5),
            ("day_type", "Weekend"): (290, 265, 25, 4, 7.5),
            ("day_type", "Weekday"): (100, 98, 2, 2, 5),
        },
    ),
    "executive_kpis": (
        """gross_revenue net_revenue DOUBLE, total_orders BIGINT,
        total_discounts avg_order_value discount_rate_pct DOUBLE,
        total_customers paying_customers BIGINT, churn_rate_pct on_time_rate_pct DOUBLE""",
        "total_orders",
        "gross_revenue net_revenue avg_order_value discount_rate_pct total_customers "
        "paying_customers churn_rate_pct on_time_rate_pct",
        {7: (400, 373, 50, 6.75, 4, 3, 100 / 3, 50)},
    ),
    "top_products_this_month": (
        """product_id product_name category brand STRING, times_ordered unique_buyers BIGINT,
        attributed_revenue DOUBLE, estimated_units_sold BIGINT, estimated_gross_profit DOUBLE,
        margin_bucket price_tier STRING, category_revenue_rank INT""",
        "product_id",
        "times_ordered attributed_revenue estimated_gross_profit category_revenue_rank",
        {"pen": (2, 150, 100, 1), "ink": (1, 100, 96, 2)},
    ),
    "top_products_all_time": (
        "product_id product_name category STRING, attributed_revenue DOUBLE",
        "product_id",
        "product_name attributed_revenue",
        {"pen": ("Pen", 160), "ink": ("Ink", 140), "mat": ("Mat", 20)},
    ),
    "product_revenue_breakdowns": (
        "dimension member year_month STRING, attributed_revenue DOUBLE",
        "dimension member year_month",
        "attributed_revenue",
        {
            ("category", "Office", None): (300,),
            ("category", "Home", None): (20,),
            ("margin_bucket", "high", None): (160,),
            ("margin_bucket", "medium", None): (140,),
            ("margin_bucket", "low", None): (20,),
            ("category_month", "Office", "2024-12"): (250,),
            ("category_month", "Office", "2024-11"): (40,),
            ("category_month", "Home", "2024-10"): (20,),
        },
    ),
    "stockout_alerts": (
        """product_id product_name category overall_stock_status STRING, total_qty_available
        total_qty_on_hand warehouses_needing_reorder num_warehouses BIGINT,
        total_inventory_value avg_days_since_restock DOUBLE""",
        "product_id",
        "total_qty_available total_qty_on_hand warehouses_needing_reorder total_inventory_value",
        {"pen": (9, 13, 1, 130)},
    ),
    "stock_alerts_top30": (
        """product_id product_name category overall_stock_status STRING, total_qty_available
        total_qty_on_hand warehouses_needing_reorder BIGINT, total_inventory_value DOUBLE,
        total_alerts BIGINT""",
        "product_id",
        "overall_stock_status total_qty_available total_alerts",
        {
            "gone": ("out_of_stock", 0, 3),
            "ink": ("out_of_stock", 0, 3),
            "pen": ("low_stock", 9, 3),
        },
    ),
    "inventory_breakdowns": (
        "dimension member STRING, products BIGINT, total_inventory_value DOUBLE",
        "dimension member",
        "products total_inventory_value",
        {
            ("stock_status", "out_of_stock"): (2, 8),
            ("stock_status", "low_stock"): (1, 130),
            ("stock_status", "healthy"): (1, 18),
            ("category", "Office"): (2, 138),
            ("category", "Home"): (1, 18),
        },
    ),
    "carrier_scorecard": (
        """carrier STRING, total_shipments delayed_shipments BIGINT, avg_on_time_rate_pct
        avg_transit_days avg_delay_days total_shipping_cost avg_cost_per_shipment DOUBLE""",
        "carrier",
        "total_shipments delayed_shipments avg_on_time_rate_pct avg_transit_days "
        "total_shipping_cost avg_cost_per_shipment",
        {"UPS": (3, 1, 75, 4.5, 30, 12.5)},
    ),
    "fulfillment_breakdowns": (
        """dimension member STRING, total_shipments on_time_shipments delayed_shipments BIGINT,
        on_time_rate_pct avg_transit_days DOUBLE""",
        "dimension member",
        "total_shipments on_time_shipments delayed_shipments on_time_rate_pct avg_transit_days",
        {
            ("carrier", "UPS"): (3, 2, 1, 66.7, 4.5),
            ("carrier", "DHL"): (1, 0, 1, 0, 2),
            ("week", "2024-10-07"): (1, 0, 1, 0, 2),
            ("week", "2024-10-14"): (2, 1, 1, 50, 3),
            ("week", "2024-12-02"): (1, 1, 0, 100, 6),
        },
    ),
}

CUSTOMER_FEEDS = {
    "customers": parse_rows(
        "customer_id is_churned",
        *(
            f"{name} no"
            for name in "day59 day60 day61 day180 day181 modest idle".split()
        ),
        "left yes",
        "unsure -",
    ),
    "orders": parse_rows(
        "order_id customer_id order_date status total_amount",
        "a day59 2024-11-02 delivered 5000",
        "b day60 2024-11-01 delivered 4999.99",
        "c day61 2024-10-31 delivered 1000",
        "d day180 2024-07-04 returned 1000.456",
        "e day181 2024-07-03 delivered 2000",
        "f modest 2024-09-22 delivered 999.99",
        "g left 2024-09-22 delivered 3000",
        "h unsure 2024-09-22 delivered 3000",
    ),
    "payments": _make_successful_payments("a b c d e f g h"),
}

EXPECTED_CUSTOMER_REPORTS = {
    "churn_risk_cohort": (
        """customer_id full_name email segment STRING, total_spend DOUBLE, ltv_tier STRING,
        days_since_last_order INT, total_orders BIGINT, is_churned BOOLEAN""",
        "customer_id",
        "total_spend days_since_last_order",
        {"day60": (4999.99, 60), "day61": (1000, 61), "day180": (1000.46, 180)},
    ),
    "churn_risk_top20": (
        """customer_id full_name segment STRING, total_spend DOUBLE, total_orders BIGINT,
        days_since_last_order INT, ltv_tier STRING""",
        "customer_id",
        "total_spend days_since_last_order",
        {"day61": (1000, 61), "day180": (1000.456, 180), "day181": (2000, 181)},
    ),
    "customer_mix": (
        "dimension member STRING, customers BIGINT, tier_order INT",
        "dimension member",
        "customers tier_order",
        {
            ("ltv_tier", "top"): (1, 4),
            ("ltv_tier", "high"): (6, 3),
            ("ltv_tier", "medium"): (1, 2),
            ("ltv_tier", "no_purchase"): (1, 0),
            ("segment", "unknown"): (9, None),
        },
    ),
}


@pytest.mark.parametrize("report", EXPECTED_SALES_REPORTS)
def test_sales_report_matches_expected_schema_and_values(spark, tmp_path, report):
    assert_matches_worked_example(
        QUERIES[report](spark, write_feeds(tmp_path, **SALES_FEEDS)),
        *EXPECTED_SALES_REPORTS[report],
    )


@pytest.mark.parametrize("report", EXPECTED_CUSTOMER_REPORTS)
def test_customer_report_matches_expected_schema_and_values(spark, tmp_path, report):
    report_df = QUERIES[report](spark, write_feeds(tmp_path, **CUSTOMER_FEEDS))
    assert_matches_worked_example(report_df, *EXPECTED_CUSTOMER_REPORTS[report])


def test_top_customers_breaks_spend_ties_by_customer_id(spark, tmp_path):
    top_customers_df = QUERIES["top_customers_by_ltv"](
        spark, write_feeds(tmp_path, **CUSTOMER_FEEDS), limit=3
    )
    assert [row.customer_id for row in top_customers_df.collect()] == [
        "day59",
        "day60",
        "left",
    ]


def test_spend_histogram_includes_empty_bins_and_excludes_zero_spend_customers(
    spark, tmp_path
):
    assert_matches_worked_example(
        QUERIES["customer_spend_histogram"](
            spark, write_feeds(tmp_path, **SALES_FEEDS), bins=4
        ),
        "bin_no INT, bin_low bin_high DOUBLE, customers BIGINT",
        "bin_no",
        "bin_low bin_high customers",
        {1: (70, 132.5, 2), 2: (132.5, 195, 0), 3: (195, 257.5, 0), 4: (257.5, 320, 1)},
    )
