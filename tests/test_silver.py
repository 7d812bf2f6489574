"""Tests for silver parsing and deduplication. All rows and malformed values are synthetic."""

from datetime import date, datetime

import pytest

from shoplake.functions.dates import DEFAULT_AS_OF, month_ends
from shoplake.functions.parsing import parse_column
from shoplake.operators.frames import create_literal_df
from shoplake.silver import tables as silver
from shoplake.silver.queries import silver_orders
from shoplake.sources.schemas import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS
from tests.support import collect_by_key, create_raw_df, collect_rows

CAST_CASES = {
    "int": {
        " +5 ": 5,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12,50": None,
        "": None,
    },
    "double": {
        " -4.5 ": -4.5,
        "7": 7.0,
        "$19.99": None,
        "NaN": None,
        "5d": None,
        "": None,
    },
    "boolean": {
        "Y": True,
        " true ": True,
        "t": True,
        "0": False,
        "NO": False,
        "maybe": None,
    },
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "2024-03-01T23:30:00-05:00": date(2024, 3, 1),
        "2023-02-29": None,
        "31/12/2023": None,
        "2024": None,
    },
    "timestamp": {
        "2024-03-01": datetime(2024, 3, 1),
        " 2024-03-01 10:00:00.250 ": datetime(2024, 3, 1, 10, 0, 0, 250_000),
        "2024-03-01T23:30:00-05:00": datetime(2024, 3, 2, 4, 30),
        "2024-03-01T10:00:00Z": datetime(2024, 3, 1, 10),
        "2024-03-01T25:00:00": None,
        "12:30:00": None,
    },
}


@pytest.mark.parametrize("data_type", CAST_CASES)
def test_parse_column_casts_valid_values_and_nulls_invalid_ones(spark, data_type):
    raw_df = create_literal_df(
        spark, [(text,) for text in CAST_CASES[data_type]], "text string"
    )
    parsed_rows = collect_rows(
        raw_df.select("text", parse_column("text", data_type).alias("value"))
    )
    assert {row["text"]: row["value"] for row in parsed_rows} == CAST_CASES[data_type]


def test_create_literal_df_preserves_values(spark):
    row = ("it's \\ ${spark.app.name}\nж", 0.1, 2**40, True, date(2024, 1, 31), None)
    df = create_literal_df(
        spark, [row], "a string, b double, c bigint, d boolean, e date, f int"
    )
    assert tuple(df.first()) == row


def test_month_ends():
    end_dates = month_ends(2024)
    assert (len(end_dates), end_dates[1], end_dates[-1]) == (
        12,
        date(2024, 2, 29),
        date(2024, 12, 31),
    )


def test_deduplication_keeps_latest_record_and_breaks_ties_lexicographically(spark):
    def make_customer_row(customer_id, first_name, updated_at):
        return {
            "customer_id": customer_id,
            "first_name": first_name,
            "updated_at": updated_at,
        }

    raw_df = create_raw_df(
        spark,
        CUSTOMERS,
        make_customer_row("zones", "wins", "2024-01-01T20:00:00-05:00"),
        make_customer_row("zones", "z", "2024-01-02T00:30:00"),
        make_customer_row("unreadable", "wins", "1999-01-01"),
        make_customer_row("unreadable", "z", "unknown"),
        make_customer_row("tie", "wins", "2024-01-01"),
        make_customer_row("tie", "Zed", "2024-01-01T00:00:00Z"),
        make_customer_row("tie", None, "2024-01-01"),
    )
    latest_records = collect_by_key(silver.clean(raw_df, CUSTOMERS), "customer_id")
    assert [row["first_name"] for row in latest_records.values()] == ["wins"] * 3


def test_dates_do_not_depend_on_session_time_zone(spark, settings, shop):
    utc_orders = collect_by_key(silver_orders(spark, shop), "order_id")
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert collect_by_key(silver_orders(spark, shop), "order_id") == utc_orders


def test_non_positive_order_total_becomes_null_and_invalid_status_unknown(spark):
    raw_df = create_raw_df(
        spark,
        ORDERS,
        {
            "order_id": "a",
            "status": "SHIPPED",
            "total_amount": "0.01",
            "order_date": "2025-01-04",
        },
        {"order_id": "b", "status": "shipped ", "total_amount": "0"},
    )
    columns = ("status", "total_amount", "order_dow", "is_weekend", "days_since_order")
    orders = (
        silver.refine(raw_df, ORDERS, DEFAULT_AS_OF)
        .orderBy("order_id")
        .select(*columns)
    )
    assert list(map(tuple, orders.collect())) == [
        ("shipped", 0.01, 7, True, -4),
        ("unknown", None, None, None, None),
    ]


def test_payment_lag_uses_whole_seconds(spark):
    timestamps = {
        "created_at": "2024-01-01T10:00:00.900",
        "paid_at": "2024-01-01T10:01:30.100",
    }
    payment = silver.refine(
        create_raw_df(spark, PAYMENTS, {"payment_id": "p", **timestamps}), PAYMENTS
    )
    assert payment.first().payment_lag_minutes == 1.5


def test_extreme_inventory_quantities_do_not_overflow(spark):
    def make_inventory_row(inventory_id, on_hand, reserved):
        return {
            "inventory_id": inventory_id,
            "quantity_on_hand": on_hand,
            "quantity_reserved": reserved,
        }

    raw_df = create_raw_df(
        spark,
        INVENTORY,
        make_inventory_row("huge", "2147483647", "-1"),
        make_inventory_row("deficit", "-2147483648", "1"),
        make_inventory_row("unknown", None, "1"),
    )
    rows = collect_by_key(
        silver.refine(raw_df, INVENTORY, DEFAULT_AS_OF), "inventory_id"
    )
    assert {
        inventory_id: row["stock_status"] for inventory_id, row in rows.items()
    } == {
        "huge": "in_stock",
        "deficit": "out_of_stock",
        "unknown": "out_of_stock",
    }
