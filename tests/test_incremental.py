"""Tests that incrementally updated tables match a full build."""

import random
import shutil
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shoplake.features.backfill import backfill_snapshots
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.operators.frames import create_literal_df
from shoplake.operators.versions import VERSION_TIME
from shoplake.plans.incremental import DailyRevenue, open_incremental_customers
from shoplake.plans.live import list_all_superseded_folders, get_live_folder
from shoplake.plans.tables import open_tables
from shoplake.silver.tables import refine
from shoplake.sources.lake import Lake
from shoplake.sources.live_table import LiveTable
from shoplake.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    assert_matches_sql_definition,
    get_physical_plan,
    create_raw_df,
)

SCHEMA = "id int, day date, version int"


def test_live_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    path = f"{get_live_folder(lake, 'things')}/things"
    schema = create_literal_df(spark, [], SCHEMA).schema
    table = LiveTable(spark, path, schema, ["id"], "day")
    rng, expected = random.Random(11), {}
    ids = [None, *range(12)]
    days = [None, date(2024, 1, 31), date(2024, 2, 1)]
    for version in range(16):
        upserts = [
            (key, rng.choice(days), version) for key in rng.sample(ids, version % 5)
        ]
        deleted_keys = [(key,) for key in rng.sample(ids, 2)]
        table.commit(
            create_literal_df(spark, upserts, SCHEMA),
            create_literal_df(spark, deleted_keys, "id int"),
        )
        expected = {
            key: row for key, row in expected.items() if (key,) not in deleted_keys
        }
        expected |= {row[0]: row for row in upserts}

    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
        expected.values(), key=repr
    )
    expected_ids = {key for key, day, _ in expected.values() if day != days[1]}
    assert {
        row.id for row in table.read([None, "2024-02-01"]).collect()
    } == expected_ids
    superseded_folders = list_all_superseded_folders(lake)
    assert superseded_folders
    for folder in superseded_folders:
        shutil.rmtree(urlparse(folder).path)
    assert table.read().count() == len(expected) and table.last_commit() == 15


def test_customer_merge_is_order_independent_and_idempotent(
    spark, awkward_shop, tmp_path
):
    rows = generate_edge_case_feeds()["customers"]
    customers = open_incremental_customers(spark, str(tmp_path), DEFAULT_AS_OF)
    for offset in (2, 0, 1, 0):
        customers.merge(create_raw_df(spark, CUSTOMERS, *rows[offset::3]))
    assert_matches_sql_definition(customers.read(), awkward_shop, "silver_customers")
    assert customers.table.last_commit() == 3
    assert not list(tmp_path.glob("commits=3_3/**/*.parquet"))


def test_single_key_merge_prunes_other_buckets(spark, tmp_path):
    customers = open_incremental_customers(spark, str(tmp_path), DEFAULT_AS_OF)
    customers.merge(
        create_raw_df(spark, CUSTOMERS, *({"customer_id": str(i)} for i in range(100)))
    )
    data_files = list(tmp_path.rglob("*.parquet"))
    other_files = [
        file
        for file in data_files
        if "7" not in pq.ParquetFile(file).read()[0].to_pylist()
    ]
    assert len(other_files) == len(data_files) - 1 > 8
    for file in other_files:
        file.write_bytes(b"made-up damage")
    update_df = create_raw_df(spark, CUSTOMERS, {"customer_id": "7", "city": "New"})
    customers.merge(update_df)
    assert [row.city for row in customers.table.look_up(update_df).collect()] == ["New"]


def test_merge_reads_stored_text_only_to_break_timestamp_ties(spark, tmp_path):
    def create_customer_df(city: str, updated_at: str):
        row = {"customer_id": "7", "city": city, "updated_at": updated_at}
        return create_raw_df(spark, CUSTOMERS, row)

    customers = open_incremental_customers(spark, str(tmp_path), DEFAULT_AS_OF)
    customers.merge(create_customer_df("Bern", "2024-01-01"))
    customers.merge(create_customer_df("Oslo", "2024-01-02"))
    newer_df = create_customer_df("Graz", "2024-01-03")
    tied_df = create_customer_df("Rome", "2024-01-02")
    assert "_version:struct<_updated:timestamp>" in get_physical_plan(
        customers.beside_stored(newer_df, VERSION_TIME)
    )
    for update_df, city, reads_text in (
        (newer_df, "Graz", False),
        (tied_df, "Rome", True),
    ):
        changes_df = customers.changes(update_df)
        assert [row.city for row in changes_df.collect()] == [city]
        assert (
            any(str(tmp_path) in file for file in changes_df.inputFiles()) == reads_text
        )
    assert customers.changes(create_customer_df("Nice", "2024-01-02")).isEmpty()
    assert customers.changes(create_customer_df("York", "unreadable")).isEmpty()


def test_tenure_uses_read_time_as_of_date(spark, tmp_path):
    for customer_id, day in {"a": 2, "b": 5}.items():
        raw_df = create_raw_df(
            spark, CUSTOMERS, {"customer_id": customer_id, "signup_date": "2024-01-01"}
        )
        open_incremental_customers(spark, str(tmp_path), date(2024, 1, day)).merge(
            raw_df
        )
    customers_df = open_incremental_customers(
        spark, str(tmp_path), date(2024, 1, 11)
    ).read()
    assert [row.customer_tenure_days for row in customers_df.collect()] == [10, 10]


def test_failed_merge_leaves_table_usable(spark, tmp_path):
    customers = open_incremental_customers(spark, str(tmp_path), DEFAULT_AS_OF)
    customers.merge(
        create_raw_df(spark, CUSTOMERS, {"customer_id": "a", "city": "Old"})
    )
    updated_row = {"customer_id": "a", "city": "New", "updated_at": "2024-01-01"}
    update_df = create_raw_df(spark, CUSTOMERS, updated_row)
    failing_df = customers.changes(update_df).filter(
        "assert_true(city = '', 'made-up fault') IS NULL"
    )
    with pytest.raises(Exception, match="made-up fault"):
        customers.table.commit(failing_df)
    assert [row.city for row in customers.read().collect()] == ["Old"]
    customers.merge(update_df)
    assert [row.city for row in customers.read().collect()] == ["New"]


def test_incremental_revenue_refresh_matches_full_build(spark, awkward_shop, tmp_path):
    feeds = generate_edge_case_feeds()
    customers_df = open_tables(spark, awkward_shop).read("customers_clean")
    revenue = DailyRevenue(str(tmp_path), customers_df, DEFAULT_AS_OF)
    for batch_slice in (slice(30, None), slice(30), slice(30)):
        revenue.refresh(
            *(
                create_raw_df(spark, f, *feeds[f.name][batch_slice])
                for f in (ORDERS, PAYMENTS)
            )
        )
    assert_matches_sql_definition(revenue.read(), awkward_shop, "gold_daily_revenue")


def test_refresh_recomputes_only_affected_dates(spark, tmp_path):
    def make_order(order_id, day, updated_at="2024-06-01"):
        date_fields = {
            "order_date": day and f"2024-05-0{day}",
            "updated_at": updated_at,
        }
        return {
            "order_id": order_id,
            "status": "shipped",
            "total_amount": "10",
            **date_fields,
        }

    def make_payment(payment_id, order_id, updated_at="2024-06-01"):
        status_fields = {"payment_status": "success", "updated_at": updated_at}
        return {"payment_id": payment_id, "order_id": order_id, **status_fields}

    empty_customers_df = refine(create_raw_df(spark, CUSTOMERS), CUSTOMERS)
    revenue = DailyRevenue(str(tmp_path), empty_customers_df, DEFAULT_AS_OF)
    initial_orders = [
        make_order("kept", 1),
        make_order("redated", 2),
        make_order("loses", 3),
        make_order("gains", None),
    ]
    initial_payments = [
        make_payment(order_id, order_id) for order_id in ("kept", "redated", "loses")
    ]
    initial_dfs = (
        create_raw_df(spark, ORDERS, *initial_orders),
        create_raw_df(spark, PAYMENTS, *initial_payments),
    )
    revenue.build(*initial_dfs)
    with pytest.raises(ValueError, match="built already"):
        revenue.build(*initial_dfs)

    refreshed_dates = revenue.refresh(
        create_raw_df(spark, ORDERS, make_order("redated", 4, "2024-12-01")),
        create_raw_df(spark, PAYMENTS, make_payment("loses", "gains", "2024-12-01")),
    )
    assert set(refreshed_dates) == {"2024-05-02", "2024-05-03", "2024-05-04", None}
    orders_per_day = {
        row.order_date: row.total_orders for row in revenue.read().collect()
    }
    assert orders_per_day == {date(2024, 5, 1): 1, date(2024, 5, 4): 1, None: 1}


def test_backfill_rerun_overwrites_only_requested_snapshots(lake, tmp_path):
    orders_df = lake.read("orders_enriched")
    payments_df = lake.read("payments_validated")
    march = date(2024, 3, 31)
    april = date(2024, 4, 30)
    may = date(2024, 5, 31)

    def count_by_snapshot(df):
        return dict(df.groupBy("snapshot_date").count().collect())

    before = count_by_snapshot(
        backfill_snapshots(orders_df, payments_df, [march, april, may], str(tmp_path))
    )
    recent_orders_df = orders_df.filter("order_date >= '2024-04-01'")
    after = count_by_snapshot(
        backfill_snapshots(recent_orders_df, payments_df, [march, april], str(tmp_path))
    )
    assert (
        march not in after
        and 0 < after[april] < before[april]
        and after[may] == before[may]
    )
