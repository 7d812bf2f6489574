"""Scalability tests on small datasets: skew, shuffles, predicate pushdown and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from shoplake.clickstream.sessions import build_event_spans
from shoplake.features.deliveries import add_point_in_time_metrics
from shoplake.features.orders import compute_lag_features
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import rank_descending
from shoplake.plans.incremental import DailyRevenue
from shoplake.plans.parallel import map_concurrently
from shoplake.queries import QUERIES
from shoplake.silver.tables import refine
from shoplake.sources import files
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS
from shoplake.sources.scratch import materialize, create_scratch_folder, step_space
from tests.support import get_max_shuffle_write_records, get_physical_plan

ROW_COUNT = 60_000


@pytest.fixture
def orders(spark, settings):
    """Return skewed orders, a third from one customer, and scale down Spark's size thresholds."""
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(0, ROW_COUNT, 1, 12).selectExpr(
        "md5(string(id)) AS order_id",
        "if(id % 3 = 0, 'store', string(id % 5000)) AS customer_id",
        "DATE'2024-01-01' AS order_date",
        "double(id) AS total_amount",
    )


def _get_max_task_row_fraction(df: DataFrame) -> float:
    partition_ids = derive_columns(df, task="spark_partition_id()").toArrow()["task"]
    assert len(partition_ids) == ROW_COUNT
    return (
        max(count["counts"] for count in partition_ids.value_counts().to_pylist())
        / ROW_COUNT
    )


def test_join_skewed_splits_hot_key_across_tasks(orders):
    totals = summarize(orders, "customer_id", spend="sum(total_amount)")
    assert (
        _get_max_task_row_fraction(orders.join(totals, "customer_id", "left")) > 1 / 3
    )
    assert _get_max_task_row_fraction(join_skewed(orders, totals, "customer_id")) < 0.1


def test_lag_features_split_same_day_hot_key_across_tasks(orders):
    assert _get_max_task_row_fraction(compute_lag_features(orders)) < 0.15


def test_ranking_splits_large_group_across_tasks(orders):
    ranked_df = rank_descending(orders, "place", ["customer_id"], "total_amount")
    assert _get_max_task_row_fraction(ranked_df) < 0.1


@pytest.mark.parametrize(
    ("broadcast_limit", "is_shuffled"), [("1m", False), ("10", True)]
)
def test_point_in_time_metrics_use_sort_merge_join_only_above_broadcast_threshold(
    spark, settings, broadcast_limit, is_shuffled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    shipments = spark.range(500_000).selectExpr(
        "id AS shipment_id",
        "string(id % 3) AS carrier",
        "string(id % 2) AS origin_warehouse",
        "'delivered' AS status",
        "timestamp_seconds(id) AS shipped_at",
        "DATE'1970-01-03' AS actual_delivery",
        *(f"id % 5 = 0 AS {name}" for name in ("on_time", "is_delayed")),
        *(f"id % 7 AS {name}" for name in ("transit_days", "delay_days")),
    )
    assert (
        "SortMergeJoin" in get_physical_plan(add_point_in_time_metrics(shipments))
    ) == is_shuffled


def test_event_spans_preaggregate_hot_key_to_48_rows_per_day(spark):
    events = spark.range(2 * 24 * 3600).selectExpr(
        "'store' AS customer_id",
        "timestamp_seconds(id) AS event_timestamp",
        "FALSE AS is_add_to_cart",
        "FALSE AS is_purchase",
    )
    assert build_event_spans(events).count() == 2 * 48


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("customer_activity_stats", "GreaterThanOrEqual(event_date,2024-12-01)"),
        ("product_sales_velocity", "GreaterThanOrEqual(order_date,2024-10-02)"),
        ("customer_order_history", "EqualTo(payment_status,success)"),
        ("revenue_last_30_days", "GreaterThanOrEqual(order_date,2024-12-01)"),
        ("top_products_this_month", "EqualTo(year_month,2024-12)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, lake, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, lake.root))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_step_cleans_up_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(3))
    with step_space(spark):
        (step_df,) = map_concurrently(spark, materialize, [spark.range(3)])
    assert not any(files.exists(spark, file) for file in step_df.inputFiles())
    assert outer_df.count() == 3


@pytest.mark.parametrize("fallback", [None, "hdfs:/lake/scratch"])
def test_cluster_without_checkpoint_dir_falls_back_to_shared_storage(
    monkeypatch, fallback
):
    monkeypatch.setattr(files, "create_temporary_folder", lambda *_: None)
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    fake_spark = SimpleNamespace(
        sparkContext=fake_context, conf={"spark.sql.warehouse.dir": "hdfs:/house"}
    )
    assert create_scratch_folder(fake_spark, "step", fallback).startswith(
        fallback or "hdfs:/house"
    )


def test_ranking_splits_tied_rows_across_tasks(orders):
    ranked_df = rank_descending(
        orders, "place", ["order_date"], "total_amount % 2 * total_amount"
    )
    assert _get_max_task_row_fraction(ranked_df) < 0.15


def test_lookback_filter_can_skip_most_silver_files(spark, lake, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lake_copy = Lake(spark, str(tmp_path))
    lake_copy.write("orders_enriched", lake.read("orders_enriched"))
    recent_df = lake_copy.read("orders_enriched").filter("order_date >= '2024-12-01'")
    assert recent_df.select("_metadata.file_path").distinct().count() * 4 <= len(
        recent_df.inputFiles()
    )


def test_single_order_refresh_does_not_shuffle_stored_tables(spark, settings, tmp_path):
    def create_feed_df(schema, num_rows: int, **column_exprs: str) -> DataFrame:
        columns = (
            f"string({column_exprs.get(name, 'NULL')}) AS {name}"
            for name in schema.columns
        )
        return materialize(spark.range(0, num_rows, 1, 1).selectExpr(*columns))

    def create_batch(num_rows: int, updated_at: str) -> list[DataFrame]:
        common_exprs = {
            "order_id": key_expr,
            "customer_id": key_expr,
            "updated_at": updated_at,
        }
        date_expr = "date_add(DATE'2024-01-01', int(id % 100))"
        return [
            create_feed_df(
                ORDERS,
                num_rows,
                **common_exprs,
                order_date=date_expr,
                status="'shipped'",
            ),
            create_feed_df(
                PAYMENTS,
                num_rows,
                **common_exprs,
                payment_id=key_expr,
                payment_status="'success'",
            ),
        ]

    key_expr = "md5(string(id))"
    customers = refine(
        create_feed_df(CUSTOMERS, 20_000, customer_id=key_expr), CUSTOMERS
    )
    revenue = DailyRevenue(str(tmp_path), customers, DEFAULT_AS_OF)
    revenue.build(*create_batch(20_000, "NULL"))
    incremental_batch = create_batch(1, "'2024-12-01'")
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    assert (
        0
        < get_max_shuffle_write_records(
            spark, lambda: revenue.refresh(*incremental_batch)
        )
        <= 200
    )
    assert revenue.read().groupBy().sum("total_orders").first()[0] == 20_000
