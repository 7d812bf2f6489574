"""Backfill of point-in-time lookback order features, partitioned by snapshot date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shoplake.features.customers import LOOKBACK_DAYS
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.gold.tables import get_paid_orders
from shoplake.sources import files


def build_lookback_snapshots(
    orders: DataFrame, payments: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return one row per snapshot date and customer with paid orders, excluding later orders.

    Orders are first aggregated by customer and day, then repartitioned by customer. Exploding them
    by snapshot date then happens within each partition and adds no shuffle volume.
    """
    eligible_orders_df = orders.filter("customer_id IS NOT NULL").filter(
        col("order_date") <= max(snapshot_dates)
    )
    daily_df = summarize(
        get_paid_orders(eligible_orders_df, payments),
        "customer_id",
        "order_date",
        orders="count(*)",
        spend="coalesce(sum(total_amount), 0)",
    ).repartition("customer_id")
    exploded_df = daily_df.select(
        "*", explode(lit(sorted(set(snapshot_dates)))).alias("snapshot_date")
    )
    lookback_aggs = {
        f"{measure}_{days}d": f"sum(if(age <= {days}, {measure}, 0))"
        for days in LOOKBACK_DAYS
        for measure in ("orders", "spend")
    }
    return summarize(
        derive_columns(exploded_df, age="datediff(snapshot_date, order_date)").filter(
            "age >= 0"
        ),
        "snapshot_date",
        "customer_id",
        total_orders="sum(orders)",
        total_spend="sum(spend)",
        days_since_last_order="min(age)",
        **lookback_aggs,
    )


def backfill_snapshots(
    orders: DataFrame, payments: DataFrame, snapshot_dates: Sequence[date], path: str
) -> DataFrame:
    """Overwrite only the partitions for ``snapshot_dates`` and return the full table."""
    spark = orders.sparkSession
    snapshots_df = build_lookback_snapshots(orders, payments, snapshot_dates)
    partition_dirs = [f"{path}/snapshot_date={day}" for day in snapshot_dates]
    old_files = {
        partition_dir: _find_any_file(spark, partition_dir)
        for partition_dir in partition_dirs
    }

    writer = snapshots_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy="snapshot_date")

    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    for partition_dir, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            snapshots_df.drop("snapshot_date").limit(0).write.parquet(
                partition_dir, mode="overwrite"
            )
    return (
        spark.read.schema(snapshots_df.schema)
        .parquet(path)
        .select(*snapshots_df.columns)
    )


def _find_any_file(spark: SparkSession, directory: str) -> str | None:
    if not files.exists(spark, directory):
        return None
    first_file = spark.read.format("binaryFile").load(directory).select("path").first()
    return first_file.path if first_file else None
