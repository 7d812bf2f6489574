"""Load summaries for each layer, computed from the stored tables with one row per table."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoplake.functions.expressions import derive_columns, summarize
from shoplake.operators.frames import create_literal_df, union_all
from shoplake.sources.lake import LAYER_TABLES, Lake
from shoplake.sources.schemas import FEEDS
from shoplake.sources.serving import ServingDatabase

log = logging.getLogger(__name__)

FEED_BY_TABLE = dict(zip(LAYER_TABLES["silver"], LAYER_TABLES["bronze"], strict=True))

# The column summed to compute each gold table's control total.
CONTROL_COLUMN_BY_TABLE = {
    "daily_revenue": "gross_revenue",
    "customer_ltv": "total_spend",
    "product_performance": "attributed_revenue",
    "inventory_health": "total_inventory_value",
    "fulfillment_kpis": "total_shipping_cost",
}

LABEL_COLUMN_BY_TABLE = {
    "customer_features": "is_churned",
    "product_features": "orders_30d",
    "order_risk_features": "is_anomaly",
    "delivery_features": "is_delayed",
}


def summarize_bronze_load(lake: Lake, tables: Sequence[str]) -> DataFrame:
    """Return the row, column, null and partition counts for each bronze table."""

    def summarize_table(table: str) -> DataFrame:
        feed, df = FEEDS[table], lake.read(table)
        non_null_count_expr = " + ".join(f"count({column})" for column in feed.columns)
        partition_columns = [feed.partition_column] if feed.partition_column else []
        return summarize(
            summarize(df, *partition_columns, n="count(*)", filled=non_null_count_expr),
            table_name=lit(table),
            row_count="coalesce(sum(n), 0)",
            column_count=lit(len(df.columns)),
            null_cells=f"coalesce(sum(n * {len(feed.columns)} - filled), 0)",
            partition_column=lit(feed.partition_column).cast("string"),
            partition_count="count(*)" if partition_columns else "0L",
        )

    return union_all(map(summarize_table, tables))


def summarize_silver_load(lake: Lake, tables: Sequence[str]) -> DataFrame:
    """Return input, output, dropped and null ``created_at`` row counts for each silver table."""

    def summarize_table(table: str) -> DataFrame:
        return summarize(
            lake.read(table),
            table_name=lit(table),
            rows_in=lit(lake.count(FEED_BY_TABLE[table])).cast("bigint"),
            rows_out="count(*)",
            null_created_at="count_if(created_at IS NULL)",
        )

    return union_all(map(summarize_table, tables)).selectExpr(
        "table_name",
        "rows_in",
        "rows_out",
        "rows_in - rows_out AS rows_dropped",
        "null_created_at",
    )


def summarize_gold_load(lake: Lake, tables: Sequence[str]) -> DataFrame:
    """Return the row count and control total for each gold table."""
    return union_all(
        _compute_control_total(lake.read(table), table) for table in tables
    )


def summarize_serving_load(
    lake: Lake, database: ServingDatabase, published: Mapping[str, bool]
) -> DataFrame:
    """Return each gold table's row count and control total, read from the serving database."""

    def summarize_table(table: str) -> tuple:
        try:
            if published[table]:
                totals = _compute_control_total(
                    database.read(lake.spark, table), table
                ).first()
                return table, True, totals.row_count, totals.control_total
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Could not read %s back: %s", table, database.describe(error))
        return table, published[table], None, None

    schema = (
        "table_name string, published boolean, row_count bigint, control_total double"
    )
    return create_literal_df(lake.spark, map(summarize_table, published), schema)


def summarize_features_load(
    lake: Lake, tables: Sequence[str], as_of: date
) -> DataFrame:
    """Return the row count and label total for each feature table."""
    summary_df = union_all(
        summarize(
            lake.read(table),
            table_name=lit(table),
            row_count="count(*)",
            label_column=lit(LABEL_COLUMN_BY_TABLE[table]),
            label_sum=f"coalesce(sum(bigint({LABEL_COLUMN_BY_TABLE[table]})), 0)",
        )
        for table in tables
    )
    return derive_columns(summary_df, snapshot_date=lit(as_of))


def _compute_control_total(df: DataFrame, table: str) -> DataFrame:
    total = F.sum(CONTROL_COLUMN_BY_TABLE[table])
    return summarize(
        df, table_name=lit(table), row_count="count(*)", control_total=total
    )
