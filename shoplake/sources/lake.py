"""Data lake storage: one Parquet directory per table, at ``<root>/<layer>/<table>``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from shoplake.session import use_utc
from shoplake.sources import files
from shoplake.sources.schemas import AUDIT_COLUMNS, FEEDS

QUALITY_REPORT = "quality_report"

# The tables of each layer, in build order.
LAYER_TABLES = {
    "bronze": tuple(FEEDS),
    "silver": (
        "customers_clean",
        "products_clean",
        "orders_enriched",
        "payments_validated",
        "inventory_clean",
        "clickstream_sessions",
        "shipments_enriched",
    ),
    "gold": (
        "daily_revenue",
        "customer_ltv",
        "product_performance",
        "inventory_health",
        "fulfillment_kpis",
    ),
    "features": (
        "customer_features",
        "product_features",
        "order_risk_features",
        "delivery_features",
    ),
    "quality": (QUALITY_REPORT,),
}
LAYERS = tuple(LAYER_TABLES)
LAYER_BY_TABLE = {
    table: layer for layer, tables in LAYER_TABLES.items() for table in tables
}
DATA_TABLES = tuple(table for table in LAYER_BY_TABLE if table != QUALITY_REPORT)

# Each file of these tables covers a few months, or part of a large month, so lookback queries skip
# most files. Events are written to silver without a shuffle and stay in arrival order.
_CLUSTERING_COLUMNS = {"orders_enriched": ("order_date", "order_id")}

# Partition values that are too long or would read back as null are unsafe as directory names. They
# are replaced with a tilde plus a hash, and the original value is stored in a separate column.
_MAX_PARTITION_VALUE_BYTES = 64
_UNSAFE_PARTITION_VALUE_PATTERN = r"^(?:__HIVE_DEFAULT_PARTITION__)?\z|^~|\x00"
_ORIGINAL_VALUE_COLUMN = "_folder_value"


class MissingTableError(FileNotFoundError):
    """Raised when a table was never built or its last write did not complete."""


class Lake:
    """Reads and overwrites the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """Return a table's directory. The quality report is stored with the gold tables."""
        if table not in LAYER_BY_TABLE:
            raise ValueError(
                f"Unknown table '{table}'; known tables: {', '.join(LAYER_BY_TABLE)}"
            )
        layer = "gold" if table == QUALITY_REPORT else LAYER_BY_TABLE[table]
        return f"{self.root}/{layer}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table's last write completed successfully."""
        return files.exists(self.spark, f"{self.path(table)}/{files.SUCCESS_MARKER}")

    def read(self, table: str, extra_schema: str = "") -> DataFrame:
        """Read a stored table. Partial output from a failed write is never read.

        Bronze tables are read with their declared schema plus the columns in ``extra_schema``.
        """
        path = self._complete_path(table)
        if table not in FEEDS:
            return self.spark.read.parquet(path)
        feed = FEEDS[table]
        # An explicit schema prevents a partition value such as 007 from being inferred as a number.
        ddl = ", ".join(filter(None, [feed.text_schema(*AUDIT_COLUMNS), extra_schema]))
        schema = StructType.fromDDL(ddl)
        if not (partition_column := feed.partition_column):
            return self.spark.read.schema(schema).parquet(path)
        df = self.spark.read.schema(f"{ddl}, {_ORIGINAL_VALUE_COLUMN} string").parquet(
            path
        )
        if files.glob(self.spark, f"{path}/{partition_column}=~*"):
            # Use two scans so that partition pruning still applies to the unhashed partitions.
            is_hashed = col(partition_column).startswith("~").eqNullSafe(True)
            restored = df.filter(is_hashed).withColumn(
                partition_column, col(_ORIGINAL_VALUE_COLUMN)
            )
            df = df.filter(~is_hashed).union(restored)
        return df.select(schema.names)

    def as_of(self, table: str) -> date | None:
        """Return the as-of date used for a table's age columns and lookback windows, if known."""
        return files.read_date_marker(self.spark, self.path(table))

    def mark_as_of(self, table: str, as_of: date) -> None:
        """Record the as-of date of a newly written table."""
        files.write_date_marker(self.spark, self.path(table), as_of)

    def count(self, table: str) -> int:
        """Return a stored table's row count from its Parquet footers."""
        return (
            self.spark.read.schema(StructType())
            .parquet(self._complete_path(table))
            .count()
        )

    def write(self, table: str, df: DataFrame) -> None:
        """Overwrite a table.

        Rows are not repartitioned by the partition column first because it is skewed: one value,
        such as the home country, accounts for most rows.
        """
        partition_column = FEEDS[table].partition_column if table in FEEDS else None
        if partition_column:
            value = col(partition_column)
            is_too_long = octet_length(value) > _MAX_PARTITION_VALUE_BYTES
            unsafe_value = when(
                is_too_long | value.rlike(_UNSAFE_PARTITION_VALUE_PATTERN), value
            )
            safe_value = coalesce(concat(lit("~"), md5(unsafe_value)), value)
            df = df.withColumns(
                {_ORIGINAL_VALUE_COLUMN: unsafe_value, partition_column: safe_value}
            )
        if sort_columns := _CLUSTERING_COLUMNS.get(table):
            # Rebalance by month: range partitioning needs a sampling pass that recomputes all rows.
            with_month = df.withColumn("_month", trunc(sort_columns[0], "month"))
            df = (
                with_month.hint("rebalance", "_month")
                .drop("_month")
                .sortWithinPartitions(*sort_columns)
            )
        writer = df.write.mode("overwrite").options(**files.OVERWRITE_WITH_MARKER)
        writer.parquet(
            self.path(table), partitionBy=partition_column, compression="zstd"
        )

    def _complete_path(self, table: str) -> str:
        if not self.has(table):
            raise MissingTableError(
                f"No complete table '{table}' at {self.path(table)}"
            )
        return self.path(table)


def is_lake(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains any lake layer."""
    return any(files.exists(spark, f"{folder}/{layer}") for layer in LAYERS)
