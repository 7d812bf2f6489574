"""Lake catalog: SQL views named ``<layer>__<table>`` and a storage inventory."""

import logging
import re
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.frames import create_literal_df, union_all
from shoplake.operators.profiles import profile_columns
from shoplake.plans.live import LIVE_TABLES, get_live_folder, open_live_table
from shoplake.plans.parallel import map_concurrently
from shoplake.sources import files
from shoplake.sources.lake import DATA_TABLES, LAYER_BY_TABLE, Lake, MissingTableError

log = logging.getLogger(__name__)

_READ_ERRORS = (PySparkException, Py4JJavaError, MissingTableError)
_METADATA_STATEMENT_PATTERN = re.compile(r"\s*(?:SHOW|DESC|DESCRIBE)\s", re.IGNORECASE)
_EXPLAIN_PATTERN = re.compile(
    r"^\s*EXPLAIN\s+(?:(?:EXTENDED|FORMATTED|COST|CODEGEN)\s)?", re.IGNORECASE
)


class InvalidStatementError(ValueError):
    """Raised when a statement is not a read-only query or references an unknown object."""


def view_name(table: str) -> str:
    """Return the SQL view name for a table."""
    return f"{LAYER_BY_TABLE[table]}__{table}"


def find_referenced_tables(statement: str) -> list[str]:
    """Return the tables whose view names appear in a statement."""
    return [table for table in LAYER_BY_TABLE if view_name(table) in statement.lower()]


def register_views(
    lake: Lake, tables: Sequence[str] = tuple(LAYER_BY_TABLE)
) -> list[str]:
    """Register stored tables as temp views and return the names of the registered tables."""

    def register_view(table: str) -> bool:
        try:
            if lake.has(table):
                lake.read(table).createOrReplaceTempView(view_name(table))
                return True
        except _READ_ERRORS as error:
            log.warning("%s is unreadable: %s", table, error)
        # Drop any stale view so queries cannot return data from another lake.
        lake.spark.catalog.dropTempView(view_name(table))
        return False

    registered = map_concurrently(lake.spark, register_view, tables)
    return [
        table for table, has_view in zip(tables, registered, strict=True) if has_view
    ]


def register_live_views(
    lake: Lake, as_of: date, names: Sequence[str] = LIVE_TABLES
) -> None:
    """Register the current snapshot of each live table as the view ``live__<name>``."""
    for name in names:
        lake.spark.catalog.dropTempView(view := f"live__{name}")
        try:
            if files.exists(lake.spark, get_live_folder(lake, name)):
                open_live_table(lake, name, as_of).read().createTempView(view)
        except _READ_ERRORS as error:
            log.warning("%s is unreadable: %s", view, error)


def run_sql(lake: Lake, statement: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Run a read-only Spark SQL statement against the lake's views.

    Opening a table lists all its files, so only referenced tables are registered. If the statement
    references none (e.g. SHOW VIEWS), all tables are registered. Statements that would write or
    modify anything are rejected before execution.
    """
    tables = find_referenced_tables(statement)
    live_tables = [name for name in LIVE_TABLES if f"live__{name}" in statement.lower()]
    if not tables and not live_tables:
        tables = list(LAYER_BY_TABLE)
        live_tables = list(LIVE_TABLES)
    register_views(lake, tables)
    register_live_views(lake, as_of, live_tables)
    try:
        if not _METADATA_STATEMENT_PATTERN.match(statement):
            # DESCRIBE QUERY accepts only queries, so it validates the statement without running it.
            lake.spark.sql(f"DESCRIBE QUERY {_EXPLAIN_PATTERN.sub('', statement)}")
        return lake.spark.sql(statement)
    except PySparkException as error:
        raise InvalidStatementError(f"Not a valid read-only query: {error}") from None


def validate_table_name(layer: str, table: str) -> str:
    """Check that the table belongs to the layer and return its name."""
    if LAYER_BY_TABLE.get(table) != layer:
        raise ValueError(f"There is no table '{table}' in the layer '{layer}'")
    return table


def preview_table(lake: Lake, table: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` rows, annotated with the full table's total_rows and total_columns."""
    try:
        df = lake.read(table)
        total_rows = lit(lake.count(table)).cast("bigint")
    except (PySparkException, Py4JJavaError) as error:
        raise OSError(
            f"The table '{table}' at {lake.path(table)} is unreadable"
        ) from error
    return derive_columns(
        df.limit(limit), total_rows=total_rows, total_columns=lit(len(df.columns))
    )


def profile_table(
    lake: Lake, table: str, columns: Sequence[str] = (), bins: int = 40
) -> DataFrame:
    """Profile nulls and distributions for the given columns of a stored table (default: all)."""
    df = lake.read(table)
    if unknown_columns := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"'{table}' has no columns {unknown_columns}; it has {df.columns}"
        )
    if not 10 <= bins <= 100:
        raise ValueError("A histogram has 10 to 100 bins")
    return profile_columns(
        table, df.select(*dict.fromkeys(columns or df.columns)), bins
    )


def list_tables(lake: Lake) -> DataFrame:
    """List each known table's view and shape, marking missing or unreadable ones as unavailable."""
    registered_tables = register_views(lake, DATA_TABLES)

    def describe_table(table: str) -> tuple:
        table_id = (LAYER_BY_TABLE[table], table)
        if table in registered_tables:
            view_df = lake.spark.table(view_name(table))
            try:
                return (
                    *table_id,
                    True,
                    view_name(table),
                    view_df.count(),
                    len(view_df.columns),
                )
            except _READ_ERRORS as error:
                log.warning("%s is unreadable: %s", table, error)
        return *table_id, False, None, None, None

    return create_literal_df(
        lake.spark,
        map_concurrently(lake.spark, describe_table, DATA_TABLES),
        """layer string, table_name string, available boolean, view_name string,
           row_count bigint, column_count int""",
    )


def get_storage_inventory(lake: Lake) -> DataFrame:
    """Return each known table's file count, size and freshness, plus its layer's completeness.

    Only file metadata is read, never file contents.
    """
    spark = lake.spark
    existing_tables = [
        table for table in DATA_TABLES if files.exists(spark, lake.path(table))
    ]
    catalog_df = create_literal_df(
        spark,
        [
            (LAYER_BY_TABLE[table], table, table in existing_tables, None, None)
            for table in DATA_TABLES
        ],
        "layer string, table_name string, present boolean, length bigint, modified timestamp",
    )
    table_stats_df = summarize(
        union_all(
            [catalog_df, *(_list_data_files(lake, table) for table in existing_tables)]
        ),
        "layer",
        "table_name",
        status="if(bool_or(present), 'OK', 'MISSING')",
        file_count="count(length)",
        size_mb="round(coalesce(sum(length), 0) / (1024 * 1024), 2)",
        last_modified="max(modified)",
    )
    layer_window = Window.partitionBy("layer")
    layer_tables = count("*").over(layer_window)
    layer_ok = count_if(col("status") == "OK").over(layer_window)
    return derive_columns(
        table_stats_df,
        layer_tables=layer_tables,
        layer_ok=layer_ok,
        layer_ok_pct=F.round(100 * layer_ok / layer_tables),
        layer_size_mb=F.round(F.sum("size_mb").over(layer_window), 2),
    )


def _list_data_files(lake: Lake, table: str) -> DataFrame:
    files_df = lake.spark.read.load(
        lake.path(table),
        "binaryFile",
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
    )
    table_id_columns = to_aliased_columns(
        layer=lit(LAYER_BY_TABLE[table]), table_name=lit(table)
    )
    return files_df.select(
        *table_id_columns, "length", col("modificationTime").alias("modified")
    )
