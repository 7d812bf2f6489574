"""Self-contained jobs that run on a folder of raw feeds.

Each job writes its inputs to the lake at ``root`` (by default, a new lake in scratch space), runs
there and returns a report. Use ``runner.Run`` and ``catalog`` for the same operations on a lake
that already contains the inputs.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplake.bronze.ingest import IngestionBatch
from shoplake.bronze.quarantine import ingest_lines
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans import catalog, receipts
from shoplake.plans.lineage import get_upstream_tables
from shoplake.plans.parallel import map_concurrently
from shoplake.plans.runner import Run, get_tables_to_build, add_audit_columns
from shoplake.plans.tables import DerivedTables, open_tables
from shoplake.quality.evaluation import Suite
from shoplake.quality.gate import QualityGateError, run_quality_gate, read_suite_report
from shoplake.quality.rules import Limits
from shoplake.quality.suites import EXAMPLE_THRESHOLDS, EXAMPLE_RULES
from shoplake.silver.history import customer_history
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import LAYER_BY_TABLE, LAYER_TABLES, QUALITY_REPORT, Lake
from shoplake.sources.schemas import FEEDS, INVENTORY, ORDERS
from shoplake.sources.scratch import create_scratch_folder
from shoplake.sources.serving import ServingDatabase, embedded_database

log = logging.getLogger(__name__)

CARRIER_ON_TIME_SQL = """
SELECT carrier, avg(on_time_rate_pct) AS avg_on_time_rate_pct
FROM gold__fulfillment_kpis
GROUP BY carrier
"""

# Example query that spans all four layers.
SEGMENT_OVERVIEW_SQL = """
WITH received AS (
    SELECT customer_id, count(*) AS feed_rows FROM bronze__customers GROUP BY customer_id
)
SELECT account.segment,
       count(*) AS customers,
       sum(received.feed_rows) AS feed_rows,
       sum(ltv.total_spend) AS lifetime_spend,
       avg(features.clicks_30d) AS avg_clicks_30d
FROM silver__customers_clean AS account
JOIN received USING (customer_id)
JOIN gold__customer_ltv AS ltv USING (customer_id)
JOIN features__customer_features AS features USING (customer_id)
GROUP BY account.segment
"""

# Order columns to profile by default.
PROFILED_ORDER_COLUMNS = (
    "order_date",
    "status",
    "promo_code",
    "is_anomaly",
    "num_items",
    "discount_amount",
    "total_amount",
)


def build_lake(
    spark: SparkSession,
    feed_folder: str,
    tables: Sequence[str] = (),
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
) -> Lake:
    """Build only the given tables, each directly from the raw feeds, and return the lake."""
    lake = Lake(spark, root or create_scratch_folder(spark, "lake"))
    batch = IngestionBatch()

    def write_table(table: str) -> None:
        if (layer := LAYER_BY_TABLE[table]) == "bronze":
            df = batch.stamp(
                read_feed(spark, feed_folder, FEEDS[table], with_file=True), table
            )
        else:
            df = DerivedTables(spark, feed_folder, as_of).build_to_store(table)
        if layer == "silver":
            df = df.withColumns(batch.lineage())
        lake.write(table, add_audit_columns(df, layer, as_of))
        lake.mark_as_of(table, as_of)

    map_concurrently(spark, write_table, tables)
    return lake


def medallion_full_run(
    spark: SparkSession,
    feed_folder: str,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Run all layers and return the audited steps. A failed quality gate shows as a failed step."""
    lake = build_lake(spark, feed_folder, root=root)
    run = Run(lake, as_of, feed_folder, ServingDatabase.from_environment(), limits)
    try:
        run.execute()
    except QualityGateError as error:
        log.error("Run %s failed. %s", run.run_id, error)
    return run.steps().select(
        "layer", "table_name", "row_count", "status", "run_id", "duration_s"
    )


def bronze_layer_run(
    spark: SparkSession, feed_folder: str, root: str | None = None
) -> DataFrame:
    """Ingest all seven feeds and return summary statistics for each bronze table."""
    lake = build_lake(spark, feed_folder, root=root)
    Run(lake, DEFAULT_AS_OF, feed_folder).execute(["bronze"])
    return receipts.summarize_bronze_load(lake, LAYER_TABLES["bronze"])


def bronze_ingest_feed(
    spark: SparkSession, feed_folder: str, feed: str = "orders", root: str | None = None
) -> DataFrame:
    """Ingest one feed and return its stored rows with their audit columns."""
    lake = build_lake(spark, feed_folder, root=root)
    Run(lake, DEFAULT_AS_OF, feed_folder).execute(["bronze"], feed)
    return lake.read(feed)


def bronze_partition_read(
    spark: SparkSession,
    feed_folder: str,
    warehouse: str = "WH_EAST",
    root: str | None = None,
) -> DataFrame:
    """Ingest the inventory feed and read back one warehouse, scanning only its partition."""
    inventory = bronze_ingest_feed(spark, feed_folder, INVENTORY.name, root)
    return inventory.filter(col("warehouse_id") == warehouse).select(INVENTORY.columns)


def bronze_quarantine_bad_lines(
    spark: SparkSession, feed_folder: str, root: str | None = None
) -> DataFrame:
    """Load raw lines from ``order_feed_lines.parquet`` into bronze, quarantining invalid ones."""
    lines = spark.read.parquet(f"{feed_folder}/order_feed_lines.parquet")
    return ingest_lines(build_lake(spark, feed_folder, root=root), lines, ORDERS)


def silver_layer_run(
    spark: SparkSession,
    feed_folder: str,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build one or all silver tables from stored bronze and report input and output row counts."""
    tables = get_tables_to_build(["silver"], table)
    lake = build_lake(spark, feed_folder, get_upstream_tables(tables), as_of, root)
    Run(lake, as_of).execute(["silver"], table)
    return receipts.summarize_silver_load(lake, tables)


def gold_layer_run(
    spark: SparkSession,
    feed_folder: str,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build one or all gold tables from stored silver and report a control total for each."""
    tables = get_tables_to_build(["gold"], table)
    lake = build_lake(spark, feed_folder, get_upstream_tables(tables), as_of, root)
    Run(lake, as_of, serving=ServingDatabase.from_environment()).execute(
        ["gold"], table
    )
    return receipts.summarize_gold_load(lake, tables)


def gold_publish_serving(
    spark: SparkSession,
    feed_folder: str,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
    database: ServingDatabase | None = None,
) -> DataFrame:
    """Build and publish the gold tables, then summarize them as read back from the database.

    Falls back to an embedded database if none is passed or configured in the environment.
    """
    tables = LAYER_TABLES["gold"]
    lake = build_lake(spark, feed_folder, tables, as_of, root)
    database = database or ServingDatabase.from_environment()
    with nullcontext(database) if database else embedded_database(spark) as target:
        published = {table: target.publish(lake.read(table), table) for table in tables}
        return receipts.summarize_serving_load(lake, target, published)


def features_layer_run(
    spark: SparkSession,
    feed_folder: str,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build one or all feature tables from stored silver and report their label totals."""
    tables = get_tables_to_build(["features"], table)
    lake = build_lake(spark, feed_folder, get_upstream_tables(tables), as_of, root)
    Run(lake, as_of).execute(["features"], table)
    return receipts.summarize_features_load(lake, tables, as_of)


def quality_gate_run(
    spark: SparkSession,
    feed_folder: str,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Run the quality gate on stored silver and return the stored report, even if checks fail."""
    lake = build_lake(
        spark, feed_folder, get_upstream_tables([QUALITY_REPORT]), as_of, root
    )
    try:
        Run(lake, as_of, limits=limits).execute(["quality"])
    except QualityGateError as error:
        log.error("%s", error)
    return lake.read(QUALITY_REPORT)


def quality_custom_suite_run(
    spark: SparkSession,
    feed_folder: str,
    suite: Suite = EXAMPLE_RULES,
    limits: Limits = EXAMPLE_THRESHOLDS,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Run a custom quality suite on stored tables and return its report, even if checks fail."""
    lake = build_lake(spark, feed_folder, list(suite), as_of, root)
    try:
        run_quality_gate(lake, suite, limits)
    except QualityGateError as error:
        log.error("%s", error)
    return read_suite_report(lake)


def customer_history_run(
    spark: SparkSession, feed_folder: str, root: str | None = None
) -> DataFrame:
    """Overwrite the customer history (SCD Type 2) table from raw feeds or an existing lake."""
    history = customer_history(
        *open_tables(spark, feed_folder).many("customers", "order_facts")
    )
    path = f"{build_lake(spark, feed_folder, root=root).root}/silver/customer_history"
    history.write.parquet(path, mode="overwrite")
    return spark.read.schema(history.schema).parquet(path)


def table_preview(
    spark: SparkSession,
    feed_folder: str,
    layer: str = "gold",
    table: str = "customer_ltv",
    rows: int = 10,
) -> DataFrame:
    """Build one table and return a preview of its rows along with its shape."""
    lake = build_lake(spark, feed_folder, [catalog.validate_table_name(layer, table)])
    return catalog.preview_table(lake, table, rows)


def profile_chosen_columns(
    spark: SparkSession,
    feed_folder: str,
    layer: str = "silver",
    table: str = "orders_enriched",
    columns: Sequence[str] = PROFILED_ORDER_COLUMNS,
    bins: int = 40,
) -> DataFrame:
    """Build one table and profile the given columns, or all columns if ``columns`` is empty."""
    lake = build_lake(spark, feed_folder, [catalog.validate_table_name(layer, table)])
    return catalog.profile_table(lake, table, columns, bins)


def catalog_adhoc_sql(
    spark: SparkSession,
    feed_folder: str,
    statement: str = SEGMENT_OVERVIEW_SQL,
    as_of: date = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Run an ad hoc query on the lake's views, first building any missing tables it references."""
    lake = build_lake(spark, feed_folder, root=root)
    missing = [
        table
        for table in catalog.find_referenced_tables(statement)
        if not lake.has(table)
    ]
    return catalog.run_sql(
        build_lake(spark, feed_folder, missing, as_of, lake.root), statement
    )


def catalog_sql_carrier_on_time(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Query the stored gold table for each carrier's mean weekly on-time rate."""
    return catalog_adhoc_sql(spark, feed_folder, CARRIER_ON_TIME_SQL)
