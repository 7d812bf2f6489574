"""CLI command handlers. The CLI displays or writes any DataFrame that a handler returns."""

import inspect
import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplake.audit.queries import audit_run_summary, run_log_tail
from shoplake.bronze import quarantine
from shoplake.features import backfill as snapshots
from shoplake.functions.dates import month_ends
from shoplake.plans import catalog, jobs
from shoplake.plans.deliveries import IncrementalLake
from shoplake.plans.live import list_all_superseded_folders, open_live_table
from shoplake.plans.runner import Run, find_resume_point
from shoplake.quality.rules import Limits
from shoplake.queries import QUERIES
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import LAYER_TABLES, LAYERS, Lake
from shoplake.sources.lines import read_numbered_lines
from shoplake.sources.schemas import CUSTOMERS, FEEDS, ORDERS, PAYMENTS
from shoplake.sources.serving import ServingDatabase
from shoplake.streaming.feeds import start_feed_stream

log = logging.getLogger(__name__)

# Query option parsers, keyed by the type of the option's default. Other options remain strings.
_OPTION_PARSERS = {
    int: int,
    date: date.fromisoformat,
    tuple: lambda value: value.split(","),
}


def run(lake: Lake, args: Namespace) -> DataFrame | None:
    """Build all layers, one layer or one table, or resume the last run where it stopped."""
    layers, as_of = (
        find_resume_point(lake) if args.resume else (args.layer or LAYERS, None)
    )
    if not layers:
        log.info("There is no stopped run to resume.")
        return None
    thresholds = Limits(args.min_rows, args.max_null_pct, args.max_duplicate_pct)
    database = ServingDatabase.from_environment(args.jdbc_url)
    job = Run(lake, as_of or args.as_of, args.input, database, thresholds)
    job.execute(layers, args.table)
    return audit_run_summary(lake.spark, lake.root).filter(col("run_id") == job.run_id)


def query(lake: Lake, args: Namespace) -> DataFrame:
    """Run a report, check or model by name against a lake, raw feeds or the serving database."""
    query_fn = QUERIES[args.name]
    _, _, *parameters = inspect.signature(query_fn).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    options = {"as_of": args.as_of} if "as_of" in defaults else {}
    for option in args.set:
        name, _, raw_value = option.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{args.name} has no option '{name}'; it has {list(defaults)}"
            )
        options[name] = _OPTION_PARSERS.get(type(defaults[name]), str)(raw_value)
    return query_fn(lake.spark, args.jdbc_url or lake.root, **options)


def publish(lake: Lake, args: Namespace) -> None:
    """Publish the stored gold tables to the serving database."""
    database = ServingDatabase.from_environment(args.jdbc_url)
    if database is None:
        raise ValueError("Name a database with --jdbc-url or SHOPLAKE_JDBC_URL")
    for table in LAYER_TABLES["gold"]:
        if database.publish(lake.read(table), table):
            log.info("Published %s", table)


def sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the views <layer>__<table> and live__<table>."""
    return catalog.run_sql(lake, args.statement, args.as_of)


def tables(lake: Lake, _args: Namespace) -> DataFrame:
    """List the tables with their row and column counts."""
    return catalog.list_tables(lake)


def preview(lake: Lake, args: Namespace) -> DataFrame:
    """Show the first rows and the shape of a table."""
    return catalog.preview_table(lake, args.table, args.rows)


def profile(lake: Lake, args: Namespace) -> DataFrame:
    """Profile nulls and value distributions for some or all columns of a table."""
    return catalog.profile_table(lake, args.table, args.column, args.bins)


def customer_history(lake: Lake, _args: Namespace) -> DataFrame:
    """Write the SCD Type 2 history of each customer's segment, state and churn flag."""
    return jobs.customer_history_run(lake.spark, lake.root, lake.root)


def deliver(lake: Lake, args: Namespace) -> DataFrame:
    """Apply a named delivery of the seven feeds to the tables under <lake>/delivered."""
    incremental_lake = IncrementalLake(lake.spark, f"{lake.root}/delivered", args.as_of)
    return incremental_lake.apply(args.name, args.input)


def storage(lake: Lake, _args: Namespace) -> DataFrame:
    """List the tables with their files, size and freshness."""
    return catalog.get_storage_inventory(lake).orderBy("layer", "table_name")


def history(lake: Lake, args: Namespace) -> DataFrame:
    """Show the latest step log records."""
    return run_log_tail(lake.spark, lake.root, args.rows)


def backfill(lake: Lake, args: Namespace) -> DataFrame:
    """Backfill lookback features for past dates, by default the last twelve month ends."""
    year = args.as_of.year
    past_month_ends = [
        day for day in month_ends(year - 1) + month_ends(year) if day <= args.as_of
    ]
    snapshots_df = snapshots.backfill_snapshots(
        lake.read("orders_enriched"),
        lake.read("payments_validated"),
        args.date or past_month_ends[-12:],
        f"{lake.root}/features/customer_lookback",
    )
    return snapshots_df.groupBy("snapshot_date").count().orderBy("snapshot_date")


def ingest_lines(lake: Lake, args: Namespace) -> DataFrame:
    """Ingest a corrupt CSV export line by line and quarantine malformed lines."""
    lines_df = read_numbered_lines(lake.spark, args.input)
    return (
        quarantine.ingest_lines(lake, lines_df, FEEDS[args.feed])
        .groupBy("outcome")
        .count()
    )


def merge_customers(lake: Lake, args: Namespace) -> DataFrame:
    """Upsert an initial or incremental load of the customer feed into the live customer table."""
    customers_table = open_live_table(lake, "customers", args.as_of)
    customers_table.merge(read_feed(lake.spark, args.input, CUSTOMERS))
    return customers_table.read()


def refresh_revenue(lake: Lake, args: Namespace) -> DataFrame:
    """Apply an initial or incremental load of orders and payments to the live daily revenue table."""
    revenue_table = open_live_table(lake, "daily_revenue", args.as_of)
    feed_dfs = [read_feed(lake.spark, args.input, feed) for feed in (ORDERS, PAYMENTS)]
    if revenue_table.is_built():
        refreshed_dates = revenue_table.refresh(*feed_dfs)
        log.info("Refreshed %d order dates", len(refreshed_dates))
    else:
        revenue_table.build(*feed_dfs)
    return revenue_table.read()


def superseded(lake: Lake, _args: Namespace) -> None:
    """Print the superseded live table directories that a retention job may delete, one per line."""
    for path in list_all_superseded_folders(lake):
        print(path)


def stream(lake: Lake, args: Namespace) -> DataFrame:
    """Stream files from an input directory into a live table."""
    target_table = open_live_table(lake, args.target, args.as_of)
    start_feed_stream(
        lake.spark, args.input, target_table, args.format, interval=args.interval
    ).awaitTermination()
    return target_table.read()
