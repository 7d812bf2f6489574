"""Incremental loading of deliveries into bronze, silver and gold, without a full rebuild."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoplake.bronze.ingest import IngestionBatch
from shoplake.functions.dates import year_month
from shoplake.functions.expressions import derive_columns, select_columns
from shoplake.gold import tables as gold
from shoplake.operators.frames import (
    create_literal_df,
    union_all,
    drop_metadata_columns,
)
from shoplake.operators.joins import filter_by_keys
from shoplake.operators.sieves import prefilter_by_keys
from shoplake.operators.versions import VERSION_COLUMN
from shoplake.plans.incremental import (
    IncrementalEvents,
    IncrementalRecords,
    open_incremental_orders,
)
from shoplake.plans.parallel import map_concurrently
from shoplake.plans.receipts import CONTROL_COLUMN_BY_TABLE, FEED_BY_TABLE
from shoplake.plans.runner import add_audit_columns
from shoplake.silver.tables import with_customer
from shoplake.sources import files
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import Lake
from shoplake.sources.live_table import StagedCommit, LiveTable
from shoplake.sources.schemas import FEEDS
from shoplake.sources.scratch import materialize, step_space

# Silver DataFrames keyed by feed name.
SilverTables = Mapping[str, DataFrame]

# Gold rows that share a value of this key are recomputed and replaced together.
_RECOMPUTE_KEY_BY_TABLE = {
    "daily_revenue": "order_date",
    "customer_ltv": "customer_id",
    "product_performance": "year_month",
    "inventory_health": "product_id",
    "fulfillment_kpis": "week",
}
# These tables read the affected orders or shipments twice, so these columns are materialized.
_FACT_COLUMNS_BY_TABLE = {
    "daily_revenue": """order_id customer_id order_date status channel customer_segment is_weekend
        num_items total_amount discount_amount tax_amount is_anomaly""",
    "customer_ltv": "order_id customer_id order_date status total_amount is_anomaly",
    "fulfillment_kpis": """order_id shipped_at carrier origin_warehouse is_delayed on_time
        transit_days delay_days shipping_cost""",
}
_LOAD_SUMMARY_SCHEMA = """layer string, table_name string, row_count bigint, changed_rows bigint,
    control_total double"""


class IncrementalLake:
    """Bronze, silver and gold layers under one root, loaded idempotently in any delivery order.

    All deliveries to a root must use the same as-of date, since gold stores ages relative to it.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: date):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.silver: dict[str, IncrementalRecords | IncrementalEvents] = {}
        for table, feed in FEED_BY_TABLE.items():
            path = f"{root}/silver/{table}"
            if feed == "orders":
                self.silver[feed] = open_incremental_orders(
                    path, self.silver["customers"].read(), as_of
                )
            elif FEEDS[feed].has_versions:
                self.silver[feed] = IncrementalRecords(spark, path, FEEDS[feed], as_of)
            else:
                self.silver[feed] = IncrementalEvents(spark, path)

        empty_silver = {feed: df.limit(0) for feed, df in self._stored().items()}
        self.gold = {
            table: LiveTable(
                spark,
                f"{root}/gold/{table}",
                self._build(table, empty_silver).schema,
                [recompute_key],
            )
            for table, recompute_key in _RECOMPUTE_KEY_BY_TABLE.items()
        }

    def bronze(self, feed: str) -> DataFrame:
        """Return a feed's bronze rows from all deliveries, including audit columns."""
        folders = files.glob(self.spark, f"{self.root}/deliveries/*")
        lakes = (Lake(self.spark, folder) for folder in folders)
        return union_all(lake.read(feed) for lake in lakes if lake.has(feed))

    def apply(self, delivery_id: str, feed_folder: str) -> DataFrame:
        """Load a delivery's seven feeds and return a load summary for every table.

        Gold is committed before silver, and orders before customers. If the job fails midway,
        reapplying the delivery therefore still detects every change that has not been propagated.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", delivery_id):
            raise ValueError(
                f"'{delivery_id}' cannot name a delivery; use letters, digits, . _ and -"
            )
        self._claim_as_of()
        with step_space(self.spark, f"{self.root}/scratch"):
            staged_commits = self._draft(self._ingest(delivery_id, feed_folder))
            tables = {feed: loader.table for feed, loader in self.silver.items()}
            changes = {
                feed: tables[feed].read_draft(staged_commits[feed]) for feed in FEEDS
            }
            preimages = self._replaced(changes)
            updated_silver = {
                feed: tables[feed].read_with(staged_commits[feed]) for feed in FEEDS
            }
            changes_with_preimages = {
                feed: union_all([df, changes[feed]]) for feed, df in preimages.items()
            }
            self._refresh_gold(updated_silver, touched=changes | changes_with_preimages)

            tables["orders"].commit(staged_commits["orders"])
            remaining_feeds = [feed for feed in FEEDS if feed != "orders"]
            map_concurrently(
                self.spark,
                lambda feed: tables[feed].commit(staged_commits[feed]),
                remaining_feeds,
            )
            return self._receipt(changes, preimages)

    def _claim_as_of(self) -> None:
        stored_as_of = files.read_date_marker(self.spark, self.root)
        if stored_as_of is None:
            files.write_date_marker(self.spark, self.root, self.as_of)
        elif stored_as_of != self.as_of:
            raise ValueError(
                f"{self.root} is kept as of {stored_as_of}, not {self.as_of}"
            )

    def _stored(self) -> SilverTables:
        return {feed: loader.table.read() for feed, loader in self.silver.items()}

    def _ingest(self, delivery_id: str, feed_folder: str) -> Mapping[str, DataFrame]:
        """Ingest the feeds into per-delivery bronze folders, which are overwritten on a rerun."""
        delivery_lake = Lake(self.spark, f"{self.root}/deliveries/{delivery_id}")
        batch = IngestionBatch()

        def ingest_feed(feed: str) -> DataFrame:
            raw_df = read_feed(self.spark, feed_folder, FEEDS[feed], with_file=True)
            delivery_lake.write(feed, batch.stamp(raw_df, feed))
            return delivery_lake.read(feed).select(FEEDS[feed].columns)

        return dict(
            zip(FEEDS, map_concurrently(self.spark, ingest_feed, FEEDS), strict=True)
        )

    def _draft(self, raw_feeds: Mapping[str, DataFrame]) -> dict[str, StagedCommit]:
        """Stage each feed's changes once, at their final path. Orders are staged after customers."""

        def stage_feed(feed: str) -> dict[str, StagedCommit]:
            staged_commit = self.silver[feed].draft(raw_feeds[feed])
            if feed == "customers":
                return {
                    feed: staged_commit,
                    "orders": self._draft_orders(raw_feeds["orders"], staged_commit),
                }
            return {feed: staged_commit}

        results = map_concurrently(
            self.spark, stage_feed, [feed for feed in FEEDS if feed != "orders"]
        )
        return {feed: commits[feed] for commits in results for feed in commits}

    def _draft_orders(
        self, raw_df: DataFrame, staged_customers: StagedCommit
    ) -> StagedCommit:
        """Stage the latest order versions, plus existing orders whose customer attributes changed."""
        orders = self.silver["orders"]
        customers = self.silver["customers"].table
        versions_df = orders.winners(raw_df)
        if orders.table.last_commit() >= 0:
            changed_customers_df = customers.read_draft(staged_customers)
            attributes = "struct(customer_segment, customer_state)"
            candidates_df = prefilter_by_keys(
                orders.table.read(), changed_customers_df, "customer_id"
            ).selectExpr("order_id", "customer_id", f"{attributes} AS _attributes")
            enriched_df = with_customer(
                filter_by_keys(candidates_df, changed_customers_df, "customer_id"),
                changed_customers_df,
            )
            stale_df = enriched_df.filter(f"NOT ({attributes} <=> _attributes)").select(
                "order_id"
            )
            stale_df = materialize(stale_df.join(versions_df, "order_id", "left_anti"))
            versions_df = union_all(
                [
                    versions_df,
                    select_columns(
                        orders.table.look_up(stale_df), "order_id", VERSION_COLUMN
                    ),
                ]
            )
            versions_df = materialize(versions_df)
        return orders.draft_versions(versions_df, customers.read_with(staged_customers))

    def _replaced(self, changes: SilverTables) -> SilverTables:
        """Return the rows that the changes replace (preimages), for keyed tables with a commit."""
        tables = {feed: loader.table for feed, loader in self.silver.items()}
        feeds = [
            feed
            for feed, table in tables.items()
            if table.key and table.last_commit() >= 0
        ]

        def materialize_preimages(feed: str) -> DataFrame:
            return materialize(
                drop_metadata_columns(tables[feed].look_up(changes[feed]))
            )

        return dict(
            zip(
                feeds,
                map_concurrently(self.spark, materialize_preimages, feeds),
                strict=True,
            )
        )

    def _refresh_gold(self, silver: SilverTables, touched: SilverTables) -> None:
        """Recompute gold rows for every key affected by the old or new version of a changed row."""
        affected_orders_df = _filter_by_order_ids(silver["orders"], touched["payments"])
        affected_shipments_df = _filter_by_order_ids(
            silver["shipments"], touched["orders"]
        )
        sales_df = self.gold["product_performance"].read()
        key_sources = {
            "daily_revenue": [touched["orders"], affected_orders_df],
            "customer_ltv": [
                touched["orders"],
                affected_orders_df,
                touched["customers"],
            ],
            "product_performance": [
                _add_year_month(touched["orders"]),
                filter_by_keys(sales_df, touched["products"], "product_id"),
            ],
            "inventory_health": [touched["inventory"], touched["products"]],
            "fulfillment_kpis": [
                _add_shipping_week(touched["shipments"]),
                _add_shipping_week(affected_shipments_df),
            ],
        }

        def refresh_table(table: str) -> None:
            if self.gold[table].last_commit() < 0:
                self.gold[table].commit(self._build(table, silver))
                return
            keys_df = union_all(
                df.select(_RECOMPUTE_KEY_BY_TABLE[table]) for df in key_sources[table]
            )
            affected_keys_df = materialize(keys_df.distinct())
            self.gold[table].commit(
                self._build(table, silver, affected_keys_df), removed=affected_keys_df
            )

        map_concurrently(self.spark, refresh_table, key_sources)

    def _build(
        self,
        table: str,
        silver: SilverTables,
        affected_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build gold rows for the affected keys (default: all) from only the required silver rows."""
        customers_df, products_df, payments_df = (
            silver[feed] for feed in ("customers", "products", "payments")
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            if affected_keys_df is None:
                return df
            recompute_key = _RECOMPUTE_KEY_BY_TABLE[table]
            # The other keys are date-based, so their cardinality is low enough to broadcast.
            if recompute_key in ("customer_id", "product_id"):
                df = prefilter_by_keys(df, affected_keys_df, recompute_key)
            return filter_by_keys(df, affected_keys_df, recompute_key, nulls_match=True)

        def prepare_facts(df: DataFrame) -> DataFrame:
            facts_df = select_columns(
                filter_affected(df), *_FACT_COLUMNS_BY_TABLE[table].split()
            )
            return facts_df if affected_keys_df is None else materialize(facts_df)

        def prefilter_for_join(
            df: DataFrame, facts_df: DataFrame, join_key: str
        ) -> DataFrame:
            return (
                df
                if affected_keys_df is None
                else prefilter_by_keys(df, facts_df, join_key)
            )

        if table == "inventory_health":
            gold_df = gold.inventory_health(
                filter_affected(silver["inventory"]), filter_affected(products_df)
            )
        elif table == "product_performance":
            gold_df = gold.product_performance(
                filter_affected(_add_year_month(silver["orders"])), products_df
            )
        elif table == "fulfillment_kpis":
            shipments_df = prepare_facts(_add_shipping_week(silver["shipments"]))
            gold_df = gold.fulfillment_kpis(
                shipments_df,
                prefilter_for_join(silver["orders"], shipments_df, "order_id"),
            )
        else:
            orders_df = prepare_facts(silver["orders"])
            order_payments_df = prefilter_for_join(payments_df, orders_df, "order_id")
            if table == "daily_revenue":
                gold_df = gold.daily_revenue(orders_df, order_payments_df)
            else:
                gold_df = gold.customer_ltv(
                    filter_affected(customers_df),
                    orders_df,
                    order_payments_df,
                    self.as_of,
                )
        return add_audit_columns(gold_df, "gold", self.as_of)

    def _receipt(self, changes: SilverTables, preimages: SilverTables) -> DataFrame:
        def collect_metrics(table: str) -> tuple:
            if table in FEEDS:
                return "bronze", table, self.bronze(table).count(), None, None
            if feed := FEED_BY_TABLE.get(table):
                changed_count = changes[feed].count()
                if feed in preimages:
                    postimage_df = select_columns(
                        changes[feed], *preimages[feed].columns
                    )
                    changed_count -= preimages[feed].intersect(postimage_df).count()
                return (
                    "silver",
                    table,
                    self.silver[feed].read().count(),
                    changed_count,
                    None,
                )
            aggregates = count("*"), F.sum(CONTROL_COLUMN_BY_TABLE[table])
            row_count, control_total = (
                self.gold[table].read().select(*aggregates).first()
            )
            return "gold", table, row_count, None, control_total

        tables = [*FEEDS, *FEED_BY_TABLE, *self.gold]
        return create_literal_df(
            self.spark,
            map_concurrently(self.spark, collect_metrics, tables),
            _LOAD_SUMMARY_SCHEMA,
        )


def _filter_by_order_ids(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return filter_by_keys(
        prefilter_by_keys(df, batch_df, "order_id"), batch_df, "order_id"
    )


def _add_year_month(orders_df: DataFrame) -> DataFrame:
    return derive_columns(orders_df, year_month=year_month("order_date"))


def _add_shipping_week(shipments_df: DataFrame) -> DataFrame:
    return derive_columns(shipments_df, week=gold.SHIPPING_WEEK)
