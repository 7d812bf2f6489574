"""Incremental updates of silver tables and daily revenue from batches of raw rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.categories import is_in
from shoplake.functions.expressions import derive_columns, select_columns
from shoplake.gold.tables import daily_revenue
from shoplake.operators.frames import create_literal_df, union_all
from shoplake.operators.joins import join_skewed, filter_by_keys
from shoplake.operators.sieves import prefilter_by_keys
from shoplake.operators.versions import (
    VERSION_COLUMN,
    VERSION_TIME,
    get_latest_versions,
)
from shoplake.plans.parallel import map_concurrently
from shoplake.silver.tables import get_age_formulas, clean, refine, with_customer
from shoplake.sources.live_table import (
    Day,
    StagedCommit,
    LiveTable,
    collect_distinct_dates,
)
from shoplake.sources.schemas import CLICKSTREAM, CUSTOMERS, ORDERS, PAYMENTS, Feed
from shoplake.sources.scratch import materialize, step_space


class IncrementalRecords:
    """A silver table maintained by idempotent upserts that tolerate out-of-order versions.

    Each stored row retains its raw source version, because ties between versions are broken on
    the raw text. If ``customers`` is given, rows are enriched with customer attributes. Files are
    partitioned by ``date_column`` or else bucketed by key; increase ``buckets`` for large tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        as_of: date,
        customers: DataFrame | None = None,
        date_column: str | None = None,
        buckets: int = 16,
    ):
        self.feed = feed
        self.as_of = as_of
        self.customers = customers
        empty_versions = get_latest_versions(
            create_literal_df(spark, [], feed.text_schema()), feed.key
        )
        empty_df = refine(empty_versions, feed, as_of)
        schema = (
            empty_df if customers is None else with_customer(empty_df, customers)
        ).schema
        layout = {"date_column": date_column} if date_column else {"buckets": buckets}
        self.table = LiveTable(spark, path, schema, [feed.key], **layout)

    def read(self) -> DataFrame:
        """Return the current silver rows, with age columns recomputed for the as-of date."""
        return derive_columns(
            self.table.read().drop(VERSION_COLUMN),
            **get_age_formulas(self.feed, self.as_of),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, writing only the new and updated records."""
        with step_space(self.table.spark):
            self.table.commit(self.draft(batch_df))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return silver rows for the batch's records that are new or supersede a stored version."""
        upserts = self._enriched(self.winners(batch_df), self.customers)
        return select_columns(self._to_silver(upserts), *self.table.columns)

    def draft(self, batch_df: DataFrame, number: int | None = None) -> StagedCommit:
        """Stage the ``changes`` as the table's next commit, without making them visible."""
        return self.draft_versions(self.winners(batch_df), self.customers, number)

    def draft_versions(
        self,
        versions: DataFrame,
        customers: DataFrame | None,
        number: int | None = None,
    ) -> StagedCommit:
        """Stage a commit from one raw version per key.

        The silver transformation doubles the row size, so it runs after the last shuffle.
        """
        partitioned_df = self.table.arrange(self._enriched(versions, customers))
        return self.table.draft(
            self._to_silver(partitioned_df), number=number, arranged=True
        )

    def winners(self, batch_df: DataFrame) -> DataFrame:
        """Return the key and raw version of each record that is new or supersedes the stored one.

        Keys and timestamps are compared first. Raw text is compared only to break timestamp ties.
        """
        key = self.feed.key
        latest = get_latest_versions(
            select_columns(batch_df, *self.feed.columns), key, sift=True
        )
        if self.table.last_commit() < 0:
            return select_columns(latest, key, VERSION_COLUMN)
        incoming = materialize(select_columns(latest, key, VERSION_COLUMN))
        timestamps = incoming.selectExpr(key, f"{VERSION_TIME} AS _offered")
        stale_or_tied = self.beside_stored(timestamps, VERSION_TIME).filter(
            "_offered <= _stored"
        )
        conflicts = materialize(
            stale_or_tied.selectExpr(key, "_offered = _stored AS _tied")
        )
        newer = incoming.join(conflicts, key, "left_anti")
        tied_keys = conflicts.filter("_tied")
        if tied_keys.isEmpty():
            return newer
        tied_df = self.beside_stored(
            materialize(filter_by_keys(incoming, tied_keys, key)), VERSION_COLUMN
        )
        return union_all(
            [newer, tied_df.filter(f"{VERSION_COLUMN} > _stored").drop("_stored")]
        )

    def beside_stored(self, df: DataFrame, expression: str) -> DataFrame:
        """Add ``_stored``: the expression's value for the stored row with the same key, or null."""
        stored_df = self.table.shortlist(df, _stored=expression).select(
            self.feed.key, "_stored"
        )
        return df.join(stored_df, self.feed.key, "left")

    def _enriched(self, versions: DataFrame, customers: DataFrame | None) -> DataFrame:
        if customers is None:
            return versions
        keyed_df = derive_columns(versions, customer_id=f"{VERSION_COLUMN}.customer_id")
        if self.table.last_commit() >= 0:
            customers = prefilter_by_keys(customers, keyed_df, "customer_id")
        return with_customer(keyed_df, customers).drop("customer_id")

    def _to_silver(self, versions: DataFrame) -> DataFrame:
        raw_df = versions.selectExpr("*", f"{VERSION_COLUMN}.*").drop("_updated")
        return refine(raw_df, self.feed, self.as_of)


class IncrementalEvents:
    """The deduplicated silver clickstream, optionally limited to a subset of its columns."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str] = ()):
        self.columns = [*columns, "event_date"] if columns else []
        empty_df = create_literal_df(spark, [], CLICKSTREAM.text_schema())
        schema = refine(empty_df, CLICKSTREAM, columns=self.columns).schema
        self.table = LiveTable(spark, path, schema, date_column="event_date")

    def read(self) -> DataFrame:
        """Return all committed events."""
        return self.table.read()

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the events in the batch that are not stored yet."""
        events = clean(
            batch_df, CLICKSTREAM, columns=self.columns, sift=not self.columns
        )
        if self.table.last_commit() < 0:
            return events
        # Duplicates share an event date, so only the dates present in the batch are scanned.
        events = materialize(events)
        existing_events = filter_by_keys(
            self.table.on_days_of(events), events, "event_id"
        )
        return events.join(existing_events, "event_id", "left_anti")

    def draft(self, batch_df: DataFrame, number: int | None = None) -> StagedCommit:
        """Stage the ``changes`` as the table's next commit, without making them visible."""
        return self.table.draft(self.changes(batch_df), number=number)


def open_incremental_customers(
    spark: SparkSession, path: str, as_of: date
) -> IncrementalRecords:
    """Open the incremental silver customers table at ``path``."""
    return IncrementalRecords(spark, path, CUSTOMERS, as_of)


def open_incremental_orders(
    path: str, customers: DataFrame, as_of: date, date_column: str | None = None
) -> IncrementalRecords:
    """Open the incremental silver orders table, enriched from a static silver customers table."""
    return IncrementalRecords(
        customers.sparkSession, path, ORDERS, as_of, customers, date_column
    )


class DailyRevenue:
    """Maintains the gold daily_revenue table and its silver inputs under one folder."""

    def __init__(self, folder: str, customers: DataFrame, as_of: date):
        spark = self.spark = customers.sparkSession
        self.orders = open_incremental_orders(
            f"{folder}/orders", customers, as_of, "order_date"
        )
        self.payments = IncrementalRecords(spark, f"{folder}/payments", PAYMENTS, as_of)
        payments = self.payments.read()
        # Track every order a payment has ever referenced, since a correction can reassign it.
        self.links = LiveTable(
            spark, f"{folder}/payment_orders", _get_payment_order_pairs(payments).schema
        )
        schema = daily_revenue(self.orders.read(), payments).schema
        path = f"{folder}/daily_revenue"
        self.revenue = LiveTable(spark, path, schema, ["order_date"], "order_date")

    def read(self) -> DataFrame:
        """Return the current daily revenue rows."""
        return self.revenue.read()

    def is_built(self) -> bool:
        """Return whether the initial load has been committed."""
        return self.revenue.last_commit() >= 0

    def build(self, raw_orders: DataFrame, raw_payments: DataFrame) -> None:
        """Run the initial load of orders and payments, and compute revenue for all dates."""
        if self.is_built():
            raise ValueError(
                f"{self.revenue.path} is built already; refresh it instead"
            )
        with step_space(self.spark):
            self._commit_inputs(*self._changes(raw_orders, raw_payments))
        self.revenue.commit(daily_revenue(self.orders.read(), self.payments.read()))

    def refresh(self, raw_orders: DataFrame, raw_payments: DataFrame) -> list[Day]:
        """Apply a batch, recompute only the affected order dates and return those dates.

        Revenue is committed before its inputs, so if the job fails in between, a retry still finds
        the previous dates of the changed orders. The small side of each join is materialized first,
        so that Spark knows its size and avoids shuffling the large tables.
        """
        with step_space(self.spark):
            order_changes, payment_changes, links = map_concurrently(
                self.spark, materialize, self._changes(raw_orders, raw_payments)
            )
            affected_dates = self._touched_days(raw_orders, order_changes, links)
            orders = apply_changes(
                self.orders.table.read(affected_dates), order_changes, "order_id"
            )
            orders = materialize(
                orders.filter(is_in("order_date", affected_dates)).drop(VERSION_COLUMN)
            )
            payments = apply_changes(
                self.payments.table.read(), payment_changes, "payment_id"
            )
            dates_df = create_literal_df(
                self.spark, [(day,) for day in affected_dates], "day string"
            )
            self.revenue.commit(
                daily_revenue(orders, filter_by_keys(payments, orders, "order_id")),
                removed=dates_df.selectExpr("date(day) AS order_date"),
            )
            self._commit_inputs(order_changes, payment_changes, links)
        return affected_dates

    def _changes(
        self, raw_orders: DataFrame, raw_payments: DataFrame
    ) -> list[DataFrame]:
        payments = self.payments.changes(raw_payments)
        return [
            self.orders.changes(raw_orders),
            payments,
            _get_payment_order_pairs(raw_payments),
        ]

    def _commit_inputs(
        self, orders: DataFrame, payments: DataFrame, links: DataFrame
    ) -> None:
        df_by_table = {
            self.orders.table: orders,
            self.payments.table: payments,
            self.links: links,
        }
        map_concurrently(
            self.spark, lambda table: table.commit(df_by_table[table]), df_by_table
        )

    def _touched_days(
        self, raw_orders: DataFrame, order_changes: DataFrame, links: DataFrame
    ) -> list[Day]:
        payment_ids = links.select("payment_id").distinct()
        previous_links = join_skewed(
            self.links.read(), payment_ids, "payment_id", "left_semi"
        )
        order_ids = union_all(
            df.select("order_id") for df in (raw_orders, links, previous_links)
        )
        stored_orders = filter_by_keys(
            self.orders.read(), materialize(order_ids.distinct()), "order_id"
        )
        dates_df = union_all(
            df.select("order_date") for df in (stored_orders, order_changes)
        )
        return collect_distinct_dates(dates_df, "order_date")


def _get_payment_order_pairs(payments: DataFrame) -> DataFrame:
    return payments.select("payment_id", "order_id").distinct()


def apply_changes(stored_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Return the stored rows with the changes upserted by key, without committing them."""
    return union_all(
        [stored_df.join(changes_df.select(key), key, "left_anti"), changes_df]
    )
