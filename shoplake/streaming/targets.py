"""Target tables maintained by streaming jobs.

These jobs cannot use watermarks: duplicates must be dropped and late events counted no matter how
late they arrive. State is therefore kept in the tables rather than the state store. Each
micro-batch looks up only the rows it could affect and writes only the rows it changes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from shoplake.clickstream import activity, sessions
from shoplake.functions.dates import year_month
from shoplake.functions.expressions import summarize
from shoplake.operators.frames import union_all
from shoplake.operators.joins import filter_by_keys
from shoplake.plans.incremental import (
    IncrementalEvents,
    IncrementalRecords,
    open_incremental_orders,
)
from shoplake.sources.live_table import LiveTable
from shoplake.sources.schemas import CLICKSTREAM, ORDERS
from shoplake.sources.scratch import step_space

_MAX_PUSHDOWN_RANGES = 8


class SilverOrders:
    """The silver orders table, built from record versions that may be late or duplicated."""

    feed = ORDERS

    def __init__(self, folder: str, customers: DataFrame, as_of: date):
        self.folder = folder
        self.orders = open_incremental_orders(f"{folder}/orders", customers, as_of)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Upsert the order versions that are newer than the stored ones."""
        _commit_batch(self.orders, raw_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current version of each order."""
        return self.orders.read()


class SilverEvents(IncrementalEvents):
    """The deduplicated silver clickstream table, optionally limited to a subset of columns."""

    feed = CLICKSTREAM

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str] = ()):
        super().__init__(spark, f"{folder}/events", columns)
        self.folder = folder

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Append the events that are not already in the table."""
        _commit_batch(self, raw_df, batch_id)


class HourlyEvents:
    """Counts of on-time and late events per hour and event type."""

    feed = CLICKSTREAM

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.events = SilverEvents(spark, folder, activity.ARRIVAL_COLUMNS)
        schema = activity.count_hourly_events(self.events.read()).schema
        self.table = LiveTable(
            spark, f"{folder}/hourly_counts", schema, ["window_start"]
        )

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Add the batch's new events to the hourly counts."""
        self.events.apply(raw_df, batch_id)
        if _has_batch(self.table, batch_id):
            return
        batch_counts = activity.count_hourly_events(
            self.events.table.read_commit(batch_id)
        )
        updated_counts = summarize(
            union_all(
                [
                    filter_by_keys(self.read(), batch_counts, "window_start"),
                    batch_counts,
                ]
            ),
            "window_start",
            "window_end",
            "event_type",
            events="sum(events)",
            late_events="sum(late_events)",
        )
        self.table.commit(updated_counts, number=batch_id)

    def read(self) -> DataFrame:
        """Return the counts so far, including the current hour."""
        return self.table.read()


class CustomerSessions:
    """Customer sessions with a 30-minute inactivity gap."""

    feed = CLICKSTREAM

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.events = SilverEvents(spark, folder, sessions.EVENT_COLUMNS)
        schema = sessions.sessionize(self.events.read()).schema
        key = ["customer_id", "session_start"]
        self.table = LiveTable(spark, f"{folder}/sessions", schema, key, "session_end")

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's new events with stored sessions within the inactivity gap."""
        self.events.apply(raw_df, batch_id)
        if _has_batch(self.table, batch_id):
            return
        events = self.events.table.read_commit(batch_id)
        candidate_sessions = self._sessions_near(events)
        merged_sessions = sessions.merge_spans(
            union_all([sessions.build_event_spans(events), candidate_sessions])
        )
        self.table.commit(merged_sessions, removed=candidate_sessions, number=batch_id)

    def read(self) -> DataFrame:
        """Return the sessions so far, including open ones."""
        return self.table.read()

    def _sessions_near(self, events: DataFrame) -> DataFrame:
        start_expr = f"min(event_timestamp) - {sessions.SESSION_GAP_INTERVAL}"
        end_expr = f"max(event_timestamp) + {sessions.SESSION_GAP_INTERVAL}"
        customer_ranges = summarize(
            events, "customer_id", reach_start=start_expr, reach_end=end_expr
        )
        bounds = {
            "low": f"unix_micros({start_expr})",
            "high": f"unix_micros({end_expr})",
        }
        monthly_ranges = summarize(
            events, year_month("event_timestamp"), **bounds
        ).dropna()
        # Predicate pushdown skips the sessions between a late event and the rest of the batch.
        stored_sessions = self.read().filter(
            _overlaps_any(sorted(monthly_ranges.select(*bounds).collect()))
        )
        return stored_sessions.join(customer_ranges, "customer_id").filter(
            "session_end >= reach_start AND session_start <= reach_end"
        )


def _overlaps_any(time_ranges: Sequence[Row]) -> Column:
    """Build a predicate for sessions that may overlap any of the sorted time ranges.

    When there are many ranges, consecutive ones are merged to keep the predicate small.
    """
    predicate = lit(False)
    chunk_size = len(time_ranges) // _MAX_PUSHDOWN_RANGES + 1
    for offset in range(0, len(time_ranges), chunk_size):
        chunk = time_ranges[offset : offset + chunk_size]
        low, high = (
            timestamp_micros(lit(micros)) for micros in (chunk[0].low, chunk[-1].high)
        )
        predicate |= (col("session_end") >= low) & (col("session_start") <= high)
    return predicate


def _commit_batch(
    target: IncrementalRecords | IncrementalEvents, raw_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch's changes. Reject a repeated batch ID with changes, as a replay has none."""
    with step_space(target.table.spark):
        if not _has_batch(target.table, batch_id):
            target.table.commit(target.draft(raw_df, batch_id))
        elif not target.changes(raw_df).isEmpty():
            path = target.table.path
            raise ValueError(
                f"{path} holds another batch {batch_id}; its checkpoint was replaced"
            )


def _has_batch(table: LiveTable, batch_id: int) -> bool:
    """Return whether the batch is already committed.

    Commit numbers match batch IDs, and Spark only ever replays its latest batch.
    """
    return table.last_commit() == batch_id
