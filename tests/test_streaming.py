"""Streaming results match batch results regardless of arrival order or restarts."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans.tables import open_tables
from shoplake.silver.tables import refine
from shoplake.sources.schemas import CLICKSTREAM
from shoplake.streaming.feeds import start_feed_stream
from shoplake.streaming.targets import (
    CustomerSessions,
    HourlyEvents,
    SilverEvents,
    SilverOrders,
)
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    assert_matches_sql_definition,
    build_feed_table,
    get_physical_plan,
    create_raw_df,
    collect_rows,
)

EVENT_TARGETS = {
    "silver_clickstream": SilverEvents,
    "hourly_event_counts": HourlyEvents,
    "sessionize_clickstream": CustomerSessions,
}


class _CrashAfterBatch:
    """Target wrapper that fails after writing a batch, before the checkpoint commit, to force a replay."""

    def __init__(self, target, batch_id):
        self.target, self.batch_id = target, batch_id
        self.feed = target.feed
        self.folder = target.folder

    def apply(self, raw_df, batch_id):
        self.target.apply(raw_df, batch_id)
        if batch_id == self.batch_id:
            raise RuntimeError("made-up crash")


@pytest.mark.parametrize("definition", [*EVENT_TARGETS, "silver_orders"])
def test_stream_recovers_from_crash_and_matches_batch(
    spark, awkward_shop, tmp_path, definition
):
    def open_target():
        target_dir = str(tmp_path / "target")
        if definition in EVENT_TARGETS:
            return EVENT_TARGETS[definition](spark, target_dir)
        customers_df = open_tables(spark, awkward_shop).read("customers_clean")
        return SilverOrders(target_dir, customers_df, DEFAULT_AS_OF)

    target = open_target()
    source_dir = tmp_path / "inbox"
    assert target.read().isEmpty()
    source_dir.mkdir()
    rows = generate_edge_case_feeds()[target.feed.name]
    for part in range(3):
        pq.write_table(
            build_feed_table(target.feed, rows[part::3]), source_dir / f"{part}.parquet"
        )

    with pytest.raises(Exception, match="made-up crash"):
        start_feed_stream(
            spark, str(source_dir), _CrashAfterBatch(target, 1), files_per_batch=1
        ).awaitTermination()
    resumed_query = start_feed_stream(
        spark, str(source_dir), open_target(), files_per_batch=1
    )
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    assert_matches_sql_definition(target.read(), awkward_shop, definition)


def _create_events_df(spark, *times):
    rows = (
        {"event_id": time, "event_timestamp": f"2024-01-01T{time}"} for time in times
    )
    return create_raw_df(
        spark, CLICKSTREAM, *({"customer_id": "c", **row} for row in rows)
    )


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    target = SilverEvents(spark, str(tmp_path / "target"))
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for name, modified_at in {
        "new": datetime(2025, 1, 1),
        "old": datetime(2020, 1, 1),
    }.items():
        file = source_dir / f"{name}.parquet"
        pq.write_table(build_feed_table(CLICKSTREAM, [{"event_id": name}]), file)
        os.utime(file, (modified_at.timestamp(),) * 2)
        start_feed_stream(spark, str(source_dir), target).awaitTermination()
    assert {row.event_id for row in target.read().collect()} == {"new", "old"}


def test_late_event_merges_two_sessions(spark, tmp_path):
    target = CustomerSessions(spark, str(tmp_path))
    target.apply(_create_events_df(spark, "10:00:00", "11:00:00", "11:30:00.001"), 0)
    assert target.read().count() == 3
    target.apply(_create_events_df(spark, "10:30:00", "09:45:00", "10:00:00"), 1)
    sessions = collect_rows(target.read().orderBy("session_start"))
    assert [
        (row["session_start"], row["duration_s"], row["events"]) for row in sessions
    ] == [
        (datetime(2024, 1, 1, 9, 45), 4500, 4),
        (datetime(2024, 1, 1, 11, 30, 0, 1000), 0, 1),
    ]


def test_crash_between_event_and_count_writes_loses_no_data(spark, tmp_path):
    batch_df = _create_events_df(spark, "10:00:00", "10:59:59")
    SilverEvents(spark, str(tmp_path)).apply(batch_df, 0)
    hourly_target = HourlyEvents(spark, str(tmp_path))
    hourly_target.apply(batch_df, 0)
    assert [row.events for row in hourly_target.read().collect()] == [2]


def test_rejects_stale_checkpoint(spark, tmp_path):
    target = SilverEvents(spark, str(tmp_path))
    target.apply(_create_events_df(spark), 0)
    target.apply(_create_events_df(spark, "10:00:00"), 1)
    with pytest.raises(ValueError, match="already past"):
        target.apply(_create_events_df(spark, "11:00:00"), 0)


def test_rejects_first_batch_replayed_with_different_data(spark, tmp_path):
    target = SilverEvents(spark, str(tmp_path))
    for _ in range(2):
        target.apply(_create_events_df(spark, "10:00:00"), 0)
    with pytest.raises(ValueError, match="checkpoint was replaced"):
        target.apply(_create_events_df(spark, "11:00:00"), 0)


def test_late_event_does_not_scan_intervening_months(spark, tmp_path):
    def create_monthly_events_df(*months: int):
        rows = (
            {"event_id": str(month), "event_timestamp": f"2024-0{month}-15"}
            for month in months
        )
        return create_raw_df(
            spark, CLICKSTREAM, *({"customer_id": "c", **row} for row in rows)
        )

    target = CustomerSessions(spark, str(tmp_path))
    target.apply(create_monthly_events_df(*range(1, 10)), 0)
    nearby_sessions_df = target._sessions_near(
        refine(create_monthly_events_df(1, 9), CLICKSTREAM)
    )
    assert sorted(row.session_end.month for row in nearby_sessions_df.collect()) == [
        1,
        9,
    ]
    assert "Or(And(GreaterThanOrEqual(session_end" in get_physical_plan(
        nearby_sessions_df
    )
