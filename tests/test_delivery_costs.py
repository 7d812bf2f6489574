"""Tests that a delivery writes its rows once per layer and moves only affected existing rows."""

import pytest

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.operators import sieves
from shoplake.operators.frames import create_literal_df
from shoplake.plans.deliveries import IncrementalLake
from shoplake.silver.tables import clean
from shoplake.sources.live_table import LiveTable
from shoplake.sources.schemas import CLICKSTREAM, ORDERS
from tests.support import (
    assert_same_rows,
    create_raw_df,
    get_stage_metrics,
    write_feeds,
)


def test_first_delivery_writes_each_order_once_to_bronze_and_once_to_silver(
    spark, tmp_path
):
    feeds_dir = write_feeds(
        tmp_path / "feeds", orders=({"order_id": str(i)} for i in range(500))
    )
    lake = IncrementalLake(spark, str(tmp_path / "lake"), DEFAULT_AS_OF)
    assert (
        sum(
            get_stage_metrics(
                spark, lambda: lake.apply("first", feeds_dir), "outputRecords"
            )
        )
        == 1000
    )


def test_staged_changes_are_not_visible_until_committed(spark, tmp_path):
    def create_df(*rows: tuple):
        return create_literal_df(spark, rows, "id int, city string")

    table = LiveTable(spark, str(tmp_path), create_df().schema, ["id"], buckets=2)
    table.commit(create_df((1, "Bern"), (2, "Oslo")))
    table.draft(create_df((3, "Graz")))
    staged = table.draft(create_df((2, "Rome")))
    assert dict(table.read().collect()) == {1: "Bern", 2: "Oslo"}
    assert dict(table.read_draft(staged).collect()) == {2: "Rome"}
    assert dict(table.read_with(staged).collect()) == {1: "Bern", 2: "Rome"}
    table.commit(staged)
    assert dict(table.read().collect()) == {1: "Bern", 2: "Rome"}
    with pytest.raises(ValueError, match="already past"):
        table.commit(staged)


@pytest.mark.parametrize("feed", [ORDERS, CLICKSTREAM], ids=lambda feed: feed.name)
def test_prefilter_hash_collisions_do_not_affect_deduplication(
    spark, monkeypatch, feed
):
    monkeypatch.setattr(sieves, "_WORD", "_hash & 1")
    keys = [None, None, *map(str, [*range(300), *range(40), *range(20)])]
    rows = ({feed.key: key, "customer_id": str(i % 3)} for i, key in enumerate(keys))
    raw_df = create_raw_df(spark, feed, *rows)
    assert 0 < sieves.split_duplicate_candidates(raw_df, feed.key)[0].count() < 260
    assert_same_rows(clean(raw_df, feed, sift=True), clean(raw_df, feed))
