"""Tests that a lake loaded incrementally from deliveries matches a full build."""

from datetime import date

import pytest

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.operators.frames import drop_metadata_columns
from shoplake.plans.deliveries import IncrementalLake
from shoplake.sources import files
from tests.awkward import generate_edge_case_feeds
from tests.support import assert_matches_sql_definition, collect_by_key, write_feeds


def test_out_of_order_and_retried_deliveries_match_full_build(
    spark, awkward_shop, tmp_path, monkeypatch
):
    feeds = generate_edge_case_feeds()
    even_dir, odd_dir = (
        write_feeds(
            tmp_path / str(offset),
            **{name: rows[offset::2] for name, rows in feeds.items()},
        )
        for offset in range(2)
    )
    lake = IncrementalLake(spark, str(tmp_path / "lake"), DEFAULT_AS_OF)
    first_stats = collect_by_key(lake.apply("odd", odd_dir), "table_name")
    assert (
        first_stats["orders_enriched"]["changed_rows"]
        == first_stats["orders_enriched"]["row_count"]
        > 0
    )

    def fail_commit(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(lake.silver["customers"].table, "commit", fail_commit)
        lake.apply("even", even_dir)
    retry_stats = collect_by_key(lake.apply("even", even_dir), "table_name")

    assert (
        retry_stats["payments_validated"]["changed_rows"]
        == 0
        < retry_stats["customers_clean"]["changed_rows"]
    )
    for name, rows in feeds.items():
        assert retry_stats[name]["row_count"] == len(rows)
        assert_matches_sql_definition(
            lake.silver[name].read(), awkward_shop, f"silver_{name}"
        )
    for name, table in lake.gold.items():
        assert_matches_sql_definition(
            drop_metadata_columns(table.read()), awkward_shop, f"gold_{name}"
        )


def test_rejects_invalid_delivery_name_or_mismatched_as_of_date(
    spark, empty_shop, tmp_path
):
    files.write_date_marker(spark, str(tmp_path), date(2020, 1, 1))
    lake = IncrementalLake(spark, str(tmp_path), DEFAULT_AS_OF)
    for name, message in {
        "../elsewhere": "cannot name",
        "first": "kept as of 2020-01-01",
    }.items():
        with pytest.raises(ValueError, match=message):
            lake.apply(name, empty_shop)
