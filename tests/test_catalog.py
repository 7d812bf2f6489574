"""Tests for SQL views, table listings and the storage inventory."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoplake.plans import catalog, jobs
from shoplake.sources.lake import DATA_TABLES, LAYER_TABLES, Lake
from tests.support import assert_matches_sql_definition, collect_by_key, collect_rows


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.catalog_sql_carrier_on_time, "catalog_sql_carrier_on_time"),
        (jobs.catalog_adhoc_sql, "segment_overview"),
        (jobs.customer_history_run, "customer_history"),
    ],
)
def test_catalog_job_matches_sql_definition(spark, awkward_shop, job, definition):
    assert_matches_sql_definition(job(spark, awkward_shop), awkward_shop, definition)


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT nothing FROM gold__customer_ltv"]
)
def test_invalid_statement_raises_error(lake, statement):
    with pytest.raises(catalog.InvalidStatementError):
        catalog.run_sql(lake, statement)


def test_views_are_isolated_between_lakes(spark, lake, tmp_path):
    assert catalog.run_sql(lake, "FROM gold__customer_ltv").count() == lake.count(
        "customer_ltv"
    )
    with pytest.raises(catalog.InvalidStatementError):
        catalog.run_sql(Lake(spark, str(tmp_path)), "FROM gold__customer_ltv")


def test_statement_without_table_references_registers_all_views(lake):
    views = {row.viewName for row in catalog.run_sql(lake, "SHOW VIEWS").collect()}
    assert views >= set(map(catalog.view_name, DATA_TABLES))


def test_preview_returns_ten_rows(lake):
    preview_rows = catalog.preview_table(lake, "customer_ltv").collect()
    assert [row[-2:] for row in preview_rows] == [(lake.count("customer_ltv"), 23)] * 10


def test_profiles_selected_columns(lake):
    columns = ["status", "total_amount"]
    profiles = collect_by_key(
        catalog.profile_table(lake, "orders_enriched", columns, bins=10), "column_name"
    )
    amounts = pq.read_table(lake.path("orders_enriched"))["total_amount"]
    values = amounts.drop_null().to_numpy()
    profile = list(profiles["total_amount"].values())
    assert profile[2:5] == ["double", len(amounts), amounts.null_count]
    assert profile[6:11] == pytest.approx(np.percentile(values, [0, 25, 50, 75, 100]))
    assert profile[11] == ",".join(map(str, np.histogram(values, 10)[0]))
    assert collect_rows(catalog.profile_table(lake, "orders_enriched", ["status"])) == [
        profiles["status"]
    ]
    with pytest.raises(ValueError, match="has no columns"):
        catalog.profile_table(lake, "orders_enriched", ["nothing"])
    with pytest.raises(ValueError, match="no table 'orders' in the layer 'gold'"):
        catalog.validate_table_name("gold", "orders")


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO gold__fulfillment_kpis SELECT * FROM gold__fulfillment_kpis",
        "WITH t AS (FROM gold__fulfillment_kpis) INSERT INTO gold__fulfillment_kpis TABLE t",
        "FROM gold__fulfillment_kpis INSERT INTO gold__fulfillment_kpis SELECT *",
        "EXECUTE IMMEDIATE 'INSERT INTO gold__fulfillment_kpis TABLE gold__fulfillment_kpis'",
        "DROP VIEW gold__fulfillment_kpis",
    ],
)
def test_run_sql_rejects_write_statements(lake, statement):
    count_before = lake.count("fulfillment_kpis")
    with pytest.raises(catalog.InvalidStatementError):
        catalog.run_sql(lake, statement)
    assert lake.count("fulfillment_kpis") == count_before


def test_list_tables_reports_row_and_column_counts(lake):
    for table, row in collect_by_key(catalog.list_tables(lake), "table_name").items():
        footers = [
            pq.read_metadata(file) for file in Path(lake.path(table)).rglob("*.parquet")
        ]
        assert row["available"] and row["view_name"] == f"{row['layer']}__{table}"
        assert row["row_count"] == sum(footer.num_rows for footer in footers)
        assert row["column_count"] == footers[0].num_columns


def test_unreadable_tables_are_listed_as_unavailable(spark, awkward_shop, tmp_path):
    tables = ["orders", "payments", "products_clean"]
    lake = jobs.build_lake(spark, awkward_shop, tables, root=str(tmp_path))
    for table in ("orders", "products_clean"):
        for file in Path(lake.path(table)).glob("*.parquet"):
            file.write_bytes(b"made-up damage")
    listing = collect_by_key(catalog.list_tables(lake), "table_name")
    assert list(listing) == list(DATA_TABLES)
    assert [table for table, row in listing.items() if row["available"]] == ["payments"]


def test_storage_inventory_matches_files_on_disk(lake):
    for table, row in collect_by_key(
        catalog.get_storage_inventory(lake), "table_name"
    ).items():
        sizes = [
            file.stat().st_size for file in Path(lake.path(table)).rglob("*.parquet")
        ]
        assert (row["status"], row["file_count"]) == ("OK", len(sizes))
        assert row["size_mb"] == round(sum(sizes) / 2**20, 2)
        assert row["last_modified"] and row["layer_ok_pct"] == 100


def test_storage_inventory_reports_missing_tables(spark, awkward_shop):
    built_tables = [*LAYER_TABLES["bronze"], "customers_clean", "products_clean"]
    inventory_df = catalog.get_storage_inventory(
        jobs.build_lake(spark, awkward_shop, built_tables)
    )
    tables = collect_by_key(inventory_df, "table_name")
    expected = {
        "status": "MISSING",
        "file_count": 0,
        "size_mb": 0,
        "last_modified": None,
    }
    assert expected.items() <= tables["orders_enriched"].items()
    ok_pct_by_layer = {row["layer"]: row["layer_ok_pct"] for row in tables.values()}
    assert ok_pct_by_layer == {"bronze": 100, "silver": 29, "gold": 0, "features": 0}
