"""Tests for the command-line interface. All feed rows are synthetic."""

import re
import shutil
from datetime import date
from pathlib import Path

import pytest

from shoplake.cli import main
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans.jobs import build_lake
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import CLICKSTREAM, ORDERS
from tests.support import assert_matches_sql_definition


@pytest.fixture
def shoplake(spark, capsys):
    """Provide a CLI runner that asserts a zero exit code and returns the captured stdout."""

    def run(*args) -> str:
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    return run


def test_read_only_commands(shoplake, lake):
    lake_args = ("--lake", lake.root)
    assert "gold__customer_ltv" in shoplake("tables", *lake_args)
    assert "layer_size_mb" in shoplake("storage", *lake_args)
    assert (
        shoplake("preview", "products_clean", "--rows", 3, *lake_args).count("PROD_")
        == 3
    )
    assert shoplake("history", "--rows", 2, *lake_args).count("success") == 2
    assert "FedEx" in shoplake(
        "sql", "SELECT DISTINCT carrier FROM gold__fulfillment_kpis", *lake_args
    )
    assert shoplake("run", "--resume", *lake_args) == ""


def test_query_accepts_as_of_date_and_output_path(spark, shoplake, shop, tmp_path):
    output = tmp_path / "result"
    options = ("--lake", shop, "--as-of", "2024-07-31", "--output", output)
    shoplake("query", "revenue_last_30_days", *options)
    (min_date,) = spark.read.parquet(str(output)).selectExpr("min(order_date)").first()
    assert str(min_date) == "2024-07-01"


def test_query_result_can_be_sorted(shoplake, lake):
    options = ("--lake", lake.root, "--sort", "tier_order", "--descending", "--rows", 1)
    assert " top|" in shoplake("query", "customer_mix", *options)


def test_query_accepts_only_supported_parameters(spark, shoplake, lake):
    query_args = ["query", "top_customers_by_ltv", "--lake", lake.root, "--set"]
    assert shoplake(*query_args, "limit=3").count("CUST_") == 3
    assert main([*query_args, "bins=3"], spark) == 1


def test_resumed_run_reuses_original_as_of_date(spark, shoplake, lake, tmp_path):
    initial_args = [
        "run",
        "--layer",
        "features",
        "--as-of",
        "2024-06-30",
        "--lake",
        str(tmp_path),
    ]
    assert main(initial_args, spark) == 1
    shutil.copytree(Path(lake.root, "silver"), tmp_path / "silver")
    shoplake("run", "--resume", "--table", "product_features", "--lake", tmp_path)
    feature_row = Lake(spark, str(tmp_path)).read("product_features").first()
    assert feature_row["_feature_snapshot_date"] == date(2024, 6, 30)


def test_failures_return_exit_code_1(spark, lake, tmp_path, caplog):
    assert main(["sql", "SELEC 1", "--lake", lake.root], spark) == 1
    assert main(["run", "--layer", "gold", "--lake", str(tmp_path)], spark) == 1
    assert "No complete table 'orders_enriched'" in caplog.text


def test_live_tables_use_persisted_customers(spark, shoplake, awkward_shop, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    common_args = (*lake_args, "--input", awkward_shop, "--as-of", DEFAULT_AS_OF)
    for table in ("customers", "customers_clean"):
        assert "success" in shoplake("run", "--table", table, *common_args)
    definitions = {
        "merge-customers": "silver_customers",
        "refresh-revenue": "gold_daily_revenue",
    }
    for command, definition in definitions.items():
        shoplake(command, *common_args, "--output", tmp_path / command)
        assert_matches_sql_definition(
            spark.read.parquet(str(tmp_path / command)), awkward_shop, definition
        )

    shoplake(
        "sql", "FROM live__daily_revenue", *lake_args, "--output", tmp_path / "view"
    )
    view_df = spark.read.parquet(str(tmp_path / "view"))
    assert_matches_sql_definition(view_df, awkward_shop, "gold_daily_revenue")


def test_backfill_covers_last_twelve_month_ends(spark, shoplake, shop, tmp_path):
    build_lake(
        spark, shop, ["orders_enriched", "payments_validated"], root=str(tmp_path)
    )
    stdout = shoplake("backfill", "--lake", tmp_path, "--as-of", "2024-03-15")
    dates = re.findall(r"\d{4}-\d\d-\d\d", stdout)
    assert (len(dates), dates[0], dates[-1]) == (12, "2023-03-31", "2024-02-29")


def test_stream_ingests_and_deduplicates_csv_events(shoplake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    event = 'e1,s1,c1,,purchase,"/a,b",,mobile,,5,2024-01-01T10:00:00,'
    (input_dir / "clicks.csv").write_text(
        "\n".join([",".join(CLICKSTREAM.columns), event, event])
    )
    stdout = shoplake(
        "stream", "events", "--format", "csv", "--input", input_dir, "--lake", tmp_path
    )
    assert stdout.count("/a,b") == 1


def test_ingest_lines_reports_accepted_and_quarantined_lines(shoplake, tmp_path):
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        "\n".join([",".join(ORDERS.columns), "o1" + "," * 16, "cut,short"])
    )
    stdout = shoplake("ingest-lines", "orders", "--input", csv_path, "--lake", tmp_path)
    assert "accepted" in stdout and "quarantined" in stdout
