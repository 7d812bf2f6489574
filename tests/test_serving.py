"""Tests for publishing to the serving layer, using an embedded database."""

from collections import Counter

import pytest

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans import jobs
from shoplake.plans.receipts import summarize_serving_load
from shoplake.plans.runner import Run
from shoplake.queries import QUERIES
from shoplake.sources.lake import MissingTableError
from shoplake.sources.serving import ServingDatabase, embedded_database
from tests.support import assert_matches_sql_definition, assert_same_rows, collect_rows

UNREACHABLE_DATABASE = ServingDatabase("jdbc:derby:memory:never_created")


def test_reports_read_from_serving_database(spark, awkward_shop):
    with embedded_database(spark) as database:
        jobs.gold_publish_serving(spark, awkward_shop, database=database)
        for name in (
            "executive_kpis",
            "revenue_last_30_days",
            "product_revenue_breakdowns",
        ):
            assert_matches_sql_definition(
                QUERIES[name](spark, database.url), awkward_shop, name
            )
        with pytest.raises(MissingTableError, match="only gold tables"):
            QUERIES["silver_orders"](spark, database.url)


def test_publish_round_trips_rows_and_overwrites_table(spark):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "nullif(id, 3) AS id",
        "if(id % 5 = 0, NULL, repeat('ж🙂 ', int(id) * 1000)) AS text",
        "if(id % 7 = 0, NULL, date_add(DATE'2024-01-01', int(id))) AS day",
        "if(id % 9 = 0, NULL, id / 3) AS share",
        "if(id % 11 = 0, NULL, id % 2 = 0) AS is_even",
        "TIMESTAMP'2024-03-01 10:00:00.25' AS _stamp",
    )
    with embedded_database(spark) as database:
        assert database.publish(spark.range(0), "things")
        assert database.read(spark, "things", split_by="id").isEmpty()
        assert database.publish(df, "things") and database.publish(df, "things")
        for column in ("id", "day"):
            assert_same_rows(database.read(spark, "things", split_by=column), df)


def test_jdbc_read_partitions_stay_balanced_with_outlier(spark):
    df = spark.range(800).selectExpr("if(id = 0, 1000000000, id * id) AS amount")
    with embedded_database(spark) as database:
        assert database.publish(df, "things")
        partition_ids = database.read(spark, "things", split_by="amount").selectExpr(
            "spark_partition_id()"
        )
        assert (
            list(Counter(partition_ids.collect()).values())
            == [100] * database.max_connections
        )


def test_failed_publish_preserves_existing_table(spark):
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up fault')) AS id"
    )
    with embedded_database(spark) as database:
        assert database.publish(spark.range(3), "things")
        assert not database.publish(failing_df, "things")
        assert database.read(spark, "things", split_by="id").count() == 3


def test_unreachable_database_is_non_fatal(spark, awkward_shop, caplog):
    results = collect_rows(
        jobs.gold_publish_serving(spark, awkward_shop, database=UNREACHABLE_DATABASE)
    )
    assert [(row["published"], row["row_count"]) for row in results] == [
        (False, None)
    ] * 5
    assert caplog.text.count("Could not publish") == 5


def test_database_outage_after_publish_is_non_fatal(lake, caplog):
    summary = summarize_serving_load(
        lake, UNREACHABLE_DATABASE, {"daily_revenue": True}
    )
    assert summary.collect() == [("daily_revenue", True, None, None)]
    assert "Could not read daily_revenue back" in caplog.text


def test_gold_step_publishes_when_database_is_reachable(spark, awkward_shop):
    lake = jobs.build_lake(spark, awkward_shop, ["inventory_clean", "products_clean"])
    Run(lake, DEFAULT_AS_OF, serving=UNREACHABLE_DATABASE).execute(
        table="inventory_health"
    )
    with embedded_database(spark) as database:
        Run(lake, DEFAULT_AS_OF, serving=database).execute(table="inventory_health")
        published_df = database.read(
            spark, "inventory_health", split_by="total_qty_available"
        )
        assert_same_rows(published_df, lake.read("inventory_health"))


def test_connection_config_is_read_from_environment(monkeypatch):
    monkeypatch.delenv("SHOPLAKE_JDBC_URL", raising=False)
    assert ServingDatabase.from_environment() is None
    # The URL and password are dummy values.
    monkeypatch.setenv("SHOPLAKE_JDBC_URL", "jdbc:postgresql://db.example/shop")
    monkeypatch.setenv("SHOPLAKE_JDBC_PASSWORD", "not-a-secret")
    database = ServingDatabase.from_environment()
    assert database.properties == {"password": "not-a-secret"}
    assert "not-a-secret" not in repr(database)
