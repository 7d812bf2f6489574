"""Tests for data quality rules at their threshold boundaries and for quality reports."""

import logging

import pytest

from shoplake.definitions import prepend_query_ctes
from shoplake.operators.frames import create_literal_df
from shoplake.plans import jobs
from shoplake.quality import queries as quality
from shoplake.quality.evaluation import check_table, evaluate
from shoplake.quality.gate import QualityGateError, run_quality_gate, read_suite_report
from shoplake.quality.rules import (
    Limits,
    ParentKey,
    in_range,
    min_rows,
    not_null,
    one_of,
    foreign_key,
    unique,
)
from shoplake.quality.suites import EXAMPLE_RULES
from shoplake.sources.lake import Lake
from tests.support import (
    assert_matches_sql_definition,
    assert_matches_sql,
    collect_by_key,
    collect_rows,
)


@pytest.mark.parametrize(
    ("rule", "column", "status", "metric"),
    [
        (min_rows(100), "id", "PASS", 100),
        (min_rows(101), "id", "FAIL", 100),
        (not_null("x"), "if(id < 5, NULL, 1)", "PASS", 5),
        (not_null("x"), "if(id < 6, NULL, 1)", "FAIL", 6),
        (not_null("x", max_pct=0), "nullif(id, 0)", "FAIL", 1),
        (not_null("x", max_pct=7), "if(id < 7, NULL, 1)", "PASS", 7),
        (unique("x"), "if(id < 2, NULL, id)", "PASS", 1),
        (unique("x"), "greatest(id, 2)", "FAIL", 2),
        (unique("x", "id"), "1", "PASS", 0),
        (one_of("x", ["a"]), "if(id < 50, NULL, 'a')", "PASS", 0),
        (one_of("x", ["a"]), "if(id < 1, 'A', 'a')", "FAIL", 1),
        (in_range("x", 0, 99), "id", "PASS", 0),
        (in_range("x", 0.5, 99), "id", "WARN", 1),
    ],
)
def test_rule_reports_expected_status_and_metric(spark, rule, column, status, metric):
    df = spark.range(100).selectExpr("id", f"{column} AS x")
    (result,) = collect_rows(check_table(df, "table", [rule]))
    assert (result["status"], result["metric"]) == (status, metric)


def test_empty_table_fails_only_row_count_check(spark):
    rules = [min_rows(), not_null("id"), unique("id"), in_range("id", 1, 2)]
    results = collect_by_key(check_table(spark.range(0), "table", rules), "rule_name")
    assert [name for name, row in results.items() if row["status"] != "PASS"] == [
        "row_count_check"
    ]
    assert [row["metric"] for row in results.values()] == [0] * 4


def test_rule_on_missing_column_is_skipped(spark, caplog):
    results = check_table(spark.range(1), "table", [not_null("id"), not_null("gone")])
    assert [row.column_name for row in results.collect()] == ["id"]
    assert "gone" in caplog.text


def test_foreign_keys_with_same_parent_are_counted_separately(spark):
    carts = [("a", "a|x|x|"), ("y", None), (None, "b")]
    tables = {
        "carts": create_literal_df(spark, carts, "gift string, basket string"),
        "goods": create_literal_df(
            spark, [("a",), ("a",), ("b",), (None,)], "id string"
        ),
    }
    parent_key = ParentKey("goods", "id")
    suite = {
        "carts": [
            foreign_key("gift", parent_key),
            foreign_key("basket", parent_key, is_basket=True),
        ]
    }
    results = evaluate(tables.get, suite).orderBy("column_name")
    counts = results.select(
        "column_name", "total_rows", "bad_rows", "distinct_orphans", "metric"
    )
    assert counts.collect() == [("basket", 5, 3, 2, 60), ("gift", 2, 1, 1, 50)]


def test_failed_quality_gate_still_writes_full_report(
    spark, awkward_shop, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "shoplake"):
        report = jobs.quality_gate_run(spark, awkward_shop, root=str(tmp_path))
    assert_matches_sql_definition(
        report.drop("message", "checked_at"), awkward_shop, "quality_gate_verdicts"
    )
    assert "Quality of orders_enriched" in caplog.text
    assert "null_check on orders_enriched.total_amount" in caplog.text

    summary = quality.quality_report_summary(spark, str(tmp_path))
    assert_matches_sql_definition(
        summary.drop("last_checked"), awkward_shop, "quality_report_counts"
    )
    assert {row.last_checked for row in summary.collect()} == {
        report.first().checked_at
    }


def test_findings_default_to_non_passing_rules(spark, lake, shop):
    expected_sql = prepend_query_ctes(
        "FROM silver_rule_verdicts WHERE status <> 'PASS'"
    )
    assert_matches_sql(
        quality.quality_findings(spark, lake.root).drop("message"), shop, expected_sql
    )


def test_findings_filter_by_status_and_table(spark, lake, shop):
    expected_sql = "FROM silver_rule_verdicts WHERE status = 'PASS' AND table_name = 'orders_enriched'"
    passed_df = quality.quality_findings(spark, lake.root, ["PASS"], "orders_enriched")
    assert_matches_sql(
        passed_df.drop("message"), shop, prepend_query_ctes(expected_sql)
    )


def test_custom_suite_writes_report_before_enforcing_rules(
    spark, awkward_shop, tmp_path
):
    key_cols = ("table_name", "rule_name", "column_name")
    strict_results = collect_by_key(
        jobs.quality_custom_suite_run(spark, awkward_shop, root=str(tmp_path)),
        *key_cols,
    )
    thresholds = sorted(row["threshold"] for row in strict_results.values())
    assert thresholds == [0.5] * 3 + [7] * 3 + [50] + [1000] * 3
    assert (
        "inventory_clean",
        "duplicate_check",
        "product_id,warehouse_id",
    ) in strict_results

    lake = Lake(spark, str(tmp_path))
    with pytest.raises(QualityGateError, match=r"row_count_check on customer_ltv\.\*"):
        run_quality_gate(lake, EXAMPLE_RULES, Limits(10**6, 100, 100))
    lenient_results = collect_by_key(read_suite_report(lake), *key_cols)
    assert all(
        row["metric"] == strict_results[key]["metric"]
        for key, row in lenient_results.items()
    )
    assert {
        row["status"] for row in lenient_results.values() if row["threshold"] == 100
    } == {"PASS"}
