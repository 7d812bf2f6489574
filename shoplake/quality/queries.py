"""Non-blocking data quality checks. ``source`` is a lake or a directory of raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.categories import is_in
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.operators.breakdowns import aggregate_by_dimensions
from shoplake.operators.frames import create_literal_df
from shoplake.plans.lineage import get_quality_check_projection
from shoplake.plans.tables import open_tables
from shoplake.quality import suites
from shoplake.quality.evaluation import Suite, evaluate
from shoplake.quality.reconciliation import reconcile_payments


def quality_bronze_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run row count, null, duplicate and enum checks on raw feeds, before cleaning masks issues."""
    return _evaluate_suite(spark, source, suites.FEED_RULES).select(
        "table_name",
        "rule_name",
        "column_name",
        "status",
        "metric",
        "threshold",
        "bad_rows",
    )


def quality_range_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count out-of-range values for each silver column with an expected range."""
    ranges = create_literal_df(
        spark,
        suites.EXPECTED_RANGES,
        "table_name string, column_name string, min_value double, max_value double",
    )
    results = _evaluate_suite(spark, source, suites.RANGE_RULES)
    return results.join(ranges, ["table_name", "column_name"]).select(
        *ranges.columns, "total_rows", "bad_rows", "metric", "threshold", "status"
    )


def quality_referential_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned foreign keys in the silver tables, including product ids in baskets."""
    return _evaluate_suite(spark, source, suites.REFERENTIAL_RULES).selectExpr(
        "table_name",
        "column_name",
        "parent_table",
        "total_rows AS checked_values",
        "bad_rows AS orphan_values",
        "distinct_orphans",
        "metric",
        "threshold",
        "status",
    )


def quality_status_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count PASS, WARN and FAIL results for the silver rules overall, by table and by rule type."""
    counts = aggregate_by_dimensions(
        _evaluate_suite(spark, source, suites.SILVER_RULES),
        {"all": "'all'", "table": "table_name", "rule": "rule_name"},
        total_rules="count(*)",
        passed="count_if(status = 'PASS')",
        warned="count_if(status = 'WARN')",
        failed="count_if(status = 'FAIL')",
    )
    return derive_columns(
        counts,
        pass_rate_pct="100 * passed / total_rules",
        verdict="CASE WHEN failed > 0 THEN 'FAIL' WHEN warned > 0 THEN 'WARN' ELSE 'PASS' END",
    )


def quality_findings(
    spark: SparkSession,
    source: str,
    statuses: Sequence[str] = ("WARN", "FAIL"),
    table: str | None = None,
) -> DataFrame:
    """Return silver rule results matching ``statuses``, checking only ``table`` if given."""
    if table and table not in suites.SILVER_RULES:
        raise ValueError(
            f"No rules for '{table}'; checked tables: {list(suites.SILVER_RULES)}"
        )
    suite = {table: suites.SILVER_RULES[table]} if table else suites.SILVER_RULES
    findings = _evaluate_suite(spark, source, suite).filter(is_in("status", statuses))
    return findings.select(*suites.REPORT_COLUMNS)


def quality_report_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the quality gate report by table, rule type and status."""
    return summarize(
        open_tables(spark, source).read("quality_report"),
        "table_name",
        "rule_name",
        "status",
        n_checks="count(*)",
        avg_metric="round(avg(metric), 4)",
        last_checked="max(checked_at)",
    )


def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Flag unpaid orders, duplicate payments, amount mismatches and orphaned payments."""
    return reconcile_payments(
        *open_tables(spark, source).many("order_totals", "payment_outcomes")
    )


def _evaluate_suite(spark: SparkSession, source: str, suite: Suite) -> DataFrame:
    tables = open_tables(spark, source)
    return evaluate(
        lambda table: tables.read(get_quality_check_projection(table)), suite
    )
