"""End-to-end pipeline tests covering output tables, audit logs, failure handling and recovery."""

import logging
import shutil
from datetime import date
from pathlib import Path

import pytest

from shoplake.audit import queries as audit
from shoplake.audit.trail import AuditTrail, read_events
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.operators.frames import get_numeric_columns, drop_metadata_columns
from shoplake.plans import jobs, receipts
from shoplake.plans.runner import Run, find_resume_point
from shoplake.plans.tables import open_tables
from shoplake.quality.gate import QualityGateError
from shoplake.quality.rules import Limits
from shoplake.sources.lake import LAYER_BY_TABLE, LAYER_TABLES, Lake, MissingTableError
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)


def _get_file_mtimes(root: str, layer: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(root, layer).rglob("*")}


def test_full_run_audits_every_step_in_order(spark, lake):
    steps = collect_rows(audit.audit_run_steps(spark, lake.root).orderBy("started_at"))
    assert [step["table_name"] for step in steps] == list(LAYER_BY_TABLE)
    for step in steps:
        assert step["status"] == "success" and step["duration_s"] >= 0
        assert step["row_count"] == lake.read(step["table_name"]).count()

    (summary,) = collect_rows(audit.audit_run_summary(spark, lake.root))
    assert (summary["final_status"], summary["quality_rules_logged"]) == ("success", 23)
    log_entries = collect_rows(audit.run_log_tail(spark, lake.root))
    assert [entry["table_name"] for entry in reversed(log_entries)] == list(
        LAYER_BY_TABLE
    )


def test_stored_tables_have_layer_metadata_columns(lake):
    metadata_cols_by_layer = {
        "silver": {"_batch_id", "_ingested_at", "_silver_processed_at"},
        "gold": {"_gold_updated_at"},
        "features": {"_feature_snapshot_date", "_feature_created_at"},
    }
    for layer, expected in metadata_cols_by_layer.items():
        for table in LAYER_TABLES[layer]:
            assert {
                name for name in lake.read(table).columns if name.startswith("_")
            } == expected


def test_tables_built_directly_from_feeds_match_full_run_schema(
    spark, lake, awkward_shop
):
    tables = ["products", "products_clean", "inventory_health"]
    direct_lake = jobs.build_lake(spark, awkward_shop, tables)
    for table in tables:
        assert set(direct_lake.read(table).dtypes) == set(lake.read(table).dtypes)


def test_numeric_features_have_no_nulls(lake):
    for table in LAYER_TABLES["features"]:
        df = lake.read(table)
        assert df.dropna(subset=get_numeric_columns(df)).count() == df.count()


@pytest.mark.parametrize(
    "name", ["silver_layer_run", "gold_layer_run", "features_layer_run"]
)
def test_layer_job_summaries_match_sql_definitions(spark, awkward_shop, name):
    assert_matches_sql_definition(
        getattr(jobs, name)(spark, awkward_shop), awkward_shop, name
    )


def test_single_table_job_writes_only_target_and_dependencies(
    spark, awkward_shop, tmp_path
):
    summary = jobs.gold_layer_run(
        spark, awkward_shop, root=str(tmp_path), table="inventory_health"
    )
    assert list(collect_by_key(summary, "table_name")) == ["inventory_health"]
    stored_tables = [
        table for table in LAYER_BY_TABLE if Lake(spark, str(tmp_path)).has(table)
    ]
    assert stored_tables == ["products_clean", "inventory_clean", "inventory_health"]


def test_rerun_overwrites_tables_and_appends_logs(spark, awkward_shop, tmp_path):
    lake = Lake(spark, str(tmp_path))
    run = Run(lake, DEFAULT_AS_OF, awkward_shop)
    for table in ("products", "products_clean") * 2:
        run.execute(table=table)
    stored_df = drop_metadata_columns(lake.read("products_clean"))
    assert_matches_sql_definition(stored_df, awkward_shop, "silver_products")
    assert audit.run_log_tail(spark, lake.root).count() == 4


def test_empty_feeds_produce_empty_tables_and_fail_quality_gate(
    spark, empty_shop, tmp_path
):
    steps = collect_by_key(
        jobs.medallion_full_run(spark, empty_shop, root=str(tmp_path)), "table_name"
    )
    quality_step = steps.pop("quality_report")
    assert (quality_step["status"], quality_step["row_count"]) == ("failed", 23)
    assert [(step["status"], step["row_count"]) for step in steps.values()] == [
        ("success", 0)
    ] * 23

    empty_lake = Lake(spark, str(tmp_path))
    assert (
        audit.audit_run_summary(spark, empty_lake.root).first().final_status == "failed"
    )
    assert audit.audit_quality_failures(spark, empty_lake.root).count() == 4
    assert "gross_revenue" in empty_lake.read("daily_revenue").columns
    bronze_stats = collect_rows(
        receipts.summarize_bronze_load(empty_lake, LAYER_TABLES["bronze"])
    )
    assert [(row["null_cells"], row["partition_count"]) for row in bronze_stats] == [
        (0, 0)
    ] * 7
    with pytest.raises(
        QualityGateError, match=r"row_count_check on customers_clean\.\*"
    ):
        Run(empty_lake, DEFAULT_AS_OF).execute(["quality"])


class _FailingLake(Lake):
    def write(self, table, df):
        if table == "product_performance":
            df = df.filter("assert_true(times_ordered < 0, 'made-up fault') IS NULL")
        super().write(table, df)


def test_failed_run_stops_and_resumes_from_failed_layer(spark, lake, tmp_path):
    root = str(tmp_path)
    shutil.copytree(Path(lake.root, "silver"), tmp_path / "silver")
    silver_mtimes = _get_file_mtimes(root, "silver")
    with pytest.raises(Exception, match="made-up fault"):
        Run(_FailingLake(spark, root), DEFAULT_AS_OF).execute(["gold", "features"])

    recovery_lake = Lake(spark, root)
    (failure,) = collect_rows(audit.audit_failed_steps(spark, root))
    assert failure["table_name"] == "product_performance" and failure["error_type"]
    assert audit.audit_run_steps(spark, root).count() == 3
    with pytest.raises(MissingTableError):
        recovery_lake.read("product_performance")

    assert find_resume_point(recovery_lake).layers == ("gold", "features", "quality")
    Run(recovery_lake, DEFAULT_AS_OF).execute(find_resume_point(recovery_lake).layers)
    assert find_resume_point(recovery_lake).layers == ()
    assert _get_file_mtimes(root, "silver") == silver_mtimes
    run_summaries = audit.audit_run_summary(spark, root).orderBy("first_ts").collect()
    assert [run.final_status for run in run_summaries] == ["failed", "success"]
    for table in LAYER_TABLES["gold"] + LAYER_TABLES["features"]:
        assert_same_rows(
            *(
                drop_metadata_columns(source.read(table))
                for source in (recovery_lake, lake)
            )
        )


def test_interrupted_run_is_unfinished_and_resumable(spark, tmp_path):
    root = str(tmp_path)
    assert find_resume_point(Lake(spark, root)).layers == ()
    trail = AuditTrail(spark, root)
    with trail.run("full"), trail.step("features", "product_features"):
        assert audit.audit_run_summary(spark, root).first().final_status == "unfinished"
        assert find_resume_point(Lake(spark, root)).layers == ("features", "quality")


def test_single_table_rerun_preserves_resume_point(spark, empty_shop, tmp_path):
    lake = Lake(spark, str(tmp_path))
    failed_as_of = date(2024, 6, 30)
    with pytest.raises(FileNotFoundError):
        Run(lake, failed_as_of, str(tmp_path / "no feeds")).execute()
    Run(lake, DEFAULT_AS_OF, empty_shop).execute(table="customers")
    assert find_resume_point(lake) == (tuple(LAYER_TABLES), failed_as_of)


def test_as_of_override_applies_to_silver_and_warns_for_gold(spark, lake, caplog):
    def get_max_tenure(as_of: date, table: str) -> int:
        df = open_tables(spark, lake.root, as_of).read(table)
        return df.selectExpr("max(customer_tenure_days)").first()[0]

    stored_tenure = get_max_tenure(DEFAULT_AS_OF, "customer_ltv")
    later_as_of = date(2025, 12, 31)
    assert (
        get_max_tenure(later_as_of, "customers_clean") == stored_tenure + 365
        and not caplog.text
    )
    assert get_max_tenure(later_as_of, "customer_ltv") == stored_tenure
    assert "customer_ltv was built as of 2024-12-31, not 2025-12-31" in caplog.text


def test_run_with_custom_thresholds_reports_all_steps_without_audit_store(
    spark, empty_shop, tmp_path
):
    (tmp_path / "logs").write_text("a file where the folder should be")
    thresholds = Limits(min_rows=0)
    steps = jobs.medallion_full_run(
        spark, empty_shop, root=str(tmp_path), limits=thresholds
    )
    assert [step.status for step in steps.collect()] == ["success"] * 24


def test_audit_write_failure_is_non_fatal(spark, awkward_shop, tmp_path, caplog):
    (tmp_path / "logs").write_text("a file where the folder should be")
    lake = Lake(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING):
        Run(lake, DEFAULT_AS_OF, awkward_shop).execute(["bronze"], "orders")
    assert lake.has("orders") and "Could not write" in caplog.text


def test_row_count_failure_is_non_fatal(spark, awkward_shop, tmp_path):
    class FailingCountLake(Lake):
        def count(self, table):
            raise OSError("made-up outage")

    Run(FailingCountLake(spark, str(tmp_path)), DEFAULT_AS_OF, awkward_shop).execute(
        table="orders"
    )
    events = collect_by_key(read_events(spark, str(tmp_path)), "event_type")
    assert events["table_stats_error"]["message"] == "made-up outage"
    assert events["pipeline_end"]["status"] == "success"


@pytest.mark.parametrize(
    "scope",
    [
        {"layers": ["tin"]},
        {"layers": ["gold"], "table": "orders"},
        {"layers": ["bronze"]},
    ],
)
def test_invalid_run_is_rejected_before_writing(spark, tmp_path, scope):
    with pytest.raises(ValueError):
        Run(Lake(spark, str(tmp_path)), DEFAULT_AS_OF).execute(**scope)
    assert not any(tmp_path.iterdir())


def test_run_log_tail_skips_malformed_lines(spark, tmp_path):
    # Synthetic log lines, some deliberately malformed. A valid line is exactly one JSON object.
    lines = [
        '{"timestamp": "2024-01-01T10:00:00.5", "table": "a", "duration_s": 2, "extra": [1]}',
        ' {"table": "b", "error": "two\\nlines \\u00e9", "timestamp": "soon"} ',
        "{}",
        '{"table": "cut", "error": "{}',
        '{"table": "glued"}{"table": "glued"}',
        '{"table": "listed"},{"table": "listed"}',
        '{"table": "closed"}] {}',
        '{"layer":"e"},{"x":1}]}',
        "{'table': 'quoted'}",
        '[{"table": "array"}]',
        "7",
        "",
    ]
    (tmp_path / "logs" / "run_log").mkdir(parents=True)
    (tmp_path / "logs" / "run_log" / "old.jsonl").write_text("\n".join(lines))
    tail = collect_by_key(audit.run_log_tail(spark, str(tmp_path)), "line_id")
    assert {line_id: row["table_name"] for line_id, row in tail.items()} == {
        1: "a",
        2: "b",
        3: None,
    }
    assert (tail[1]["duration_s"], tail[1]["started_at"].microsecond) == (2.0, 500_000)
    assert (tail[2]["error"], tail[2]["started_at"]) == ("two\nlines é", None)
    assert list(
        collect_by_key(audit.run_log_tail(spark, str(tmp_path), limit=1), "line_id")
    ) == [3]
