"""Run history queries. ``source`` is a lake root or a directory of exported logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, from_json, get, lit, md5

from shoplake.audit.trail import read_events, read_step_log
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.functions.parsing import parse_column
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import SLICE_COLUMN, add_row_number, slice_by_range

_IS_STEP_END = "event_type IN ('step_complete', 'step_failed')"
_STEP_SECONDS = f"if({_IS_STEP_END}, duration_s, NULL)"
_TABLE_ROW_COUNT = "if(event_type = 'table_stats', row_count, NULL)"

_LOG_RECORD_SCHEMA = """timestamp string, layer string, `table` string, status string,
    duration_s double, error string"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def audit_run_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each run's steps, row counts, duration, quality results and final status."""
    last_end_event_sql = (
        "max(struct(ts, id, status)) FILTER (WHERE event_type = 'pipeline_end')"
    )
    return summarize(
        read_events(spark, source),
        "run_id",
        steps_ok="count_if(event_type = 'step_complete')",
        steps_failed="count_if(event_type = 'step_failed')",
        table_stats_collected="count_if(event_type = 'table_stats')",
        total_rows_observed=f"coalesce(sum({_TABLE_ROW_COUNT}), 0)",
        total_step_duration_s=f"round(coalesce(sum({_STEP_SECONDS}), 0), 2)",
        quality_rules_logged="count_if(event_type = 'quality_result')",
        quality_rules_failed="count_if(event_type = 'quality_result' AND status = 'FAIL')",
        total_events="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        final_status=f"if({last_end_event_sql} IS NULL, 'unfinished', ({last_end_event_sql}).status)",
    )


def audit_run_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Number each event across all runs (newest first) and within its run (oldest first)."""
    events = read_events(spark, source).select(
        "id",
        "run_id",
        "event_type",
        "layer",
        "table_name",
        "status",
        "duration_s",
        "ts",
    )
    sort_columns = ["ts", "id"]
    sliced_df = slice_by_range(events, *sort_columns)
    oldest_first_df = add_row_number(sliced_df, "history_no", [], sort_columns)
    numbered_df = add_row_number(
        oldest_first_df, "step_no", ["run_id"], sort_columns
    ).drop(SLICE_COLUMN)
    event_count = sliced_df.selectExpr("count(*)").scalar()
    return derive_columns(numbered_df, history_no=event_count + 1 - col("history_no"))


def audit_run_steps(
    spark: SparkSession, source: str, run_id: str | None = None
) -> DataFrame:
    """Return the status, duration and row count of each started step, optionally for one run."""
    events = read_events(spark, source)
    return summarize_steps(events.filter(col("run_id") == run_id) if run_id else events)


def summarize_steps(events: DataFrame) -> DataFrame:
    """Aggregate audit events into one row per run and step."""
    return summarize(
        events.filter(f"{_IS_STEP_END} OR event_type IN ('step_start', 'table_stats')"),
        "run_id",
        "layer",
        "table_name",
        started_at="min(ts)",
        status="""CASE WHEN bool_or(event_type = 'step_failed') THEN 'failed'
                       WHEN bool_or(event_type = 'step_complete') THEN 'success'
                       ELSE 'unfinished' END""",
        duration_s=f"max({_STEP_SECONDS})",
        row_count=f"max({_TABLE_ROW_COUNT})",
    )


def audit_failed_steps(spark: SparkSession, source: str) -> DataFrame:
    """Return the failed steps of all runs with their full error messages."""
    failures_df = read_events(spark, source).filter("event_type = 'step_failed'")
    return failures_df.select(
        "id", "run_id", "layer", "table_name", "error_type", "error_message", "ts"
    )


def audit_quality_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return each logged quality rule failure with its metric and threshold."""
    failures_df = read_events(spark, source).filter(
        "event_type = 'quality_result' AND status = 'FAIL'"
    )
    return failures_df.select(
        "id",
        "run_id",
        "table_name",
        "rule_name",
        "column_name",
        "metric",
        "threshold",
        "message",
        "ts",
    )


def audit_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each recorded row count with the total for its run and layer."""
    table_stats_df = read_events(spark, source).filter("event_type = 'table_stats'")
    row_counts_df = table_stats_df.select(
        "id", "run_id", "layer", "table_name", "row_count", "ts"
    )
    layer_totals_df = summarize(
        table_stats_df, "run_id", "layer", layer_row_count="sum(row_count)"
    )
    return join_skewed(
        row_counts_df, layer_totals_df, ["run_id", "layer"], nulls_match=True
    )


def run_log_tail(spark: SparkSession, source: str, limit: int = 30) -> DataFrame:
    """Return the latest step log records, skipping lines that are not a single valid JSON object."""
    # from_json ignores content after the first value. To reject trailing content, parse the line
    # in an array followed by a sentinel. The sentinel is the line's own hash, so it can't be forged.
    sentinel = md5("line_text")
    wrapped_line = concat(lit("["), "line_text", lit(',"'), sentinel, lit('"]'))
    parsed_sentinel = get(
        from_json(wrapped_line, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    has_outer_braces = col("line_text").rlike(r"(?s)^\s*\{.*\}\s*$")
    valid_df = read_step_log(spark, source).filter(
        has_outer_braces & (parsed_sentinel == sentinel)
    )
    latest_df = valid_df.orderBy(desc("line_id")).limit(limit)
    return derive_columns(
        latest_df, record=from_json("line_text", _LOG_RECORD_SCHEMA)
    ).select(
        "line_id",
        *to_aliased_columns(started_at=parse_column("record.timestamp", "timestamp")),
        *to_aliased_columns(layer="record.layer", table_name="record.`table`"),
        *("record.status", "record.duration_s", "record.error"),
    )
