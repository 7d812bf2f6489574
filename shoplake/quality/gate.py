"""Quality gate that fails a pipeline run when the quality report contains failures."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from shoplake.quality.evaluation import Suite
from shoplake.quality.rules import Limits
from shoplake.quality.suites import build_suite_report
from shoplake.sources.lake import Lake

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when at least one rule has the status FAIL."""


def enforce_gate(report: Sequence[Row]) -> None:
    """Log status counts per table, then raise an error listing the failed rules, if any."""
    status_counts = Counter((row.table_name, row.status) for row in report)
    for table in sorted({row.table_name for row in report}):
        counts = (status_counts[table, status] for status in ("PASS", "WARN", "FAIL"))
        log.info("Quality of %s: %d PASS, %d WARN, %d FAIL", table, *counts)
    failures = [
        f"{row.rule_name} on {row.table_name}.{row.column_name} ({row.message})"
        for row in report
        if row.status == "FAIL"
    ]
    if failures:
        raise QualityGateError(f"Failed quality rules: {'; '.join(sorted(failures))}")


def run_quality_gate(lake: Lake, suite: Suite, thresholds: Limits = Limits()) -> None:
    """Run a suite on stored tables in any layer, write the report, then raise if a rule failed."""
    build_suite_report(lake.read, suite, thresholds).write.parquet(
        _get_report_path(lake), mode="overwrite"
    )
    enforce_gate(read_suite_report(lake).collect())


def read_suite_report(lake: Lake) -> DataFrame:
    """Read the report written by the latest ``run_quality_gate`` call on this lake."""
    return lake.spark.read.parquet(_get_report_path(lake))


def _get_report_path(lake: Lake) -> str:
    return f"{lake.root}/gold/suite_report"
