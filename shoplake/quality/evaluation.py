"""Evaluate multiple data quality rules in a single query.

All row-level rules on a table share one scan without a shuffle. A uniqueness rule aggregates only
its key columns. Foreign key rules with the same parent share one join, with ids pre-aggregated so
that each distinct id is joined only once.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
)

from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.functions.parsing import explode_basket
from shoplake.operators.frames import create_literal_df, union_all
from shoplake.quality.rules import Limits, ParentKey, Rule

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]
Suite = Mapping[str, Sequence[Rule]]

_COUNTS_SCHEMA = (
    "check_no int, bad_rows bigint, total_rows bigint, distinct_orphans bigint"
)


class _Check(NamedTuple):
    no: int
    table: str
    rule: Rule


def evaluate(
    read_table: TableReader, suite: Suite, thresholds: Limits = Limits()
) -> DataFrame:
    """Evaluate a suite and return one row per table and rule, including rules that pass.

    The columns are table_name, rule_name, column_name, status, metric, threshold, message,
    total_rows and bad_rows; parent_table and distinct_orphans are set for foreign key rules.
    Rules that reference missing columns are skipped with a warning.
    """
    checks = _get_applicable_checks(read_table, suite, thresholds)
    checks_by_table = defaultdict(list)
    checks_by_parent = defaultdict(list)
    count_dfs = []
    for check in checks:
        if check.rule.parent:
            checks_by_parent[check.rule.parent].append(check)
        elif check.rule.is_bad or not check.rule.columns:
            checks_by_table[check.table].append(check)
        else:
            count_dfs.append(_count_duplicates(read_table(check.table), check))
    count_dfs += [
        _count_bad_rows(read_table(table), group)
        for table, group in checks_by_table.items()
    ]
    count_dfs += [
        _count_orphans(read_table, parent, group)
        for parent, group in checks_by_parent.items()
    ]
    empty_counts = create_literal_df(count_dfs[0].sparkSession, [], _COUNTS_SCHEMA)
    return _add_check_status(union_all([*count_dfs, empty_counts]), checks)


def check_table(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Run ``evaluate`` on a single DataFrame."""
    return evaluate({table: df}.__getitem__, {table: rules})


def _get_applicable_checks(
    read_table: TableReader, suite: Suite, thresholds: Limits
) -> list[_Check]:
    checks = []
    for table, rules in suite.items():
        columns = set(read_table(table).columns)
        for rule in rules:
            if columns.issuperset(rule.columns):
                checks.append(_Check(len(checks), table, rule.under(thresholds)))
            else:
                log.warning(
                    "%s has no column %s; %s skipped", table, rule.columns, rule.name
                )
    if not checks:
        raise ValueError("None of the rules applies to its table")
    return checks


def _count_bad_rows(df: DataFrame, checks: Sequence[_Check]) -> DataFrame:
    map_args = []
    for check_no, _, rule in checks:
        bad_rows = (
            count_if(rule.is_bad(df[rule.columns[0]])) if rule.is_bad else lit(None)
        )
        map_args += [lit(check_no), bad_rows]
    bad_rows_by_check = create_map(map_args).cast("map<int, bigint>")
    counts = summarize(df, total_rows="count(*)", by_check=bad_rows_by_check)
    return counts.select(
        explode("by_check").alias("check_no", "bad_rows"), "total_rows"
    )


def _count_duplicates(df: DataFrame, check: _Check) -> DataFrame:
    return summarize(
        summarize(df, *check.rule.columns, _rows="count(*)"),
        check_no=lit(check.no),
        bad_rows="coalesce(sum(_rows - 1), 0)",
        total_rows="coalesce(sum(_rows), 0)",
    )


def _count_orphans(
    read_table: TableReader, parent: ParentKey, checks: Sequence[_Check]
) -> DataFrame:
    def select_foreign_keys(check: _Check) -> DataFrame:
        column = col(check.rule.columns[0])
        ids = explode_basket(column) if check.rule.is_basket else column
        return read_table(check.table).select(
            *to_aliased_columns(id=ids, check_no=lit(check.no))
        )

    def build_counts_struct(check: _Check) -> Column:
        fields = to_aliased_columns(
            check_no=lit(check.no),
            bad_rows=f"coalesce(sum(uses_{check.no}) FILTER (WHERE found IS NULL), 0)",
            total_rows=f"coalesce(sum(uses_{check.no}), 0)",
            distinct_orphans=f"count_if(found IS NULL AND uses_{check.no} > 0)",
        )
        return struct(*fields)

    reference_counts = summarize(
        union_all(map(select_foreign_keys, checks)).filter("id IS NOT NULL"),
        "id",
        **{f"uses_{check.no}": f"count_if(check_no = {check.no})" for check in checks},
    )
    parent_ids = read_table(parent.table).select(parent.column).distinct().toDF("id")
    joined = reference_counts.join(
        derive_columns(parent_ids, found="TRUE"), "id", "left"
    )
    return summarize(joined, counts=array(*map(build_counts_struct, checks))).select(
        inline("counts")
    )


def _add_check_status(counts: DataFrame, checks: Sequence[_Check]) -> DataFrame:
    def build_rule_row(check_no: int, table: str, rule: Rule) -> tuple:
        identifiers = (table, rule.name, ",".join(rule.columns) or "*")
        criteria = (rule.passes_if, float(rule.threshold), rule.severity)
        return (
            check_no,
            *identifiers,
            *criteria,
            rule.fault,
            rule.parent and rule.parent.table,
        )

    rules = create_literal_df(
        counts.sparkSession,
        [build_rule_row(*check) for check in checks],
        """check_no int, table_name string, rule_name string, column_name string, passes_if string,
           threshold double, severity string, fault string, parent_table string""",
    )
    bad_pct = "coalesce(try_divide(100 * bad_rows, total_rows), 0)"
    pass_condition = """CASE passes_if WHEN '<' THEN measure < threshold
                               WHEN '<=' THEN measure <= threshold
                               WHEN '>=' THEN measure >= threshold END"""
    message = """if(bad_rows IS NULL,
                    concat(total_rows, ' rows; at least ', bigint(threshold), ' expected'),
                    concat(bad_rows, ' of ', total_rows, ' values of ', column_name, ' ', fault))"""
    metrics = derive_columns(
        counts.join(rules, "check_no"),
        measure=f"if(bad_rows IS NULL, total_rows, {bad_pct})",
    )
    return metrics.select(
        "table_name",
        "rule_name",
        "column_name",
        *to_aliased_columns(
            status=f"if({pass_condition}, 'PASS', severity)",
            metric="if(rule_name = 'null_check', round(measure, 2), round(measure, 4))",
            threshold="threshold",
            message=message,
        ),
        "total_rows",
        "bad_rows",
        "parent_table",
        "distinct_orphans",
    )
