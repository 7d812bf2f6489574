"""Tests that every query with a SQL definition returns the same rows as that definition."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplake.audit.trail import EVENT_SCHEMA
from shoplake.definitions import SQL_QUERY_NAMES
from shoplake.operators.frames import create_literal_df
from shoplake.plans.jobs import customer_history_run
from shoplake.queries import QUERIES
from tests.awkward import generate_edge_case_audit_events
from tests.support import assert_matches_sql_definition, get_physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_QUERY_NAMES]
AUDIT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__ == "shoplake.audit.queries"
]
TABLE_QUERIES = [name for name in QUERIES_WITH_SQL if name not in AUDIT_QUERIES]


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_on_materialized_lake(spark, lake, shop, name):
    assert_matches_sql_definition(QUERIES[name](spark, lake.root), shop, name)


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_query_on_raw_edge_case_feeds(spark, awkward_shop, name):
    result_df = QUERIES[name](spark, awkward_shop)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql_definition(result_df, awkward_shop, name)


@pytest.mark.parametrize("name", AUDIT_QUERIES)
def test_query_on_exported_logs(spark, shop, name):
    assert_matches_sql_definition(QUERIES[name](spark, shop), shop, name)


@pytest.mark.parametrize(
    "name", [name for name in AUDIT_QUERIES if name.startswith("audit_")]
)
def test_query_on_edge_case_audit_events(spark, tmp_path, name):
    schema = create_literal_df(spark, [], EVENT_SCHEMA).toArrow().schema
    events = pa.Table.from_pylist(generate_edge_case_audit_events(), schema)
    pq.write_table(events, tmp_path / "audit_events.parquet")
    assert_matches_sql_definition(
        QUERIES[name](spark, str(tmp_path)), str(tmp_path), name
    )


def test_customer_history_on_materialized_lake(spark, lake, shop, tmp_path):
    for _ in range(2):
        history_df = customer_history_run(spark, lake.root, str(tmp_path))
    assert_matches_sql_definition(history_df, shop, "customer_history")
