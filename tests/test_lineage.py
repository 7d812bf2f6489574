"""Tests that projections match their parent tables and scan fewer feed columns."""

import pytest

from shoplake.plans.lineage import (
    TABLE_DEFINITIONS,
    get_quality_check_projection,
    get_upstream_tables,
)
from shoplake.plans.tables import open_tables
from shoplake.quality.suites import SILVER_RULES
from shoplake.sources.lake import LAYER_BY_TABLE, LAYER_TABLES
from tests.support import assert_same_rows, get_physical_plan

PART_RECIPE_NAMES = [
    name for name, definition in TABLE_DEFINITIONS.items() if definition.part_of
]


@pytest.mark.parametrize("name", PART_RECIPE_NAMES)
def test_projection_matches_parent_table_columns(spark, awkward_shop, name):
    projection_df = open_tables(spark, awkward_shop).read(name)
    parent_df = open_tables(spark, awkward_shop).read(TABLE_DEFINITIONS[name].part_of)
    allows_duplicates = name == "visit_steps"
    assert_same_rows(
        projection_df.distinct() if allows_duplicates else projection_df,
        parent_df.select(projection_df.columns),
    )


def test_tables_are_built_in_dependency_order():
    build_order = list(LAYER_BY_TABLE)
    for table in build_order[len(LAYER_TABLES["bronze"]) :]:
        assert all(
            build_order.index(upstream) < build_order.index(table)
            for upstream in get_upstream_tables([table])
        )
    assert "customer_features" in get_upstream_tables(["order_risk_features"])
    assert "clickstream_sessions" not in get_upstream_tables(LAYER_TABLES["gold"])


@pytest.mark.parametrize("table", SILVER_RULES)
def test_quality_check_projection_includes_all_rule_columns(spark, awkward_shop, table):
    columns = (
        open_tables(spark, awkward_shop)
        .read(get_quality_check_projection(table))
        .columns
    )
    assert all(
        column in columns for rule in SILVER_RULES[table] for column in rule.columns
    )


@pytest.mark.parametrize(
    ("table", "unread"),
    [
        ("daily_revenue", ["transaction_id", "paid_at", "gender"]),
        ("fulfillment_kpis", ["total_amount", "promo_code", "created_at"]),
        ("customer_features", ["page_url", "referrer", "gateway"]),
    ],
)
def test_unused_columns_are_pruned_from_scans(spark, awkward_shop, table, unread):
    plan = get_physical_plan(open_tables(spark, awkward_shop).read(table))
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "updated_at" in read_schemas
    assert not [column for column in unread if column in read_schemas]
