"""Tests that queries handle empty feeds without errors."""

import pytest

from shoplake.queries import QUERIES
from tests.support import assert_matches_sql_definition, collect_rows

FIXED_ROW_COUNTS = {
    "quality_bronze_checks": 122,
    "quality_range_checks": 9,
    "quality_referential_checks": 9,
    "feature_label_overview": 3,
    "profile_nulls": 85,
}
EXPECTED_EMPTY_QUERIES = (
    "customer_identity_groups",
    "customer_rfm_scores",
    "customer_rfm_clusters",
    "customer_lookback_backfill",
    "customer_spend_histogram",
    "order_lag_features",
    "profile_numeric_features",
    "approx_feature_quartiles",
    "approx_active_customers",
    "session_funnel",
    "stock_alerts_top30",
    "churn_model",
    "demand_forecast_model",
)


@pytest.mark.parametrize("name", [*FIXED_ROW_COUNTS, *EXPECTED_EMPTY_QUERIES])
def test_row_count(spark, empty_shop, name):
    assert len(collect_rows(QUERIES[name](spark, empty_shop))) == FIXED_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_fixed_row_count_query_matches_sql_definition(spark, empty_shop, name):
    assert_matches_sql_definition(QUERIES[name](spark, empty_shop), empty_shop, name)


def test_executive_kpi_sums_are_zero_and_means_are_null(spark, empty_shop):
    (kpis,) = collect_rows(QUERIES["executive_kpis"](spark, empty_shop))
    mean_columns = {"avg_order_value", "churn_rate_pct", "on_time_rate_pct"}
    assert kpis == {name: None if name in mean_columns else 0 for name in kpis}
