"""Check column profiles of a small table against hand-computed results."""

import pytest

from shoplake.operators.frames import create_literal_df
from shoplake.operators.profiles import null_profile, profile_numeric_columns
from tests.support import assert_matches_worked_example


@pytest.fixture(scope="module")
def sales(spark):
    amounts = [0.0, 10.0, 10.0, 40.0, None, None]
    notes = ["", "a", "a", "b", "c", None]
    rows = [
        (amount, 5, None, note) for amount, note in zip(amounts, notes, strict=True)
    ]
    return create_literal_df(
        spark, rows, "amount double, units int, weight double, note string"
    )


def test_null_pct_is_rounded_and_is_null_for_empty_table(sales):
    assert_matches_worked_example(
        null_profile({"sales": sales, "empty": sales.select("units").limit(0)}),
        "table_name column_name data_type STRING, row_count null_count BIGINT, null_pct DOUBLE",
        "table_name column_name",
        "data_type row_count null_count null_pct",
        {
            ("sales", "amount"): ("double", 6, 2, 33.3),
            ("sales", "units"): ("int", 6, 0, 0),
            ("sales", "weight"): ("double", 6, 6, 100),
            ("sales", "note"): ("string", 6, 1, 16.7),
            ("empty", "units"): ("int", 0, 0, None),
        },
    )


def test_quartiles_are_interpolated_and_bins_include_lower_bound(sales):
    assert_matches_worked_example(
        profile_numeric_columns({"sales": sales}, bins=4),
        """table_name column_name STRING, n_values BIGINT,
        min_value q1 median q3 max_value DOUBLE, bin_counts STRING""",
        "column_name",
        "n_values min_value q1 median q3 max_value bin_counts",
        {
            "amount": (4, 0, 7.5, 10, 17.5, 40, "1,2,0,1"),
            "units": (6, 5, 5, 5, 5, 5, "6,0,0,0"),
        },
    )
