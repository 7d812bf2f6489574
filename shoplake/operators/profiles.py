"""Column profiling for arbitrary named tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, lit, percentile_approx, posexplode

from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.distributions import (
    unpivot_to_series,
    count_values,
    compute_dense_histogram,
    select_by_series,
    compute_percentiles,
)
from shoplake.operators.frames import create_literal_df, get_numeric_columns, union_all


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, null count and null percentage, in one pass per table."""
    counts_df = union_all(
        summarize(
            df,
            table_name=lit(table),
            row_count="count(*)",
            filled=array(*map(count, df.columns)),
        )
        for table, df in tables.items()
    ).select(
        "table_name", "row_count", posexplode("filled").alias("column_no", "filled")
    )
    columns_df = create_literal_df(
        counts_df.sparkSession,
        [
            (name, index, *field)
            for name, df in tables.items()
            for index, field in enumerate(df.dtypes)
        ],
        "table_name string, column_no int, column_name string, data_type string",
    )
    return derive_columns(
        columns_df.join(counts_df, ["table_name", "column_no"]),
        null_count="row_count - filled",
        null_pct="round(try_divide(100 * (row_count - filled), row_count), 1)",
    ).drop("column_no", "filled")


def profile_numeric_columns(tables: Mapping[str, DataFrame], bins: int) -> DataFrame:
    """Return the min, max, exact quartiles and comma-separated histogram of each numeric column."""
    table_names, column_names, series_dfs = [], [], []
    for table, df in tables.items():
        columns = get_numeric_columns(df)
        series_dfs.append(
            unpivot_to_series(
                df, [df[name] for name in columns], first=len(column_names)
            )
        )
        table_names += [table] * len(columns)
        column_names += columns

    counts_df = count_values(union_all(series_dfs))
    histograms_df = compute_dense_histogram(counts_df, bins).select(
        "series", "bin_counts"
    )
    profiles_df = compute_percentiles(counts_df, [25, 50, 75]).join(
        histograms_df, "series"
    )
    return profiles_df.select(
        *to_aliased_columns(
            table_name=select_by_series(table_names),
            column_name=select_by_series(column_names),
        ),
        "n_values",
        "min_value",
        *to_aliased_columns(q1="p25", median="p50", q3="p75"),
        "max_value",
        *to_aliased_columns(
            bin_counts="array_join(CAST(bin_counts AS array<string>), ',')"
        ),
    )


def profile_columns(table: str, df: DataFrame, bins: int) -> DataFrame:
    """Return a table's ``null_profile``, left-joined to its ``profile_numeric_columns`` results."""
    input_df = (
        df
        if get_numeric_columns(df)
        else create_literal_df(df.sparkSession, [], "nothing double")
    )
    numeric_profile_df = profile_numeric_columns({table: input_df}, bins).drop(
        "n_values"
    )
    return null_profile({table: df}).join(
        numeric_profile_df, ["table_name", "column_name"], "left"
    )


def approximate_quartiles(df: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Compute each numeric column's exact min and max and approximate quartiles in one pass.

    Only the quantile sketches are shuffled. A quartile's rank error is at most ``relative_error``
    times the row count.
    """
    columns = get_numeric_columns(df)
    stats_df = summarize(
        unpivot_to_series(df, [df[name] for name in columns]),
        "series",
        n_values="count(*)",
        min_value="min(value)",
        quartiles=percentile_approx(
            "value", [0.25, 0.5, 0.75], round(1 / relative_error)
        ),
        max_value="max(value)",
    )
    return stats_df.select(
        *to_aliased_columns(column_name=select_by_series(columns)),
        "n_values",
        "min_value",
        *to_aliased_columns(
            q1="quartiles[0]", median="quartiles[1]", q3="quartiles[2]"
        ),
        "max_value",
    )
