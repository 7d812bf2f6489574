"""Exact percentiles and histograms for multiple numeric series at once.

All functions use a long format with the columns ``series``, ``value`` and ``n`` (the value's
frequency). Series come from a caller-supplied column list, never from the data, so a table with
one row per series is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, get, lit, posexplode

from shoplake.functions.expressions import (
    ColumnExpr,
    as_column,
    derive_columns,
    summarize,
)
from shoplake.operators.ordering import add_row_number, slice_by_range


def unpivot_to_series(
    df: DataFrame,
    columns: Sequence[ColumnExpr],
    first: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value, numbering the series from ``first``."""
    value_array = array(*map(as_column, columns)).cast("array<double>")
    exploded_df = df.select(*keep, posexplode(value_array).alias("series", "value"))
    return derive_columns(
        exploded_df.filter("value IS NOT NULL"), series=col("series") + first, n="1L"
    )


def select_by_series(choices: Sequence[str | int]) -> Column:
    """Return the element of ``choices`` at each row's series index."""
    return get(lit(list(choices)), "series")


def count_values(series_df: DataFrame) -> DataFrame:
    """Materialize range-partitioned counts per series and value for ``compute_percentiles``."""
    return slice_by_range(
        summarize(series_df, "series", "value", n="sum(n)"), "series", "value"
    )


def compute_percentiles(counts_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute n_values, min_value, max_value and each percentile (e.g. ``p25``) per series.

    Percentiles are interpolated at position p * (n - 1) of the sorted values. The position uses
    integer arithmetic, so a percentile that falls on a value returns exactly that value. Unlike
    Spark's exact ``percentile``, this never holds all values of a series in a single task.
    """
    cumulative_df = add_row_number(
        counts_df, "up_to", ["series"], ["value"], weight="n"
    )
    percentile_exprs = {}
    for percentile in percentiles:
        scaled_position = f"({percentile:d} * (n_values - 1))"
        lower = f"min(value) FILTER (WHERE up_to > {scaled_position} DIV 100)"
        upper = f"min(value) FILTER (WHERE up_to > ({scaled_position} + 99) DIV 100)"
        percentile_exprs[f"p{percentile}"] = (
            f"{lower} + ({upper} - {lower}) * ({scaled_position} % 100 / 100)"
        )
    return summarize(
        _add_min_max(cumulative_df, counts_df),
        "series",
        "n_values",
        "min_value",
        "max_value",
        **percentile_exprs,
    )


def compute_histogram(
    series_df: DataFrame, bins: int | Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram between each series' min and max, omitting empty bins.

    Bins are numbered from 1 and include their lower edge; the last bin also includes the maximum.
    All ``group_by`` groups in a series share the same bins. The input is scanned twice, and only
    aggregates are shuffled.
    """
    # Multiply before dividing so rounding error cannot push an integer on an edge into the lower bin.
    bin_index = "floor(try_divide((value - min_value) * bins, max_value - min_value))"
    with_bounds_df = derive_columns(_add_min_max(series_df, series_df), bins=lit(bins))
    binned_df = derive_columns(
        with_bounds_df, bin_no=f"int(least(greatest({bin_index}, 0) + 1, bins))"
    )
    histogram_df = summarize(
        binned_df,
        "series",
        *group_by,
        "bins",
        "bin_no",
        "min_value",
        "max_value",
        n_rows="sum(n)",
    )
    return add_bin_edges(histogram_df)


def compute_dense_histogram(series_df: DataFrame, bins: int) -> DataFrame:
    """Compute each series' min, max and ``bin_counts`` array, including empty bins."""
    sparse_df = summarize(
        compute_histogram(series_df, bins),
        "series",
        "bins",
        "min_value",
        "max_value",
        filled="map_from_entries(collect_list(struct(bin_no, n_rows)))",
    )
    dense_counts = (
        "transform(sequence(1, bins), no -> coalesce(try_element_at(filled, no), 0))"
    )
    return derive_columns(sparse_df, bin_counts=dense_counts).drop("filled")


def add_bin_edges(df: DataFrame) -> DataFrame:
    """Add bin_low and bin_high, computed from bins, bin_no, min_value and max_value."""
    return derive_columns(
        df,
        bin_low="min_value + (max_value - min_value) * (bin_no - 1) / bins",
        bin_high="min_value + (max_value - min_value) * bin_no / bins",
    )


def _add_min_max(df: DataFrame, series_df: DataFrame) -> DataFrame:
    stats_df = summarize(
        series_df,
        "series",
        n_values="sum(n)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return df.join(broadcast(stats_df), "series")
