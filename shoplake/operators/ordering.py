"""Row number, rank and lag operations that scale to groups of any size.

A standard window processes each group in a single task. These functions first split the rows into
slices (contiguous ranges of the sort order) and run the window per group and slice. Offsets and
values from preceding slices come from a summary with one row per group and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shoplake.functions.expressions import (
    ColumnExpr,
    as_column,
    derive_columns,
    summarize,
)
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

SLICE_COLUMN = "_slice"
_PARTITION_COLUMNS = ["_group", SLICE_COLUMN]

_BUCKETS_PER_LOG_UNIT = 32
_LAST_BUCKET = 2**63 - 1


def slice_by_range(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` into similarly sized slices and add the ID as ``_slice``.

    Range boundaries are sampled, so the result is materialized to ensure that all readers and
    retried tasks see the same slices.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def add_row_number(
    sliced_df: DataFrame,
    output_column: str,
    group: Sequence[str],
    order: Sequence[str | Column],
    weight: ColumnExpr = "1",
) -> DataFrame:
    """Add a 1-based row number, or the running total of ``weight``, within each group.

    ``order`` must be unique within each group, and the group's slices must follow that order.
    """
    running_window = _build_slice_window(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = col("_before") + F.sum(as_column(weight)).over(running_window)
    return _add_slice_offsets(sliced_df, group, weight).select(
        *sliced_df.columns, running_total.alias(output_column)
    )


def add_previous_row(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``previous`` row as a struct.

    ``order`` must be unique within each group. The struct excludes the grouping columns.
    """
    row_struct = struct(
        *order, *(name for name in df.columns if name not in (*group, *order))
    )
    slice_window = _build_slice_window(*order)
    lagged_df = derive_columns(
        _add_slice_offsets(
            slice_by_range(df, *group, *order), group, carried=row_struct
        ),
        position=col("_before") + row_number().over(slice_window),
        previous=coalesce(lag(row_struct).over(slice_window), "_carried"),
    )
    return lagged_df.select(*df.columns, "position", "previous")


def rank_descending(
    df: DataFrame, output_column: str, group: Sequence[str], value: ColumnExpr
) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group, by ``value`` descending with nulls last.

    Ties are aggregated into counts before sorting. Slices are narrow log-scale buckets of the
    value, so no sampling is needed. The input is materialized, so pass only the required columns.
    """
    bucket_expr = f"floor(-sign(_value) * log1p(abs(_value)) * {_BUCKETS_PER_LOG_UNIT})"
    values_df = derive_columns(materialize(df), _value=value)
    join_keys = [*group, "_value"]
    counts_df = summarize(values_df, *join_keys, _ties="count(*)")
    sliced_df = counts_df.withColumn(
        SLICE_COLUMN, coalesce(expr(bucket_expr), lit(_LAST_BUCKET))
    )
    cumulative_df = add_row_number(
        sliced_df, "_down_to", group, [desc("_value")], "_ties"
    )
    ranks_df = cumulative_df.selectExpr(
        *join_keys, f"int(_down_to - _ties + 1) AS {output_column}"
    )
    return join_skewed(values_df, ranks_df, join_keys, nulls_match=True).drop("_value")


def _build_slice_window(*order: str | Column) -> WindowSpec:
    return Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*order)


def _add_slice_offsets(
    sliced_df: DataFrame,
    group: Sequence[str],
    weight: ColumnExpr = "1",
    carried: ColumnExpr = "0",
) -> DataFrame:
    """Join each row to aggregates of the preceding slices in its group.

    ``_before`` is their total weight; ``_carried`` is the maximum ``carried`` in the previous slice.
    """
    keyed_df = derive_columns(sliced_df, _group=struct(*group) if group else "0")
    slice_stats_df = summarize(
        keyed_df,
        *_PARTITION_COLUMNS,
        _size=F.sum(as_column(weight)),
        _last=F.max(as_column(carried)),
    )
    group_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    offsets_df = derive_columns(
        slice_stats_df,
        _before=F.sum("_size").over(group_window) - col("_size"),
        _carried=lag("_last").over(group_window),
    ).filter("_before > 0")
    return keyed_df.join(offsets_df, _PARTITION_COLUMNS, "left").fillna({"_before": 0})
