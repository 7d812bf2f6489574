"""Aggregate over several dimensions in a single pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, stack

from shoplake.functions.expressions import ColumnExpr, as_column, summarize


def aggregate_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, ColumnExpr], **measures: ColumnExpr
) -> DataFrame:
    """Return one row of measures per dimension and member, computed in a single pass.

    ``dimensions`` maps each dimension name to the expression for a row's member. A row with a null
    member is excluded from that dimension only.
    """
    stack_args = []
    for name, member_expr in dimensions.items():
        stack_args += [lit(name), as_column(member_expr).cast("string")]
    unpivoted_df = df.select(
        "*", stack(lit(len(dimensions)), *stack_args).alias("dimension", "member")
    )
    return summarize(
        unpivoted_df.filter("member IS NOT NULL"), "dimension", "member", **measures
    )


def build_sum_measures(*columns: str) -> dict[str, ColumnExpr]:
    """Return sum expressions keyed by column name, defaulting to 0 when there are no values."""
    return {column: coalesce(F.sum(column), lit(0)) for column in columns}
