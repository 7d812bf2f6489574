"""Helpers for defining derived columns and aggregations with keyword arguments.

An expression is a Column or a Spark SQL string. Strings suit static expressions and need one JVM
call instead of one per operator. Always pass caller-supplied or data-derived values as Columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnExpr = str | Column


def as_column(formula: ColumnExpr) -> Column:
    """Convert a SQL string to a Column, or return an existing Column unchanged."""
    return F.expr(formula) if isinstance(formula, str) else formula


def to_aliased_columns(**exprs: ColumnExpr) -> list[Column]:
    """Convert keyword arguments to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def select_columns(df: DataFrame, /, *columns: str) -> DataFrame:
    """Select columns by name, using a fifth of the JVM calls that ``select`` makes."""
    return df.selectExpr(*(f"`{name}`" for name in columns))


def derive_columns(df: DataFrame, /, **exprs: ColumnExpr) -> DataFrame:
    """Add or replace several columns in one projection."""
    return df.withColumns({name: as_column(expr) for name, expr in exprs.items()})


def summarize(
    df: DataFrame, /, *group_by: str | Column, **aggs: ColumnExpr
) -> DataFrame:
    """Group by the positional columns and compute the named aggregations."""
    return df.groupBy(*group_by).agg(*to_aliased_columns(**aggs))


def round_columns(df: DataFrame, /, **decimals: int) -> DataFrame:
    """Round each named column to the given number of decimals, half away from zero.

    Rounding to nine decimals first removes floating-point summation error, so half cents round up
    consistently across runs.
    """
    return df.withColumns(
        {name: F.round(F.round(name, 9), digits) for name, digits in decimals.items()}
    )
