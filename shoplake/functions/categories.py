"""Validation, bucketing and encoding helpers for categorical values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from shoplake.functions.expressions import ColumnExpr, as_column


def is_in(value: ColumnExpr, choices: Collection[str | None]) -> Column:
    """Check whether the value is in ``choices``. A None in ``choices`` matches null."""
    column = as_column(value)
    is_match = column.isin([choice for choice in choices if choice is not None])
    return is_match | column.isNull() if None in choices else is_match


def replace_unknown(
    value: ColumnExpr, allowed_values: Collection[str], fallback: str | None
) -> Column:
    """Replace nulls and values outside ``allowed_values`` with ``fallback``."""
    column = as_column(value)
    return when(is_in(column, allowed_values), column).otherwise(fallback)


def bucketize(
    value: ColumnExpr, thresholds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label whose threshold is met. Thresholds must be in descending order."""
    column = as_column(value)
    cases = (
        when(column >= threshold, label) for label, threshold in thresholds.items()
    )
    return coalesce(*cases, lit(otherwise))


def ordinal_encode(
    value: ColumnExpr, levels: Sequence[str], otherwise: int | None = -1
) -> Column:
    """Encode the value as its zero-based index in ``levels``; ``otherwise`` if unknown or null."""
    column = as_column(value)
    codes = (when(column == level, code) for code, level in enumerate(levels))
    return coalesce(*codes, lit(otherwise))


def to_flag(condition: ColumnExpr) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(as_column(condition), 1).otherwise(0)


def label_by_condition(condition: ColumnExpr, if_true: str, if_false: str) -> Column:
    """Map a boolean condition to one of two labels, preserving nulls."""
    predicate = as_column(condition)
    return when(predicate, if_true).when(~predicate, if_false)
