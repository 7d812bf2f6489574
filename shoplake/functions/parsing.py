"""Permissive parsing of raw feed strings: malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, split

# Spark's casts are too permissive for feed data: they accept "NaN" and "5d" as numbers, "2024" as a
# date, and a time-only string as a timestamp today. Only strings matching these patterns are cast.
_DATE_PREFIX_PATTERN = r"^ *\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "double": r"^ *[+-]?(?:\d+\.?\d*|\.\d+) *$",
    "date": _DATE_PREFIX_PATTERN,
    "timestamp": _DATE_PREFIX_PATTERN,
}


def parse_column(column: str, data_type: str) -> Column:
    """Parse a string column as int, double, boolean, date or timestamp."""
    cast_expr = f"try_cast({column} AS {data_type})"
    if data_type not in _TYPE_PATTERNS:
        return expr(cast_expr)
    return expr(f"if({column} RLIKE r'{_TYPE_PATTERNS[data_type]}', {cast_expr}, NULL)")


def explode_basket(product_ids: str | Column = "product_ids") -> Column:
    """Explode pipe-delimited product ids into rows, keeping duplicates and empty strings."""
    return explode(split(product_ids, r"\|"))
