"""Date helpers that use an explicit as-of date, so results never depend on the system clock."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, datediff, lit, weekday

# End of the 2024 trading year, used when a Python caller does not pass an as-of date.
DEFAULT_AS_OF = date(2024, 12, 31)


def days_since(date_column: str, as_of: date) -> Column:
    """Return the number of days from a date column to ``as_of``; negative for later dates."""
    return datediff(lit(as_of), date_column)


def in_last_days(date_column: str, days: int, as_of: date) -> Column:
    """Check whether a date is at most ``days`` days before ``as_of``. Later dates also match."""
    return col(date_column) >= as_of - timedelta(days)


def is_weekend(date_column: str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(date_column) >= 5


def year_month(date_column: str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_column, "yyyy-MM")


def month_ends(year: int) -> list[date]:
    """Return the last day of each month in ``year``."""
    return [date(year, month, monthrange(year, month)[1]) for month in range(1, 13)]
