"""Data quality rule definitions. ``quality.evaluation`` applies them to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnull


class ParentKey(NamedTuple):
    """The parent table and column referenced by a foreign key."""

    table: str
    column: str


class Limits(NamedTuple):
    """Default thresholds for row count, null and duplicate rules that do not set their own."""

    min_rows: int = 100
    max_null_pct: float = 5
    max_duplicate_pct: float = 1


@dataclass(frozen=True)
class Rule:
    """A threshold on the percentage of invalid rows, or a minimum row count if no columns are set.

    A row is invalid if its value matches the ``is_bad`` predicate or is missing from ``parent``. If
    neither is set, a row is invalid if it duplicates another row on ``columns``. ``fault``
    describes the violation in the result message.
    """

    name: str
    columns: tuple[str, ...]
    passes_if: Literal["<", "<=", ">="]
    threshold: float | None
    fault: str = ""
    severity: Literal["WARN", "FAIL"] = "FAIL"
    is_bad: Callable[[Column], Column] | None = None
    parent: ParentKey | None = None
    is_basket: bool = False

    def under(self, thresholds: Limits) -> "Rule":
        """Return the rule with the default threshold for its type, unless one is already set."""
        if self.threshold is not None:
            return self
        defaults = dict(
            zip(("row_count_check", "null_check", "duplicate_check"), thresholds)
        )
        return replace(self, threshold=defaults[self.name])


def min_rows(min_count: int | None = None) -> Rule:
    """Require the table to have at least ``min_count`` rows."""
    return Rule("row_count_check", (), ">=", min_count)


def not_null(column: str, max_pct: float | None = None) -> Rule:
    """Allow at most ``max_pct`` percent null values in the column."""
    return Rule("null_check", (column,), "<=", max_pct, "are null", is_bad=isnull)


def unique(*columns: str, max_pct: float | None = None) -> Rule:
    """Allow at most ``max_pct`` percent duplicate rows by key. Null keys compare as equal."""
    return Rule("duplicate_check", columns, "<=", max_pct, "repeat a key")


def one_of(
    column: str, allowed_values: Sequence[str], threshold_pct: float = 1
) -> Rule:
    """Fail if at least ``threshold_pct`` percent of rows have a disallowed value. Nulls pass."""

    def is_disallowed(value: Column) -> Column:
        return ~value.isin(list(allowed_values))

    return Rule(
        "enum_check",
        (column,),
        "<",
        threshold_pct,
        "are not listed",
        is_bad=is_disallowed,
    )


def in_range(
    column: str, min_value: float, max_value: float, threshold_pct: float = 1
) -> Rule:
    """Warn, without failing, if at least ``threshold_pct`` percent of rows are out of range."""

    def is_out_of_range(value: Column) -> Column:
        return ~value.between(min_value, max_value)

    violation_message = f"lie outside {min_value} to {max_value}"
    return Rule(
        "range_check",
        (column,),
        "<",
        threshold_pct,
        violation_message,
        "WARN",
        is_out_of_range,
    )


def foreign_key(
    column: str, parent: ParentKey, is_basket: bool = False, threshold_pct: float = 1
) -> Rule:
    """Fail if at least ``threshold_pct`` percent of non-null values are missing from ``parent``.

    A basket column contains pipe-delimited ids, each of which is checked and counted separately.
    """
    violation_message = f"are missing from {parent.table}"
    return Rule(
        "referential_check",
        (column,),
        "<",
        threshold_pct,
        violation_message,
        parent=parent,
        is_basket=is_basket,
    )
