"""Helpers for building test inputs and comparing Spark results with their SQL definitions."""

import io
import math
import random
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shoplake.definitions import prepend_query_ctes
from shoplake.sources.schemas import FEEDS, Feed

_TOLERANCE = 1e-9


def build_feed_table(feed: Feed, rows: Iterable[Mapping[str, str | None]]) -> pa.Table:
    """Build an Arrow table of raw feed rows, filling omitted columns with nulls."""
    rows = list(rows)
    assert all(set(row) <= set(feed.columns) for row in rows)
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.string()) for name in feed.columns)
    )


def parse_rows(columns: str, *lines: str) -> list[dict]:
    """Parse whitespace-delimited lines into rows, treating ``-`` as null."""
    records = (
        [None if token == "-" else token for token in line.split()] for line in lines
    )
    return [dict(zip(columns.split(), values, strict=True)) for values in records]


def make_incompressible_rows(feed: Feed, column: str, count: int = 1000) -> list[dict]:
    """Generate rows with unique keys and a random 1,000-character value in ``column``.

    The values are random so that shuffle compression cannot shrink them.
    """
    rng = random.Random(3)
    return [{feed.key: str(i), column: rng.randbytes(500).hex()} for i in range(count)]


def create_raw_df(
    spark: SparkSession, feed: Feed, *rows: Mapping[str, str | None]
) -> DataFrame:
    return spark.createDataFrame(build_feed_table(feed, rows))


def write_feeds(folder: Path, **rows: Iterable[Mapping[str, str | None]]) -> str:
    """Write all seven feeds as Parquet. Omitted feeds are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, feed in FEEDS.items():
        pq.write_table(
            build_feed_table(feed, rows.get(name, ())), folder / f"raw_{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by key, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_max_shuffle_write_records(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and return the maximum number of shuffle records written by any stage."""
    return max(get_stage_metrics(spark, action, "shuffleWriteRecords"))


def get_stage_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run the action and return a Spark metric, such as ``outputRecords``, for each stage."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, (stage for job in jobs for stage in job.stageIds)
    )
    return [getattr(store.lastStageAttempt(stage), metric)() for stage in stages]


def run_sql(folder: str, statement: str, epsilon: float = 0) -> list[dict]:
    """Run DuckDB SQL on a folder's tables, scaling each ``round()`` input by ``1 + epsilon``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        conn.execute(
            f"CREATE MACRO nudged(x, n) AS round(x * {1 + epsilon}::double, n)"
        )
        for path in Path(folder).glob("*.parquet"):
            if path.stem in statement:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.execute(re.sub(r"\bround\(", "nudged(", statement))
        names = [column[0] for column in result.description]
        return [dict(zip(names, row, strict=True)) for row in result.fetchall()]


def get_expected_rows(folder: str, query: str) -> list[dict]:
    """Return the expected rows for a query by running its SQL definition."""
    return run_sql(folder, prepend_query_ctes(f"SELECT * FROM {query}"))


def assert_matches_sql_definition(df: DataFrame, folder: str, query: str) -> None:
    assert_matches_sql(df, folder, prepend_query_ctes(f"SELECT * FROM {query}"))


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that the DataFrame matches the SQL result.

    Only doubles that fall on a rounding boundary may round in either direction.
    """
    lower_rows = run_sql(folder, statement, -1e-12)
    upper_rows = (
        run_sql(folder, statement, 1e-12) if "round(" in statement else lower_rows
    )
    _assert_rows_between(collect_rows(df), lower_rows, upper_rows)


def assert_matches_worked_example(
    df: DataFrame, schema: str, key: str, columns: str, expected: dict
) -> None:
    """Assert that the schema and keys match exactly and ``columns`` hold the expected values.

    ``schema`` lists groups of column names, each followed by its type: ``a b INT, c STRING``.
    """
    column_groups = (group.split() for group in schema.split(","))
    assert df.dtypes == [
        (name, dtype.lower()) for *names, dtype in column_groups for name in names
    ]
    rows = collect_by_key(df, *key.split())
    assert set(rows) == set(expected)
    for row_key, row in rows.items():
        values = tuple(row[column] for column in columns.split())
        assert values == pytest.approx(expected[row_key]), (row_key, values)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    expected_rows = collect_rows(expected)
    _assert_rows_between(collect_rows(actual), expected_rows, expected_rows)


def _assert_rows_between(
    actual: list[dict], lower: list[dict], upper: list[dict]
) -> None:
    assert len(actual) == len(lower)
    sorted_rows = (sorted(rows, key=_row_sort_key) for rows in (actual, lower, upper))
    for row, lower_row, upper_row in zip(*sorted_rows, strict=True):
        assert set(row) == set(lower_row)
        for name, value in row.items():
            assert _is_between(value, lower_row[name], upper_row[name]), (
                name,
                row,
                lower_row,
            )


def _row_sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [value for value in values if isinstance(value, float)]


def _is_between(value, bound_a, bound_b) -> bool:
    if not all(isinstance(number, float) for number in (value, bound_a, bound_b)):
        return value in (bound_a, bound_b) and type(value) is type(bound_a)
    clamped = min(max(value, min(bound_a, bound_b)), max(bound_a, bound_b))
    return math.isclose(value, clamped, rel_tol=_TOLERANCE, abs_tol=_TOLERANCE)
