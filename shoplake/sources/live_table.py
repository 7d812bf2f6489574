"""Parquet tables with atomic commits whose cost scales with the change, not the table size.

Plain Parquet has no MERGE, and overwriting a table in place both rewrites it and loses it if the
write fails midway. So each change is written to a new folder, which becomes visible only once it
has a success marker. Committed data is never modified or deleted. Only one writer may run at a time.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.types import StructType

from shoplake.functions.categories import is_in
from shoplake.functions.dates import year_month
from shoplake.functions.expressions import (
    ColumnExpr,
    derive_columns,
    select_columns,
    summarize,
)
from shoplake.operators.frames import create_literal_df, union_all
from shoplake.operators.joins import filter_by_keys
from shoplake.operators.sieves import prefilter_by_keys
from shoplake.session import use_utc
from shoplake.sources import files

# A date as yyyy-MM-dd, or None for null dates. Strings can hold years that Python's dates cannot.
Day = str | None

_METADATA_SCHEMA = "_removed boolean, _commit bigint, _month string, _bucket int"
_MAX_FOLDERS = 12


class _CommitFolder(NamedTuple):
    """A folder holding the rows written by commits ``first`` through ``last``."""

    first: int
    last: int
    path: str


class StagedCommit(NamedTuple):
    """A commit that has been written but is not yet visible to readers."""

    number: int


class LiveTable:
    """A merge-on-read table in which the latest commit for a key replaces all rows with that key.

    Without a key, the table is append-only. With ``date_column``, files are partitioned by month,
    so reading a few days prunes the other months. With ``buckets``, they are partitioned by the
    key's hash and sorted by key, so looking up a few keys prunes the other buckets. A table must
    always be opened with the same partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        date_column: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = use_utc(spark)
        self.path = path
        self.columns = schema.names
        self.key = list(key)
        self.date_column = date_column
        self._layout = {}
        if date_column:
            self._layout["_month"] = year_month(date_column)
        if buckets:
            self._layout["_bucket"] = pmod(F.hash(*key), lit(buckets))
        metadata_schema = StructType.fromDDL(_METADATA_SCHEMA)
        self._file_schema = StructType([*schema, *metadata_schema]).toNullable()

    def last_commit(self) -> int:
        """Return the latest commit number (zero-based), or -1 if there are no commits."""
        return max((folder.last for folder in self._live_folders()), default=-1)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given days.

        The result is a snapshot that later commits do not affect.
        """
        df = self._deciding_rows(self._live_folders()).filter("NOT _removed")
        if days is not None:
            months = {day and day.rpartition("-")[0] for day in days}
            df = df.filter(is_in("_month", months) & is_in(self.date_column, days))
        return select_columns(df, *self.columns)

    def look_up(self, keys_df: DataFrame, **derived_columns: ColumnExpr) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``. Requires a single-column key.

        ``derived_columns`` are computed at the scan, where Parquet can prune unused struct fields.
        """
        return filter_by_keys(
            self.shortlist(keys_df, **derived_columns), keys_df, *self.key
        )

    def shortlist(self, keys_df: DataFrame, **derived_columns: ColumnExpr) -> DataFrame:
        """Return the ``look_up`` rows plus a few false positives, without shuffling other rows."""
        bucket_filter = lit(True)
        if "_bucket" in self._layout:
            bucket_rows = keys_df.select(self._layout["_bucket"]).distinct().collect()
            bucket_filter = col("_bucket").isin([bucket for (bucket,) in bucket_rows])

        def prefilter(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(
                derive_columns(df.filter(bucket_filter), **derived_columns),
                keys_df,
                *self.key,
            )

        df = self._deciding_rows(self._live_folders(), prefilter).filter("NOT _removed")
        return select_columns(df, *self.columns, *derived_columns)

    def on_days_of(self, dates_df: DataFrame) -> DataFrame:
        """Return the current rows whose date occurs in ``dates_df``, pruning other months."""
        months = [
            month
            for (month,) in dates_df.select(self._layout["_month"]).distinct().collect()
        ]
        df = self._deciding_rows(self._live_folders()).filter("NOT _removed")
        pruned_df = select_columns(df.filter(is_in("_month", months)), *self.columns)
        return filter_by_keys(pruned_df, dates_df, self.date_column, nulls_match=True)

    def read_commit(self, number: int) -> DataFrame:
        """Return the rows that one commit appended to a table without a key."""
        folders = [f for f in self._live_folders() if f.first <= number <= f.last]
        return select_columns(
            self._scan(folders).filter(col("_commit") == number), *self.columns
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows for writing. Only the key and date columns are required."""
        if not self._layout:
            return df
        partitioned_df = derive_columns(df, **self._layout).hint(
            "rebalance", *self._layout
        )
        return partitioned_df.sortWithinPartitions(*self._layout, *self.key)

    def draft(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        number: int | None = None,
        arranged: bool = False,
    ) -> StagedCommit:
        """Stage the next commit, which readers ignore until it is passed to ``commit``.

        Set ``arranged`` if ``df`` derives from ``arrange`` and still has its partition columns.
        """
        number = self._unused(number)
        changes_df = derive_columns(
            select_columns(df, *self.columns, *(self._layout if arranged else ())),
            _removed="FALSE",
        )
        if removed is not None:
            changes_df = union_all(
                [changes_df, derive_columns(removed.select(self.key), _removed="TRUE")]
            )
        changes_df = changes_df if arranged else self.arrange(changes_df)
        folder = self._folder(number, number)
        versioned_df = derive_columns(changes_df, _commit=lit(number).cast("bigint"))
        self._write(versioned_df, folder, files.OVERWRITE_WITHOUT_MARKER)
        return StagedCommit(number)

    def read_draft(self, staged: StagedCommit) -> DataFrame:
        """Return the rows that a staged commit adds."""
        df = self._scan([self._folder(staged.number, staged.number)])
        return select_columns(df.filter("NOT _removed"), *self.columns)

    def read_with(self, staged: StagedCommit) -> DataFrame:
        """Return a preview of the table with a staged commit applied."""
        folders = [*self._live_folders(), self._folder(staged.number, staged.number)]
        return select_columns(
            self._deciding_rows(folders).filter("NOT _removed"), *self.columns
        )

    def commit(
        self,
        changes: DataFrame | StagedCommit,
        removed: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Delete stored rows whose key is in ``removed`` or ``changes``, then insert ``changes``.

        If ``changes`` is the table's latest staged commit, publish it without rewriting its rows.
        """
        staged = (
            changes
            if isinstance(changes, StagedCommit)
            else self.draft(changes, removed, number)
        )
        folder = self._folder(self._unused(staged.number), staged.number)
        files.create_file(self.spark, f"{folder.path}/{files.SUCCESS_MARKER}", b"")
        self._fold_small_folders()

    def _unused(self, number: int | None) -> int:
        next_number = self.last_commit() + 1
        if number is not None and number < next_number:
            raise ValueError(f"{self.path} is already past commit {number}")
        return next_number if number is None else number

    def _folder(self, first: int, last: int) -> _CommitFolder:
        return _CommitFolder(first, last, f"{self.path}/commits={first}_{last}")

    def _live_folders(self) -> list[_CommitFolder]:
        return _get_active_folders(_list_committed_folders(self.spark, self.path))

    def _scan(self, folders: Sequence[_CommitFolder]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self._file_schema)
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        return reader.parquet(*(folder.path for folder in folders)).drop("commits")

    def _deciding_rows(
        self,
        folders: Sequence[_CommitFolder],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Drop rows superseded by a later commit.

        The oldest folder holds most rows and supersedes none, so only the keys of the others are
        aggregated. While those are few, Spark broadcasts them and the table is not shuffled.
        ``prefilter`` must keep or drop all rows of a key together.
        """
        df = prefilter(self._scan(folders))
        if not self.key or len(folders) < 2:
            return df
        key = struct(*self.key).alias("_key")
        latest_df = summarize(
            prefilter(self._scan(folders[1:])), key, _latest="max(_commit)"
        )
        joined_df = df.select("*", key).join(latest_df, "_key", "left")
        return joined_df.filter("_commit = coalesce(_latest, _commit)").drop(
            "_key", "_latest"
        )

    def _write(
        self, df: DataFrame, folder: _CommitFolder, options: dict[str, str]
    ) -> None:
        # Overwrite mode only ever replaces output from an incomplete attempt at the same commit.
        writer = df.write.mode("overwrite").options(**options)
        writer.parquet(folder.path, partitionBy=list(self._layout))

    def _fold_small_folders(self) -> None:
        """Compact the newest folders to limit the folder count.

        An older folder is included only once the newer ones add up to its size, so a large table
        is rewritten when it has doubled, not after every few commits.
        """
        folders = self._live_folders()
        if len(folders) <= _MAX_FOLDERS:
            return
        sizes = [files.get_total_bytes(self.spark, folder.path) for folder in folders]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        source_folders = folders[next(start_indices, len(folders) - 2) :]
        df = self._deciding_rows(source_folders).hint("rebalance")
        compacted_folder = self._folder(
            source_folders[0].first, source_folders[-1].last
        )
        self._write(self.arrange(df), compacted_folder, files.OVERWRITE_WITH_MARKER)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List a table's folders superseded by compaction, which a retention job may delete."""
    folders = _list_committed_folders(spark, path)
    active_folders = _get_active_folders(folders)
    return [folder.path for folder in folders if folder not in active_folders]


def _list_committed_folders(spark: SparkSession, path: str) -> list[_CommitFolder]:
    markers = files.glob(spark, f"{path}/commits=*/{files.SUCCESS_MARKER}")
    matches = (re.match(r"(.*/commits=(\d+)_(\d+))/", marker) for marker in markers)
    return [
        _CommitFolder(int(match[2]), int(match[3]), match[1])
        for match in matches
        if match
    ]


def _get_active_folders(folders: Sequence[_CommitFolder]) -> list[_CommitFolder]:
    """Return the folders whose commit range no other folder covers, oldest first."""
    active_folders: list[_CommitFolder] = []
    for folder in sorted(folders, key=lambda f: (f.first, -f.last)):
        if not active_folders or folder.first > active_folders[-1].last:
            active_folders.append(folder)
    return active_folders


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[Day]:
    """Collect the distinct values of a date column. Low cardinality keeps the result small."""
    dates_df = df.select(date_column).distinct().select(col(date_column).cast("string"))
    return [day for (day,) in dates_df.collect()]
