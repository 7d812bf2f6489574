"""A common interface for reading tables by name from a lake, a serving database or raw feeds."""

import logging
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import derive_columns, select_columns
from shoplake.operators.frames import drop_metadata_columns
from shoplake.plans.lineage import (
    TABLE_DEFINITIONS,
    resolve_stored_table,
    iter_projection_chain,
)
from shoplake.plans.receipts import FEED_BY_TABLE
from shoplake.session import use_utc
from shoplake.silver.tables import get_age_formulas
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import LAYER_TABLES, Lake, MissingTableError, is_lake
from shoplake.sources.schemas import FEEDS, LINEAGE_COLUMNS
from shoplake.sources.serving import ServingDatabase

log = logging.getLogger(__name__)


class Tables(ABC):
    """Base class for reading the tables and projections of any layer as of a given date."""

    def __init__(self, as_of: date):
        self.as_of = as_of
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Return a table, or a DataFrame with at least the columns of the named projection.

        A previously read wider projection or table is reused, so that both share their shuffles.
        """
        for candidate in iter_projection_chain(name):
            if candidate in self._frames:
                return self._frames[candidate]
        return self._frames.setdefault(name, self._load(name))

    def many(self, *names: str) -> list[DataFrame]:
        """Read multiple tables and return them in the order requested."""
        return [self.read(name) for name in names]

    def build(self, name: str, **options: object) -> DataFrame:
        """Recompute a table from its inputs, passing ``options`` to its build function."""
        definition = TABLE_DEFINITIONS[name]
        options |= {"as_of": self.as_of} if definition.dated else {}
        return definition.build(*self.many(*definition.inputs), **options)

    def build_to_store(self, table: str) -> DataFrame:
        """Build a table for a full write. Silver tables use ``sift=True`` as their rows are wide."""
        return (
            self.build(table, sift=True)
            if table in FEED_BY_TABLE
            else self.build(table)
        )

    @abstractmethod
    def _load(self, name: str) -> DataFrame:
        """Load a table or projection that has not been read yet."""


class StoredTables(Tables):
    """Tables read from a lake. Only bronze keeps its lineage columns, which propagate to silver.

    If a silver table was stored with a different as-of date, its age columns are recomputed.
    Downstream layers cannot be corrected that way, so reading them logs a warning instead.
    """

    def __init__(self, lake: Lake, as_of: date):
        super().__init__(as_of)
        self.lake = lake

    def _load(self, name: str) -> DataFrame:
        if name != resolve_stored_table(name):
            return self.read(resolve_stored_table(name))
        if name in FEEDS:
            return select_columns(
                self.lake.read(name), *FEEDS[name].columns, *LINEAGE_COLUMNS
            )
        df = drop_metadata_columns(self.lake.read(name))
        stored_as_of = self.lake.as_of(name)
        if stored_as_of in (None, self.as_of):
            return df
        if name in FEED_BY_TABLE:
            return derive_columns(
                df, **get_age_formulas(FEEDS[FEED_BY_TABLE[name]], self.as_of)
            )
        log.warning("%s was built as of %s, not %s", name, stored_as_of, self.as_of)
        return df


class DerivedTables(Tables):
    """Tables computed lazily from raw feeds, so that Spark can optimize each query end to end."""

    def __init__(self, spark: SparkSession, feed_folder: str, as_of: date):
        super().__init__(as_of)
        self.spark = spark
        self.feed_folder = feed_folder

    def _load(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.feed_folder, FEEDS[name])
        return self.build(name)


class ServedTables(Tables):
    """Gold tables read from the serving database."""

    def __init__(self, spark: SparkSession, database: ServingDatabase, as_of: date):
        super().__init__(as_of)
        self.spark = use_utc(spark)
        self.database = database

    def _load(self, name: str) -> DataFrame:
        table = resolve_stored_table(name)
        if table not in LAYER_TABLES["gold"]:
            raise MissingTableError(
                f"The serving database has only gold tables, not '{table}'"
            )
        return drop_metadata_columns(self.database.read(self.spark, table))


def open_tables(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> Tables:
    """Return a table reader for a lake root, a raw feed folder or a serving database's JDBC URL."""
    if source.startswith("jdbc:"):
        return ServedTables(spark, ServingDatabase.from_environment(source), as_of)
    if is_lake(spark, source):
        return StoredTables(Lake(spark, source), as_of)
    return DerivedTables(spark, source, as_of)
