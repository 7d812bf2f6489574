"""The relational database from which dashboards read the gold tables."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor
from pyspark.sql.types import NumericType

from shoplake.functions.expressions import summarize
from shoplake.operators.ordering import add_row_number, slice_by_range
from shoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

ENVIRONMENT_PREFIX = "SHOPLAKE_JDBC_"

# The partition column for parallel JDBC reads of each gold table.
SPLIT_COLUMNS = {
    "daily_revenue": "order_date",
    "customer_ltv": "signup_date",
    "product_performance": "category_revenue_rank",
    "inventory_health": "total_qty_available",
    "fulfillment_kpis": "week",
}

_FETCH_SIZE = 10_000
_MAX_LOAD_ATTEMPTS = 3
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class ServingDatabase:
    """A JDBC database. Its URL and credentials are kept out of logs and reprs."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_environment(cls, url: str | None = None) -> "ServingDatabase | None":
        """Return the database at ``url`` or else SHOPLAKE_JDBC_URL, or None if neither is set.

        SHOPLAKE_JDBC_USER, SHOPLAKE_JDBC_PASSWORD and SHOPLAKE_JDBC_DRIVER are used if set.
        """
        url = url or os.environ.get(f"{ENVIRONMENT_PREFIX}URL")
        properties = {
            name: value
            for name in ("user", "password", "driver")
            if (value := os.environ.get(ENVIRONMENT_PREFIX + name.upper()))
        }
        return cls(url, properties) if url else None

    def publish(self, df: DataFrame, table: str) -> bool:
        """Replace a table and return whether it succeeded. Errors are only logged as warnings.

        Executors load a staging table, which is then swapped in within a single transaction,
        so readers never see a partially loaded table.
        """
        staging_table = f"{table}_staging"
        try:
            self._load(df, staging_table)
            self._rename_over(df.sparkSession, staging_table, table)
        except Exception as error:
            log.warning("Could not publish %s: %s", table, self.describe(error))
            return False
        return True

    def describe(self, error: Exception) -> str:
        """Summarize an error for logging, redacting the URL because it may contain a password."""
        return " ".join(str(error).replace(self.url, "<url>").splitlines()[:2])

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table range-partitioned on a numeric or date column; gold tables have a default.

        Partition boundaries are quantiles, so outliers do not cause skew.
        """
        column = f'"{split_by or SPLIT_COLUMNS[table]}"'
        predicates = None
        if bounds := self._quantiles(spark, table, column):
            middle = (
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            )
            first = f"{column} < {bounds[0]} OR {column} IS NULL"
            last = f"{column} >= {bounds[-1]}"
            predicates = [first, *middle, last]
        properties = {"fetchsize": str(_FETCH_SIZE), **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        options = {"url": self.url, "fetchsize": _FETCH_SIZE, **self.properties}
        return spark.read.format("jdbc").options(query=sql, **options).load()

    def _quantiles(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Return the lower bound of every partition except the first, as SQL literals."""
        counts_sql = f"SELECT {column}, COUNT(*) AS n FROM {table} GROUP BY {column}"
        counts_df = slice_by_range(
            materialize(self.query(spark, counts_sql).toDF("value", "n")), "value"
        )
        cumulative_df = add_row_number(counts_df, "up_to", [], ["value"], "n")
        quantile = expr("up_to - n / 2") / counts_df.selectExpr("sum(n)").scalar()
        bounds_df = summarize(
            cumulative_df,
            floor(quantile * self.max_connections),
            low="min(struct(value))",
        )
        bounds = bounds_df.orderBy("low").selectExpr("string(low.value)").collect()[1:]
        is_numeric = isinstance(counts_df.schema["value"].dataType, NumericType)
        return [bound if is_numeric else f"'{bound}'" for (bound,) in bounds]

    def _load(self, df: DataFrame, table: str) -> None:
        """Load until row counts match, since a task retried after committing inserts duplicates."""
        expected_count = df.count()
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            loaded_count = self.query(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            ).first()[0]
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {loaded_count} rows instead of {expected_count}"
        )

    def _rename_over(self, spark: SparkSession, staging_table: str, table: str) -> None:
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with closing(_connect(spark, self.url, self.properties)) as connection:
            statement = connection.createStatement()
            table_exists = _can_run(statement, f"SELECT 1 FROM {table} WHERE 1 = 0")
            connection.setAutoCommit(False)
            try:
                if table_exists:
                    statement.execute(f"DROP TABLE {table}")
                statement.execute(rename_sql.format(staging_table, table))
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[ServingDatabase]:
    """Yield a new in-memory Derby database in the driver JVM, for experimentation.

    It opens no port and works only in local mode, since remote executors cannot reach it.
    """
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    url = f"jdbc:derby:memory:serving_{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        yield ServingDatabase(url)
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            # Derby reports even a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _can_run(statement: JavaObject, sql: str) -> bool:
    try:
        statement.executeQuery(sql).close()
    except Py4JJavaError:
        return False
    return True
