"""Helpers for building and inspecting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows.

    The rows are sent as Arrow, so reading them needs no Python worker and the optimizer knows
    their size.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the int, bigint and double columns."""
    return [
        name
        for name, data_type in df.dtypes
        if data_type in ("int", "bigint", "double")
    ]


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the lineage and audit timestamp columns, whose names start with an underscore."""
    return df.drop(*(column for column in df.columns if column.startswith("_")))
