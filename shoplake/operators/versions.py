"""Deduplication of records to their latest version."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from shoplake.functions.expressions import summarize
from shoplake.functions.parsing import parse_column
from shoplake.operators.sieves import split_duplicate_candidates

VERSION_COLUMN = "_version"
# The version's timestamp only, wrapped in a struct so an unparseable (null) one compares as oldest.
VERSION_TIME = f"struct({VERSION_COLUMN}._updated)"


def get_latest_versions(
    raw_df: DataFrame,
    key: str,
    required_columns: Collection[str] = (),
    per_moment: bool = False,
    sift: bool = False,
) -> DataFrame:
    """Return the latest raw row per key, with a ``_version`` column for comparing versions.

    Versions are ordered by ``updated_at`` parsed as a timestamp; unparseable values are oldest.
    Ties go to the greatest row, compared column by column as strings, so the result is independent
    of arrival order. Using ``max`` lets each task pre-aggregate to one row per key before the shuffle.

    A column only breaks ties between rows that match on all preceding columns. If
    ``required_columns`` is given, columns after the last required one are therefore neither read
    nor shuffled. With ``per_moment``, rows are deduplicated per key and ``updated_at``.

    With ``sift``, keys with a single row bypass the sorts and the shuffle. This costs an extra pass
    over the keys, which is worthwhile for wide rows.
    """
    fields = [name for name in raw_df.columns if name != key]
    while required_columns and fields and fields[-1] not in required_columns:
        fields.pop()
    version_expr = f"struct({', '.join(['_updated', *fields])}) AS {VERSION_COLUMN}"

    def build_versions(df: DataFrame) -> DataFrame:
        parsed_df = df.withColumn("_updated", parse_column("updated_at", "timestamp"))
        return parsed_df.selectExpr(key, version_expr)

    unique_df, candidates_df = (
        split_duplicate_candidates(raw_df, key) if sift else (None, raw_df)
    )
    group_keys = [key, f"{VERSION_COLUMN}._updated"] if per_moment else [key]
    latest_df = summarize(
        build_versions(candidates_df),
        *group_keys,
        **{VERSION_COLUMN: f"max({VERSION_COLUMN})"},
    )
    if sift:
        latest_df = build_versions(unique_df).union(
            latest_df.select(key, VERSION_COLUMN)
        )
    return latest_df.select(key, f"{VERSION_COLUMN}.*", VERSION_COLUMN).drop("_updated")
