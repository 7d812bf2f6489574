"""Joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from shoplake.functions.expressions import select_columns


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A plain join directly after or before an
    aggregation on the join key breaks these conditions and leaves the hot key in one task. Also
    joining on the key's hash forces dedicated shuffles and provides a cheap sort prefix. Spark
    still broadcasts a side that is small enough. The hash appears only in the join condition,
    because a hash column would not compress in the shuffle.

    A left join handles skew on the left side, an inner join on either side. The result has the
    left columns in their original order, followed by the right non-key columns.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    output_columns = left.columns + [
        name for name in right.columns if name not in join_keys
    ]
    right_keys = [f"_other_{key}" for key in join_keys]
    renamed_right = right.withColumnsRenamed(
        dict(zip(join_keys, right_keys, strict=True))
    )
    if nulls_match:
        conditions = [struct(*join_keys) == struct(*right_keys)]
    else:
        conditions = [
            col(key) == col(right_key)
            for key, right_key in zip(join_keys, right_keys, strict=True)
        ]
    return select_columns(
        left.join(
            renamed_right,
            [xxhash64(*join_keys) == xxhash64(*right_keys), *conditions],
            how,
        ),
        *output_columns,
    )


def filter_by_keys(
    df: DataFrame, batch_df: DataFrame, key: str, nulls_match: bool = False
) -> DataFrame:
    """Semi-join a large table to the keys of an incremental batch.

    A left join from the batch would always shuffle the table. With a semi join, Spark broadcasts
    the keys when it knows the batch is small (e.g. once materialized) and only scans the table.
    """
    keys_df = batch_df.select(key).distinct()
    if nulls_match:
        return join_skewed(df, keys_df, key, "left_semi", nulls_match=True)
    return df.join(keys_df, key, "left_semi")
