"""Shuffle a corpus into equal-sized shards with a two-pass external shuffle.

The first pass uses a seeded hash to partition the rows into buckets that fit in memory. The second
loads one bucket at a time, applies a Fisher-Yates shuffle and writes it. The concatenated buckets
form a uniform permutation of the corpus, and each shard is a contiguous range of it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoplake.llm.arrays import offsets
from shoplake.llm.batches import distribute_package
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import add_row_number, slice_by_range
from shoplake.sources.scratch import materialize


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    num_shards: int = 16,
    *,
    seed: int = 42,
    bucket_bytes: int = 32 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all rows in random order to a new directory and return a DataFrame that reads it.

    The Parquet output is partitioned by ``shard`` and each file is sorted by ``slot``, the row's
    zero-based position in its shard. Shard row counts differ by at most one. The order depends on
    the rows, ``seed`` and ``bucket_bytes`` (the mean size of a bucket's string and binary values),
    not on the input partitioning. The input is scanned more than once and must not change.

    Every row is written with all its columns, even if its text is null, empty or very long; existing
    shard and slot columns are replaced. Duplicate texts, duplicate ids and null ids are shuffled
    like any other row. Rows with the same id and text may swap positions between runs. An empty
    input produces a directory with no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    num_buckets = max(math.ceil(_estimate_total_bytes(docs) / bucket_bytes), 1)
    bucketed_df = _add_shuffle_keys(docs, id_column, text_column, seed)
    bucketed_df = bucketed_df.withColumn("bucket", pmod("lot", lit(num_buckets)))

    # One row count per bucket: 25 MB for 100 TB of text.
    bucket_sizes = np.zeros(num_buckets, dtype=np.int64)
    bucket_counts = bucketed_df.groupBy("bucket").count().toArrow()
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_starts = spark.sparkContext.broadcast(offsets(bucket_sizes))
    shard_starts = -(-np.arange(num_shards) * bucket_sizes.sum() // num_shards)

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        rng = np.random.default_rng([seed % 2**64, bucket_id])
        order = np.argsort(bucket["lot"].to_numpy())[fisher_yates(len(bucket), rng)]
        positions = bucket_starts.value[bucket_id] + np.arange(len(bucket))
        shard = (
            np.searchsorted(shard_starts, positions, side="right").astype(np.int32) - 1
        )
        slot = positions - shard_starts[shard]
        return pa.table(
            {"row": bucket["row"].take(order), "slot": slot, "shard": shard}
        )

    distribute_package(spark)
    schema = (
        StructType([bucketed_df.schema["row"]])
        .add("slot", "long")
        .add("shard", "integer")
    )
    shuffled_df = bucketed_df.groupBy("bucket").applyInArrow(shuffle_bucket, schema)
    output_df = shuffled_df.select("row.*", "slot", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    output_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(output_df.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    order = list(range(size))
    swap_indices = rng.integers(np.arange(size) + 1).tolist()
    for i in reversed(range(size)):
        j = swap_indices[i]
        order[i], order[j] = order[j], order[i]
    return order


def _estimate_total_bytes(docs: DataFrame) -> int:
    renamed_df = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    size_exprs = [
        f"nvl(octet_length({name}), 0) + 8L" if dtype in ("string", "binary") else "8L"
        for name, dtype in renamed_df.dtypes
    ]
    return renamed_df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _add_shuffle_keys(
    docs: DataFrame, id_column: str, text_column: str, seed: int
) -> DataFrame:
    """Give each ``row`` a shuffle key ``lot``: its id's hash, salted by row number if duplicated."""
    key = xxhash64(lit(seed), id_column)
    keyed_df = docs.select(struct("*").alias("row"), key.alias("lot"))
    duplicate_keys = materialize(keyed_df.groupBy("lot").count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return keyed_df

    flagged_df = join_skewed(keyed_df, duplicate_keys, "lot")
    text = col("row")[text_column]
    order = {"content": xxhash64(text), "tie": monotonically_increasing_id()}
    duplicates = materialize(flagged_df.filter("count > 1").withColumns(order))
    numbered_df = add_row_number(
        slice_by_range(duplicates, "lot", *order), "copy", ["lot"], list(order)
    )
    salted_df = numbered_df.select("row", xxhash64("lot", "copy").alias("lot"))
    return flagged_df.filter("count IS NULL").drop("count").unionByName(salted_df)
