"""Bloom-style prefilters that avoid shuffling rows unnecessarily.

Each filter is a bitmap of hashed keys. Its size is bounded, so it can be broadcast regardless of
key cardinality. It has no false negatives, but its false positive rate grows as it fills, so it is
only used to select candidates for a subsequent exact step. Inputs are read more than once and must
be deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from shoplake.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    select_columns,
    summarize,
)

# At most 2**20 64-bit words. A hash's low bits select the word, and its top six bits select the bit.
_WORD = f"_hash & {2**20 - 1}"
_BIT_MASK = "shiftleft(1L, int(shiftrightunsigned(_hash, 58)))"
_IS_IN_BITMAP = f"(coalesce(_bits, 0L) & {_BIT_MASK}) != 0"


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df``, plus false positives, without shuffling ``table``."""
    return select_columns(
        _join_hash_bitmap(table, _hash_keys(keys_df, key), key).filter(_IS_IN_BITMAP),
        *table.columns,
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into guaranteed-unique keys and possible duplicates, shuffling only hashes."""
    duplicate_hashes_df = summarize(
        _hash_keys(rows, key), "_hash", _rows="count(*)"
    ).filter("_rows > 1")
    joined_df = _join_hash_bitmap(rows, duplicate_hashes_df, key)
    unique_df = joined_df.filter(f"NOT ({_IS_IN_BITMAP})")
    candidates_df = joined_df.filter(_IS_IN_BITMAP)
    return select_columns(unique_df, *rows.columns), select_columns(
        candidates_df, *rows.columns
    )


def _hash_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(xxhash64(key).alias("_hash"))


def _join_hash_bitmap(rows: DataFrame, hashes_df: DataFrame, key: str) -> DataFrame:
    bitmap_df = summarize(
        hashes_df, *to_aliased_columns(_word=_WORD), _bits=f"bit_or({_BIT_MASK})"
    )
    hashed_df = derive_columns(derive_columns(rows, _hash=xxhash64(key)), _word=_WORD)
    return hashed_df.join(broadcast(bitmap_df), "_word", "left")
