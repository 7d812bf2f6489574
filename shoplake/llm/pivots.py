"""Link 64-bit fingerprints within a Hamming distance threshold using pivot filtering.

Each fingerprint gets a vector of distances to fixed reference fingerprints (pivots). By the
triangle inequality, the difference between two vectors in any coordinate is a lower bound on the
Hamming distance. Pairs whose bound exceeds the threshold are pruned, and the rest are verified.

To avoid an all-pairs comparison, distance tables are built per bucket. If the bits are split into
r + 1 bands, two fingerprints within distance r match exactly on at least one band; a bucket holds
the fingerprints that match on a given band. Oversized buckets are split again on the bits that vary
among their members. No matching pair is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_and, bit_count, bit_or, col, count, lit

from shoplake.llm.arrays import concat_ranges, split_by_weight, union_edges
from shoplake.llm.batches import BatchIterator, map_batches, rebatch_by_group
from shoplake.operators.frames import union_all
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

FINGERPRINT_BITS = 64

_BUCKET_KEYS = ["mask", "shared"]
_PAIRS_PER_CHUNK = 2**20


def build_pivot_fingerprints(num_pivots: int) -> np.ndarray:
    """Return up to 64 Hadamard matrix rows. Any two differ in 32 bits, so no pivot is redundant."""
    if not 1 <= num_pivots <= FINGERPRINT_BITS:
        raise ValueError(f"There can be 1 to {FINGERPRINT_BITS} pivots.")
    bit_positions = np.arange(FINGERPRINT_BITS, dtype=np.uint64)
    bits = np.bitwise_count(bit_positions[:num_pivots, None] & bit_positions) & 1
    return (bits.astype(np.uint64) << bit_positions).sum(axis=1)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = 32,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of matching fingerprints.

    ``fingerprint`` values must be distinct. Each bucket emits at most one edge per member,
    regardless of how many pairs match. A distance table covers at most
    ``max(cell_rows, 2 ** max_distance)`` fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must lie between 0 and {FINGERPRINT_BITS - 1}.")
    pivots = build_pivot_fingerprints(num_pivots)

    def find_bucket_edges(batches: BatchIterator) -> BatchIterator:
        for batch, bucket_offsets in rebatch_by_group(batches, _BUCKET_KEYS):
            members = batch["fingerprint"].to_numpy()
            roots = members[
                _find_bucket_components(
                    members.view(np.uint64), bucket_offsets, pivots, max_distance
                )
            ]
            is_non_root = members != roots
            yield pa.record_batch({"a": members[is_non_root], "b": roots[is_non_root]})

    bucketed_df = _bucket_fingerprints(fingerprints, max_distance + 1, cell_rows)
    sorted_df = bucketed_df.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "fingerprint"
    )
    return map_batches(sorted_df, find_bucket_edges, "a long, b long")


def _find_bucket_components(
    fingerprints: np.ndarray,
    bucket_offsets: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sorting by bucket and distance to the first pivot puts each row's candidates right after it.
    bucket_ids = np.repeat(np.arange(len(bucket_offsets) - 1), np.diff(bucket_offsets))
    sort_key = bucket_ids * 2 * FINGERPRINT_BITS + pivot_distances[0]
    order = np.argsort(sort_key)
    next_positions = np.arange(len(fingerprints)) + 1
    candidate_counts = (
        np.searchsorted(sort_key[order], sort_key[order] + max_distance, side="right")
        - next_positions
    )

    roots = np.arange(len(fingerprints))
    for chunk in split_by_weight(candidate_counts, _PAIRS_PER_CHUNK):
        a = np.repeat(order[chunk], candidate_counts[chunk])
        b = order[concat_ranges(next_positions[chunk], candidate_counts[chunk])]
        for distances in pivot_distances[1:]:
            candidate_indices = np.flatnonzero(
                np.abs(distances[a] - distances[b]) <= max_distance
            )
            a, b = a[candidate_indices], b[candidate_indices]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        union_edges(roots, a[is_match], b[is_match])
    return roots


def _bucket_fingerprints(
    fingerprints: DataFrame, num_bands: int, cell_rows: int
) -> DataFrame:
    """Return one row per fingerprint and bucket, keyed by ``mask`` and masked value ``shared``."""
    masks = [
        sum(1 << bit for bit in range(band, FINGERPRINT_BITS, num_bands))
        for band in range(num_bands)
    ]
    signed_masks = np.array(masks, dtype=np.uint64).view(np.int64)
    pending_df = _explode_buckets(fingerprints.withColumn("masks", lit(signed_masks)))
    completed_dfs = []
    while not (
        oversized_df := materialize(
            _split_oversized_buckets(pending_df, num_bands, cell_rows)
        )
    ).isEmpty():
        joined_df = materialize(join_skewed(pending_df, oversized_df, _BUCKET_KEYS))
        completed_dfs.append(joined_df.filter("masks IS NULL").drop("masks"))
        pending_df = _explode_buckets(joined_df).distinct()
    return union_all([*completed_dfs, pending_df])


def _explode_buckets(df: DataFrame) -> DataFrame:
    exploded_df = df.selectExpr("fingerprint", "explode(masks) AS mask")
    return exploded_df.selectExpr("mask", "fingerprint & mask AS shared", "fingerprint")


def _split_oversized_buckets(
    bucketed_df: DataFrame, num_bands: int, cell_rows: int
) -> DataFrame:
    """Return oversized buckets with new ``masks``: the constant bits plus a band of varying bits."""
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bucket_stats_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    masks_sql = f"""
        transform(sequence(0, {num_bands - 1}), part -> aggregate(
            filter(
                filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1),
                (bit, place) -> place % {num_bands} = part),
            ~varying,
            (bits, bit) -> bits | shiftleft(1L, bit))) AS masks
    """
    should_split = (col("size") > cell_rows) & (bit_count("varying") >= num_bands)
    return bucket_stats_df.filter(should_split).selectExpr(*_BUCKET_KEYS, masks_sql)
