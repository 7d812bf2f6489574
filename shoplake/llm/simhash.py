"""Group near-duplicate documents by their SimHash fingerprints.

Texts are read once and are not shuffled. Fingerprints are deduplicated before the search, so any
number of exact duplicates costs the same as one document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from shoplake.llm.batches import annotate_text
from shoplake.llm.pivots import FINGERPRINT_BITS, find_spanning_edges
from shoplake.operators.components import connected_components
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

HASH_SEED = 42

# Small enough that the per-bit counts fit in 16 bits.
_SHINGLES_PER_CHUNK = 2**15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A-Z are lower-cased
    and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    hash_bytes = np.fromiter(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_CHUNK]).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with doc_id, fingerprint (16 hex digits) and component_id.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and component_id is the smallest id in the connected component. The search is
    exact, so no match is missed.

    Null and empty texts have fingerprint zero and match like any other; long texts are not
    truncated. Duplicate rows are preserved. component_id is null only if all ids in the group are.
    Other columns are ignored, and an empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance).filter(
        "members > 1"
    )
    return join_skewed(fingerprints, representatives, "fingerprint").selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by the text's hash, then
    arbitrarily.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance).filter(
        "fingerprint = leader.fingerprint"
    )
    join_keys = ["doc_id", "digest"]
    keyed_df = docs.select(struct("*"), id_column, xxhash64(text_column)).toDF(
        "row", *join_keys
    )
    representative_keys = representatives.select("leader.doc_id", "leader.digest")
    deduplicated_df = join_skewed(
        keyed_df, representative_keys, join_keys, "inner", nulls_match=True
    )
    # Avoid a second shuffle of the texts unless there are duplicate rows.
    if not fingerprints.groupBy(*join_keys).count().filter("count > 1").isEmpty():
        deduplicated_df = deduplicated_df.dropDuplicates(join_keys)
    return deduplicated_df.select("row.*")


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    """Materialize each document's doc_id, text digest and SimHash fingerprint."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> list[tuple]:
        return [
            (compute_simhash(text, shingle_words),)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    texts = docs.select(id_column, xxhash64(text_column), text_column)
    fingerprints = annotate_text(
        texts.toDF("doc_id", "digest", "text"),
        "text",
        fingerprint_batch,
        "fingerprint long",
    )
    return materialize(fingerprints.drop("text"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to its group's representative (``leader``) and size (``members``)."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "digest", "fingerprint"
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    edges = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled_df = materialize(distinct_df.join(components, "fingerprint", "left"))

    isolated_df = labelled_df.filter("component IS NULL")
    connected_df = labelled_df.filter("component IS NOT NULL")
    groups = connected_df.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("members")
    )
    joined_df = join_skewed(
        connected_df.select("fingerprint", "component"), groups, "component", "inner"
    )
    return joined_df.drop("component").union(
        isolated_df.select("fingerprint", "first", "copies")
    )
