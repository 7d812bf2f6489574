"""Pack documents into training sequences using minimum bin slack (MBS) bin packing.

Pieces of equal length are interchangeable, so the packing plan is built from a length histogram,
which has at most one row per token of sequence capacity regardless of corpus size. Spark then
assigns row numbers within each length, and these determine each piece's sequence and offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shoplake.llm.tokens import tokenize_documents
from shoplake.operators.frames import create_literal_df
from shoplake.operators.ordering import add_row_number, slice_by_range
from shoplake.sources.scratch import materialize


@dataclass(frozen=True)
class PackingResult:
    """Materialized document pieces and their sequence assignments, joinable on ``piece_key``."""

    pieces: DataFrame
    places: DataFrame

    def placed(self, content: Column | str = "ids") -> DataFrame:
        """Return doc_id, piece, start, length, ``content``, sequence_id and offset for each piece.

        ``content`` is computed from ``ids`` before the join, so only its value is shuffled.
        """
        pieces = self.pieces.select(
            "piece_key", "doc_id", "piece", "start", "length", content
        )
        return pieces.join(self.places, "piece_key").drop("piece_key")

    def sequences(self) -> DataFrame:
        """Return one row per sequence: sequence_id, ids, and its pieces' doc_ids and offsets."""
        sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        return (
            self.placed()
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("parts"))
            .selectExpr(
                "sequence_id",
                "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
                "parts.doc_id AS doc_ids",
                "parts.offset AS offsets",
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    eos_token_id: int = 1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PackingResult:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Every document ends with ``eos_token_id``. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. Null or empty text produces one token. Duplicate rows
    and null IDs are packed like any other row, pieces of equal length are assigned in document ID
    order, and other columns are ignored. Empty input produces no sequences.
    """
    pieces = tokenize_documents(
        docs, tokenizer_file, capacity, eos_token_id, id_column, text_column
    )
    pieces = materialize(pieces.withColumn("piece_key", monotonically_increasing_id()))
    return PackingResult(pieces, _assign_pieces_to_bins(pieces, capacity))


def pack_minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack a length histogram into bins, yielding each bin pattern and how many bins use it.

    Each bin takes the longest remaining piece plus the combination that minimizes slack (Fleszar
    and Hindi, 2002), so long pieces are not left over at the end. A pattern stays optimal until
    one of its lengths is exhausted, so all bins with that pattern are emitted at once.
    """
    remaining_counts = +Counter(length_counts)
    lengths = sorted(remaining_counts)
    while lengths:
        max_length = lengths[-1]
        remaining_counts[max_length] -= 1
        bin_pattern = _solve_subset_sum(
            lengths, remaining_counts, capacity - max_length
        )
        remaining_counts[max_length] += 1
        bin_pattern[max_length] += 1
        num_bins = min(
            remaining_counts[length] // count for length, count in bin_pattern.items()
        )
        for length, count in bin_pattern.items():
            remaining_counts[length] -= count * num_bins
            if not remaining_counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield bin_pattern, num_bins


def _solve_subset_sum(
    lengths: Sequence[int], length_counts: Counter[int], capacity: int
) -> Counter[int]:
    """Solve bounded subset sum using a bitset in which bit s is set if the sum s is reachable.

    Long pieces are tried first and the search stops at an exact fit, which saves short pieces for
    later bins. Copies of each length are added in groups of 1, 2, 4, etc. (binary splitting).
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        available = min(length_counts[length], capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            available = available - group_size
            group_size = group_size * 2
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


def _assign_pieces_to_bins(pieces: DataFrame, capacity: int) -> DataFrame:
    order_columns = ["doc_id", "piece", "piece_key"]
    sliced_df = slice_by_range(
        pieces.select("length", *order_columns), "length", *order_columns
    )
    length_counts = dict(sliced_df.groupBy("length").count().collect())
    allocations_df = create_literal_df(
        pieces.sparkSession,
        _plan_bin_allocations(length_counts, capacity),
        "length long, first long, last long, per_bin long, first_bin long, first_offset long",
    )
    # The allocation table is safe to broadcast because its size depends only on the capacity.
    return (
        add_row_number(sliced_df, "number", ["length"], order_columns)
        .join(broadcast(allocations_df), "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            "piece_key",
            "first_bin + (number - first) DIV per_bin AS sequence_id",
            "first_offset + (number - first) % per_bin * length AS offset",
        )
    )


def _plan_bin_allocations(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the row number range and bin placement for each length in each bin pattern."""
    allocated_counts, first_bin = Counter(), 0
    for bin_pattern, num_bins in pack_minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in sorted(bin_pattern.items(), reverse=True):
            first_row = allocated_counts[length] + 1
            allocated_counts[length] += per_bin * num_bins
            yield length, first_row, allocated_counts[
                length
            ], per_bin, first_bin, offset
            offset += length * per_bin
        first_bin += num_bins
