"""An inverted index that uses block-max WAND to find all items that meet a score threshold.

See Ding and Suel, SIGIR 2011. Blocks are item id ranges, so they are aligned across terms
(Dimopoulos, Nepomnyachiy and Suel, WSDM 2013). This lets thousands of queries advance their cursors
in a single vectorized numpy operation. Impacts are integers, so the upper bounds are exact.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from shoplake.llm.arrays import concat_ranges, find_run_bounds, split_by_weight

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_BLOCKS_PER_CHUNK = 2**17


class BlockMaxIndex:
    """Posting lists split into blocks, each annotated with its maximum impact."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 8,
    ) -> None:
        """Index (term hash, zero-based item id, impact) postings, given in any order."""
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        order = np.lexsort((items, term_ids))
        term_ids = term_ids[order]
        self._item = items[order]
        self._impact = impacts[order]
        self._vocabulary = pd.Index(vocabulary)
        self._item_count = int(items.max(initial=0)) + 1
        self._range_count = -(-self._item_count // block_size)
        self._key = term_ids * self._item_count + self._item

        self._block_bounds = find_run_bounds(term_ids, self._item // block_size)
        block_starts = self._block_bounds[:-1]
        self._block_range = self._item[block_starts] // block_size
        self._block_max = np.maximum.reduceat(self._impact, block_starts).astype(float)
        self._term_bounds = find_run_bounds(term_ids[block_starts])

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if it is not in the vocabulary."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Yield all (query, item, score) hits with a score of at least ``threshold``.

        Queries are given as parallel arrays of query ids and term ids. Duplicate terms count once.
        """
        vocab_size = max(len(self._vocabulary), 1)
        in_vocab = term_ids >= 0
        pairs = np.sort(query_ids[in_vocab] * vocab_size + term_ids[in_vocab])
        query_ids, term_ids = np.divmod(pairs[find_run_bounds(pairs)[:-1]], vocab_size)
        first_block = self._term_bounds[term_ids]
        block_counts = self._term_bounds[term_ids + 1] - first_block
        bounds = find_run_bounds(query_ids)
        query_costs = np.add.reduceat(block_counts, bounds[:-1]) + self._range_count
        for chunk in split_by_weight(query_costs, _BLOCKS_PER_CHUNK):
            rows = slice(bounds[chunk.start], bounds[chunk.stop])
            chunk_query_ids, local_ids = np.unique(query_ids[rows], return_inverse=True)
            blocks = concat_ranges(first_block[rows], block_counts[rows])
            # Each scan id identifies one (query, item range) pair.
            scan_ids = (
                np.repeat(local_ids * self._range_count, block_counts[rows])
                + self._block_range[blocks]
            )
            is_candidate = (
                np.bincount(scan_ids, self._block_max[blocks]) >= threshold
            )[scan_ids]
            for hit_scan_ids, items, scores in self._walk(
                scan_ids[is_candidate], blocks[is_candidate], threshold
            ):
                yield chunk_query_ids[hit_scan_ids // self._range_count], items, scores

    def _walk(
        self, scan_ids: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per block, using the block maxima as upper bounds."""
        cursors = self._block_bounds[blocks]
        while len(cursors):
            order = np.argsort(scan_ids * self._item_count + self._item[cursors])
            scan_ids = scan_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            items = self._item[cursors]
            bounds = find_run_bounds(scan_ids)
            scan_starts = bounds[:-1]
            cursor_counts = np.diff(bounds)

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            cumulative_bound = np.concatenate([[0], np.cumsum(self._block_max[blocks])])
            pivot_ends = np.searchsorted(
                cumulative_bound, cumulative_bound[scan_starts] + threshold
            )
            has_pivot = pivot_ends <= bounds[1:]
            pivots = items[np.minimum(pivot_ends, bounds[1:]) - 1]

            is_aligned = has_pivot & (items[scan_starts] == pivots)
            on_pivot = items == np.repeat(pivots, cursor_counts)
            scores = np.add.reduceat(self._impact[cursors] * on_pivot, scan_starts)
            is_hit = is_aligned & (scores >= threshold)
            yield scan_ids[scan_starts[is_hit]], pivots[is_hit], scores[is_hit]

            # Advance the cursors to the pivot, or past it once it has been scored.
            lag = np.repeat((pivots + is_aligned) * has_pivot, cursor_counts) - items
            is_behind = lag > 0
            cursors[is_behind] = np.searchsorted(
                self._key, self._key[cursors[is_behind]] + lag[is_behind]
            )
            is_active = np.repeat(has_pivot, cursor_counts) & (
                cursors < self._block_bounds[blocks + 1]
            )
            scan_ids = scan_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
