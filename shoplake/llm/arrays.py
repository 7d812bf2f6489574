"""NumPy helpers for processing ragged arrays and graphs within a single task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most their last weight."""
    bounds = find_run_bounds(offsets(weights)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise(bounds)]


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the edges ``src``-``dst`` into the union-find array ``roots`` in place.

    Each node points to the smallest node in its connected component.
    """
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def decode_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)
