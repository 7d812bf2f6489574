"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour of a neighbour is likely to be a neighbour. Each round runs a local join that compares
every node's neighbours pairwise, and each neighbour list keeps its best candidates. The lists are
initialised from random projections. Vectors are shuffled in half precision, so similarities have
an error of up to ``SIMILARITY_TOLERANCE``.

Each neighbour list is stored as one row of arrays. A task's candidates for a node use the same
layout and are pruned to the best that could enter its list. This limits skew: a high-degree node
receives few rows regardless of how many nodes it is compared with.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    col,
    dense_rank,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from shoplake.llm.arrays import (
    decode_matrix,
    offsets,
    concat_ranges,
    find_run_bounds,
    union_edges,
)
from shoplake.llm.batches import BatchIterator, map_batches, rebatch_by_group
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

SIMILARITY_TOLERANCE = 0.002

_NEIGHBOUR_LIST_SCHEMA = (
    "node long, others array<long>, similarities array<float>, fresh array<boolean>"
)
_ARRAY_COLUMNS = ("others", "similarities", "fresh")
_SIGNATURE_SCHEMA = "order long, signature long, node long, sketch binary"
_SIGNATURE_BITS = 62
_MIN_PROJECTIONS = 8


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search.

    Each list holds ``neighbours`` entries. If all are links (entries that may meet the similarity
    threshold), the list is saturated and its capacity doubles, up to ``max_neighbours``. Each of
    the ``projections`` sorts nodes by random-hyperplane signature and compares them in groups of
    ``window`` consecutive nodes. The search stops when no list needs to grow and the fraction of
    new links is at most ``settled``, or after ``max_rounds``.

    If ``projections`` is unset, it scales with the node count so that a pair exactly at the
    threshold has a probability of about ``miss_rate`` of never sharing a window. More similar
    pairs are less likely to be missed.
    """

    neighbours: int = 10
    max_neighbours: int = 40
    projections: int | None = None
    window: int = 512
    settled: float = 0.002
    max_rounds: int = 12
    seed: int = 42
    miss_rate: float = 0.001

    def projections_for(self, num_nodes: int, threshold: float) -> int:
        """Return the initial number of projections for the given node count and threshold."""
        if self.projections is not None:
            return self.projections
        # A pair must match on the hyperplanes that identify a window. Add two for boundary effects.
        num_planes = math.log2(max(num_nodes / self.window, 1)) + 2
        miss_probability = (
            1
            - (1 - math.acos(threshold - SIMILARITY_TOLERANCE) / math.pi) ** num_planes
        )
        return max(
            math.ceil(math.log(self.miss_rate, miss_probability)), _MIN_PROJECTIONS
        )


class NeighbourGraph:
    """Neighbour lists for ``nodes``: rows of node, dimension and sketch (a float16 unit vector).

    ``lists`` has one row per node: its neighbours (``others``) and their ``similarities`` in
    descending order, flags marking new entries (``fresh``), the number of ``links``, and whether
    links fill the list (``saturated``). ``bridges`` holds pairs (a, b) known to be in the same
    connected component, which keeps two dense clusters connected even when their lists are too
    full to reference each other.
    """

    def __init__(
        self, nodes: DataFrame, threshold: float, settings: NNDescentConfig
    ) -> None:
        self.nodes = nodes.select("node", "dimension", "sketch")
        self.threshold = threshold
        self.settings = settings
        self.capacity, self.steps = settings.neighbours, 0
        self.lists: DataFrame | None = None
        self.bridges: DataFrame | None = None

    @property
    def links(self) -> DataFrame:
        """Edges that may meet the threshold, with columns node, saturated, other and fresh."""
        link_slices = {name: F.slice(name, 1, "links") for name in _ARRAY_COLUMNS}
        return _explode_edges(self.lists.filter("links > 0").withColumns(link_slices))

    def refine(self, num_projections: int) -> None:
        """Add candidates from new random projections, then run NN-descent until links converge."""
        candidates_df = materialize(self._project(num_projections))
        bridges_df = candidates_df.filter("node != anchor").selectExpr(
            "node AS a", "anchor AS b"
        )
        self.bridges = (
            bridges_df if self.bridges is None else bridges_df.union(self.bridges)
        )
        self._keep_best(candidates_df.drop("anchor"))
        window_links_df = candidates_df.drop("anchor").filter(
            array_max("similarities") >= self.threshold - SIMILARITY_TOLERANCE
        )

        for round_index in range(self.settings.max_rounds):
            num_links, num_new_links, num_saturated_links = self.links.selectExpr(
                "count_if(NOT saturated)",
                "count_if(NOT saturated AND fresh)",
                "count_if(saturated)",
            ).first()
            should_grow = (
                num_saturated_links > 0 and self.capacity < self.settings.max_neighbours
            )
            converged = (
                round_index > 0 and num_new_links <= self.settings.settled * num_links
            )
            if converged and not should_grow:
                break
            neighbours_df = self._invite(
                saturated_may_grow=should_grow, others_settled=converged
            )
            if should_grow:
                self.capacity = min(2 * self.capacity, self.settings.max_neighbours)
            local_join_df = self._introduce(
                neighbours_df, saturated_may_grow=should_grow
            )
            # When capacity grows, re-merge the window links that did not fit in the shorter lists.
            self._keep_best(
                local_join_df.union(window_links_df) if should_grow else local_join_df
            )

    def _keep_best(self, candidates_df: DataFrame) -> None:
        """Merge candidates into the lists, keeping only links beyond the top ``neighbours``."""
        if self.lists is not None:
            existing_df = self.lists.withColumn(
                "fresh", array_repeat(lit(False), size("others"))
            )
            candidates_df = candidates_df.union(
                existing_df.select(*candidates_df.columns)
            )
        by_node_df = candidates_df.repartition("node").sortWithinPartitions("node")
        merged_df = map_batches(
            by_node_df,
            partial(_merge_neighbour_lists, capacity=self.capacity),
            _NEIGHBOUR_LIST_SCHEMA,
        )
        min_similarity = self.threshold - SIMILARITY_TOLERANCE
        length = greatest("links", lit(self.settings.neighbours))
        self.lists = materialize(
            merged_df.withColumn(
                "links", size(F.filter("similarities", lambda s: s >= min_similarity))
            )
            .withColumn("saturated", col("links") == self.capacity)
            .withColumns({name: F.slice(name, 1, length) for name in _ARRAY_COLUMNS})
        )
        self.steps += 1

    def _project(self, num_projections: int) -> DataFrame:
        """Generate candidates, each row with an ``anchor``, from signature-sorted node windows."""
        settings = self.settings
        step = self.steps
        threshold = self.threshold

        def compute_signatures(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                for dimension in batch["dimension"].unique().to_pylist():
                    rows = batch.filter(batch["dimension"].to_numpy() == dimension)
                    vectors = _decode_sketches(rows["sketch"])
                    rng = np.random.default_rng([settings.seed, step, dimension])
                    for projection in range(num_projections):
                        planes = rng.standard_normal(
                            (dimension, _SIGNATURE_BITS), np.float32
                        )
                        signature = (vectors @ planes > 0) @ (
                            1 << np.arange(_SIGNATURE_BITS)
                        )
                        projection_ids = np.full(
                            len(rows), dimension * num_projections + projection
                        )
                        columns = [
                            projection_ids,
                            signature,
                            rows["node"],
                            rows["sketch"],
                        ]
                        yield pa.record_batch(
                            columns, ["order", "signature", "node", "sketch"]
                        )

        def compare_within_windows(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                for start, end in pairwise(find_run_bounds(batch["order"].to_numpy())):
                    for window_start in range(start, end, settings.window):
                        window = batch[
                            window_start : min(window_start + settings.window, end)
                        ]
                        yield _generate_window_candidates(window, settings, threshold)

        signatures_df = map_batches(self.nodes, compute_signatures, _SIGNATURE_SCHEMA)
        sort_keys = ("order", "signature", "node")
        sorted_df = signatures_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return map_batches(
            sorted_df, compare_within_windows, f"{_NEIGHBOUR_LIST_SCHEMA}, anchor long"
        )

    def _invite(self, saturated_may_grow: bool, others_settled: bool) -> DataFrame:
        """Sample each hub's neighbours and reverse neighbours as rows of hub, node and fresh.

        Only hubs with a sampled neighbour marked ``fresh`` are kept, so the cost of a round scales
        with the unconverged part of the graph. Mutual neighbours are deduplicated.
        """
        is_active = col("fresh") & lit(not others_settled)
        is_new = (is_active | (col("saturated") & lit(saturated_may_grow))).alias(
            "fresh"
        )
        symmetric_edges = expr("stack(2, node, other, other, node)").alias(
            "hub", "node"
        )
        sample_hash = xxhash64(lit(self.settings.seed + self.steps), "hub", "node")
        hub_window = Window.partitionBy("hub").orderBy("lot")
        return (
            _explode_edges(self.lists)
            .select(symmetric_edges, is_new)
            .withColumn("lot", sample_hash)
            .withColumns(
                {
                    "turn": dense_rank().over(hub_window),
                    "again": lag("node").over(hub_window).eqNullSafe(col("node")),
                    "fresh": F.max("fresh").over(hub_window.rangeBetween(0, 0)),
                }
            )
            .filter(col("turn") <= max(2 * self.settings.neighbours, self.capacity))
            .filter("NOT again")
            .withColumn("has_news", F.max("fresh").over(Window.partitionBy("hub")))
            .filter("has_news")
            .select("hub", "node", "fresh")
        )

    def _introduce(
        self, neighbours_df: DataFrame, saturated_may_grow: bool
    ) -> DataFrame:
        """Run the local join to generate candidates among each hub's sampled neighbours."""
        # Emit a candidate only if it is similar enough to enter the target node's list.
        min_similarity = (
            when(col("saturated") & lit(not saturated_may_grow), 2.0)
            .when(size("similarities") < self.settings.neighbours, -2.0)
            .otherwise(
                least(
                    array_min("similarities"),
                    lit(self.threshold - SIMILARITY_TOLERANCE),
                )
            )
        )
        cutoffs_df = self.lists.select(
            "node", min_similarity.cast("float").alias("floor")
        )
        node_attributes_df = self.nodes.select("node", "sketch").join(
            cutoffs_df, "node"
        )
        enriched_df = join_skewed(neighbours_df, node_attributes_df, "node", "inner")
        by_hub_df = enriched_df.repartition("hub").sortWithinPartitions("hub")
        return map_batches(
            by_hub_df,
            partial(_run_local_join, capacity=self.capacity),
            _NEIGHBOUR_LIST_SCHEMA,
        )


class _NeighbourEntries(NamedTuple):
    """Entries from multiple neighbour lists, flattened into parallel arrays."""

    node: np.ndarray
    other: np.ndarray
    similarity: np.ndarray
    fresh: np.ndarray


def _explode_edges(lists: DataFrame) -> DataFrame:
    entries = inline(arrays_zip("others", "fresh")).alias("other", "fresh")
    return lists.select("node", "saturated", entries)


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return decode_matrix(sketches, np.float16).astype(np.float32)


def _build_list_batch(
    nodes: np.ndarray, sizes: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    list_offsets = pa.array(offsets(sizes), pa.int32())
    arrays = (
        pa.ListArray.from_arrays(list_offsets, pa.array(column)) for column in columns
    )
    return pa.record_batch([nodes, *arrays], ["node", *_ARRAY_COLUMNS])


def _flatten_lists(lists: pa.RecordBatch) -> _NeighbourEntries:
    node = np.repeat(
        lists["node"].to_numpy(), lists["others"].value_lengths().to_numpy()
    )
    columns = (
        lists[name].flatten().to_numpy(zero_copy_only=False) for name in _ARRAY_COLUMNS
    )
    return _NeighbourEntries(node, *columns)


def _select_top_neighbours(
    chunks: Iterable[_NeighbourEntries], capacity: int
) -> pa.RecordBatch:
    """Return each node's top neighbours, deduplicated in favour of existing (non-fresh) entries."""
    node, neighbour, similarity, is_new = map(np.concatenate, zip(*chunks, strict=True))
    order = np.lexsort((is_new, neighbour, node))
    order = order[find_run_bounds(node[order], neighbour[order])[:-1]]
    order = order[np.lexsort((-similarity[order], node[order]))]
    bounds = find_run_bounds(node[order])
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), capacity)
    top_k = order[concat_ranges(starts, sizes)]
    return _build_list_batch(
        node[order[starts]], sizes, neighbour[top_k], similarity[top_k], is_new[top_k]
    )


def _merge_neighbour_lists(batches: BatchIterator, capacity: int) -> BatchIterator:
    """Merge each node's lists from input sorted by node, carrying only one list across batches."""
    carryover = []
    for batch in batches:
        if len(
            lists := _select_top_neighbours(
                map(_flatten_lists, [*carryover, batch]), capacity
            )
        ):
            carryover = [lists[-1:]]
            yield lists[:-1]
    yield from carryover


def _generate_window_candidates(
    window: pa.RecordBatch, settings: NNDescentConfig, threshold: float
) -> pa.RecordBatch:
    """Return each node's top candidates within a window, along with its ``anchor``.

    Candidates include every neighbour that may meet the threshold, up to ``max_neighbours``. The
    anchor is the first node of its connected component, using only edges guaranteed to meet the
    threshold.
    """
    node = window["node"].to_numpy()
    vectors = _decode_sketches(window["sketch"])
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    link_counts = np.count_nonzero(
        similarity >= threshold - SIMILARITY_TOLERANCE, axis=1
    )
    sizes = np.maximum(
        np.minimum(link_counts, settings.max_neighbours), settings.neighbours
    )
    sizes = np.minimum(sizes, len(node) - 1)
    top_k = np.argpartition(-similarity, sizes.max(), axis=1)[:, : sizes.max()]
    order = np.argsort(-np.take_along_axis(similarity, top_k, axis=1), axis=1)
    src, rank = np.nonzero(np.arange(sizes.max()) < sizes[:, None])
    dst = top_k[src, order[src, rank]]
    candidates = _build_list_batch(
        node, sizes, node[dst], similarity[src, dst], np.ones(len(src), dtype=bool)
    )

    root = np.arange(len(node))
    union_edges(
        root,
        *np.divmod(
            np.flatnonzero(similarity >= threshold + SIMILARITY_TOLERANCE), len(node)
        ),
    )
    return candidates.append_column("anchor", pa.array(node[root]))


def _run_local_join(batches: BatchIterator, capacity: int) -> BatchIterator:
    """Compare each hub's neighbours pairwise, batching groups of equal size and dimension."""
    for rows, bounds in rebatch_by_group(batches, ["hub"]):
        starts = bounds[:-1]
        shapes = np.stack(
            [np.diff(bounds), pc.binary_length(rows["sketch"]).to_numpy()[starts]], 1
        )
        indices_by_shape = (
            starts[(shapes == shape).all(axis=1), None] + np.arange(shape[0])
            for shape in np.unique(shapes, axis=0)
        )
        yield _select_top_neighbours(
            (
                _generate_join_candidates(rows, row_indices)
                for row_indices in indices_by_shape
            ),
            capacity,
        )


def _generate_join_candidates(
    rows: pa.RecordBatch, row_indices: np.ndarray
) -> _NeighbourEntries:
    """Generate candidate pairs within each group, given as one row of ``row_indices``.

    Pairs where neither node is ``fresh`` are skipped because they have already been compared.
    """
    neighbours = rows.take(row_indices.ravel())
    node, is_new, min_similarity = (
        neighbours[name].to_numpy(zero_copy_only=False).reshape(row_indices.shape)
        for name in ("node", "fresh", "floor")
    )
    vectors = _decode_sketches(neighbours["sketch"]).reshape(*row_indices.shape, -1)
    similarity = vectors @ vectors.transpose(0, 2, 1)
    is_new_pair = (is_new[:, :, None] | is_new[:, None]) & ~np.eye(
        row_indices.shape[1], dtype=bool
    )
    group, src, dst = np.nonzero(
        is_new_pair & (similarity >= min_similarity[:, :, None])
    )
    return _NeighbourEntries(
        node[group, src],
        node[group, dst],
        similarity[group, src, dst],
        np.ones(len(src), bool),
    )
