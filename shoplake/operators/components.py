"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, min_by, xxhash64

from shoplake.functions.expressions import to_aliased_columns, summarize
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

# With Spark's default Arrow batch size, a task holds at most a million edges at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (node, component) row for each node in an edge list with columns ``a`` and ``b``.

    Each component is labelled with one of its nodes. Self-loops are ignored.

    Each iteration hashes the nodes with a new seed and merges every node into the nearby node with
    the lowest hash. This removes a constant fraction of the nodes for any graph topology, so a chain
    of n nodes takes at most about log n iterations, each on fewer edges than the last.
    """
    edges = materialize(_normalize_edges(edges))
    leader_mappings = [_elect_leaders(edges, seed=0)]
    while not (
        edges := materialize(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        leader_mappings.append(_elect_leaders(edges, seed=len(leader_mappings)))

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labelled_df = join_skewed(leaders, labels.toDF("leader", "component"), "leader")
        labels = labelled_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_skewed(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, "inner"
        )
    return _normalize_edges(edges.selectExpr("a_leader AS a", "b_leader AS b"))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize each node's leader: the lowest-hash node reachable within any one chunk of edges.

    The search always covers direct neighbours and reaches much further once the graph is small,
    which avoids the many final iterations that a few long chains would otherwise need.
    """

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints, hashes = (
                pairs.flatten() for pairs in pa.concat_batches(chunk).columns
            )
            # Index the nodes by ascending hash, so the smallest index in a tree has its lowest hash.
            hash_order = np.argsort(hashes.to_numpy())
            nodes = endpoints.take(hash_order).dictionary_encode()
            a, b = nodes.indices.to_numpy()[np.argsort(hash_order)].reshape(-1, 2).T
            root = np.arange(len(nodes.dictionary))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes.dictionary, "offer": nodes.dictionary.take(root)}
            )

    hashes = {name: xxhash64(lit(seed), name) for name in ("a", "b", "offer")}
    hashed_edges = edges.select(
        *to_aliased_columns(ends=array("a", "b"), lots=array(hashes["a"], hashes["b"]))
    )
    candidates = hashed_edges.mapInArrow(
        find_local_leaders, edges.toDF("node", "offer").schema
    )
    return materialize(
        summarize(candidates, "node", leader=min_by("offer", hashes["offer"]))
    )
