"""Exact link counts for vector clusters that are too dense for neighbour lists ("crowds").

A cluster's core is the set of vectors within half the threshold angle of its centroid. Core vectors
are all linked to each other, so a tight cluster of any size needs no pairwise comparisons. Non-core
("rim") vectors are compared with the whole cluster in bounded-size tiles; tasks emit only counts.

Links to nodes outside a cluster are also computed in tiles, after pruning candidates by the
cluster's centroid and radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    first,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shoplake.llm.arrays import union_edges
from shoplake.llm.batches import distribute_package
from shoplake.llm.brute_force import brute_force_search
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize


def dot_product_sql(left: str, right: str) -> str:
    """Return a SQL expression for the dot product of two array columns."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"


def count_crowd_links(
    members: DataFrame, threshold: float, block_rows: int = 1024
) -> DataFrame:
    """Count links within each dense cluster, as partial counts in rows of node and ``linked``.

    Summing ``linked`` by node gives the total copies of all other members it links to.
    ``members`` has component, node, copies and unit (the L2-normalized vector).
    """
    in_core = col("closeness") > math.sqrt((1 + threshold) / 2) + 1e-9
    classified = materialize(
        _add_centroids(members).withColumn("in_core", in_core).drop("centre")
    )
    sizes = classified.groupBy("component").agg(
        F.sum(when(col("in_core"), col("copies"))).alias("core_copies"),
        ceil(count_if("in_core") / block_rows).alias("core_blocks"),
        ceil(count_if(~col("in_core")) / block_rows).alias("rim_blocks"),
    )
    with_sizes = join_skewed(classified, sizes, "component")
    core_counts = with_sizes.filter("in_core").selectExpr(
        "node", "core_copies - copies AS linked"
    )

    # Rim blocks are numbered first and pair with all blocks. Core blocks pair only with rim blocks.
    block = "if(in_core, rim_blocks + pmod(hash(node), core_blocks), pmod(hash(node), rim_blocks))"
    partner_blocks = "sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1)"
    tiles = (
        with_sizes.filter("rim_blocks > 0")
        .selectExpr("*", f"{block} AS block", f"explode({partner_blocks}) AS partner")
        .selectExpr(
            "component",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "node",
            "copies",
            "unit",
        )
    )

    def count_links(tile: pa.Table) -> pa.Table:
        vectors = (
            tile["unit"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        copies = tile["copies"].to_numpy()
        counts = np.zeros(len(tile), dtype=np.int64)
        low, high = (
            tile["block"].to_numpy() == tile[side].to_numpy()
            for side in ("low", "high")
        )
        adjacency = vectors[low] @ vectors[high].T >= threshold
        if (low & high).any():
            np.fill_diagonal(adjacency, False)
        counts[low], counts[high] = adjacency @ copies[high], copies[low] @ adjacency
        return pa.table({"node": tile["node"], "linked": counts})

    distribute_package(members.sparkSession)
    by_tile = tiles.groupBy("component", "low", "high")
    return core_counts.union(
        by_tile.applyInArrow(count_links, "node long, linked long")
    )


def count_external_links(
    nodes: DataFrame, threshold: float, block_rows: int = 1024
) -> DataFrame:
    """Count links from dense clusters to external nodes, materialized as node, linked and anchor.

    ``nodes`` has node, dimension, copies, unit and component (null outside dense clusters).
    Summing ``linked`` by node gives the total copies at the other ends of its links. The
    (node, anchor) edges preserve the connectivity of these links.
    """
    members = nodes.filter("component IS NOT NULL").select(
        "component", "node", "copies", "unit"
    )
    candidates = _find_external_candidates(members, nodes, threshold)
    if candidates.isEmpty():
        return candidates.selectExpr("node", "0L AS linked", "node AS anchor")
    candidates = join_skewed(
        candidates, nodes.select("node", "copies", "unit"), "node", "inner"
    )
    combined = members.withColumn("inside", lit(True)).unionByName(
        candidates.withColumn("inside", lit(False))
    )
    sizes = combined.groupBy("component").agg(
        ceil(count_if("inside") / block_rows).alias("member_blocks"),
        ceil(count_if(~col("inside")) / block_rows).alias("guest_blocks"),
    )
    tiles = (
        join_skewed(combined, sizes.filter("guest_blocks > 0"), "component", "inner")
        .selectExpr(
            "*",
            "pmod(hash(node), if(inside, member_blocks, guest_blocks)) AS block",
            "explode(sequence(0, if(inside, guest_blocks, member_blocks) - 1)) AS partner",
        )
        .selectExpr(
            *combined.columns,
            "if(inside, block, partner) AS member_block",
            "if(inside, partner, block) AS guest_block",
        )
    )

    def count_links(tile: pa.Table) -> pa.Table:
        vectors = (
            tile["unit"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        ids, copies, is_member = (
            tile[name].to_numpy() for name in ("node", "copies", "inside")
        )
        internal = np.flatnonzero(is_member)
        external = np.flatnonzero(~is_member)
        links = vectors[internal] @ vectors[external].T >= threshold
        counts = np.zeros(len(tile), dtype=np.int64)
        roots = np.arange(len(tile))
        counts[internal], counts[external] = (
            links @ copies[external],
            copies[internal] @ links,
        )
        rows, cols = np.nonzero(links)
        union_edges(roots, internal[rows], external[cols])
        return pa.table({"node": ids, "linked": counts, "anchor": ids[roots]}).filter(
            counts > 0
        )

    by_tile = tiles.groupBy("component", "member_block", "guest_block")
    return materialize(
        by_tile.applyInArrow(count_links, "node long, linked long, anchor long")
    )


def _add_centroids(members: DataFrame) -> DataFrame:
    """Add ``centre`` (the cluster's vector sum) and ``closeness`` (cosine similarity to it)."""
    centroids = (
        members.select("component", posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    cosine = f"try_divide({dot_product_sql('unit', 'centre')}, sqrt({dot_product_sql('centre', 'centre')}))"
    with_centroids = join_skewed(members, centroids, "component")
    return with_centroids.withColumn("closeness", expr(f"nvl({cosine}, -1D)"))


def _find_external_candidates(
    members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return (component, node) for each external node that may link to a member of that cluster.

    A candidate's angle to the centroid is at most the cluster radius plus the threshold angle.
    Between two clusters, only the one with the smaller ID takes candidates from the other, so no
    link is counted twice.
    """
    centroid_norm = expr(f"sqrt({dot_product_sql('centre', 'centre')})")
    cluster_bounds = (
        _add_centroids(members)
        .groupBy("component")
        .agg(first("centre").alias("centre"), F.min("closeness").alias("closeness"))
        .withColumn("length", centroid_norm)
        .selectExpr(
            "component",
            "closeness",
            "size(centre) AS dimension",
            "transform(centre, x -> nvl(try_divide(x, length), 0D)) AS unit",
        )
    )

    def prune(
        query: pa.RecordBatch, batch: pa.RecordBatch, cosines: np.ndarray
    ) -> pa.RecordBatch:
        max_angle = np.arccos(query["closeness"].to_numpy().clip(-1, 1)) + math.acos(
            threshold
        )
        min_cosine = np.cos(np.minimum(max_angle, math.pi)) - 1e-6
        ids = query["component"].to_numpy()
        is_eligible = (
            ids[:, None]
            < batch["component"].fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        rows, cols = np.nonzero(is_eligible & (cosines >= min_cosine[:, None]))
        return pa.record_batch(
            {"component": ids[rows], "node": batch["node"].take(cols)}
        )

    corpus = nodes.select("component", "node", "dimension", "unit")
    return brute_force_search(
        materialize(cluster_bounds), corpus, prune, "component long, node long"
    )
