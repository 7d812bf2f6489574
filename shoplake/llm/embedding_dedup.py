"""Group near-duplicate embeddings using a thresholded nearest-neighbour graph.

Identical vectors are deduplicated into one node. NN-descent finds each node's neighbours, and edges
that meet the threshold in double precision become links. Where neighbour lists remain saturated at
their maximum size, all links of those nodes and their neighbours are counted exactly. A recall
audit against brute-force search decides whether to stop or keep refining.
"""

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from shoplake.llm.batches import BatchIterator, map_batches
from shoplake.llm.brute_force import brute_force_search
from shoplake.llm.crowds import count_crowd_links, count_external_links, dot_product_sql
from shoplake.llm.nn_descent import NNDescentConfig, NeighbourGraph
from shoplake.operators.components import connected_components
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

_AUDIT_FRACTION = 0.05
# Number of linked vectors needed, with no misses, to show 98% recall at 95% confidence.
_MIN_AUDIT_SIZE = 150


@dataclass(frozen=True)
class EmbeddingGroups:
    """Grouping result: ``rows`` (vec_id, n_links, component_id, kept) and estimated link recall.

    ``sparse_recall`` covers only vectors outside dense clusters. None means the recall is unknown.
    """

    rows: DataFrame
    recall: float | None
    sparse_recall: float | None


def group_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    settings: NNDescentConfig = NNDescentConfig(),
    audit_size: int = 2_500,
    min_recall: float = 0.98,
    max_attempts: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> EmbeddingGroups:
    """Link vectors with cosine similarity of at least ``threshold``; return one row per input row.

    n_links counts the other directly linked rows, component_id is the smallest ID in the connected
    component, and kept marks rows with that ID. Links have no false positives.

    Recall is the mean fraction of true links found per sampled vector. The sample has about
    ``audit_size`` vectors or 5% of all vectors, whichever is larger. Recall is also measured
    separately outside dense clusters, whose exact counts would hide misses in small groups. While
    either value is below ``min_recall``, the search continues with twice as many projections, and
    warns after ``max_attempts``. If a partial sample has too few linked vectors, recall is reported
    as unknown, also with a warning.

    Vectors that are null, empty, zero or contain null or non-finite values are never linked, nor
    are vectors of different dimensions. Duplicate rows link to each other and get the same result.
    A null ID is never the component_id of a group with a non-null ID. Other columns are ignored,
    and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1.")
    df = embeddings.select(id_column, col(vector_column).cast("array<double>"))
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    df = df.toDF("vec_id", "vector").selectExpr(
        "*",
        f"if({is_valid}, struct(xxhash64(vector), xxhash64(1, vector)), NULL) AS digest",
    )
    nodes = _build_nodes(df)
    n_nodes = nodes.count()
    fraction = max(audit_size / max(n_nodes, 1), _AUDIT_FRACTION)
    ground_truth = materialize(_count_links_brute_force(nodes, threshold, fraction))

    graph = NeighbourGraph(nodes, threshold, settings)
    for attempt in range(max_attempts):
        graph.refine(settings.projections_for(n_nodes, threshold) * 2**attempt)
        link_counts = _count_links(nodes, graph)
        audits = _estimate_recall(ground_truth, link_counts)
        if (worst_recall := min(recall for recall, _ in audits)) >= min_recall:
            break
    else:
        warnings.warn(
            f"The search found only {worst_recall:.1%} of the audited links.",
            stacklevel=2,
        )
    recalls = [
        recall if fraction >= 1 or n >= _MIN_AUDIT_SIZE else None
        for recall, n in audits
    ]
    if None in recalls:
        warnings.warn(
            "The audit met too few links of small groups to judge them.", stacklevel=2
        )

    labels = link_counts.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    result = join_skewed(
        df.drop("vector"), join_skewed(link_counts, labels, "component"), "digest"
    )
    result = result.selectExpr(
        "vec_id",
        "coalesce(linked + copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return EmbeddingGroups(
        result.withColumn("kept", F.expr("vec_id <=> component_id")), *recalls
    )


def _build_nodes(df: DataFrame) -> DataFrame:
    """Materialize each distinct valid vector with a node ID, copy count, unit vector and sketch."""
    distinct = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )

    def normalize(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            vectors = (row.values.to_numpy() for row in batch["vector"])
            scaled = (values / np.abs(values).max() for values in vectors)
            unit_vectors = [values / np.linalg.norm(values) for values in scaled]
            sketches = [unit.astype(np.float16).tobytes() for unit in unit_vectors]
            normalized = batch.drop_columns("vector").append_column(
                "unit", pa.array(unit_vectors)
            )
            yield normalized.append_column("sketch", pa.array(sketches))

    schema = (
        f"{distinct.drop('vector').schema.toDDL()}, unit array<double>, sketch binary"
    )
    node_columns = {"dimension": size("unit"), "node": monotonically_increasing_id()}
    return materialize(
        map_batches(distinct, normalize, schema).withColumns(node_columns)
    )


def _count_links(nodes: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Materialize each node's component and ``linked``, the total copies of its linked nodes."""
    pairs = graph.links.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    )
    pairs = pairs.distinct()
    for side in "ab":
        vectors = nodes.select("node", "unit", "copies").toDF(
            side, f"{side}_unit", f"{side}_copies"
        )
        pairs = join_skewed(pairs, vectors, side, "inner")
    verified = pairs.filter(
        F.expr(dot_product_sql("a_unit", "b_unit")) >= graph.threshold
    )
    links = materialize(verified.drop("a_unit", "b_unit"))

    edges = links.select("a", "b").union(graph.bridges)
    clusters = _find_dense_clusters(
        edges, graph.lists.filter("saturated").select("node")
    )
    members = clusters.join(nodes.select("node", "copies", "unit"), "node")
    external_links = count_external_links(
        nodes.join(clusters, "node", "left"), graph.threshold
    )
    edges = edges.union(external_links.select("node", "anchor"))
    for side in "ab":
        links = join_skewed(links, clusters.toDF(side, f"{side}_crowd"), side)
    counts = (
        links.filter("a_crowd IS NULL AND b_crowd IS NULL")
        .selectExpr("stack(2, a, b_copies, b, a_copies) AS (node, linked)")
        .union(count_crowd_links(members, graph.threshold))
        .union(external_links.select("node", "linked"))
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )
    enriched = nodes.join(connected_components(edges), "node", "left").join(
        counts, "node", "left"
    )
    enriched = enriched.join(clusters.toDF("node", "crowd"), "node", "left")
    return materialize(
        enriched.selectExpr(
            "node",
            "digest",
            "first_id",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(linked, 0) AS linked",
            "crowd IS NULL AS sparse",
        )
    )


def _find_dense_clusters(edges: DataFrame, saturated: DataFrame) -> DataFrame:
    """Materialize (node, component) for the subgraph of saturated nodes and their incident edges.

    Neighbour lists can overflow only for links of these dense clusters. Sparse regions of a group
    and the paths that connect clusters are excluded, regardless of their size.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    incident_edges = join_skewed(symmetric_edges, saturated.toDF("a"), "a", "inner")
    clusters = connected_components(incident_edges).join(saturated, "node", "full")
    return materialize(
        clusters.selectExpr("node", "coalesce(component, node) AS component")
    )


def _estimate_recall(expected: DataFrame, actual: DataFrame) -> list[tuple[float, int]]:
    """Return (mean recall, sample size) overall and for vectors outside dense clusters."""
    recalls = expected.join(actual, "node").withColumn(
        "share", F.expr("least(linked / expected, 1)")
    )
    exprs = ("share", "if(sparse, share, NULL)")
    audits = recalls.selectExpr(
        *(f"struct(nvl(avg({expr}), 1D), count({expr}))" for expr in exprs)
    )
    return [tuple(audit) for audit in audits.first()]


def _count_links_brute_force(
    nodes: DataFrame, threshold: float, fraction: float
) -> DataFrame:
    """Compare sampled nodes with all nodes to get ``expected``, the ground truth for ``linked``."""

    def count(
        query: pa.RecordBatch, batch: pa.RecordBatch, cosines: np.ndarray
    ) -> pa.RecordBatch:
        not_self = query["node"].to_numpy()[:, None] != batch["node"].to_numpy()
        counts = (not_self & (cosines >= threshold)) @ batch["copies"].to_numpy()
        return pa.record_batch({"node": query["node"], "linked": counts}).filter(
            counts > 0
        )

    is_sampled = pmod(xxhash64("digest"), lit(2**32)) < fraction * 2**32
    sample = nodes.filter(is_sampled).select("node", "dimension", "unit")
    corpus = nodes.select("node", "dimension", "unit", "copies")
    partial_counts = brute_force_search(sample, corpus, count, "node long, linked long")
    return partial_counts.groupBy("node").agg(F.sum("linked").alias("expected"))
