"""Tests for embedding deduplication, checked against brute-force pairwise comparison."""

import math
from dataclasses import replace

import numpy as np
import pytest

from shoplake.llm.crowds import count_crowd_links, count_external_links
from shoplake.llm.embedding_dedup import group_embeddings
from shoplake.llm.nn_descent import NNDescentConfig
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import add_conflicting_columns

# Small windows make the initial neighbour lists miss many links, so NN-Descent has to find them.
NARROW_SEARCH_PARAMS = NNDescentConfig(
    neighbours=6, max_neighbours=12, projections=2, window=12
)


def create_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def generate_cluster(rng, size: int, noise: float) -> np.ndarray:
    return rng.normal(size=16) + noise * rng.normal(size=(size, 16))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(5)
    small_clusters = [generate_cluster(rng, size, 0.22) for size in (2, 3, 5, 9) * 8]
    dense_clusters = [
        generate_cluster(rng, 150, 0.05),
        generate_cluster(rng, 60, 0.25),
        generate_cluster(rng, 100, 0),
    ]
    return rng.permutation(
        np.vstack([rng.normal(size=(300, 16)), *small_clusters, *dense_clusters])
    )


def assert_matches_brute_force(spark, vectors: np.ndarray) -> None:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    reachable = adjacency
    while (
        (next_reachable := reachable.astype(float) @ reachable > 0) != reachable
    ).any():
        reachable = next_reachable
    groups = group_embeddings(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        settings=NARROW_SEARCH_PARAMS,
        min_recall=1.0,
    )
    assert groups.recall == 1
    assert sorted(map(tuple, groups.rows.collect())) == [
        (n, adjacency[n].sum() - 1, group_id, group_id == n)
        for n, group_id in enumerate(reachable.argmax(axis=1))
    ]


def test_links_and_groups_match_brute_force(spark, settings, vectors):
    # Use small Arrow batches so that a node's candidates and a hub's neighbours span several batches.
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "48"})
    assert_matches_brute_force(spark, vectors)


def test_tiled_comparison_skips_chain_between_dense_clusters(spark, monkeypatch):
    rng = np.random.default_rng(3)
    chain = [np.eye(16)[0]]
    for step in rng.normal(size=(150, 16)):
        orthogonal = step - (step @ chain[-1]) * chain[-1]
        chain.append(0.96 * chain[-1] + 0.28 * orthogonal / np.linalg.norm(orthogonal))
    dense_clusters = [
        endpoint + 0.01 * rng.normal(size=(40, 16))
        for endpoint in (chain[0], chain[-1])
    ]
    component_sizes = []

    def count_links_spy(members, threshold):
        component_sizes[:] = [
            row["count"] for row in members.groupBy("component").count().collect()
        ]
        return count_crowd_links(members, threshold)

    monkeypatch.setattr(
        "shoplake.llm.embedding_dedup.count_crowd_links", count_links_spy
    )
    assert_matches_brute_force(spark, np.vstack([chain, *dense_clusters]))
    assert len(component_sizes) == 2 and max(component_sizes) < 60


def test_audit_measures_recall_without_descent(spark, vectors):
    unique_vectors = np.unique(vectors, axis=0)
    embeddings_df = create_embeddings_df(spark, enumerate(unique_vectors.tolist()))
    no_descent_config = replace(NARROW_SEARCH_PARAMS, max_rounds=0)
    with pytest.warns(UserWarning, match="found only"):
        groups = group_embeddings(
            embeddings_df, settings=no_descent_config, max_attempts=1
        )
    found_counts = np.array(
        [row.n_links for row in groups.rows.orderBy("vec_id").collect()]
    )
    true_counts = (
        normalize_vectors(unique_vectors) @ normalize_vectors(unique_vectors).T >= 0.9
    ).sum(axis=1) - 1
    assert (found_counts <= true_counts).all()
    assert groups.recall == pytest.approx(
        (found_counts[true_counts > 0] / true_counts[true_counts > 0]).mean()
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e200, 0.0]),
        (21, make_unit_vector(0.9000001, 1)),
        (22, make_unit_vector(0.8999999, -1)),
        (23, [1.0, 0.0, 0.0]),
        *[(24, [-1.0, 0.0])] * 2,
        (None, [-2.0, 0.0]),
    ]
    actual = group_embeddings(
        add_conflicting_columns(create_embeddings_df(spark, rows))
    ).rows.collect()
    expected = [
        *((n, 0, n, True) for n in (*range(12), 22, 23)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(24, 2, 24, True)] * 2,
        (None, 2, 24, False),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_intra_cluster_link_counts_are_exact_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(200, 16)) * rng.uniform(0, 0.5, (200, 1))
    cluster = normalize_vectors(4 * np.eye(16)[0] + noise)
    copies = rng.integers(1, 4, 200)
    rows = [
        (0, n, int(copies[n]), unit_vector)
        for n, unit_vector in enumerate(cluster.tolist())
    ]
    schema = "component long, node long, copies long, unit array<double>"
    members = create_literal_df(spark, rows, schema)
    link_counts = (
        count_crowd_links(members, 0.9, block_rows=30).groupBy("node").sum("linked")
    )
    assert dict(link_counts.collect()) == dict(
        enumerate((cluster @ cluster.T >= 0.9) @ copies - copies)
    )


def test_empty_input_returns_no_rows(spark):
    groups = group_embeddings(create_embeddings_df(spark, []))
    assert groups.rows.isEmpty() and groups.recall == 1


def generate_pairs_with_similarity(rng, count: int, cosine: float) -> np.ndarray:
    anchors = normalize_vectors(rng.normal(size=(count, 64)))
    orthogonal = rng.normal(size=(count, 64))
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return np.vstack(
        [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
    )


def test_projection_count_and_audit_size_scale_with_input(spark):
    embeddings_df = create_embeddings_df(
        spark,
        enumerate(
            generate_pairs_with_similarity(
                np.random.default_rng(7), 2_000, 0.901
            ).tolist()
        ),
    )
    no_descent_config = NNDescentConfig(window=16, max_rounds=0)
    groups = group_embeddings(
        embeddings_df, settings=no_descent_config, audit_size=1, max_attempts=1
    )
    assert groups.rows.filter("n_links = 1").count() >= 3_980
    assert groups.sparse_recall >= 0.98


def test_recall_is_none_when_audit_finds_no_links(spark):
    embeddings_df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(8).normal(size=(200, 64)).tolist())
    )
    with pytest.warns(UserWarning, match="too few links"):
        groups = group_embeddings(
            embeddings_df, settings=NNDescentConfig(max_rounds=0), audit_size=20
        )
    assert groups.recall is None and groups.sparse_recall is None


def test_merges_tight_clusters_linked_near_threshold(spark):
    # Clusters of 60 saturate the largest neighbour lists. Clusters of 8 fill only the initial lists.
    rng, clusters = np.random.default_rng(9), []
    for size, cosine in ((60, 0.901), (60, 0.89998), (8, 0.89998)):
        clusters += [
            centroid + 2e-5 * rng.normal(size=(size, 64))
            for centroid in generate_pairs_with_similarity(rng, 1, cosine)
        ]
    assert_matches_brute_force(spark, np.vstack(clusters))


def test_external_link_counts_are_exact_with_small_tiles(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(generate_cluster(rng, 150, 0.3))
    copies = rng.integers(1, 4, 150)
    rows = [
        (n % 3 or None, n, 16, int(copies[n]), unit_vector)
        for n, unit_vector in enumerate(unit_vectors.tolist())
    ]
    schema = "component long, node long, dimension int, copies long, unit array<double>"
    external_links_df = count_external_links(
        create_literal_df(spark, rows, schema), 0.9, block_rows=20
    )
    cluster_ids = np.arange(150) % 3
    expected = (
        (unit_vectors @ unit_vectors.T >= 0.9) & (cluster_ids[:, None] != cluster_ids)
    ) @ copies
    link_counts = dict(external_links_df.groupBy("node").sum("linked").collect())
    assert link_counts and link_counts == {
        n: count for n, count in enumerate(expected) if count
    }
