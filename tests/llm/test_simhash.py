"""Tests for SimHash deduplication, checked against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from shoplake.llm.pivots import build_pivot_fingerprints, find_spanning_edges
from shoplake.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_rows


def compute_reference_simhash(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercase_text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = []
    for seed in range(12):
        words = generate_text(seed, 400).split()
        for step in range(seed):
            words[step * 30] = "edited"
            texts.append(" ".join(words))
    return [
        *enumerate([*texts, texts[0].upper(), "one two", "ONE \x0b two"]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "text",
    ["", "a", "a b c", "a b c d e", "É é\x0cA\x1cB\xa0c d e", generate_text(1, 40_000)],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode(), 4) % 2**64 == compute_reference_simhash(text)


def test_any_two_pivots_differ_in_half_their_bits():
    pivots = build_pivot_fingerprints(32)
    assert (np.bitwise_count(pivots[:, None] ^ pivots) == 32 - 32 * np.eye(32)).all()


def test_groups_match_brute_force(spark, rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = find_components(fingerprints, find_close_pairs(set(fingerprints), 4))
    assert any(len(group) > 2 for group in groups.values())

    def build_expected_row(doc_id, fingerprint):
        member_ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in groups[fingerprint] and i is not None
        ]
        return doc_id, f"{fingerprint:016x}", min(member_ids, default=None)

    actual = find_near_duplicate_groups(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected = [
        build_expected_row(doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = find_components(fingerprints, find_close_pairs(set(fingerprints), 4))
    first_row_by_group = {
        min(groups[fingerprint]): row
        for row, fingerprint in reversed(list(zip(rows, fingerprints)))
    }
    assert deduplicated_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)]
    assert sorted(actual, key=repr) == sorted(first_row_by_group.values(), key=repr)


def test_splitting_oversized_cells_preserves_connected_components(spark):
    rng = random.Random(3)
    dense_cluster = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(500)
    }
    fingerprints = dense_cluster | {rng.getrandbits(63) for _ in range(200)}
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 4, cell_rows=90).collect()
    expected = find_components(fingerprints, find_close_pairs(fingerprints, 4))
    assert find_components(fingerprints, edges) == expected and 1 < max(
        map(len, expected.values())
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
