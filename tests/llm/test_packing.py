"""Tests for sequence packing, checked against brute-force subset sums and the reference tokenizer."""

import math
import os
import random
from array import array
from collections import Counter
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from shoplake.llm.packing import pack_minimum_slack_bins, pack_documents
from shoplake.llm.queries import TOKENIZER_NAME, get_default_tokenizer_path
from shoplake.llm.tokens import tokenize_documents
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

EDGE_CASE_TEXT = (
    "It's ÉCOLE é ́x ΟΔΟΣ İß 12,5\xa0€\x1c天地🙂 <|endoftext|>a 'll\r\n\x0b end"
)


@pytest.mark.parametrize("seed", range(30))
def test_each_bin_minimizes_slack_given_longest_remaining_chunk(seed):
    rng = random.Random(seed)
    remaining = sorted(rng.randint(1, rng.choice([12, 25, 40])) for _ in range(12))
    for pattern, bin_count in pack_minimum_slack_bins(Counter(remaining), 40):
        for _ in range(bin_count):
            subsets = (
                subset
                for n in range(len(remaining))
                for subset in combinations(remaining[:-1], n)
            )
            totals = (remaining[-1] + sum(subset) for subset in subsets)
            assert sum(pattern.elements()) == max(
                total for total in totals if total <= 40
            )
            for length in pattern.elements():
                remaining.remove(length)
    assert not remaining


def test_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(
            bin_count
            for _, bin_count in pack_minimum_slack_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)
        )
        == 2
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    plan = list(
        pack_minimum_slack_bins(
            {length: 10**9 // length for length in range(1, 257)}, 256
        )
    )
    assert len(plan) < 4 * 256


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    chunk = tokenize_documents(
        create_documents_df(spark, [(1, EDGE_CASE_TEXT)]), path, 4096, 7
    ).first()
    expected = (
        Tokenizer.from_file(path).encode(EDGE_CASE_TEXT, add_special_tokens=False).ids
    )
    assert array("I", chunk.ids).tolist() == [*expected, 7]


def test_sequences_contain_every_token_once_without_gaps(spark):
    boundary_rows = [(100, "a " * 255), (101, "a " * 256)]
    rows = [
        *((n, generate_text(n, n)) for n in range(90)),
        *boundary_rows,
        *make_edge_case_rows(),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    packing = pack_documents(docs, get_default_tokenizer_path(), 256)

    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = array(
            "I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
        for chunk, start in enumerate(range(0, len(token_ids), 256)):
            chunk_tokens = token_ids[start : start + 256]
            expected[
                doc_id, chunk, start, len(chunk_tokens), chunk_tokens.tobytes()
            ] += 1
    chunks = packing.placed().collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected

    sequences = {
        row["sequence_id"]: row["ids"] for row in collect_rows(packing.sequences())
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) == math.ceil(sum(chunk.length for chunk in chunks) / 256)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(create_documents_df(spark, []), get_default_tokenizer_path())
        .sequences()
        .isEmpty()
    )
