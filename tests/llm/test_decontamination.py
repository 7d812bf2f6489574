"""Tests for the block-max index and benchmark leak detection in synthetic documents."""

import numpy as np
import pytest

from shoplake.llm.characters import hash_words
from shoplake.llm.decontamination import flag_leaks
from shoplake.llm.wand import BlockMaxIndex
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, collect_rows

BENCHMARK_ITEMS = {
    item_id: generate_text(500 + item_id, 20 + 3 * item_id) for item_id in range(20)
} | {
    20: generate_text(520, 700),
    21: "天地玄黄宇宙洪荒日月盈昃辰宿列张",
}


def create_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def collect_leaked_items(flagged_df) -> dict:
    leaks_by_doc = {
        row["doc_id"]: [leak["item_id"] for leak in row["leaks"]]
        for row in collect_rows(flagged_df)
    }
    return {doc_id: item_ids for doc_id, item_ids in leaks_by_doc.items() if item_ids}


@pytest.mark.parametrize("block_items", [1, 3, 8, 100])
@pytest.mark.parametrize("threshold", [1, 40, 90, 10_000])
def test_index_search_matches_exhaustive_scoring(block_items, threshold):
    rng = np.random.default_rng(block_items)
    impacts = rng.integers(1, 30, (60, 45)) * (
        rng.random((60, 45)) < rng.random((60, 1)) / 2
    )
    query_term_mask = rng.random((300, 70)) < 0.25
    terms, items = np.nonzero(impacts)
    index = BlockMaxIndex(terms, items, impacts[terms, items], block_items)

    query_ids, query_terms = np.tile(np.nonzero(query_term_mask), 2)
    batches = index.search(query_ids, index.term_numbers(query_terms), threshold)
    hits = [hit for batch in batches for hit in zip(*batch)]
    scores = query_term_mask[:, :60] @ impacts
    assert sorted(hits) == [
        (*idx, scores[idx]) for idx in zip(*np.nonzero(scores >= threshold))
    ]


def test_word_hashes_ignore_case_and_punctuation():
    hashes, offsets = hash_words(["Straße, ab-ba!", "", "STRASSE ab  ba", "天地x"])
    assert offsets.tolist() == [0, 3, 3, 6, 9]
    assert hashes[:3].tolist() == hashes[3:6].tolist() and len(set(hashes)) == 6


def test_flags_leaks_at_any_position_without_false_positives(spark):
    edited_words = BENCHMARK_ITEMS[9].split()
    edited_words[10] = "changed"
    leak_cases = {
        **{
            offset: (
                f"{generate_text(offset, offset)} {BENCHMARK_ITEMS[4]} {generate_text(offset + 1)}",
                [4],
            )
            for offset in range(680, 712)
        },
        1: (f"{generate_text(1, 50_000)} {BENCHMARK_ITEMS[0]}", [0]),
        2: (BENCHMARK_ITEMS[3].upper().replace(" ", " | "), [3]),
        3: (f"{generate_text(3)} {' '.join(edited_words)}", [9]),
        4: (
            f"{BENCHMARK_ITEMS[7]} {generate_text(4, 900)} {BENCHMARK_ITEMS[20]} {BENCHMARK_ITEMS[7]}",
            [7, 20],
        ),
        5: (f"前言{BENCHMARK_ITEMS[21]}后记", [21]),
    }
    clean_rows = [
        (6, " ".join(sorted(BENCHMARK_ITEMS[12].split()))),
        (7, " ".join(BENCHMARK_ITEMS[15].split()[:8])),
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in leak_cases.items()),
        *clean_rows,
        *make_edge_case_rows(),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    edge_case_items = [(4, BENCHMARK_ITEMS[4]), (30, None), (31, "?!"), (None, "zz y")]
    benchmark_df = create_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), *edge_case_items]
    )

    flagged_df = flag_leaks(docs, benchmark_df)
    assert flagged_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        flagged_df
    )
    assert flagged_df.count() == len(rows) and flagged_df.filter(
        "contaminated"
    ).count() == len(leak_cases)
    expected = {doc_id: item_ids for doc_id, (_, item_ids) in leak_cases.items()}
    assert collect_leaked_items(flagged_df) == expected
    assert (
        collect_leaked_items(flag_leaks(docs, benchmark_df, index_words=900))
        == expected
    )


def test_verifies_question_and_answer_overlap_separately(spark):
    question_words = generate_text(1, 30).split()
    answer = generate_text(2, 10)
    item = ("a", " ".join(question_words), answer)
    benchmark_df = create_literal_df(spark, [item], "id string, q string, a string")
    question_prefix = " ".join(question_words[:21])
    texts = [
        f"{question_prefix} Answer: {answer}",
        " ".join(question_words),
        f"{question_prefix} {generate_text(3, 10)}",
        answer,
    ]
    flagged_df = flag_leaks(
        create_documents_df(spark, enumerate(texts)),
        benchmark_df,
        item_id_column="id",
        question_column="q",
        answer_column="a",
    )
    overlaps = {
        doc_id: [
            (leak["question_overlap"], leak["answer_overlap"]) for leak in row["leaks"]
        ]
        for doc_id, row in collect_by_key(flagged_df, "doc_id").items()
    }
    assert overlaps == {0: [(0.7, 1.0)], 1: [(1.0, 0.0)], 2: [], 3: []}


def test_empty_benchmark_or_corpus_returns_no_leaks(spark):
    assert (
        collect_leaked_items(
            flag_leaks(
                create_documents_df(spark, make_edge_case_rows()),
                create_benchmark_df(spark, []),
            )
        )
        == {}
    )
    assert (
        flag_leaks(
            create_documents_df(spark, []),
            create_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        ).collect()
        == []
    )


def test_flags_majority_overlap_or_long_contiguous_match(spark):
    short_item, medium_item, long_item = (
        generate_text(size, size).split() for size in (30, 59, 700)
    )
    excerpts = [
        medium_item[:35],
        medium_item[-36:],
        short_item[-18:],
        long_item[300:325],
        long_item[300:324],
        medium_item[:12],
    ]
    texts = [
        f"{generate_text(1, 900)} {' '.join(excerpt)} {generate_text(2)}"
        for excerpt in excerpts
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (len(words), " ".join(words))
            for words in (short_item, medium_item, long_item)
        ],
    )
    flagged_df = flag_leaks(create_documents_df(spark, enumerate(texts)), benchmark_df)
    assert collect_leaked_items(flagged_df) == {0: [59], 1: [59], 2: [30], 3: [700]}
