"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from array import array
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm.queries import get_default_tokenizer_path
from shoplake.llm.secret_scan import REDACTED
from shoplake.operators.frames import create_literal_df
from shoplake.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(700, 30)
# Fake credential, used only for testing.
FAKE_AWS_KEY = "AKIA" + "Q7ZP2MXW5RLK3TVB"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_literal_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_handles_target_rows_and_retains_others(spark, folder):
    clean_rows = [
        (n, generate_text(n, 600, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 12)
    ]
    target_rows = [
        (100, "12345 !!!", "en"),
        (101, clean_rows[0][1] + " more", "en"),
        (102, f"{generate_text(102)} {BENCHMARK_ITEM}", "en"),
        (103, f"{generate_text(103)} {FAKE_AWS_KEY}", "en"),
        *((*row, None) for row in make_edge_case_rows()),
    ]
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, text, lang in clean_rows + target_rows
    ]
    docs = add_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))

    expected_doc_ids = [row[0] for row in rows]
    dropped_by_stage = [(100, 9000, 9001, 9002), (101, 9004), (102,), ()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1], dropped_by_stage, strict=True
    ):
        output_df = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_doc_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes
        assert sorted((row.doc_id for row in output_df.collect()), key=repr) == sorted(
            expected_doc_ids, key=repr
        )
        docs = output_df

    redacted_row = docs.filter("doc_id = 103").first()
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{generate_text(103)} {REDACTED}",
        len(redacted_row.text),
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {chunk.doc_id for chunk in chunks} == set(expected_doc_ids)
    expected_token_ids = (
        Tokenizer.from_file(get_default_tokenizer_path()).encode(redacted_row.text).ids
    )
    assert [
        array("I", chunk.ids).tolist() for chunk in chunks if chunk.doc_id == 103
    ] == [[*expected_token_ids, 1]]


def test_run_cleans_up_intermediate_outputs(spark, folder):
    rows = [(n, generate_text(n), "en", None, None) for n in range(20)]
    create_literal_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    chunks = corpus_pipeline.run(spark, folder)
    assert sorted(chunk.doc_id for chunk in chunks.collect()) == list(range(20))
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1
    # The library archive must remain available to executors that start later.
    assert list(checkpoint_dir.glob("*/*.zip"))


def test_empty_corpus_returns_no_rows(spark, folder):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()
