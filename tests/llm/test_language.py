"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from shoplake.llm.language import train_language_model
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def create_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rows = [
        (lang, generate_text(seed, 60, lang))
        for lang in SYLLABLES
        for seed in range(60)
    ]
    return [*rows, *rows[:5], (None, generate_text(1)), ("xx", None), ("yy", "123")]


@pytest.fixture(scope="module")
def model(spark, examples):
    training_df = add_conflicting_columns(create_labelled_df(spark, examples))
    return train_language_model(training_df, sample_per_language=50)


def test_trains_pairwise_classifiers_only_within_families(model):
    assert model.families == [["de", "en"], ["es", "fr"]]
    assert [weights.shape[1] for weights in model.pair_weights] == [1, 1]


@pytest.mark.parametrize(("words", "accuracy"), [(100, 1.0), (5, 0.97)])
def test_classifies_held_out_texts_accurately(model, words, accuracy):
    texts = [
        (lang, generate_text(seed, words, lang))
        for lang in SYLLABLES
        for seed in range(1000, 1050)
    ]
    assert (
        np.mean([model.predict(text.upper())[0] == lang for lang, text in texts])
        >= accuracy
    )


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            f"{generate_text(1, 300, 'fr')} {generate_text(2, 30_000, 'de')}"
        )[0]
        == "de"
    )


def test_unknown_script_gets_low_score(model):
    assert (
        model.predict("Съешь же ещё этих мягких французских булок да выпей чаю")[1]
        < 0.5
    )
    assert model.predict(generate_text(2000))[1] > 0.9


def test_edge_case_rows_get_valid_predictions(spark, model):
    docs = add_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (1, "12 ㎏ ?")])
    )
    predictions_df = model.identify(docs)
    assert predictions_df.columns == docs.columns
    rows = predictions_df.collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["en"] * 4 + ["und"]
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )
    assert model.identify(docs.limit(0)).collect() == []


def test_training_is_independent_of_row_order(spark, examples, model):
    retrained_model = train_language_model(
        create_labelled_df(spark, examples[::-1]), sample_per_language=50
    )
    assert (retrained_model.family_weights == model.family_weights).all()


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([("xx", "abc")], ("xx", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, rows, answer):
    assert (
        train_language_model(create_labelled_df(spark, rows)).predict("some words")
        == answer
    )
