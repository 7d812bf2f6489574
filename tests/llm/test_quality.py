"""Tests for the quality model on held-out synthetic text, and its components against reference formulas."""

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import quality
from shoplake.llm.quality import FourierMap, fit_isotonic, train_quality_model
from shoplake.llm.statistics import compute_text_statistics, add_text_statistics
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def sample(seeds: range) -> list[tuple[str, int]]:
    def generate_example(seed: int) -> tuple[str, int]:
        text = generate_text(seed, 40 + seed % 200)
        low_quality_texts = [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            f"{text[:6]} " * 60,
        ]
        return (low_quality_texts[seed % 9], 0) if seed % 9 < 3 else (text, 1)

    return [generate_example(seed) for seed in seeds]


def create_statistics_df(spark, rows):
    labelled_df = create_literal_df(spark, rows, "text string, quality int")
    return add_text_statistics(add_conflicting_columns(labelled_df))


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    return [
        *sample(range(400)),
        *sample(range(5)),
        (None, 0),
        (generate_text(1), None),
        (generate_text(2), 7),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_quality_model(create_statistics_df(spark, training))


def test_computes_statistics_for_short_text():
    stats = compute_text_statistics("Ab ab ab.\n\nAb ab ab.\n$$ 12")
    assert (stats["distinct_words"], stats["top_word"]) == (5 / 8, 2 / 8)
    assert (stats["distinct_lines"], stats["ended_lines"]) == (2 / 3, 2 / 3)
    assert stats["upper_case"] == stats["symbols"] == stats["digits"] == 2 / 26


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 5))
    features = FourierMap.draw(np.zeros(5), np.full(5, 2.0), 20_000, 1)(
        pa.array(list(points))
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_violators():
    knots, probabilities = fit_isotonic([(3, 1, 0), (1, 2, 0), (2, 3, 2), (4, 2, 2)])
    assert (knots.tolist(), probabilities.tolist()) == ([1, 2.25, 4], [0, 0.5, 1])


def test_classifies_held_out_documents_accurately(spark, model):
    rows = model.score(create_statistics_df(spark, sample(range(1000, 1200)))).collect()
    assert np.mean([(row.score >= 0.3) == row.quality for row in rows]) >= 0.99


def test_scores_are_calibrated_under_noisy_labels(spark):
    rng = np.random.default_rng(0)
    noisy_rows = [
        (text, int(label and rng.random() < 0.7)) for text, label in sample(range(1500))
    ]
    model = train_quality_model(create_statistics_df(spark, noisy_rows))
    scored_df = model.score(create_statistics_df(spark, sample(range(2000, 2300))))
    mean_scores = dict(scored_df.groupBy("quality").avg("score").collect())
    assert mean_scores[0] < 0.05 and mean_scores[1] == pytest.approx(0.7, abs=0.05)


def test_training_is_independent_of_partition_count(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 60)
    monkeypatch.setattr(quality, "_SUMS_PER_TASK", 2)
    retrained_model = train_quality_model(create_statistics_df(spark, training))
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-6)


def test_edge_case_rows_get_valid_scores(spark, model):
    scored_df = model.score(
        add_text_statistics(create_documents_df(spark, make_edge_case_rows()))
    )
    scores = [row.score for row in scored_df.collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[4] == pytest.approx(
        scores[5]
    )
    assert model.score(create_statistics_df(spark, [])).collect() == []


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([("only good", 1)], 1.0)])
def test_trains_with_zero_or_one_class(spark, rows, score):
    model = train_quality_model(create_statistics_df(spark, rows))
    assert (
        model.score(create_statistics_df(spark, [("any text", None)])).first().score
        == score
    )
