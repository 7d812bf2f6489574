"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so the model is
linear and can be fit on all labelled rows from Gram matrices aggregated per partition. Keeping one
matrix per fold allows penalty selection and out-of-fold scoring without another training pass.
Isotonic regression on the out-of-fold scores calibrates ridge scores into probabilities.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from shoplake.llm.batches import BatchIterator, map_batches, distribute_package
from shoplake.llm.statistics import compute_text_statistics
from shoplake.sources.scratch import materialize

_NUM_STATISTICS = len(compute_text_statistics(""))
_NUM_FOLDS = 4
_RIDGE_PENALTIES = np.geomspace(0.001, 10, 9)
_ROWS_PER_TASK = 50_000
_SUMS_PER_TASK = 32
# Ridge scores are clipped to this range and rounded to this step to bin them for calibration.
_SCORE_RANGE, _SCORE_STEP = (-1.0, 2.0), 0.005


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, features: int, seed: int
    ) -> "FourierMap":
        """Sample frequencies for a kernel with the given bandwidth in each dimension."""
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(centre), features // 2)
        )
        return cls(centre, normal_samples / bandwidths[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (points - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with an isotonic calibration curve mapping ``knots`` to ``chances``."""

    fourier: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1, on ``add_text_statistics`` output.

        Each row's score depends only on its full text, so identical texts get the same score. Null
        text is scored as empty text.
        """

        @arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            ridge_scores = self.fourier(statistics) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.chances))

        distribute_package(stats_df.sparkSession)
        return stats_df.withColumn("score", predict_probability("statistics"))


def train_quality_model(
    labelled_df: DataFrame,
    label_column: str = "quality",
    *,
    features: int = 256,
    kernel_width: float = 3.0,
    seed: int = 42,
) -> QualityModel:
    """Train on all rows with ``statistics`` from ``add_text_statistics`` and a label of 0 or 1.

    ``kernel_width`` is in standard deviations of each statistic. Rows with a null or any other
    label are skipped. Duplicate rows all count and are assigned to the same fold. With no labelled
    rows the model predicts 0.5, and with a single class it predicts that class.
    """
    train_df = labelled_df.select(
        "statistics",
        col(label_column).cast("double").alias("label"),
        pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold"),
    )
    train_df = materialize(
        train_df.filter("label IN (0, 1) AND statistics IS NOT NULL")
    )
    stat_columns = [col("statistics")[i] for i in range(_NUM_STATISTICS)]
    row_count, means, stddevs = train_df.select(
        count("*"),
        array(*map(avg, stat_columns)),
        array(*map(stddev_pop, stat_columns)),
    ).first()
    # Floor the standard deviation so a ratio with near-zero variance cannot dominate distances.
    bandwidths = kernel_width * np.array([max(stddev or 0, 0.01) for stddev in stddevs])
    feature_map = FourierMap.draw(
        np.array([mean or 0 for mean in means]), bandwidths, features, seed
    )
    if not row_count:
        return QualityModel(
            feature_map, np.zeros(feature_map.size), np.zeros(1), np.full(1, 0.5)
        )

    fold_grams = _compute_normal_equations(
        train_df, feature_map, math.ceil(row_count / _ROWS_PER_TASK)
    )
    total_gram = fold_grams.sum(axis=0)

    def fit_fold_weights(penalty: float) -> np.ndarray:
        return np.array(
            [_solve_ridge(total_gram - fold_gram, penalty) for fold_gram in fold_grams]
        )

    best_penalty = min(
        _RIDGE_PENALTIES,
        key=lambda penalty: sum(
            map(_squared_error, fold_grams, fit_fold_weights(penalty))
        ),
    )
    knots, probabilities = fit_isotonic(
        _count_labels_by_score(train_df, feature_map, fit_fold_weights(best_penalty))
    )
    return QualityModel(
        feature_map, _solve_ridge(total_gram, best_penalty), knots, probabilities
    )


def fit_isotonic(
    counts: Iterable[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in (score, rows, positives); return mean scores and positive rates."""
    pools: list[np.ndarray] = []
    for score, num_rows, num_positives in sorted(counts):
        pool = np.array([score * num_rows, num_rows, num_positives])
        while pools and pools[-1][2] * pool[1] > pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, num_rows, num_positives = np.transpose(pools)
    return score_sums / num_rows, num_positives / num_rows


def _compute_normal_equations(
    rows: DataFrame, feature_map: FourierMap, num_partitions: int
) -> np.ndarray:
    """Tree-aggregate each fold's Gram matrix of the features with the label appended."""
    shape = (_NUM_FOLDS, feature_map.size + 1, feature_map.size + 1)

    def compute_partial_sums(batches: BatchIterator) -> BatchIterator:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_matrix = design_matrix[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_matrix.T @ fold_matrix
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(batches: BatchIterator) -> BatchIterator:
        partial_sums = (
            np.frombuffer(serialized.as_buffer())
            for batch in batches
            for serialized in batch["sums"]
        )
        yield pa.record_batch(
            {"sums": [sum(partial_sums, np.zeros(shape).ravel()).tobytes()]}
        )

    partial_df = map_batches(
        rows.repartition(num_partitions), compute_partial_sums, "sums binary"
    )
    while num_partitions > _SUMS_PER_TASK:
        num_partitions = math.ceil(num_partitions / _SUMS_PER_TASK)
        partial_df = map_batches(
            partial_df.repartition(num_partitions), merge_partial_sums, "sums binary"
        )
    return sum(np.frombuffer(row.sums) for row in partial_df.collect()).reshape(shape)


def _solve_ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    gram, moments = sums[:-1, :-1], sums[:-1, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def _squared_error(sums: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1)
    return augmented_weights @ sums @ augmented_weights


def _count_labels_by_score(
    rows: DataFrame, feature_map: FourierMap, fold_weights: np.ndarray
) -> list[tuple]:
    """Count the rows and positive labels in each out-of-fold score bin."""

    def predict(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            weights = fold_weights[batch["fold"].to_numpy()]
            ridge_scores = np.clip(
                (feature_map(batch["statistics"]) * weights).sum(axis=1), *_SCORE_RANGE
            )
            binned_scores = np.round(ridge_scores / _SCORE_STEP) * _SCORE_STEP
            yield pa.record_batch({"score": binned_scores, "label": batch["label"]})

    scored_df = map_batches(rows, predict, "score double, label double")
    return scored_df.groupBy("score").agg(count("*"), F.sum("label")).collect()
