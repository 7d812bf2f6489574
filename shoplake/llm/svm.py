"""Train many small linear support vector machines in parallel, one task per model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.batches import distribute_package

SparseVector = tuple[np.ndarray, np.ndarray]

_CALIBRATION_STRIDE = 5
_PLATT_SLOPE_GRID = np.geomspace(0.25, 64, 49)
_TOLERANCE, _MAX_EPOCHS = 0.05, 200


def train_svms(
    examples: DataFrame, num_models: int, num_features: int, cost: float
) -> np.ndarray:
    """Return weights with one column per model, calibrated so margins are the log-odds of label +1.

    ``examples`` has the columns machine (zero-based model id), sign (the label, +1 or -1), indices
    and values (the sparse vector), and the sort keys rank and lot. Every fifth rank is held out for
    Platt scaling (Platt, 1999). All examples for a model are loaded into memory at once, so the
    caller must limit their number.
    """

    def train_model(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("rank", "ascending"), ("lot", "ascending"), ("sign", "ascending")]
        )
        vectors = [
            (indices.values.to_numpy(), values.values.to_numpy())
            for indices, values in zip(rows["indices"], rows["values"], strict=True)
        ]
        labels = rows["sign"].to_numpy()
        holdout_mask = rows["rank"].to_numpy() % _CALIBRATION_STRIDE == 0
        weights = _run_coordinate_descent(
            vectors, labels, np.flatnonzero(~holdout_mask), num_features, cost
        )
        margins = labels * np.array(
            [weights[indices] @ values for indices, values in vectors]
        )
        weights *= _fit_platt_slope(
            margins[holdout_mask] if holdout_mask.any() else margins
        )
        return pa.table({"machine": rows["machine"][:1], "weights": [weights]})

    distribute_package(examples.sparkSession)
    weights_df = examples.groupBy("machine").applyInArrow(
        train_model, "machine int, weights array<float>"
    )
    weight_matrix = np.zeros((num_features, num_models), dtype=np.float32)
    for model_id, weights in zip(*weights_df.toArrow().columns, strict=True):
        weight_matrix[:, model_id.as_py()] = weights.values.to_numpy()
    return weight_matrix


def _run_coordinate_descent(
    vectors: list[SparseVector],
    labels: np.ndarray,
    train_indices: np.ndarray,
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Fit weights by dual coordinate descent on the squared hinge loss (Hsieh et al., ICML 2008).

    There is no intercept, so a vector unlike any training example lies near the decision boundary.
    """
    weights = np.zeros(num_features, dtype=np.float32)
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * cost)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for row in rng.permutation(train_indices):
            indices, values = vectors[row]
            gradient = (
                labels[row] * (weights[indices] @ values) - 1 + ridge * duals[row]
            )
            if step := max(-gradient / (values @ values + ridge), -duals[row]):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights


def _fit_platt_slope(margins: np.ndarray) -> float:
    target = (len(margins) + 1) / (len(margins) + 2)
    logits = np.outer(_PLATT_SLOPE_GRID, margins)
    loss = np.logaddexp(0, logits) - target * logits
    return _PLATT_SLOPE_GRID[loss.sum(axis=1).argmin()]
