"""Fit a binary classifier on a table's training split and score all its rows."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoplake.functions.expressions import derive_columns, summarize
from shoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class ClassificationResult:
    """The scored rows, the fitted model and its ROC AUC on the test split.

    ``model`` is None unless the training split contains both classes. ``test_auc`` also requires
    both classes in the test split.
    """

    rows: DataFrame
    model: PipelineModel | None = None
    test_auc: float | None = None


def damped(column: str) -> str:
    """Return SQL for a signed log transform, so that outliers do not dominate a linear model."""
    return f"sign(double({column})) * log1p(abs(double({column})))"


def one_hot_sql(column: str, codes: Iterable[int]) -> list[str]:
    """Return SQL that one-hot encodes a column, so that its codes are not treated as ordinal."""
    return [f"{column} = {code}" for code in codes]


def train_and_score(
    df: DataFrame, label: str, feature_exprs: Sequence[str], score_column: str
) -> ClassificationResult:
    """Fit a regularised logistic regression where ``split`` is 'train', and score every row.

    ``feature_exprs`` are SQL expressions; nulls are treated as 0. They are part of the pipeline, so
    a saved model can score a feature table directly. If no model can be fitted, all rows score 0.5.
    """
    examples = materialize(derive_columns(df, _label=col(label).cast("double")))
    num_classes_by_split = dict(
        summarize(examples, "split", classes="count(DISTINCT _label)").collect()
    )
    if num_classes_by_split.get("train") != 2:
        return ClassificationResult(
            examples.select(*df.columns, lit(0.5).alias(score_column))
        )

    model = _build_pipeline(feature_exprs).fit(examples.filter("split = 'train'"))
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The model of %s had not converged after %d iterations",
            label,
            _MAX_ITERATIONS,
        )
    scored_df = add_prediction_score(examples, model, score_column)
    test_auc = None
    if num_classes_by_split.get("test") == 2:
        evaluator = BinaryClassificationEvaluator(
            labelCol="_label", rawPredictionCol=score_column
        )
        test_auc = evaluator.evaluate(scored_df.filter("split = 'test'"))
    return ClassificationResult(scored_df.drop("_label"), model, test_auc)


def add_prediction_score(
    df: DataFrame, model: PipelineModel, score_column: str
) -> DataFrame:
    """Add the positive-class probability predicted by a model from ``train_and_score``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(score_column))


def _build_pipeline(feature_exprs: Sequence[str]) -> Pipeline:
    features = {
        f"_input_{i}": f"coalesce(double({expr}), 0)"
        for i, expr in enumerate(feature_exprs)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in features.items())
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(
                labelCol="_label", regParam=0.003, maxIter=_MAX_ITERATIONS, tol=1e-4
            ),
        ]
    )
