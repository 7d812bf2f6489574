"""Train a model and score a table. ``source`` is a data lake or a directory of raw feeds.

Each model logs its evaluation metric on held-out rows. If ``save_to`` (a new directory) is given,
the classifier is saved there for ``PipelineModel.load`` and ``classifier.add_prediction_score``.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, to_date, when

from shoplake.features.rfm import compute_rfm_measures
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import ColumnExpr, as_column, derive_columns
from shoplake.models.classifier import (
    ClassificationResult,
    train_and_score,
    damped,
    one_hot_sql,
)
from shoplake.models.clusters import cluster_buyers
from shoplake.models.demand import forecast_demand
from shoplake.operators.frames import get_numeric_columns
from shoplake.plans.tables import open_tables
from shoplake.vocabulary import CARRIERS, WAREHOUSES

log = logging.getLogger(__name__)

# Hold out orders and shipments from this date on, since a deployed model only scores later data.
TEST_FROM = date(2024, 7, 1)


def churn_model(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    save_to: str | None = None,
) -> DataFrame:
    """Predict each customer's churn probability.

    The test split contains customers whose sign-up day of the month is a multiple of 5.
    """
    customers = open_tables(spark, source, as_of).read("customer_features")
    feature_exprs = [*map(damped, get_numeric_columns(customers)), "total_orders = 0"]
    split_df = _add_train_test_split(
        customers, "is_churned", "dayofmonth(signup_date) % 5 = 0"
    )
    result = train_and_score(split_df, "is_churned", feature_exprs, "churn_probability")
    _report_and_save_model("Churn", result, save_to)
    return result.rows.select("customer_id", "split", "is_churned", "churn_probability")


def order_anomaly_model(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    test_from: date = TEST_FROM,
    save_to: str | None = None,
) -> DataFrame:
    """Compute an anomaly score from 0 to 1 for each order and payment."""
    orders = open_tables(spark, source, as_of).read("order_risk_features")
    feature_exprs = [
        *map(damped, get_numeric_columns(orders)),
        "is_weekend",
        "is_failed",
    ]
    split_df = _add_train_test_split(
        orders, "is_anomaly", col("order_date") >= test_from
    )
    result = train_and_score(split_df, "is_anomaly", feature_exprs, "anomaly_score")
    _report_and_save_model("Order anomaly", result, save_to)
    return result.rows.select(
        "order_id", "payment_id", "split", "is_anomaly", "anomaly_score"
    )


def delivery_delay_model(
    spark: SparkSession,
    source: str,
    test_from: date = TEST_FROM,
    save_to: str | None = None,
) -> DataFrame:
    """Predict each shipment's delay probability. delay_days is excluded to avoid target leakage."""
    features, shipments = open_tables(spark, source).many(
        "delivery_features", "shipment_facts"
    )
    feature_exprs = [
        *map(damped, get_numeric_columns(features.drop("is_delayed", "delay_days"))),
        *one_hot_sql("carrier_encoded", range(len(CARRIERS))),
        *one_hot_sql("warehouse_encoded", range(len(WAREHOUSES))),
        *one_hot_sql("ship_month", range(1, 13)),
        *one_hot_sql("ship_dow", range(1, 8)),
    ]
    dated_features = features.join(
        shipments.select("shipment_id", "shipped_at"), "shipment_id"
    )
    split_df = _add_train_test_split(
        dated_features, "is_delayed", to_date("shipped_at") >= test_from
    )
    result = train_and_score(split_df, "is_delayed", feature_exprs, "delay_probability")
    _report_and_save_model("Delivery delay", result, save_to)
    return result.rows.select("shipment_id", "split", "is_delayed", "delay_probability")


def demand_forecast_model(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each product's out-of-sample forecast and actual sales for the last 30 days."""
    input_tables = open_tables(spark, source, as_of).many(
        "products_clean", "order_baskets"
    )
    forecast = forecast_demand(*input_tables, as_of)
    log.info("Demand model: mean absolute error %s", forecast.mean_absolute_error)
    return forecast.rows


def customer_rfm_clusters(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster buyers into five RFM tiers, as an alternative to fixed spend thresholds."""
    return cluster_buyers(
        compute_rfm_measures(open_tables(spark, source, as_of).read("customer_ltv"))
    )


def _add_train_test_split(
    table: DataFrame, label: str, test_condition: ColumnExpr
) -> DataFrame:
    split = when(isnull(label), "unlabelled").when(as_column(test_condition), "test")
    return derive_columns(table, split=split.otherwise("train"))


def _report_and_save_model(
    name: str, result: ClassificationResult, save_to: str | None
) -> None:
    if result.model is None:
        log.warning(
            "%s model: the training rows lack a class, so nothing was learned", name
        )
        return
    log.info(
        "%s model: area under the ROC curve on test rows %s", name, result.test_auc
    )
    if save_to:
        result.model.save(save_to)
