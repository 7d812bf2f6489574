"""Tests for ML models and approximate aggregations, including accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shoplake.clickstream.activity import estimate_active_customers
from shoplake.clickstream.queries import approx_active_customers
from shoplake.definitions import prepend_query_ctes
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import derive_columns
from shoplake.models import queries as models
from shoplake.models.classifier import train_and_score, add_prediction_score
from shoplake.models.clusters import FEATURE_COLUMNS, cluster_buyers
from shoplake.models.demand import forecast_demand
from shoplake.operators.frames import create_literal_df
from shoplake.reports.explorer import approx_feature_quartiles
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_expected_rows,
)


def _auc(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2)


@pytest.mark.parametrize(
    ("model", "table", "least_auc"),
    [
        (models.churn_model, "customer_features", 0.70),
        (models.order_anomaly_model, "order_risk_features", 0.80),
        (models.delivery_delay_model, "delivery_features", 0.65),
    ],
)
def test_classifiers_meet_min_auc_on_test_split(spark, lake, model, table, least_auc):
    scored_pdf = model(spark, lake.root).toPandas()
    label_col, score_col = scored_pdf.columns[-2:]
    assert (
        len(scored_pdf) == lake.count(table)
        and scored_pdf[score_col].between(0, 1).all()
    )
    assert ((scored_pdf["split"] == "unlabelled") == scored_pdf[label_col].isna()).all()
    test_pdf = scored_pdf[scored_pdf["split"] == "test"]
    assert _auc(test_pdf[label_col], test_pdf[score_col]) >= least_auc


@pytest.mark.parametrize(
    ("model", "features"),
    [
        (models.churn_model, "features_customer"),
        (models.order_anomaly_model, "features_order_risk"),
        (models.delivery_delay_model, "features_delivery"),
        (models.demand_forecast_model, "features_product"),
    ],
)
def test_edge_case_rows_get_finite_scores(spark, awkward_shop, model, features):
    scored_df = model(spark, awkward_shop)
    *passthrough_cols, score_col = scored_df.drop("split", "previous_orders").columns
    expected_sql = prepend_query_ctes(
        f"SELECT {', '.join(passthrough_cols)} FROM {features}"
    )
    assert_matches_sql(scored_df.select(passthrough_cols), awkward_shop, expected_sql)
    assert all(0 <= row[score_col] < np.inf for row in scored_df.collect())


def test_saved_model_reproduces_scores(spark, lake, tmp_path):
    model_path = str(tmp_path / "model")
    scored_df = models.churn_model(spark, lake.root, save_to=model_path).drop("split")
    features = lake.read("customer_features")
    rescored_df = add_prediction_score(
        features, PipelineModel.load(model_path), "churn_probability"
    )
    assert_same_rows(rescored_df.select(scored_df.columns), scored_df)


@pytest.fixture
def examples(spark):
    return spark.range(400).selectExpr(
        "id",
        "id % 50 AS x",
        "id % 50 + id % 17 > 35 AS label",
        "if(id < 300, 'train', 'test') AS split",
    )


def test_classifier_fits_on_train_split_only(examples):
    result = train_and_score(examples, "label", ["x"], "score")
    test_pdf = result.rows.where("split = 'test'").toPandas()
    assert result.test_auc == pytest.approx(
        _auc(test_pdf["label"], test_pdf["score"]), abs=1e-3
    )

    altered_df = derive_columns(
        examples, label="label != (id >= 300)", x="if(id < 300, x, -1000 * x)"
    )
    altered_result = train_and_score(altered_df, "label", ["x"], "score")
    assert_same_rows(
        altered_result.rows.where("id < 300"), result.rows.where("id < 300")
    )


def test_single_class_yields_constant_score(examples):
    result = train_and_score(
        derive_columns(examples, label="FALSE"), "label", ["x"], "score"
    )
    assert result.test_auc is None
    assert [row.score for row in result.rows.select("score").distinct().collect()] == [
        0.5
    ]


def test_demand_forecast_beats_mean_baseline_without_leakage(lake):
    products = lake.read("products_clean")
    orders = lake.read("orders_enriched")
    forecast = forecast_demand(products, orders, DEFAULT_AS_OF)
    label_cols = ["product_id", "orders_30d"]
    assert_same_rows(
        forecast.rows.select(*label_cols),
        lake.read("product_features").select(*label_cols),
    )

    pdf = forecast.rows.toPandas()
    baseline_mae = (pdf["orders_30d"] - pdf["previous_orders"].mean()).abs().mean()
    mae = (pdf["orders_30d"] - pdf["predicted_orders"]).abs().mean()
    assert forecast.mean_absolute_error == pytest.approx(mae)
    assert mae <= 0.75 * baseline_mae and (pdf["predicted_orders"] >= 0).all()

    cutoff_forecast = forecast_demand(
        products, orders.where("order_date < '2024-12-01'"), DEFAULT_AS_OF
    )
    assert_same_rows(
        cutoff_forecast.rows.drop("orders_30d"), forecast.rows.drop("orders_30d")
    )


def test_demand_forecast_trains_on_full_history(lake):
    products = lake.read("products_clean")
    orders = lake.read("orders_enriched")
    full_history_mae, recent_history_mae = (
        forecast_demand(products, history_df, DEFAULT_AS_OF).mean_absolute_error
        for history_df in (orders, orders.where("order_date >= '2024-01-01'"))
    )
    assert full_history_mae != pytest.approx(recent_history_mae, rel=1e-4)


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("shoplake.models.clusters._MAX_STRAY_SHARE", -1)
    monkeypatch.setattr("shoplake.models.clusters._MAX_STEPS", 2)
    buyers = spark.range(9).selectExpr(
        "id AS customer_id", "id AS recency_days", "id AS frequency", "id AS monetary"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_buyers(buyers)


def test_buyer_clusters_converge_with_low_inertia(spark, lake):
    pdf = models.customer_rfm_clusters(spark, lake.root).toPandas()
    points = pdf[list(FEATURE_COLUMNS)].to_numpy()
    labels = pdf["cluster_no"].to_numpy() - 1
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1)

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (pdf["distance"] ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, kinds):
    spends = [10.0, 10.5, 11.0, 11.5, 1e6, 12.0]
    buyers = [(f"c{i}", -3, 1, spends[i % kinds]) for i in range(60)]
    schema = "customer_id string, recency_days int, frequency bigint, monetary double"
    pdf = cluster_buyers(create_literal_df(spark, buyers, schema)).toPandas()
    assert sorted(set(pdf["cluster_no"])) == list(range(1, min(kinds, 5) + 1))
    assert (pdf.groupby("m_z")["cluster_no"].nunique() == 1).all() and (
        pdf["r_z"] == 0
    ).all()


def test_approximate_feature_quartiles_on_edge_case_data(spark, awkward_shop):
    rows = get_expected_rows(awkward_shop, "features_order_risk")
    actual = collect_by_key(
        approx_feature_quartiles(spark, awkward_shop), "column_name"
    )
    assert set(actual) == {
        name for name, value in rows[0].items() if type(value) in (int, float)
    }
    for name, quartiles in actual.items():
        values = np.array([row[name] for row in rows])
        rank_tolerance = 0.001 * len(rows) + 1
        assert quartiles["n_values"] == len(rows)
        for quantile, column in {0.25: "q1", 0.5: "median", 0.75: "q3"}.items():
            assert (values < quartiles[column] - 1e-9).sum() <= quantile * len(
                rows
            ) + rank_tolerance
            assert (values <= quartiles[column] + 1e-9).sum() >= quantile * len(
                rows
            ) - rank_tolerance


def test_active_customer_estimates_are_exact_at_low_cardinality(spark, awkward_shop):
    expected = {
        row["event_date"]: row
        for row in get_expected_rows(awkward_shop, "exact_active_customers")
    }
    assert (
        collect_by_key(approx_active_customers(spark, awkward_shop), "event_date")
        == expected
    )


def test_high_cardinality_estimates_are_accurate_and_partition_independent(spark):
    events = spark.range(0, 300_000, 1, 3).selectExpr(
        "string(id) AS event_id",
        "date_add(DATE'2024-01-01', int(id % 3) * 4) AS event_date",
        "string(id) AS customer_id",
        "string(id DIV 6) AS session_id",
    )
    last_day_row = (
        estimate_active_customers(events).where("event_date = '2024-01-09'").first()
    )
    assert last_day_row[1:] == pytest.approx(
        (100_000, 100_000, 200_000, 300_000, 50_000), rel=0.05
    )
    assert_same_rows(
        estimate_active_customers(events.repartition(11)),
        estimate_active_customers(events),
    )
