"""Forecast each product's demand in the next window from its sales in earlier windows."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    when,
)

from shoplake.functions.dates import days_since
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.gold.tables import explode_sold_items
from shoplake.operators.joins import filter_by_keys
from shoplake.sources.scratch import materialize

# A 30-day lookback includes both endpoints.
WINDOW_DAYS = 31

# Each feature is the mean demand over one group of lags, where lag 1 is the previous window.
_LAG_GROUPS = ((1,), (2, 3), (4, 5, 6))


@dataclass(frozen=True)
class Forecast:
    """Predicted and actual sales, with the mean absolute error (None if there are no products)."""

    rows: DataFrame
    mean_absolute_error: float | None


def forecast_demand(products: DataFrame, orders: DataFrame, as_of: date) -> Forecast:
    """Forecast the units sold in the window that starts 30 days before the as-of date.

    A linear model is trained on the lag features of every earlier window with sales. Sales in the
    forecast window are used only for evaluation. Without training data, the forecast is 0.
    """
    product_ids = materialize(products.select("product_id"))
    sales = materialize(
        _aggregate_sales_by_window(
            product_ids, orders, as_of - timedelta(WINDOW_DAYS - 1)
        )
    )
    windows = _add_lag_features(
        derive_columns(sales.select("window_no").distinct(), units="1L"), "held"
    )
    windows = materialize(windows.filter("window_no = 0 OR held > 0 AND held_0 > 0"))
    examples = _add_lag_features(sales, "units", "product_id").join(
        windows, "window_no"
    )
    examples = materialize(
        examples.select(
            "product_id", "window_no", "units", "units_0", _build_features()
        )
    )

    is_historical = "window_no > 0"
    model = _fit_regression(
        examples.filter(is_historical),
        product_ids.count() * windows.filter(is_historical).count(),
    )
    current_df = product_ids.join(
        examples.filter("window_no = 0"), "product_id", "left"
    ).fillna(0)
    current_df = derive_columns(
        current_df, features=array_to_vector(coalesce("inputs", _build_zero_features()))
    )
    predictions = (
        model.transform(current_df)
        if model
        else derive_columns(current_df, prediction="0D")
    )
    forecast_df = predictions.selectExpr(
        "product_id",
        "units AS orders_30d",
        "units_0 AS previous_orders",
        "greatest(prediction, 0D) AS predicted_orders",
    )
    mae = (
        summarize(forecast_df, error="avg(abs(predicted_orders - orders_30d))")
        .first()
        .error
    )
    return Forecast(forecast_df, mae)


def _aggregate_sales_by_window(
    product_ids: DataFrame, orders: DataFrame, forecast_start: date
) -> DataFrame:
    """Count units per product and window with sales. The forecast window is 0, the previous one 1."""
    windows_back = ceil(days_since("order_date", forecast_start) / WINDOW_DAYS)
    dated_orders = orders.filter("order_date IS NOT NULL")
    items = explode_sold_items(
        derive_columns(dated_orders, window_no=greatest(windows_back, lit(0)))
    )
    sales = summarize(items, "product_id", "window_no", units="count(*)")
    return filter_by_keys(sales, product_ids, "product_id")


def _add_lag_features(sales: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Sum each window's own units as ``<prefix>`` and those of its lag groups as ``<prefix>_<i>``."""
    lag_expr = f"explode(sequence(0, least(window_no, {max(_LAG_GROUPS[-1])}))) AS back"
    lags_by_column = {
        prefix: (0,),
        **{f"{prefix}_{i}": lags for i, lags in enumerate(_LAG_GROUPS)},
    }
    sums = {
        column: F.sum(when(col("back").isin(*lags), col("units")).otherwise(0))
        for column, lags in lags_by_column.items()
    }
    shifted_df = derive_columns(
        sales.selectExpr("*", lag_expr), window_no="window_no - back"
    )
    return summarize(shifted_df, *keys, "window_no", **sums)


def _build_features() -> Column:
    """Average each lag group over its windows with any sales, falling back to a more recent group."""
    means = [try_divide(f"units_{i}", f"held_{i}") for i in range(len(_LAG_GROUPS))]
    imputed_means = (coalesce(*means[i::-1], lit(0.0)) for i in range(len(means)))
    return array(*imputed_means).alias("inputs")


def _build_zero_features() -> Column:
    return lit([0.0] * len(_LAG_GROUPS))


def _fit_regression(
    examples: DataFrame, num_product_windows: int
) -> LinearRegressionModel | None:
    if not num_product_windows:
        return None
    # The variance of counts grows with their size. Weighting by the inverse of a product's sales
    # volume keeps a single best seller from dominating the fit.
    weighted_df = examples.selectExpr(
        "double(units) AS label", "inputs", "1 / (1 + array_max(inputs))"
    )
    # Examples with no sales are identical, so represent them as one row weighted by their count.
    zero_sales_row = (
        lit(0.0),
        _build_zero_features(),
        lit(float(num_product_windows - examples.count())),
    )
    train_df = weighted_df.union(examples.sparkSession.range(1).select(*zero_sales_row))
    train_df = train_df.toDF("label", "inputs", "weight")
    train_df = derive_columns(train_df, features=array_to_vector("inputs"))
    return LinearRegression(weightCol="weight", regParam=0.001, solver="normal").fit(
        train_df
    )
