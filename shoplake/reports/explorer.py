"""Data profiling and distribution reports. ``source`` is a lake or a directory of raw feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from shoplake.functions.categories import label_by_condition
from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators import profiles
from shoplake.operators.distributions import (
    unpivot_to_series,
    compute_histogram,
    select_by_series,
)
from shoplake.operators.frames import create_literal_df, union_all
from shoplake.plans.tables import Tables, open_tables
from shoplake.reports.customers import churn_label
from shoplake.sources.lake import LAYER_TABLES
from shoplake.sources.scratch import materialize

# Measures per feature table, as (measure name, value column, optional group-by column).
_LABEL_MEASURES = {
    "buyer_features": [
        ("churn", "is_churned", None),
        ("churn_by_segment", "is_churned", "segment"),
    ],
    "order_risk_features": [("anomaly", "is_anomaly", None)],
    "product_features": [("demand_by_category", "orders_30d", "category")],
    "delivery_features": [
        ("delay", "is_delayed", None),
        ("on_time_by_carrier", "carrier_ontime_rate", "carrier_encoded"),
    ],
}


def profile_nulls(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the data type and null rate of every column in the gold tables."""
    return profiles.null_profile(_read_layer(open_tables(spark, source, as_of), "gold"))


def profile_feature_nulls(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the data type and null rate of every column in the feature tables."""
    return profiles.null_profile(
        _read_layer(open_tables(spark, source, as_of), "features")
    )


def profile_numeric_features(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, bins: int = 40
) -> DataFrame:
    """Compute the min, max, exact quartiles and histogram of every numeric feature."""
    return profiles.profile_numeric_columns(
        _read_layer(open_tables(spark, source, as_of), "features"), bins
    )


def approx_feature_quartiles(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute fast approximate quartiles for ``order_risk_features``, the largest feature table."""
    risk_features = open_tables(spark, source, as_of).read("order_risk_features")
    return profiles.approximate_quartiles(risk_features)


def feature_label_overview(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report class balance, churn by segment, demand by category and on-time rate by carrier code."""
    tables = open_tables(spark, source, as_of)
    measure_dfs, ungrouped_measures = [], []
    for table, measures in _LABEL_MEASURES.items():
        measure_structs = []
        for measure, value_column, group_by in measures:
            member = col(group_by).cast("string") if group_by else lit("all")
            fields = to_aliased_columns(
                measure=lit(measure),
                member=member,
                value=f"double({value_column})",
                n="1",
            )
            measure_structs.append(struct(*fields))
        measure_dfs.append(tables.read(table).select(inline(array(*measure_structs))))
        ungrouped_measures += [
            (measure, "all") for measure, _, group_by in measures if group_by is None
        ]

    # Placeholder rows keep a label in the output when its table is empty, without affecting the
    # aggregates.
    placeholders = create_literal_df(
        spark, ungrouped_measures, "measure string, member string"
    )
    return summarize(
        union_all([*measure_dfs, placeholders]).filter("member IS NOT NULL"),
        "measure",
        "member",
        n_rows="count(n)",
        value_sum="coalesce(sum(value), 0)",
        value_mean="avg(value)",
    )


def feature_histograms_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of customer spend by churn label and order amount by anomaly label."""
    customers, orders = open_tables(spark, source).many(
        "buyer_features", "order_risk_features"
    )
    customers = derive_columns(customers, label=churn_label())
    orders = derive_columns(
        orders, label=label_by_condition("is_anomaly", "Anomaly", "Normal")
    )
    series_dfs = [
        unpivot_to_series(customers, ["total_spend"], keep=["label"]),
        unpivot_to_series(orders, ["total_amount"], first=1, keep=["label"]),
    ]
    bins = {"total_spend": 40, "total_amount": 60}
    return _compute_histograms(union_all(series_dfs), bins, "label").filter(
        "label IS NOT NULL"
    )


def feature_histograms_clipped(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute histograms of days of supply, payment lag, amount z-score and delay days.

    Long tails are clipped for every feature except the z-score.
    """
    risk_features, products, shipments = open_tables(spark, source, as_of).many(
        "order_risk_features", "product_features", "shipment_facts"
    )
    clipped_lag = "greatest(0, least(payment_lag_minutes, 500))"
    series_dfs = [
        unpivot_to_series(products, ["least(days_of_supply, 200)"]),
        unpivot_to_series(risk_features, [clipped_lag, "amount_z_score"], first=1),
        unpivot_to_series(
            shipments.filter("delay_days > 0"), ["least(delay_days, 30)"], first=3
        ),
    ]
    bins = {
        "days_of_supply": 40,
        "payment_lag_minutes": 50,
        "amount_z_score": 60,
        "delay_days": 30,
    }
    return _compute_histograms(union_all(series_dfs), bins)


def _compute_histograms(
    series_df: DataFrame, bins: Mapping[str, int], *split_by: str
) -> DataFrame:
    """Compute a histogram per series. ``bins`` maps names to the number of bins, in series order."""
    counts = compute_histogram(
        materialize(series_df), select_by_series(list(bins.values())), split_by
    )
    feature = select_by_series(list(bins)).alias("feature")
    return counts.select(feature, *split_by, "bin_no", "bin_low", "bin_high", "n_rows")


def _read_layer(tables: Tables, layer: str) -> dict[str, DataFrame]:
    return {name: tables.read(name) for name in LAYER_TABLES[layer]}
