"""Recency, frequency and monetary (RFM) scores for customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoplake.functions.categories import to_flag
from shoplake.functions.expressions import derive_columns
from shoplake.operators.distributions import (
    unpivot_to_series,
    count_values,
    compute_percentiles,
)
from shoplake.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")
QUINTILE_PERCENTS = (20, 40, 60, 80)


def compute_rfm_measures(customer_ltv: DataFrame) -> DataFrame:
    """Return the RFM measures for each customer with at least one dated order."""
    return customer_ltv.filter("days_since_last_order IS NOT NULL").selectExpr(
        "customer_id",
        "days_since_last_order AS recency_days",
        "total_orders AS frequency",
        "round(total_spend, 2) AS monetary",
    )


def compute_rfm_scores(customer_ltv: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 (worst) to 5 (best) by its exact quintile.

    Unlike ``ntile``, comparing against cutoffs gives ties the same score and avoids a global sort
    of customers. Only the cutoffs are collected to the driver, one row per measure.
    """
    rfm = materialize(compute_rfm_measures(customer_ltv))
    quintiles = compute_percentiles(
        count_values(unpivot_to_series(rfm, MEASURES)), QUINTILE_PERCENTS
    )
    cutoffs_exceeded = dict.fromkeys(MEASURES, lit(0))
    for cutoffs in quintiles.collect():
        measure = MEASURES[cutoffs.series]
        cutoffs_exceeded[measure] = sum(
            to_flag(rfm[measure] > cutoffs[f"p{p}"]) for p in QUINTILE_PERCENTS
        )
    scored = derive_columns(
        rfm,
        r_score=5 - cutoffs_exceeded["recency_days"],
        f_score=1 + cutoffs_exceeded["frequency"],
        m_score=1 + cutoffs_exceeded["monetary"],
    )
    return derive_columns(
        scored, rfm_code="string(100 * r_score + 10 * f_score + m_score)"
    )
