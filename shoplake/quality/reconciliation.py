"""Reconcile payments against orders."""

from pyspark.sql import DataFrame

from shoplake.functions.expressions import derive_columns, summarize

# Amounts that differ by at most half a cent are treated as equal.
TOLERANCE = 0.005


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one finding, such as 'no_order' or 'matched', per order id in either input."""
    is_successful = "payment_status = 'success'"
    payment_totals = summarize(
        payments.filter("order_id IS NOT NULL"),
        "order_id",
        n_payments="count(*)",
        n_success=f"count_if({is_successful})",
        paid_amount=f"sum(amount) FILTER (WHERE {is_successful})",
    )
    order_totals = orders.selectExpr(
        "order_id", "status AS order_status", "total_amount"
    )
    joined = order_totals.join(payment_totals, "order_id", "full").fillna(
        0, ["n_payments", "n_success"]
    )
    return derive_columns(
        joined,
        finding=f"""CASE WHEN order_status IS NULL THEN 'no_order'
                         WHEN n_success = 0 THEN 'unpaid'
                         WHEN n_success > 1 THEN 'paid_repeatedly'
                         WHEN total_amount IS NULL OR paid_amount IS NULL THEN 'amount_unknown'
                         WHEN abs(total_amount - paid_amount) > {TOLERANCE} THEN 'amount_differs'
                         ELSE 'matched' END""",
    )
