"""SCD Type 2 history of each customer's segment, state and churn flag."""

from pyspark.sql import DataFrame

from shoplake.functions.expressions import summarize
from shoplake.operators.frames import union_all
from shoplake.operators.ordering import add_previous_row, add_row_number, slice_by_range
from shoplake.operators.versions import VERSION_COLUMN, get_latest_versions
from shoplake.silver.tables import refine
from shoplake.sources.schemas import CUSTOMERS

TRACKED_COLUMNS = ("segment", "state", "is_churned")


def customer_history(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per customer and validity period of the tracked columns, with order totals.

    Orders that predate a customer's first period are assigned to it. Changes and orders are unioned
    into one timeline, where a running count assigns orders to periods without a many-to-many join.
    """
    order_totals = summarize(
        orders.filter("order_timestamp IS NOT NULL").withColumnRenamed(
            "order_timestamp", "moment"
        ),
        "customer_id",
        "moment",
        orders="count(*)",
        order_amount="sum(total_amount)",
    )
    # A period start has a null order count, so it sorts before orders with the same timestamp.
    order_by = ["moment", "orders"]
    is_start = "orders IS NULL"
    events = union_all([_get_changed_versions(raw_customers), order_totals])
    timeline = slice_by_range(events, "customer_id", *order_by)
    numbered = add_row_number(
        timeline, "opened", ["customer_id"], order_by, f"int({is_start})"
    )
    # Each period start also ends the previous period.
    period_numbers = f"sequence(int(greatest(opened - int({is_start}), 1)), int(greatest(opened, 1)))"
    start_filter, next_start_filter = (
        f"FILTER (WHERE {is_start} AND opened {op} period_no)" for op in "=>"
    )
    return (
        summarize(
            numbered.selectExpr("*", f"explode({period_numbers}) AS period_no"),
            "customer_id",
            "period_no",
            **{name: f"max({name}) {start_filter}" for name in TRACKED_COLUMNS},
            valid_from=f"max(moment) {start_filter}",
            valid_to=f"max(moment) {next_start_filter}",
            is_current=f"count(*) {next_start_filter} = 0",
            orders="coalesce(sum(orders), 0)",
            order_amount="coalesce(sum(order_amount), 0)",
            is_known=f"count(*) {start_filter} > 0",
        )
        .filter("is_known")
        .drop("is_known")
    )


def _get_changed_versions(raw: DataFrame) -> DataFrame:
    """Return each customer's first version and every version that changes a tracked column."""
    deduplicated = get_latest_versions(
        raw, CUSTOMERS.key, TRACKED_COLUMNS, per_moment=True
    )
    timestamped = deduplicated.selectExpr("*", f"{VERSION_COLUMN}._updated AS moment")
    versions = refine(timestamped, CUSTOMERS, columns=["moment", *TRACKED_COLUMNS])
    is_unchanged = " AND ".join(
        f"{name} <=> previous.{name}" for name in TRACKED_COLUMNS
    )
    with_previous = add_previous_row(versions, ["customer_id"], ["moment"])
    return with_previous.filter(f"position = 1 OR NOT ({is_unchanged})").select(
        versions.columns
    )
