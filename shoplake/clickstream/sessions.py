"""Gap-based sessionization of customer events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize

SESSION_GAP_MINUTES = 30
SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"

# Event columns required by sessionize.
EVENT_COLUMNS = ("customer_id", "event_timestamp", "is_add_to_cart", "is_purchase")

_SESSION_DURATION_SQL = (
    "(unix_micros(max(session_end)) - unix_micros(min(session_start))) / 1000000"
)


def sessionize(events: DataFrame) -> DataFrame:
    """Return one row per customer session, splitting on gaps of more than 30 minutes."""
    return merge_spans(build_event_spans(events))


def build_event_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one span per customer and 30-minute tumbling window.

    No gap within a window is long enough to end a session. Partial aggregation runs before the
    shuffle, and the result has at most 48 rows per customer per day, regardless of skew.
    """
    time_bucket_sql = (
        f"floor(unix_seconds(event_timestamp) / {SESSION_GAP_MINUTES * 60})"
    )
    return summarize(
        events.filter("customer_id IS NOT NULL AND event_timestamp IS NOT NULL"),
        "customer_id",
        *to_aliased_columns(slot=time_bucket_sql),
        session_start="min(event_timestamp)",
        session_end="max(event_timestamp)",
        events="count(*)",
        add_to_carts="count_if(is_add_to_cart)",
        purchases="count_if(is_purchase)",
    ).drop("slot")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each customer's spans or sessions that overlap or are at most 30 minutes apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = derive_columns(
        spans_df,
        after_pause=col("session_start")
        > max_previous_end + expr(SESSION_GAP_INTERVAL),
    )
    return summarize(
        derive_columns(
            flagged_df, session_no=count_if("after_pause").over(customer_window)
        ),
        "customer_id",
        "session_no",
        session_start="min(session_start)",
        session_end="max(session_end)",
        duration_s=_SESSION_DURATION_SQL,
        events="sum(events)",
        add_to_carts="sum(add_to_carts)",
        purchases="sum(purchases)",
    ).drop("session_no")
