"""Active customer and event volume metrics over time."""

from pyspark.sql import DataFrame

from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize

# Event columns required by estimate_active_customers and count_hourly_events, respectively.
VISITOR_COLUMNS = ("event_date", "customer_id", "session_id")
ARRIVAL_COLUMNS = ("event_type", "event_timestamp", "created_at")

ACTIVE_WINDOW_DAYS = (1, 7, 30)
LATE_ARRIVAL_THRESHOLD = "INTERVAL 10 MINUTES"

# 2^13 hashes per sketch: exact up to that many values, about 1.1% standard error beyond.
_SKETCH_LG_NOM_ENTRIES = 13


def estimate_active_customers(events: DataFrame) -> DataFrame:
    """Return daily event counts with approximate session and 1/7/30-day active customer counts.

    Daily distinct counts are not additive, but their sketches can be merged. Theta sketches
    are used because their estimate depends only on the set of values, not on row order.
    """
    daily_df = summarize(
        events.filter("event_date IS NOT NULL"),
        "event_date",
        events="count(*)",
        customers=_theta_sketch_sql("customer_id"),
        sessions=f"theta_sketch_estimate({_theta_sketch_sql('session_id')})",
    )
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVE_WINDOW_DAYS) - 1})) AS age"
    )
    sketch_union_sql = f"theta_union_agg(customers, {_SKETCH_LG_NOM_ENTRIES})"
    rolling_df = summarize(
        derive_columns(exploded_df, event_date="date_add(event_date, age)"),
        "event_date",
        events="max(events) FILTER (WHERE age = 0)",
        **{
            f"active_{days}d": f"theta_sketch_estimate({sketch_union_sql} FILTER (WHERE age < {days}))"
            for days in ACTIVE_WINDOW_DAYS
        },
        sessions_1d="max(sessions) FILTER (WHERE age = 0)",
    )
    return rolling_df.filter("events IS NOT NULL")


def _theta_sketch_sql(column: str) -> str:
    # Sketches ignore empty strings, which are valid ids here; the prefix ensures they are counted.
    return f"theta_sketch_agg(concat('#', {column}), {_SKETCH_LG_NOM_ENTRIES})"


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count events per hourly window and type; arrivals over 10 minutes past window end are late."""
    windowed_df = derive_columns(
        events.filter("event_timestamp IS NOT NULL"),
        window_start="date_trunc('hour', event_timestamp)",
    )
    window_end_sql = "window_start + INTERVAL 1 HOUR"
    late_count_sql = (
        f"count_if(created_at > {window_end_sql} + {LATE_ARRIVAL_THRESHOLD})"
    )
    return summarize(
        windowed_df,
        "window_start",
        *to_aliased_columns(window_end=window_end_sql),
        "event_type",
        events=f"count(*) - {late_count_sql}",
        late_events=late_count_sql,
    )
