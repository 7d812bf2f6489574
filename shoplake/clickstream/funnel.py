"""Conversion funnel: product view, cart, checkout and purchase, in that order."""

from pyspark.sql import DataFrame

from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

# Event columns required by build_daily_funnel.
EVENT_COLUMNS = ("session_id", "event_timestamp", "event_type", "device_category")


def build_daily_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage, by the date and device of their first event.

    A session's events are never sorted or collected, so a session of any size is distributed across
    tasks. A session completes all four stages if and only if the first add-to-cart after the first
    view precedes the last checkout before the last purchase. Each of these is a min or max
    aggregate and is unaffected by duplicate events, so the input needs no deduplication.
    """
    valid_events_df = events.filter(
        "session_id IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    steps_df = derive_columns(
        valid_events_df, place="struct(event_timestamp, event_id)"
    )
    sessions_df = materialize(
        summarize(
            steps_df,
            "session_id",
            opening="min(struct(event_timestamp, event_id, device_category))",
            first_view="min(place) FILTER (WHERE event_type = 'product_view')",
            last_purchase="max(place) FILTER (WHERE event_type = 'purchase')",
        )
    )
    cart_checkout_df = join_skewed(
        steps_df.filter("event_type IN ('add_to_cart', 'checkout_start')"),
        sessions_df.drop("opening"),
        "session_id",
        "inner",
    )
    is_checkout = "event_type = 'checkout_start'"
    progress_df = summarize(
        cart_checkout_df.filter("place > first_view"),
        "session_id",
        cart="min(place) FILTER (WHERE event_type = 'add_to_cart')",
        last_checkout=f"max(place) FILTER (WHERE {is_checkout})",
        paid_checkout=f"max(place) FILTER (WHERE {is_checkout} AND place < last_purchase)",
    )
    funnel_df = summarize(
        sessions_df.join(progress_df, "session_id", "left"),
        *to_aliased_columns(
            session_date="date(opening.event_timestamp)",
            device_category="opening.device_category",
        ),
        sessions="count(*)",
        viewed="count(first_view)",
        carted="count(cart)",
        checked_out="count_if(last_checkout > cart)",
        purchased="count_if(paid_checkout > cart)",
    )
    return derive_columns(funnel_df, conversion_rate="purchased / sessions")
