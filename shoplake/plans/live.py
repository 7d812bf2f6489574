"""Live tables, stored at ``<root>/live/<name>`` and updated incrementally between full runs."""

from datetime import date

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans.incremental import (
    IncrementalRecords,
    DailyRevenue,
    open_incremental_customers,
)
from shoplake.sources import files
from shoplake.sources.lake import Lake
from shoplake.sources.live_table import list_superseded_folders
from shoplake.streaming import targets
from shoplake.streaming.feeds import StreamTarget

_EVENT_STREAMS = {
    "events": targets.SilverEvents,
    "hourly_events": targets.HourlyEvents,
    "sessions": targets.CustomerSessions,
}
STREAMED_TABLES = ("orders", *_EVENT_STREAMS)
LIVE_TABLES = ("customers", "daily_revenue", *STREAMED_TABLES)


def get_live_folder(lake: Lake, name: str) -> str:
    """Return the folder that holds a live table and the state needed to update it."""
    return f"{lake.root}/live/{name}"


def open_live_table(
    lake: Lake, name: str, as_of: date = DEFAULT_AS_OF
) -> IncrementalRecords | DailyRevenue | StreamTarget:
    """Open a live table by name. Orders are enriched from the lake's silver customers table."""
    folder = get_live_folder(lake, name)
    if name == "customers":
        return open_incremental_customers(lake.spark, f"{folder}/customers", as_of)
    if name == "daily_revenue":
        return DailyRevenue(folder, lake.read("customers_clean"), as_of)
    if name == "orders":
        return targets.SilverOrders(folder, lake.read("customers_clean"), as_of)
    return _EVENT_STREAMS[name](lake.spark, folder)


def list_all_superseded_folders(lake: Lake) -> list[str]:
    """List the folders that are no longer referenced by any live table."""
    table_paths = files.glob(lake.spark, f"{get_live_folder(lake, '*')}/*")
    return [
        folder
        for path in table_paths
        for folder in list_superseded_folders(lake.spark, path)
    ]
