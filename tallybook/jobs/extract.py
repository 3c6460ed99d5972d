"""A flat table of funnel events for reporting tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.sources.events import (
    ADD_PAYMENT_INFO,
    ADD_SHIPPING_INFO,
    ADD_TO_CART,
    PURCHASE,
    SESSION_START,
    USER,
    VIEW_ITEM,
    DayRange,
    flatten,
    has_event_name,
    filter_by_day_range,
)
from tallybook.storage import publish

EXTRACT_EVENTS = (
    SESSION_START,
    VIEW_ITEM,
    ADD_TO_CART,
    ADD_SHIPPING_INFO,
    ADD_PAYMENT_INFO,
    PURCHASE,
)


def publish_extract(
    raw_events: DataFrame,
    path: str,
    days: DayRange,
    event_names: Sequence[str] = EXTRACT_EVENTS,
) -> DataFrame:
    """Publish and return the selected events in a date range, with session, country, device and channel columns."""
    events = flatten(filter_by_day_range(raw_events, days)).filter(
        has_event_name(*event_names)
    )
    dimension_cols = ["country", "device_category", "source", "medium", "campaign"]
    return publish(
        events.select(
            "event_ts", USER, "event_date", "session_id", "event_name", *dimension_cols
        ),
        path,
    )
