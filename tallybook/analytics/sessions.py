"""Session-level landing page, engagement and behaviour metrics. `events` is the flattened event DataFrame."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallybook.functions.columns import correlation, all_not_null, sort_key
from tallybook.functions.exact import percent
from tallybook.functions.params import (
    ENGAGEMENT_TIME,
    PAGE_LOCATION,
    SESSION_ENGAGED,
    int_param,
    string_param,
)
from tallybook.functions.text import extract_page_name, extract_page_path
from tallybook.operators.joins import with_totals
from tallybook.operators.sequences import match_sequences
from tallybook.operators.sessionize import with_session_numbers
from tallybook.sources.events import (
    ADD_PAYMENT_INFO,
    ADD_SHIPPING_INFO,
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    PURCHASE,
    SESSION,
    SESSION_START,
    USER,
    VIEW_ITEM,
    count_named_events,
    count_events_by_name,
    has_event_name,
)

PURCHASE_OUTCOMES = {"purchases": PURCHASE}
# Single-letter codes that encode a session as a string. Their order breaks ties between events with the same timestamp.
SHOPPING_EVENT_CODES = {
    "V": VIEW_ITEM,
    "C": ADD_TO_CART,
    "B": BEGIN_CHECKOUT,
    "S": ADD_SHIPPING_INFO,
    "Y": ADD_PAYMENT_INFO,
    "P": PURCHASE,
}


def session_landings(
    events: DataFrame,
    attributes: Sequence[str],
    outcomes: Mapping[str, str] = PURCHASE_OUTCOMES,
) -> DataFrame:
    """Return one row per session with a start event: the `attributes` of its earliest start and a count per outcome.

    `outcomes` maps column names to event names. Starts and outcomes are combined in a single aggregation rather than
    a join, so duplicate start events do not inflate the counts.
    """
    start_key = when(has_event_name(SESSION_START), sort_key("event_ts", *attributes))
    return (
        events.filter(
            has_event_name(SESSION_START, *outcomes.values()) & all_not_null(*SESSION)
        )
        .groupBy(*SESSION)
        .agg(F.min(start_key).alias("start"), *count_events_by_name(outcomes))
        .filter(all_not_null("start"))
        .select(
            *SESSION,
            *(col("start")[name].alias(name) for name in attributes),
            *outcomes
        )
    )


def landing_page_conversion(events: DataFrame) -> DataFrame:
    """Compute sessions, purchases and purchases per 100 sessions by landing page (the URL's last segment)."""
    return (
        session_landings(
            events.withColumn("page", extract_page_name(string_param(PAGE_LOCATION))),
            ["page"],
        )
        .groupBy("page")
        .agg(count("*").alias("sessions"), F.sum("purchases").alias("purchases"))
        .withColumn("conversion_pct", percent("purchases", "sessions"))
    )


def landing_path_conversion(
    events: DataFrame, by: Sequence[str] = ("device_category",)
) -> DataFrame:
    """Compute sessions, sessions with a purchase and conversion rate per full landing path and `by` columns."""
    keys = ["path", *by]
    return (
        session_landings(
            events.withColumn("path", extract_page_path(string_param(PAGE_LOCATION))),
            keys,
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("sessions"),
            count_if(col("purchases") > 0).alias("buying_sessions"),
        )
        .withColumn("conversion_pct", percent("buying_sessions", "sessions"))
    )


def session_engagement(events: DataFrame) -> DataFrame:
    """Aggregate per session: events with an engagement flag, whether any flag is 1, engagement time and purchases.

    engaged_events includes events whose flag is 0, and is null when no event has the flag.
    """
    string_flag = string_param(SESSION_ENGAGED)
    int_flag = int_param(SESSION_ENGAGED)
    return (
        events.filter(all_not_null(*SESSION))
        .groupBy(*SESSION)
        .agg(
            F.sum(when(string_flag.isNotNull() | int_flag.isNotNull(), 1)).alias(
                "engaged_events"
            ),
            (count_if((string_flag == "1") | (int_flag == 1)) > 0).alias("was_engaged"),
            F.sum(int_param(ENGAGEMENT_TIME)).alias("engagement_msec"),
            count_named_events(PURCHASE).alias("purchases"),
        )
    )


def engagement_correlation(events: DataFrame) -> DataFrame:
    """Return `session_engagement` with each engagement metric's correlation with purchasing added to every row."""
    sessions = session_engagement(events)
    is_engaged = col("was_engaged").cast("int")
    has_purchase = (col("purchases") > 0).cast("int")
    correlations = sessions.agg(
        F.round(correlation("engaged_events", "purchases"), 3).alias("events_corr"),
        F.round(correlation("engagement_msec", "purchases"), 4).alias("time_corr"),
        F.round(correlation(is_engaged, has_purchase), 3).alias("flag_corr"),
    )
    return with_totals(sessions, correlations)


def infer_sessions(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize events on inactivity longer than `max_gap`, regardless of the tracker's session IDs.

    Returns one row per user and session_no with its time range and counts of events, purchases, distinct session IDs
    (tracker_sessions) and events without one (untracked_events). Events with a null user or timestamp are excluded.
    """
    flagged_events = events.select(
        *SESSION, "event_ts", has_event_name(PURCHASE).alias("is_purchase")
    )
    return (
        with_session_numbers(flagged_events, USER, "event_ts", max_gap)
        .groupBy(USER, "session_no")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            count("*").alias("event_count"),
            count_if("is_purchase").alias("purchases"),
            count_distinct("session_id").alias("tracker_sessions"),
            count_if(~all_not_null("session_id")).alias("untracked_events"),
        )
    )


def match_shopping_sequences(
    events: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Find all matches per session of named patterns over SHOPPING_EVENT_CODES, such as {"lost_cart": "C[^P]*$"}."""
    return match_sequences(
        events, SESSION, "event_ts", "event_name", SHOPPING_EVENT_CODES, patterns
    )
