"""Session purchase propensity, predicted from browsing activity with logistic regression."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallybook.functions.columns import all_not_null, total
from tallybook.functions.dates import utc_day
from tallybook.functions.params import ENGAGEMENT_TIME, int_param
from tallybook.models.logistic import fit_logistic_regression, stepped_log
from tallybook.sources.events import (
    PAGE_VIEW,
    PURCHASE,
    SESSION,
    VIEW_ITEM,
    count_named_events,
    has_event_name,
)
from tallybook.storage import materialize


def summarize_session_browsing(events: DataFrame, test_from: date) -> DataFrame:
    """Return page and item view counts, their engagement time, a purchase flag and the fold for each session.

    Sessions that start before `test_from` are in the "train" fold, and the rest are in "test".
    """
    return (
        events.filter(all_not_null("event_ts", *SESSION))
        .groupBy(*SESSION)
        .agg(
            count_named_events(PAGE_VIEW).alias("page_views"),
            count_named_events(VIEW_ITEM).alias("item_views"),
            total(
                when(has_event_name(PAGE_VIEW, VIEW_ITEM), int_param(ENGAGEMENT_TIME))
            ).alias("browse_msec"),
            (count_named_events(PURCHASE) > 0).alias("purchased"),
            when(utc_day(F.min("event_ts")) < test_from, "train")
            .otherwise("test")
            .alias("fold"),
        )
    )


def _build_features() -> list[Column]:
    """Build a log feature and an indicator per metric, since the presence of activity is more predictive than volume."""
    metrics = [col("page_views"), col("item_views"), col("browse_msec") / 1000]
    return [*map(stepped_log, metrics), *(metric > 0 for metric in metrics)]


def predict_purchase_propensity(events: DataFrame, test_from: date) -> DataFrame:
    """Return `summarize_session_browsing` with a `score` from 0 to 1, using a model fit on the training fold only."""
    sessions = materialize(summarize_session_browsing(events, test_from), "sessions")
    return sessions.withColumn(
        "score",
        fit_logistic_regression(
            sessions.filter(col("fold") == "train"), _build_features(), "purchased"
        ),
    )
