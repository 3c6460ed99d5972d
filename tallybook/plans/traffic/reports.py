"""Acquisition channel, landing page and session behavior reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.analytics import channels, sessions
from tallybook.models.propensity import predict_purchase_propensity
from tallybook.plans.settings import (
    HOLDOUT_MONTH,
    SHOPPING_PATTERNS,
    YEAR_2020,
    YEAR_2021,
)
from tallybook.sources.events import DayRange, read_events


def channel_conversion_daily(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_2021
) -> DataFrame:
    """Return daily visitor conversion rates to cart, checkout and purchase by channel (default period: 2021)."""
    return channels.channel_conversion(read_events(spark, data_dir, days))


def channel_session_conversion(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return session conversion rates to cart, checkout and purchase by session start date and channel."""
    return channels.session_conversion(read_events(spark, data_dir, days))


def buyers_by_channel(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_2020
) -> DataFrame:
    """Count distinct buyers per channel (default period: 2020)."""
    return channels.buyers_by_channel(read_events(spark, data_dir, days))


def channel_paths_to_purchase(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count buyers for each channel path leading to a first purchase."""
    return channels.paths_to_purchase(read_events(spark, data_dir, days))


def channel_removal_attribution(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Attribute buyers to each channel in proportion to its removal effect."""
    return channels.removal_effect_attribution(read_events(spark, data_dir, days))


def landing_page_conversion(
    spark: SparkSession, data_dir: str, days: DayRange = YEAR_2020
) -> DataFrame:
    """Summarize sessions and their purchases by landing page (default period: 2020)."""
    return sessions.landing_page_conversion(read_events(spark, data_dir, days))


def landing_path_conversion(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return the session conversion rate by full landing path and device category."""
    return sessions.landing_path_conversion(read_events(spark, data_dir, days))


def session_engagement_correlation(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Return engagement and purchases per session, with the correlation between them."""
    return sessions.engagement_correlation(read_events(spark, data_dir, days))


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, month: date = HOLDOUT_MONTH.first
) -> DataFrame:
    """Predict purchase probability per session, training on browsing data before `month` (default: January 2021)."""
    return predict_purchase_propensity(read_events(spark, data_dir), test_from=month)


def inferred_sessions(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Sessionize each visitor's events with a 30-minute inactivity timeout and compare with tracker session IDs."""
    return sessions.infer_sessions(read_events(spark, data_dir, days))


def session_sequence_matches(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    patterns: Mapping[str, str] = SHOPPING_PATTERNS,
) -> DataFrame:
    """Match event patterns within sessions (default: full purchase path, return to browsing and abandoned checkout)."""
    return sessions.match_shopping_sequences(
        read_events(spark, data_dir, days), patterns
    )
