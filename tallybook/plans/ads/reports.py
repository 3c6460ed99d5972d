"""Advertising reports for the social and search platforms."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.analytics import ads
from tallybook.plans.settings import TAG_POSITION
from tallybook.sources.tables import read_table, read_tables


def _read_ad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    social_df, search_df = read_tables(
        spark, data_dir, "social_ads_daily", "search_ads_daily"
    )
    return ads.union_platform_urls({"social": social_df, "search": search_df})


def ad_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend, engagement and return on spend across both platforms, by day, campaign and tag."""
    social_df, adsets_df, campaigns_df, search_df = read_tables(
        spark,
        data_dir,
        "social_ads_daily",
        "social_adsets",
        "social_campaigns",
        "search_ads_daily",
    )
    sources = [
        ads.join_adset_and_campaign_names(
            ads.with_campaign_tag(social_df), adsets_df, campaigns_df
        ),
        ads.with_campaign_tag(search_df),
    ]
    return ads.ad_performance(ads.union_ad_sources(sources))


def ad_campaign_tags_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and decoded campaign tag for each ad row on both platforms."""
    return ads.decode_campaign_tags(_read_ad_links(spark, data_dir))


def ad_link_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad rows per platform for each URL parameter and value."""
    return ads.count_url_parameters(_read_ad_links(spark, data_dir))


def ad_campaign_tag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check social ad URLs for mismatches between fixed-position and pattern-based campaign tag extraction."""
    return ads.check_tag_position(
        read_table(spark, data_dir, "social_ads_daily"), TAG_POSITION
    )


def campaign_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend and clicks for each social campaign and reporting day, zero-filling inactive days."""
    return ads.campaign_daily_metrics(
        *read_tables(spark, data_dir, "social_campaigns", "social_ads_daily")
    )


def campaign_adset_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ad sets that each social campaign ran, as a single string of sorted names."""
    return ads.campaign_adsets(
        *read_tables(
            spark, data_dir, "social_campaigns", "social_ads_daily", "social_adsets"
        )
    )


def ad_platform_exclusives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify placements as exclusive to one platform, present on both, or undetermined because of missing values."""
    social_df, adsets_df, campaigns_df, search_df = read_tables(
        spark,
        data_dir,
        "social_ads_daily",
        "social_adsets",
        "social_campaigns",
        "search_ads_daily",
    )
    return ads.flag_exclusive_placements(
        {
            "social": ads.join_adset_and_campaign_names(
                social_df, adsets_df, campaigns_df, "left"
            ),
            "search": search_df,
        }
    )
