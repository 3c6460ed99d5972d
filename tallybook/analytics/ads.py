"""Advertising analytics: cross-platform spend and return metrics, and campaign tag parsing from ad URLs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    split,
    substr,
    substring_index,
    try_divide,
)

from tallybook.functions.columns import all_not_null, coalesce_zero, total
from tallybook.functions.text import extract_campaign_tag, percent_decode
from tallybook.operators.joins import lookup_join, cross_join_dates
from tallybook.operators.membership import with_membership
from tallybook.operators.nesting import concat_in_order
from tallybook.operators.ordering import sort_into_ranges
from tallybook.storage import materialize

URL_PARAMS_COLUMN = "url_parameters"
METRICS = ("spend", "impressions", "reach", "clicks", "leads", "value")
PLACEMENT_KEYS = ("ad_date", "campaign_name", "adset_name")
# Placeholder that ad platform exports use for a missing tag.
MISSING_TAG = "nan"


def with_campaign_tag(ads: DataFrame) -> DataFrame:
    """Replace each ad's URL, which can be thousands of characters long, with its lowercase campaign `tag`."""
    return ads.withColumn("tag", lower(extract_campaign_tag(URL_PARAMS_COLUMN))).drop(
        URL_PARAMS_COLUMN
    )


def join_adset_and_campaign_names(
    ads: DataFrame, adsets: DataFrame, campaigns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up adset_name and campaign_name by id. Ads with an unmatched id are kept only when `how` is "left"."""
    return lookup_join(
        lookup_join(ads, campaigns, "campaign_id", how), adsets, "adset_id", how
    )


def union_ad_sources(sources: Sequence[DataFrame], distinct: bool = True) -> DataFrame:
    """Union tagged and named ads from multiple platforms, filling null metrics with 0.

    If `distinct` is true, rows are then deduplicated both within and across sources.
    """
    columns = [
        "ad_date",
        "tag",
        "adset_name",
        "campaign_name",
        *(coalesce_zero(name).alias(name) for name in METRICS),
    ]
    ads = reduce(DataFrame.union, (source.select(*columns) for source in sources))
    if distinct:
        ads = ads.distinct()
    return ads.withColumn("tag", nullif("tag", lit(MISSING_TAG)))


def ad_performance(
    ads: DataFrame, by: Sequence[str] = ("ad_date", "campaign_name", "tag")
) -> DataFrame:
    """Sum the metrics of unioned ads and compute ratios from the sums. Division by zero returns null.

    ctr is clicks per 100 impressions, cpc is cost per click, cpm is cost per 1,000 impressions, and romi is
    return on marketing investment.
    """
    spend, impressions, clicks, value = (
        F.sum(name) for name in ("spend", "impressions", "clicks", "value")
    )
    return ads.groupBy(*by).agg(
        *(F.sum(metric).alias(metric) for metric in METRICS),
        try_divide(clicks * 100.0, impressions).alias("ctr"),
        try_divide(spend, clicks).alias("cpc"),
        try_divide(spend * 1000.0, impressions).alias("cpm"),
        try_divide(clicks, spend).alias("clicks_per_spend"),
        try_divide(impressions, spend).alias("impressions_per_spend"),
        try_divide(value - spend, spend).alias("romi"),
    )


def flag_exclusive_placements(platforms: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate ad_rows and spend per platform and placement, and flag placements `exclusive` to one platform.

    Null placement keys are treated as unknown (three-valued logic): `exclusive` is false if another platform has a
    definite match, true if no other platform can match, and null if null keys make the match indeterminate.
    """
    labelled = (
        ads.select(lit(name).alias("platform"), *PLACEMENT_KEYS, "spend")
        for name, ads in platforms.items()
    )
    grouped = reduce(DataFrame.union, labelled).groupBy("platform", *PLACEMENT_KEYS)
    placements = materialize(
        grouped.agg(count("*").alias("ad_rows"), total("spend").alias("spend")),
        "placements",
    )
    other_platforms = explode(array_remove(lit(list(platforms)), col("platform")))
    flagged = with_membership(
        placements,
        placements.withColumn("platform", other_platforms),
        ["platform", *PLACEMENT_KEYS],
        "shared",
    )
    return flagged.withColumn("exclusive", ~col("shared")).drop("shared")


def union_platform_urls(platforms: Mapping[str, DataFrame]) -> DataFrame:
    """Union the date and URL of every ad row across platforms, labelled with the platform name."""
    labelled = (
        ads.select(lit(name).alias("platform"), "ad_date", URL_PARAMS_COLUMN)
        for name, ads in platforms.items()
    )
    return reduce(DataFrame.union, labelled)


def decode_campaign_tags(urls: DataFrame) -> DataFrame:
    """Replace each URL with its campaign tag, both raw (raw_tag) and percent-decoded (tag)."""
    return (
        urls.withColumn("raw_tag", extract_campaign_tag(URL_PARAMS_COLUMN))
        .withColumn("tag", percent_decode("raw_tag"))
        .drop(URL_PARAMS_COLUMN)
    )


def count_url_parameters(urls: DataFrame) -> DataFrame:
    """Count ad rows per platform, URL parameter and decoded value, to audit tagging."""
    # An ad set reuses its URL every day, so aggregate first to parse each distinct URL only once.
    distinct_urls = urls.groupBy("platform", URL_PARAMS_COLUMN).agg(
        count("*").alias("ad_rows")
    )
    pairs = regexp_extract_all(
        substring_index(URL_PARAMS_COLUMN, "#", 1), lit(r"(?:\A|&)([^&=]+=[^&]*)"), 1
    )
    key_value = split("pair", "=", 2)
    return (
        distinct_urls.withColumn("pair", explode(pairs))
        .select(
            "platform",
            URL_PARAMS_COLUMN,
            "ad_rows",
            key_value[0].alias("parameter"),
            percent_decode(key_value[1]).alias("value"),
        )
        .distinct()
        .groupBy("platform", "parameter", "value")
        .agg(F.sum("ad_rows").alias("ad_rows"))
    )


def check_tag_position(ads: DataFrame, position: int) -> DataFrame:
    """Extract each URL's lowercase tag by fixed 1-based position and by regex, and flag whether the two match."""
    tags = ads.select(
        URL_PARAMS_COLUMN,
        lower(substr(URL_PARAMS_COLUMN, lit(position))).alias("by_position"),
        lower(extract_campaign_tag(URL_PARAMS_COLUMN)).alias("by_pattern"),
    )
    return tags.withColumn("agree", col("by_position").eqNullSafe(col("by_pattern")))


def campaign_daily_metrics(campaigns: DataFrame, ads: DataFrame) -> DataFrame:
    """Return ad rows, spend and clicks for every campaign on every date in `ads`, filling inactive days with 0."""
    aggregations = {
        "ad_rows": count("*"),
        "spend": F.sum("spend"),
        "clicks": F.sum("clicks"),
    }
    keys = ["campaign_id", "ad_date"]
    daily_metrics = ads.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        cross_join_dates(campaigns, ads, "ad_date")
        .join(daily_metrics, keys, "left")
        .fillna(0, list(aggregations))
    )


def campaign_adsets(
    campaigns: DataFrame, ads: DataFrame, adsets: DataFrame, separator: str = ";"
) -> DataFrame:
    """Return every campaign with the count of distinct ad set names it ran and a sorted, delimited list of them."""
    adset_names = (
        ads.filter(all_not_null("campaign_id"))
        .select("campaign_id", "adset_id")
        .distinct()
        .join(adsets.filter(all_not_null("adset_name")), "adset_id")
        .select("campaign_id", "adset_name")
        .distinct()
    )
    name_lists = concat_in_order(
        sort_into_ranges(adset_names, adset_names.columns),
        ["campaign_id"],
        col("adset_name"),
        separator,
    )
    return campaigns.join(name_lists, "campaign_id", "left").select(
        *campaigns.columns,
        coalesce_zero("texts").alias("name_count"),
        col("joined").alias("adset_names"),
    )
