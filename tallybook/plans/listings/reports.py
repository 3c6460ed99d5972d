"""Rankings, imputation and summaries for listings and timed runs."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.analytics import listings
from tallybook.operators.comparisons import with_speed_comparisons
from tallybook.operators.nesting import explode_delimited
from tallybook.operators.series import backfill
from tallybook.plans.settings import RUN_DISTANCE
from tallybook.sources.tables import read_table


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_listings")


def odd_id_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with an odd ID and a description other than "boring", ranked by rating."""
    return listings.rank_by_id_parity(_read_listings(spark, data_dir))


def listing_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing into one row per category, with the listing's review count."""
    listings_df = _read_listings(spark, data_dir).select(
        "listing_id", "review_count", "categories"
    )
    exploded_df = explode_delimited(
        listings_df, "categories", listings.CATEGORY_SEPARATOR, "category"
    )
    return exploded_df.select("listing_id", "piece_no", "category", "review_count")


def category_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, review count and review-weighted median rating per category."""
    return listings.category_summary(_read_listings(spark, data_dir))


def delimited_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median of the comma-separated weekly visit counts across all listings."""
    return listings.delimited_median(_read_listings(spark, data_dir), "weekly_visits")


def weighted_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median rating across all listings, weighted by review count."""
    return listings.median_rating(_read_listings(spark, data_dir))


def backfill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing ratings with the next non-null rating in listing ID order."""
    ratings = _read_listings(spark, data_dir).select("listing_id", "rating")
    filled_df = backfill(ratings, "rating", ["listing_id"], "filled_rating")
    return filled_df.select("listing_id", "row_no", "rating", "filled_rating")


def above_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timed run's speed and whether it exceeds each of the two definitions of average speed."""
    runs = read_table(spark, data_dir, "events").select("event_id", "value")
    return with_speed_comparisons(runs, "value", RUN_DISTANCE).drop("value")
