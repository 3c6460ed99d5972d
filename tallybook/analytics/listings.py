"""Business directory analytics: rankings, review-weighted ratings and delimited string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    greatest,
    lit,
    trim,
    when,
)

from tallybook.functions.columns import ascending, descending, all_not_null, total
from tallybook.functions.exact import cents, decimal_midpoint
from tallybook.functions.text import pieces, parse_number
from tallybook.operators.ordering import with_position
from tallybook.operators.quantiles import (
    WEIGHT,
    median,
    middle_values,
    with_cumulative_weights,
    weighted_median,
)

CATEGORY_SEPARATOR = ";"


def rank_by_id_parity(
    listings: DataFrame, odd: bool = True, excluded_description: str = "boring"
) -> DataFrame:
    """Rank odd- or even-ID listings by descending rating as `place`, dropping null or excluded descriptions."""
    is_eligible = ((col("listing_id") % 2 != 0) == odd) & (
        col("description") != excluded_description
    )
    filtered = listings.filter(is_eligible).select(
        "listing_id", "description", "rating"
    )
    return with_position(
        filtered, descending("rating") + ascending("listing_id"), "place"
    )


def median_rating(listings: DataFrame) -> DataFrame:
    """Return one row with the median rating weighted by review count. Ratings are first rounded to 2 decimal places."""
    scaled_median = weighted_median(
        listings.withColumn("rating", cents("rating")), "rating", "review_count"
    )
    return scaled_median.select(
        "total_weight",
        (col("median") / 100).alias("median"),
        (F.round("median", -1) / 100).alias("median_rounded"),
    )


def category_summary(listings: DataFrame) -> DataFrame:
    """Aggregate listings, reviews and review-weighted median rating by category. A listing counts once per category."""
    categories = array_distinct(
        array_remove(pieces("categories", CATEGORY_SEPARATOR), "")
    )
    frequency_table = (
        listings.withColumn("category", explode(categories))
        .groupBy("category", "rating")
        .agg(
            count("*").alias("listings"),
            F.sum(greatest("review_count", lit(0))).alias("reviews"),
        )
        .withColumn(WEIGHT, when(all_not_null("rating"), col("reviews")).otherwise(0))
    )
    return (
        with_cumulative_weights(frequency_table, "rating", ["category"])
        .groupBy("category")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("reviews").alias("reviews"),
            median("rating").alias("median_rating"),
        )
    )


def delimited_median(
    df: DataFrame, delimited_col: str, separator: str = ",", lexicographic: bool = False
) -> DataFrame:
    """Return one row with the exact median of all numbers in a delimited column and the count of non-numeric tokens.

    With `lexicographic`, numbers sort as strings, so 10 comes before 9. The result is not a true median, but it
    reproduces the output of tools that sort the tokens without casting them.
    """
    token_counts = (
        df.select(explode(pieces(delimited_col, separator)).alias("piece"))
        .groupBy("piece")
        .count()
    )
    number = parse_number("piece")
    frequency_table = token_counts.select(
        (trim("piece") if lexicographic else number).alias("value"),
        when(number.isNotNull(), col("count")).otherwise(0).alias(WEIGHT),
        when(number.isNull(), col("count")).alias("skipped"),
    )
    median_value = decimal_midpoint(
        *(value.cast("double") for value in middle_values("value"))
    )
    return with_cumulative_weights(frequency_table, "value").agg(
        total(WEIGHT).alias("numbers"),
        total("skipped").alias("skipped"),
        median_value.alias("median"),
        F.round(median_value).alias("median_rounded"),
    )
