"""Customer lifetime value (LTV) by buyer and cohort, and its distribution. `events` is the flattened event DataFrame."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_divide, when

from tallybook.functions.columns import descending, all_not_null, total
from tallybook.functions.dates import period_start, periods_between, utc_day
from tallybook.functions.exact import (
    cents,
    cents_to_amount,
    divide_money,
    percent,
    scaled_ratio,
    integer_divide,
)
from tallybook.operators.joins import with_totals
from tallybook.operators.ordering import (
    with_running_aggregates,
    rows_in_first_tiles,
    with_tile,
)
from tallybook.operators.quantiles import (
    WEIGHT,
    WEIGHT_BEFORE,
    WEIGHT_TOTAL,
    build_frequency_table,
    contains_position,
    value_at,
    weight_between,
)
from tallybook.sources.events import USER, filter_buyer_purchases

TILES = 100


def with_as_of_day(
    buyers: DataFrame, events: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add as_of, the reference date for recency. Defaults to the latest UTC date in `events`."""
    if as_of is not None:
        return buyers.withColumn("as_of", lit(as_of))
    return with_totals(buyers, events.agg(utc_day(F.max("event_ts")).alias("as_of")))


def ltv_features(
    events: DataFrame, as_of: date | None = None, min_frequency: int = 2
) -> DataFrame:
    """Compute frequency, recency, tenure and spend for buyers with at least `min_frequency` non-null purchase values."""
    buyers = (
        filter_buyer_purchases(events)
        .groupBy(USER)
        .agg(
            count("event_value").alias("frequency"),
            F.sum(cents("event_value")).alias("cents"),
            utc_day(F.min("event_ts")).alias("first_day"),
            utc_day(F.max("event_ts")).alias("last_day"),
        )
        .filter(col("frequency") >= min_frequency)
    )
    return with_as_of_day(buyers, events, as_of).select(
        USER,
        "frequency",
        datediff("as_of", "last_day").alias("days_since_last"),
        datediff("as_of", "first_day").alias("days_since_first"),
        divide_money("cents", "frequency", 1).alias("avg_value"),
        cents_to_amount("cents").alias("revenue"),
    )


def cohort_ltv(events: DataFrame, period: str = "week") -> DataFrame:
    """Compute size, mean lifetime, revenue per buyer (arppu) and ltv (lifetime * arppu) per first-purchase cohort.

    Lifetime is the number of periods between a buyer's first and last purchase, so it is 0 for one-time buyers.
    """
    first_day = utc_day(F.min("event_ts"))
    last_day = utc_day(F.max("event_ts"))
    per_buyer = (
        filter_buyer_purchases(events)
        .filter(all_not_null("event_ts"))
        .groupBy(USER)
        .agg(
            period_start(first_day, period).alias(f"first_{period}"),
            periods_between(first_day, last_day, period).alias("lifetime"),
            F.sum(cents("revenue")).alias("cents"),
        )
    )
    buyer_count = count("*")
    lifetime_sum = F.sum("lifetime")
    revenue = F.sum("cents")
    return per_buyer.groupBy(f"first_{period}").agg(
        buyer_count.alias("buyers"),
        (lifetime_sum / buyer_count).alias(f"lifetime_{period}s"),
        (cents_to_amount(revenue) / buyer_count).alias("arppu"),
        divide_money(
            lifetime_sum.cast("decimal(38,0)") * revenue,
            buyer_count.cast("decimal(38,0)") * buyer_count,
        ).alias("ltv"),
    )


def buyer_ltv(events: DataFrame) -> DataFrame:
    """Return the maximum ltv across each buyer's purchases, or null if none has a value."""
    return filter_buyer_purchases(events).groupBy(USER).agg(F.max("ltv").alias("ltv"))


def ltv_tiles(events: DataFrame, num_tiles: int = TILES) -> DataFrame:
    """Return each buyer's LTV and ntile, where tile 1 has the highest values. Ties are broken by user ID."""
    return with_tile(buyer_ltv(events), [*descending("ltv"), col(USER)], num_tiles)


def ltv_distribution(events: DataFrame, top_tiles: int = 20) -> DataFrame:
    """Summarize the LTV distribution in one row: sums for the `top_tiles` of 100 and the rest, mean and two medians.

    One median is the mean of the middle tile, which is empty with fewer than 50 buyers; the other is the lower
    median. Buyers with a null LTV rank last and are excluded from sums and means.
    """
    frequency_table = build_frequency_table(
        buyer_ltv(events), cents("ltv").alias("cents")
    )
    ranked = with_running_aggregates(
        frequency_table, descending("cents"), sums=[WEIGHT]
    )
    buyer_count = col(WEIGHT_TOTAL)
    middle_tile = TILES // 2

    def weight_in_tiles(first: int, last: int) -> Column:
        return weight_between(
            rows_in_first_tiles(buyer_count, TILES, first - 1),
            rows_in_first_tiles(buyer_count, TILES, last),
        )

    def weighted_sum(weight: Column) -> Column:
        return cents_to_amount(F.sum(when(weight > 0, col("cents") * weight)))

    def weighted_mean(weight: Column) -> Column:
        return try_divide(
            weighted_sum(weight), F.sum(when(all_not_null("cents"), weight))
        )

    return ranked.agg(
        total(WEIGHT).alias("buyers"),
        weighted_sum(weight_in_tiles(1, top_tiles)).alias(f"top_{top_tiles}_sum"),
        weighted_sum(weight_in_tiles(top_tiles + 1, TILES)).alias("rest_sum"),
        weighted_mean(col(WEIGHT)).alias("mean_ltv"),
        weighted_mean(weight_in_tiles(middle_tile, middle_tile)).alias(
            f"tile_{middle_tile}_mean"
        ),
        cents_to_amount(value_at("cents", integer_divide(buyer_count, 2) + 1)).alias(
            "median_ltv"
        ),
    )


def pareto_share(events: DataFrame, top_percent: int = 20) -> DataFrame:
    """Compute the share of USD revenue from the top `top_percent` of buyers, including ties at the cutoff.

    Returns one row, or no rows if there are so few buyers that the cutoff position rounds to 0.
    """
    buyers = (
        filter_buyer_purchases(events)
        .groupBy(USER)
        .agg(total(cents("revenue_usd")).alias("cents"))
    )
    frequency_table = build_frequency_table(buyers, "cents").withColumn(
        "mass", col("cents") * col(WEIGHT)
    )
    ranked = with_running_aggregates(
        frequency_table, descending("cents"), sums=[WEIGHT, "mass"]
    )
    top_cents = col("mass_before") + col("mass")
    return (
        ranked.withColumn(
            "cut_position", scaled_ratio(col(WEIGHT_TOTAL) * top_percent, lit(100))
        )
        .filter(contains_position(col("cut_position")))
        .select(
            col(WEIGHT_TOTAL).alias("buyers"),
            "cut_position",
            cents_to_amount("cents").alias("cut_revenue"),
            (col(WEIGHT_BEFORE) + col(WEIGHT)).alias("top_buyers"),
            cents_to_amount(top_cents).alias("top_revenue"),
            cents_to_amount("mass_total").alias("total_revenue"),
            percent(top_cents, "mass_total").alias("share_pct"),
        )
    )
