"""Daily store sales forecasts: chain-wide traffic times the store's traffic share times its average line item value.

Daily sales for a single store are mostly noise, so seasonality is estimated across the whole chain. It is based on
line item counts, which unlike sales amounts are not distorted by bulk orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    desc,
    greatest,
    inline,
    lit,
    month,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from tallybook.analytics.retail import sale_date
from tallybook.functions.columns import all_not_null, coalesce_zero, total
from tallybook.functions.exact import cents, cents_to_amount
from tallybook.operators.joins import with_totals
from tallybook.sources.events import DayRange
from tallybook.storage import materialize

STORE = "store_nbr"
# A date of the year gets a seasonal factor if its traffic deviates by more than this many Poisson standard deviations.
SPECIAL_DAY_DEVIATIONS = 3
# Weight, in line items, of the chain-wide prior used to smooth a store's average line item value.
PRIOR_LINES = 500


def forecast_store_sales(
    line_items: DataFrame, history: DayRange, horizon: DayRange
) -> DataFrame:
    """Return actual_sales, last_year_sales and forecast_sales per store with history and sale_date in `horizon`.

    `line_items` holds cleaned point-of-sale rows. The forecast uses only those in `history` and is never null or
    negative. Rows with a null store or date are ignored, and days with no rows count as zero sales.
    """
    daily = line_items.filter(all_not_null(STORE)).groupBy(STORE, sale_date())
    daily = materialize(
        daily.agg(count("*").alias("lines"), total(cents("tot_sales")).alias("cents")),
        "store-days",
    )
    store_history = daily.filter(col("sale_date").between(history.first, history.last))
    gap_filled = store_history.unionByName(
        _build_calendar(line_items.sparkSession, history), allowMissingColumns=True
    )
    chain_history = gap_filled.groupBy("sale_date").agg(total("lines").alias("lines"))

    # Collect the traffic forecast into a single array. With one element per day, it stays small.
    traffic = _forecast_traffic(chain_history, horizon).agg(
        collect_list(struct("sale_date", "traffic")).alias("days")
    )
    forecasts = with_totals(
        _compute_store_rates(store_history, chain_history), traffic
    ).select(STORE, "rate", inline("days"))

    def select_sales(sales_alias: str, date_alias: str) -> DataFrame:
        return daily.select(
            STORE,
            col("sale_date").alias(date_alias),
            cents_to_amount("cents").alias(sales_alias),
        )

    return (
        forecasts.withColumn("year_before", add_months("sale_date", -12))
        .join(select_sales("actual_sales", "sale_date"), [STORE, "sale_date"], "left")
        .join(
            select_sales("last_year_sales", "year_before"),
            [STORE, "year_before"],
            "left",
        )
        .withColumn("forecast_sales", cents_to_amount(col("rate") * col("traffic")))
        .select(STORE, "sale_date", "actual_sales", "last_year_sales", "forecast_sales")
        .fillna(0.0)
    )


def _build_calendar(spark: SparkSession, days: DayRange) -> DataFrame:
    day_offsets = spark.range((days.last - days.first).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(lit(days.first), col("id").cast("int")).alias("sale_date")
    )


def _forecast_traffic(chain_history: DataFrame, horizon: DayRange) -> DataFrame:
    """Forecast daily chain-wide line item counts as the weekday mean, scaled by any significant seasonal factor."""
    days = chain_history.unionByName(
        _build_calendar(chain_history.sparkSession, horizon), allowMissingColumns=True
    )
    weekday_window = Window.partitionBy(weekday("sale_date"))
    month_day_window = Window.partitionBy(month("sale_date"), dayofmonth("sale_date"))

    def compute_seasonal_factor(baseline_column: str) -> Column:
        observed = F.sum("lines").over(month_day_window)
        expected = F.sum(when(all_not_null("lines"), col(baseline_column))).over(
            month_day_window
        )
        return when(
            F.abs(observed - expected) > SPECIAL_DAY_DEVIATIONS * sqrt(expected),
            try_divide(observed, expected),
        )

    non_seasonal_lines = when(~all_not_null("rough_season"), col("lines"))
    return (
        days.withColumn("rough", avg("lines").over(weekday_window))
        .withColumn("rough_season", compute_seasonal_factor("rough"))
        .withColumn(
            "usual", coalesce(avg(non_seasonal_lines).over(weekday_window), "rough")
        )
        .withColumn(
            "traffic",
            coalesce_zero("usual") * coalesce(compute_seasonal_factor("usual"), lit(1)),
        )
        .filter(~all_not_null("lines"))
    )


def _compute_store_rates(
    store_history: DataFrame, chain_history: DataFrame
) -> DataFrame:
    """Compute each store's `rate`: its traffic share since its first sale, times its smoothed average line item value."""
    cumulative_lines = chain_history.select(
        "sale_date",
        F.sum("lines").over(Window.orderBy(desc("sale_date"))).alias("chain_lines"),
    )
    stores = store_history.groupBy(STORE).agg(
        F.min("sale_date").alias("sale_date"),
        F.sum("lines").alias("lines"),
        F.sum("cents").alias("cents"),
    )
    stores = with_totals(
        stores,
        store_history.agg((F.sum("cents") / F.sum("lines")).alias("chain_worth")),
    )
    avg_line_value = (col("cents") + PRIOR_LINES * col("chain_worth")) / (
        col("lines") + PRIOR_LINES
    )
    rate = col("lines") / col("chain_lines") * greatest(avg_line_value, lit(0))
    # `cumulative_lines` has one row per day of history, so it is small enough to broadcast.
    return stores.join(broadcast(cumulative_lines), "sale_date").select(
        STORE, rate.alias("rate")
    )
