"""Retail transaction and loyalty card reports."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.analytics import retail
from tallybook.jobs.retail import (
    TRANSACTION_SHEET_COLUMNS,
    clean_transactions,
    ingest_workbooks,
)
from tallybook.models.store_sales import forecast_store_sales
from tallybook.operators import profiling
from tallybook.operators.bags import bag_difference
from tallybook.operators.comparisons import top_above_mean
from tallybook.operators.rows import COPIES, expand_duplicates
from tallybook.plans.settings import FIRST_SALES_DATE, SALES_FORECAST_MONTH
from tallybook.sources.events import DayRange
from tallybook.sources.tables import read_table, read_tables
from tallybook.sources.workbooks import read_sheets, rejected_files
from tallybook.storage import materialize, create_scratch_folder


def _read_transactions_and_cards(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "store_transactions", "loyalty_cards")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.clean_lines(*_read_transactions_and_cards(spark, data_dir))


def retail_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable workbooks and return the published transaction lines with source file and sheet row."""
    files = read_table(spark, data_dir, "store_workbooks")
    return ingest_workbooks(files, create_scratch_folder(spark, "workbooks"))[
        "till_lines"
    ]


def retail_rejected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that stores must resubmit, with their rejection reasons."""
    return rejected_files(
        read_sheets(
            read_table(spark, data_dir, "store_workbooks"),
            TRANSACTION_SHEET_COLUMNS,
            rejections_only=True,
        )
    )


def retail_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return deduplicated transaction lines with customer segments and parsed dates."""
    tables = clean_transactions(
        *_read_transactions_and_cards(spark, data_dir),
        create_scratch_folder(spark, "retail")
    )
    return tables["clean_lines"].drop(COPIES)


def retail_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw transactions' numeric columns: count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.describe(read_table(spark, data_dir, "store_transactions"))


def approx_retail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric transaction columns in one pass, with approximate distinct counts and quartiles."""
    return profiling.describe_approximately(
        read_table(spark, data_dir, "store_transactions")
    )


def retail_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column cardinalities and table shape after joining transaction lines to customer segments."""
    return profiling.cardinality_from_counts(
        retail.join_cards_with_counts(*_read_transactions_and_cards(spark, data_dir))
    )


def retail_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key coverage: which loyalty cards and transaction lines would match, be dropped or fan out."""
    return retail.card_coverage(*_read_transactions_and_cards(spark, data_dir))


def retail_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that deduplication removes from the joined table."""
    return expand_duplicates(
        retail.join_cards_with_counts(*_read_transactions_and_cards(spark, data_dir))
    )


def retail_largest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cleaned transaction lines by amount."""
    return retail.top_lines_by_amount(_lines(spark, data_dir))


def retail_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales by spending tier and by life stage."""
    return retail.segment_sales(_lines(spark, data_dir))


def retail_sales_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose segment, product and store sales into customer count, frequency, quantity and price."""
    return retail.sales_drivers(_lines(spark, data_dir))


def retail_product_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by line count, and the top and bottom 15 by sales."""
    return retail.product_rankings(_lines(spark, data_dir))


def retail_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 loyalty cards by sales."""
    return retail.rank_by_sales(_lines(spark, data_dir), retail.CARD_KEY, 10)


def retail_top_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction lines for the loyalty card with the highest sales."""
    return retail.top_customer_lines(*_read_transactions_and_cards(spark, data_dir))


def retail_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by sales in both directions and flag the top and bottom 10."""
    stores = retail.rank_all_by_sales(_lines(spark, data_dir), "store_nbr")
    top_rank = col("place").cast("int")
    bottom_rank = col("place_from_bottom").cast("int")
    return stores.withColumns(
        {
            "place": top_rank,
            "place_from_bottom": bottom_rank,
            "top_ten": top_rank <= 10,
            "bottom_ten": bottom_rank <= 10,
        }
    )


def retail_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales by day."""
    return retail.aggregate_sales_by(_lines(spark, data_dir), retail.sale_date())


def retail_month_of_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales by calendar month across all years to show seasonality."""
    return retail.aggregate_sales_by(
        _lines(spark, data_dir), F.month(retail.sale_date()).alias("month_of_year")
    )


def retail_sales_dips_and_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of daily sales to the mean of the preceding four weeks, with closed days as 0."""
    return retail.daily_sales_vs_baseline(_lines(spark, data_dir))


def top_above_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three transaction lines by sales for each store with more than three at or above its mean."""
    return top_above_mean(
        read_table(spark, data_dir, "store_transactions"), "store_nbr", "tot_sales"
    )


def retail_card_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transactions with loyalty cards at row level: matches, lines with no known card and unused cards."""
    return retail.reconcile_cards(*_read_transactions_and_cards(spark, data_dir))


def retail_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction lines whose occurrence counts differ between the raw and cleaned data."""
    raw_df = read_table(spark, data_dir, "store_transactions")
    return bag_difference(
        raw_df,
        materialize(_lines(spark, data_dir).select(*raw_df.columns), "clean-delivery"),
    )


def retail_sales_forecast(
    spark: SparkSession, data_dir: str, month: date = SALES_FORECAST_MONTH
) -> DataFrame:
    """Return forecast, actual and prior-year daily sales per store for `month` (default: December 2022)."""
    horizon = DayRange(
        month.replace(day=1), month.replace(day=monthrange(month.year, month.month)[1])
    )
    history = DayRange(FIRST_SALES_DATE, horizon.first - timedelta(days=1))
    return forecast_store_sales(_lines(spark, data_dir), history, horizon)
