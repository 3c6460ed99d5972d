"""Retail pipeline: ingest workbooks and a customer file, then find the best and worst performers per dimension.

Each job publishes named tables to an output folder and returns them as read from storage. Each folder stores
one run: a rerun writes only the missing tables, and is rejected if its inputs have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.analytics import retail
from tallybook.operators.profiling import describe
from tallybook.operators.rows import COPIES
from tallybook.sources.delimited import read_csv
from tallybook.sources.schemas import SCHEMAS
from tallybook.sources.workbooks import (
    SheetColumn,
    filter_accepted_rows,
    read_sheets,
    rejected_files,
)
from tallybook.storage import register_folder_inputs, publish_missing

# Expected columns in the first sheet of a transaction workbook.
TRANSACTION_SHEET_COLUMNS = (
    SheetColumn("DATE", "date_serial", "int"),
    SheetColumn("STORE_NBR", "store_nbr", "bigint"),
    SheetColumn("LYLTY_CARD_NBR", "lylty_card_nbr", "bigint"),
    SheetColumn("PROD_NAME", "prod_name", "string"),
    SheetColumn("PROD_QTY", "prod_qty", "int"),
    SheetColumn("TOT_SALES", "tot_sales", "double"),
)

Tables = dict[str, DataFrame]


def ingest_workbooks(files: DataFrame, folder: str) -> Tables:
    """Publish typed transactions from workbooks as "till_lines", and "rejected_files" with a reason for each.

    Parsing is by far the most expensive step, so its output is saved once as "sheet_rows" and reused on restart.
    """
    spark = files.sparkSession
    register_folder_inputs(spark, folder, workbooks=files)
    tables = publish_missing(
        spark,
        folder,
        {"sheet_rows": lambda: read_sheets(files, TRANSACTION_SHEET_COLUMNS)},
    )
    sheets = tables["sheet_rows"]
    builders = {
        "till_lines": lambda: filter_accepted_rows(sheets),
        "rejected_files": lambda: rejected_files(sheets),
    }
    return tables | publish_missing(spark, folder, builders)


def ingest_cards(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    infer_types: bool = False,
    multiline: bool = True,
) -> Tables:
    """Publish customer segments from CSV files as "loyalty_cards", using the declared or an inferred schema."""
    schema = None if infer_types else SCHEMAS["loyalty_cards"]
    register_folder_inputs(
        spark, folder, csv=spark.read.text(csv_path), options=(infer_types, multiline)
    )
    builders = {"loyalty_cards": lambda: read_csv(spark, csv_path, schema, multiline)}
    return publish_missing(spark, folder, builders)


def clean_transactions(
    transactions: DataFrame, cards: DataFrame, folder: str
) -> Tables:
    """Publish deduplicated transactions as "clean_lines", with a parsed date and an occurrence count (`copies`).

    "cleaning_counts" contains the row counts before the join, after the join and after deduplication.
    """
    spark = transactions.sparkSession
    register_folder_inputs(spark, folder, lines=transactions, cards=cards)

    def build_clean_lines() -> DataFrame:
        deduplicated = retail.join_cards_with_counts(transactions, cards)
        return deduplicated.select(
            "date_serial", retail.sale_date(), *deduplicated.drop("date_serial").columns
        )

    tables = publish_missing(spark, folder, {"clean_lines": build_clean_lines})
    builders = {
        "cleaning_counts": lambda: retail.cleaning_counts(
            transactions, tables["clean_lines"]
        )
    }
    return tables | publish_missing(spark, folder, builders)


def review_sales(files: DataFrame, csv_path: str, folder: str) -> Tables:
    """Run the ingestion and cleaning jobs, then publish the analysis tables to the same folder.

    These are "numeric_profile" (transaction statistics), "card_coverage" (card overlap between the inputs),
    "repeated_lines" (duplicates merged during cleaning), "sales" (per dimension value and per day)
    and "best_and_worst" (top and bottom performers per dimension).
    """
    spark = files.sparkSession
    tables = ingest_workbooks(files, folder) | ingest_cards(spark, csv_path, folder)
    transactions = tables["till_lines"].select(*retail.TRANSACTION_COLUMNS)
    cards = tables["loyalty_cards"]
    tables |= clean_transactions(transactions, cards, folder)
    builders = {
        "numeric_profile": lambda: describe(transactions),
        "card_coverage": lambda: retail.card_coverage(transactions, cards),
        "repeated_lines": lambda: tables["clean_lines"].filter(col(COPIES) > 1),
        "sales": lambda: retail.sales_by_dimension(tables["clean_lines"]),
    }
    tables |= publish_missing(spark, folder, builders)
    sales_to_rank = tables["sales"].filter(col("dimension") != "day")
    return tables | publish_missing(
        spark, folder, {"best_and_worst": lambda: retail.best_and_worst(sales_to_rank)}
    )
