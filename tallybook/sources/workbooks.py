"""Read Excel workbooks into one typed DataFrame. Workbooks are not splittable, so parallelism is per file."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, rint, substring_index, when

from tallybook.operators.partitioning import repartition_evenly
from tallybook.sources import xlsx
from tallybook.storage import copy_file, list_folder, create_scratch_folder

# Serialize the parser module with each task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_COPY_PREFIX = "copy-of-"
_PARSED_ROW_SCHEMA = "file_name string, sheet_row int, texts array<string>, numbers array<string>, rejection string"


class SheetColumn(NamedTuple):
    """A required sheet header with its output column name and type (string, double, int or bigint)."""

    header: str
    name: str
    type: str


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a (file_name, content) row per directory entry. content is null except for non-empty .xlsx files.

    Spark ignores file names that start with "_" or ".", so those workbooks are read from a temporary copy.
    """
    file_names = list_folder(spark, folder)
    files_df = _read_files(spark, folder)
    hidden_names = [
        name
        for name in file_names
        if name.startswith(("_", ".")) and name.lower().endswith(".xlsx")
    ]
    if hidden_names:
        scratch_dir = create_scratch_folder(spark, "workbooks")
        for name in hidden_names:
            copy_file(spark, f"{folder}/{name}", f"{scratch_dir}/{_COPY_PREFIX}{name}")
        files_df = files_df.union(_read_files(spark, scratch_dir, _COPY_PREFIX))
    listing_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    skipped_df = listing_df.join(files_df.select("file_name"), "file_name", "left_anti")
    return files_df.unionByName(skipped_df, allowMissingColumns=True)


def _read_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(folder)
    )
    return files_df.select(
        substring_index("path", f"/{prefix}", -1).alias("file_name"), "content"
    )


def read_sheets(
    files_df: DataFrame, columns: Sequence[SheetColumn], rejections_only: bool = False
) -> DataFrame:
    """Parse each workbook's first listed sheet into file_name, sheet_row, the declared columns and rejection.

    Cells that don't match the declared type become null, including numbers stored as text. A file that is empty,
    unreadable or missing a header produces a single row with the reason in the rejection column.
    """
    parse_workbooks = partial(
        xlsx.unpack,
        headers=[column.header for column in columns],
        rejections_only=rejections_only,
    )
    # Parsing costs far more than shuffling the compressed bytes, so repartition the files evenly first.
    parsed_df = repartition_evenly(
        files_df.select("file_name", "content"), "file_name"
    ).mapInArrow(parse_workbooks, _PARSED_ROW_SCHEMA)
    typed_columns = [
        _typed(index, column.type).alias(column.name)
        for index, column in enumerate(columns)
    ]
    return parsed_df.select("file_name", "sheet_row", *typed_columns, "rejection")


def filter_accepted_rows(sheets_df: DataFrame) -> DataFrame:
    """Return the data rows from the output of `read_sheets`, excluding rejections."""
    return sheets_df.filter(col("rejection").isNull()).drop("rejection")


def rejected_files(sheets_df: DataFrame) -> DataFrame:
    """Return the file_name and reason for each file rejected by `read_sheets`."""
    return sheets_df.filter(col("rejection").isNotNull()).select(
        "file_name", col("rejection").alias("reason")
    )


def _typed(index: int, type_name: str) -> Column:
    if type_name == "string":
        return get("texts", index)
    raw_value = get("numbers", index)
    as_double = raw_value.try_cast("double")
    if type_name == "double":
        return when(F.abs(as_double) < float("inf"), as_double)
    # Integers may be stored as 7.0 or 7E9. Casting via decimal preserves precision for IDs above 2**53.
    as_decimal = when(
        (F.abs(as_double) < 1e19) & (as_double == rint(as_double)),
        raw_value.try_cast("decimal(38,18)"),
    )
    return coalesce(
        raw_value.try_cast(type_name),
        when(as_decimal % 1 == 0, as_decimal.try_cast(type_name)),
    )
