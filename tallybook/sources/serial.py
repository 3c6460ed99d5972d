"""Catalog tables with a sequential ID column that continues across loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallybook.functions.columns import coalesce_zero
from tallybook.operators.ordering import with_position


def create_table(
    spark: SparkSession, table_name: str, schema: str, location: str
) -> None:
    """Create an external Parquet table at `location` with the given schema."""
    spark.catalog.createTable(
        table_name, location, "parquet", StructType.fromDDL(schema)
    )


def drop_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table created by `create_table`, if it exists, leaving its data files in place."""
    if not spark.catalog.tableExists(table_name):
        return
    if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{table_name} is not an external table; dropping it could delete its files"
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})


def append_with_serial(
    df: DataFrame, table_name: str, id_column: str, order_by: Sequence[Column]
) -> None:
    """Append rows with sequential IDs, assigned in `order_by` order and continuing from the table's maximum ID.

    Concurrent loads into the same table are not supported.
    """
    target_df = df.sparkSession.table(table_name)
    max_id = target_df.agg(coalesce_zero(F.max(id_column))).first()[0]
    numbered_df = with_position(df, order_by, id_column).withColumn(
        id_column, col(id_column) + max_id
    )
    numbered_df.select(*target_df.columns).write.insertInto(table_name)
