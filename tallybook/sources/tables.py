"""Readers for input tables. Table NAME is the Parquet file or directory NAME.parquet in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybook.sources.schemas import SCHEMAS, require_schema
from tallybook.storage import is_file, list_folder

BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_schema_check(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files at any path as table `name`, failing fast if a column is missing or has the wrong type."""
    # Partition columns have no stored type, so use their declared types.
    partition_columns = {
        entry.partition("=")[0] for entry in list_folder(spark, path) if "=" in entry
    }
    partition_fields = {
        field.name: field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in partition_columns
    }
    schema = StructType(
        [
            partition_fields.get(field.name, field)
            for field in spark.read.parquet(path).schema
        ]
    )
    require_schema(schema, SCHEMAS[name])
    return spark.read.schema(schema).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream existing and new Parquet files in modification time order, using size-limited micro-batches."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # By default, the file source skips files modified more than a week before the latest file.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit, maxFileAge="36500d")
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream."""
    path = table_path(data_dir, name)
    # The file source accepts a single file only as a glob pattern, so use one that matches just this table.
    pattern = table_path(data_dir, "{" + name + "}") if is_file(spark, path) else path
    return stream_files(spark, pattern, SCHEMAS[name], files_per_batch)
