"""Lossless reading and writing of CSV files with a header row."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory and lowercase its column names. Without a schema, an extra pass infers the types.

    An empty field is read as null and a quoted empty field as an empty string. The read fails if the header
    or a value doesn't match the schema. With `multiline`, fields may contain line breaks and each file is
    read by a single task; otherwise large files are split across tasks.
    """
    # Spark reads both quoted and unquoted empty fields as null unless nullValue is set, so use a unique sentinel.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        enforceSchema=False
    )
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    return df.toDF(*(name.lower() for name in df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with uppercase headers to a new directory. The output round-trips through `read_csv`."""
    df.toDF(*(name.upper() for name in df.columns)).write.options(**_CSV_OPTIONS).csv(
        path
    )
