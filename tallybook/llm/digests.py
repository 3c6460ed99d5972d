"""Checksums of text that is split across multiple rows."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.llm.batches import map_rows

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(
    df: DataFrame, key: str, sort_column: str, text_column: str, separator: str
) -> DataFrame:
    """Return the hex `sha256` of each key's non-null texts, ordered by `sort_column` and joined with `separator`.

    SHA-256 can't be computed in parallel, so each key's rows are hashed incrementally in a single task. The
    concatenated text is never built in memory.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key_value, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, part in group:
                digest.update(separator.encode() + part)
            yield key_value, digest.hexdigest()

    sorted_df = (
        df.filter(col(text_column).isNotNull())
        .repartition(key)
        .sortWithinPartitions(key, sort_column)
    )
    schema = f"{key} {df.schema[key].dataType.simpleString()}, sha256 string"
    return map_rows(
        sorted_df.select(key, col(text_column).cast("binary")), hash_partition, schema
    )
