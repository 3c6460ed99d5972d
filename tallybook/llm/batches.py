"""Apply Python functions to Arrow batches in chunks whose size is independent of the partition size."""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**21
CHUNK_ROWS = 1024
# Task code is deserialized for every task, so per-worker state is stored as an attribute of `sys`.
_IMPORTS_FROZEN_FLAG = "_tallybook_imports_frozen"


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices that split a string or binary array into chunks exceeding CHUNK_BYTES by at most one row."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def map_values(
    values: Column, function: Callable[[list], Sequence], result_type: str
) -> Column:
    """Apply a batch function (list of values to list of results) to a non-null string or binary column."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                yield pa.array(function(batch[chunk_slice].to_pylist()), arrow_type)
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return process_batches(values)


def map_texts(
    column_name: str, function: Callable[[list[str]], Sequence], result_type: str
) -> Column:
    """Apply `map_values` to a column after cleaning it with `sanitize_text`."""
    return map_values(sanitize_text(column_name), function, result_type)


def _freeze_imports() -> None:
    """Exclude loaded modules from garbage collection, once per worker.

    The collection that runs after each task can otherwise take longer than a small task itself.
    """
    if not hasattr(sys, _IMPORTS_FROZEN_FLAG):
        setattr(sys, _IMPORTS_FROZEN_FLAG, True)
        gc.collect()
        gc.freeze()


def python_values(column: pa.Array) -> list:
    """Convert an array like `to_pylist`, avoiding per-value Arrow scalars for integers, bytes and lists of them."""
    if pa.types.is_list(column.type) and not column.null_count:
        items = python_values(column.flatten())
        ends = column.value_lengths().to_numpy().cumsum().tolist()
        return [items[start:end] for start, end in zip([0, *ends], ends)]
    if pa.types.is_binary(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _last_value_bytes(row: tuple) -> int:
    return sys.getsizeof(row[-1])


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    size: Callable[[tuple], int] = _last_value_bytes,
) -> DataFrame:
    """Stream each partition's rows in order, as tuples, through a function that yields output rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                yield from zip(
                    *map(python_values, batch.slice(start, CHUNK_ROWS).columns)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_chunks(function(iter_rows(batches)), size):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )
        _freeze_imports()

    return df.mapInArrow(process_partition, schema)


def iter_row_chunks(
    rows: Iterable[tuple], size: Callable[[tuple], int] = _last_value_bytes
) -> Iterator[list[tuple]]:
    """Yield rows in chunks, flushing each chunk when it reaches CHUNK_ROWS rows or a total size of CHUNK_BYTES."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += size(row)
        if len(chunk) == CHUNK_ROWS or chunk_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
