"""Store a tokenized corpus as a directory of compressed binary shards that can be searched without decoding.

Documents are sorted by id, and each shard is one file in the partition shard=NUMBER/tokens=COUNT. The partition values
determine each shard's offset in the corpus, so no separate index is needed. See `shard_file` for the file format.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybook.llm.batches import map_rows, iter_chunk_slices, sanitize_text
from tallybook.llm.shard_file import TRAILER, TokenShard
from tallybook.llm.text_encoder import TextEncoder
from tallybook.llm.vocabulary import TOKEN_ID_DTYPE
from tallybook.llm.wavelet import WaveletMatrix
from tallybook.operators.joins import lookup_join
from tallybook.operators.ordering import with_running_aggregates
from tallybook.operators.partitioning import estimated_bytes, task_count
from tallybook.operators.rows import empty_dataframe
from tallybook.storage import draft_of, materialize

SHARD_BYTES = 2**25
# A task's last shard is only partly filled, so give each task at least enough compressed input for about one shard.
TASK_BYTES = 2**24

_FILES_SCHEMA = "shard bigint, tokens bigint, content binary"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text without truncation and atomically publish the shards as a new directory.

    A shard holds about `shard_bytes` of text, and documents are never split. A null or empty text encodes to just the
    end id. Every row is a document: rows without an integer id sort first, and rows with the same id are ordered by
    text hash. An empty table produces a directory with no shards.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bytes(batches, shard_bytes):
            shard = _encode_shard(rows, encoder)
            content = shard.to_bytes().removesuffix(TRAILER)
            yield pa.record_batch(
                {
                    "shard": [rows["place"][0]],
                    "tokens": [shard.tokens.length],
                    "content": [content],
                }
            )
            pa.default_memory_pool().release_unused()

    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    num_partitions = min(
        task_count(spark),
        max(spark.sparkContext.defaultParallelism, estimated_bytes(docs) // TASK_BYTES),
    )
    shards = (
        texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(num_partitions, "doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select(monotonically_increasing_id().alias("place"), "doc_id", "text")
        .mapInArrow(encode_partition, _FILES_SCHEMA)
    )
    # Spark's text writer stores a value's bytes unchanged, provides task commits and supports every file system.
    lines = shards.withColumn("content", col("content").cast("string"))
    with draft_of(spark, path) as staging_path:
        lines.write.partitionBy("shard", "tokens").text(
            staging_path, compression="none", lineSep=TRAILER.decode()
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, start, n_tokens and packed token_ids. `start` is its token offset in the corpus."""

    def decode_documents(shard: TokenShard, shard_offset: int) -> Iterator[tuple]:
        ids = shard.tokens.decode()
        for doc_id, start, length in zip(
            shard.doc_ids, shard.starts.tolist(), shard.lengths.tolist()
        ):
            yield doc_id, shard_offset + start, length, ids[
                start : start + length
            ].astype(TOKEN_ID_DTYPE).tobytes()

    return _map_shards(
        _read_shards_with_offsets(spark, path), decode_documents, _DOCUMENTS_SCHEMA
    )


def count_tokens(spark: SparkSession, path: str, token_ids: Sequence[int]) -> DataFrame:
    """Count the `occurrences` of each given token_id. An empty corpus produces no rows."""

    def count_in_shard(shard: TokenShard, _: int) -> Iterator[tuple]:
        return ((token, shard.tokens.count(token)) for token in set(token_ids))

    shard_counts = _map_shards(
        _read_shard_files(spark, path).withColumn("first", lit(0)),
        count_in_shard,
        "token_id bigint, count bigint",
    )
    return shard_counts.groupBy("token_id").agg(F.sum("count").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Return the corpus `position`, `doc_id` and in-document offset (`place`) of each occurrence, zero-based."""

    def find_in_shard(shard: TokenShard, shard_offset: int) -> Iterator[tuple]:
        for positions in shard.tokens.occurrences(token_id):
            for position, (doc_id, offset_in_doc) in zip(
                positions.tolist(), shard.locate(positions)
            ):
                yield shard_offset + position, doc_id, offset_in_doc

    return _map_shards(
        _read_shards_with_offsets(spark, path),
        find_in_shard,
        "position bigint, doc_id bigint, place bigint",
    )


def read_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read position and token_id for the corpus range [start, end), such as the tokens of one training step."""

    def read_shard_span(shard: TokenShard, shard_offset: int) -> Iterator[tuple]:
        positions = np.arange(
            max(start - shard_offset, 0), min(end - shard_offset, shard.tokens.length)
        )
        for batch in np.array_split(positions, len(positions) // 2**16 + 1):
            yield from zip(
                (shard_offset + batch).tolist(), shard.tokens.access(batch).tolist()
            )

    overlapping = _read_shards_with_offsets(spark, path).filter(
        (col("first") < end) & (col("following") > start)
    )
    return _map_shards(overlapping, read_shard_span, "position bigint, token_id bigint")


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer rows and yield a table each time they reach `target_bytes`, followed by any remainder."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            buffer.append(batch[row_slice])
            if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_shard(rows: pa.Table, encoder: TextEncoder) -> TokenShard:
    packed = encoder.encode(rows["text"])
    lengths = (
        pc.binary_length(packed).to_numpy().astype(np.int64) // TOKEN_ID_DTYPE.itemsize
    )
    id_arrays = [
        np.frombuffer(chunk.buffers()[2][: chunk.total_values_length], TOKEN_ID_DTYPE)
        for chunk in packed.chunks
    ]
    min_dtype = np.min_scalar_type(max(ids.max() for ids in id_arrays))
    return TokenShard(
        rows["doc_id"].to_pylist(),
        lengths,
        WaveletMatrix.of(np.concatenate(id_arrays, dtype=min_dtype)),
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return (
        files
        if "shard" in files.columns
        else empty_dataframe(spark, StructType.fromDDL(_FILES_SCHEMA))
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard files with their token offsets in the corpus: `first` (inclusive) and `following` (exclusive)."""
    files = _read_shard_files(spark, path)
    start = col("tokens_before")
    running_totals = with_running_aggregates(
        files.select("shard", "tokens"), [col("shard")], sums=["tokens"]
    )
    offsets = running_totals.select(
        "shard", start.alias("first"), (start + col("tokens")).alias("following")
    )
    return lookup_join(
        files, materialize(offsets.hint("rebalance"), "shard-places"), "shard"
    )


def _map_shards(
    files: DataFrame, read_fn: Callable[[TokenShard, int], Iterable[tuple]], schema: str
) -> DataFrame:
    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_offset, content in rows:
            yield from read_fn(TokenShard.from_bytes(content), shard_offset)

    return map_rows(files.select("first", "content"), read_partition, schema)
