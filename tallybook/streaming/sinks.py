"""Streaming table sinks with exactly-once semantics across restarts.

Each stream's checkpoint is stored inside its table's directory, so the two stay in sync.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybook.session import apply_defaults
from tallybook.sources.batched import BatchedTable

# RocksDB keeps the state on disk, off the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
DEDUPLICATION_BUCKETS = 256


def _start(
    spark: SparkSession, writer: DataStreamWriter, root: str, every: str | None
) -> StreamingQuery:
    """Start a query with STATE_STORE_CONF and one state partition per core, unless the session overrides them."""
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    applied_keys = apply_defaults(spark, STATE_STORE_CONF | partition_conf)
    try:
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{root}/_stream").start()
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class LiveTable:
    """An aggregate table and the stream that updates it.

    `store` is the foreachBatch callback. It takes a micro-batch's changed rows and its batch ID, which stays the same
    if the batch is replayed.
    """

    changes: DataFrame
    table: BatchedTable
    store: Callable[[DataFrame, int], None]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or with availableNow if omitted."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self.store)
        return _start(self.table.spark, writer, self.table.root, every)

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.table.read()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored table."""
        self.start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class LiveLog:
    """An append-only stream and the Parquet directory to which Spark's file sink writes each row exactly once."""

    rows: DataFrame
    root: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or with availableNow if omitted."""
        writer = self.rows.writeStream.format("parquet").option("path", self.root)
        return _start(self.rows.sparkSession, writer, self.root, every)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.root)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored rows."""
        self.start().awaitTermination()
        return self.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Duplicates are detected using only the stream's state store. Rows are first deduplicated within salted buckets, so
    copies of a very frequent row are not all shuffled to the one task that holds its state.
    """
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_doubles = {
        name: col(name) + 0.0 for name, dtype in stream.dtypes if dtype == "double"
    }
    salted_df = stream.withColumns(
        {**normalized_doubles, "_lane": spark_partition_id() % DEDUPLICATION_BUCKETS}
    )
    return salted_df.dropDuplicates().drop("_lane").dropDuplicates()
