"""Append-only tables that are updated by adding one plain Parquet partition per batch. Existing files are immutable.

Each batch is a batch=NUMBER-NAME directory that becomes visible only once complete. Batches are merged on read, and
`compact` saves the merged result as a snapshot for later reads. A table supports only one batch writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tallybook.operators.rows import empty_dataframe
from tallybook.storage import draft_of, exists, list_folder, publish

BATCH = "batch"

Transform = Callable[[DataFrame], DataFrame]

_SNAPSHOTS_DIR = "_snapshots"


def list_batches(spark: SparkSession, root: str) -> list[str]:
    """List a table's batches as NUMBER-NAME, oldest first."""
    return [
        entry.partition("=")[2]
        for entry in list_folder(spark, root)
        if entry.startswith(f"{BATCH}=")
    ]


def batch_path(root: str, batch: str) -> str:
    """Return the path of a batch's partition directory."""
    return f"{root}/{BATCH}={batch}"


def _format_batch_name(number: int, name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(
            f"a batch's name may hold only letters, digits, '_' and '-', not {name!r}"
        )
    return f"{number:012d}-{name}"


def add_batch(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Publish `df` as the table's next batch."""
    spark = df.sparkSession
    existing_batches = list_batches(spark, root)
    numbers = (
        int(batch.partition("-")[0])
        for batch in existing_batches + list_batches(spark, f"{root}/{_SNAPSHOTS_DIR}")
    )
    with draft_of(
        spark, batch_path(root, _format_batch_name(max(numbers, default=0) + 1, name))
    ) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
        if list_batches(spark, root) != existing_batches:
            raise RuntimeError(
                f"another writer changed {root} meanwhile, so {name} was not added"
            )


def upsert_by_keys(*keys: str) -> Transform:
    """Return a merge transform that keeps each key's rows from its latest batch. Null keys compare as equal."""
    is_latest = col(BATCH) == F.max(BATCH).over(Window.partitionBy(*keys))
    return lambda df: df.withColumn("_is_newest", is_latest).filter("_is_newest")


@dataclass(frozen=True)
class BatchedTable:
    """A merge-on-read table. `fold` merges rows tagged by BATCH into the current state, unless there is one batch."""

    spark: SparkSession
    root: str
    schema: StructType
    fold: Transform

    def read(self, pre_filter: Transform = lambda df: df) -> DataFrame:
        """Return the current rows, applying `pre_filter` to the stored rows before merging them."""
        return self._folded(self._needed_folders(), pre_filter)

    def holds(self, name: str) -> bool:
        """Return whether a batch with this name was added. Its directory counts even if it has since been emptied."""
        return any(
            batch.partition("-")[2] == name
            for batch in list_batches(self.spark, self.root)
        )

    def add(self, df: DataFrame, name: str) -> None:
        """Append the next batch atomically."""
        add_batch(self._typed(df), self.root, name)

    def put(self, df: DataFrame, number: int) -> bool:
        """Write a micro-batch unless its number exists, and return whether it was new. Needs no directory listing."""
        path = batch_path(self.root, _format_batch_name(number, "stream"))
        if is_new := not exists(self.spark, path):
            publish(self._typed(df), path)
        return is_new

    def compact(self) -> None:
        """Publish the current rows as a snapshot so that reads skip older batches. Safe to run during writes."""
        if len(batch_dirs := self._needed_folders()) > 1:
            publish(
                self._folded(batch_dirs).hint("rebalance"),
                batch_path(f"{self.root}/{_SNAPSHOTS_DIR}", batch_dirs[-1][1]),
            )

    def _needed_folders(self) -> list[tuple[str, str]]:
        """Return (parent directory, batch) pairs for the latest snapshot and all later batches."""
        snapshots_dir = f"{self.root}/{_SNAPSHOTS_DIR}"
        latest_snapshot = max(list_batches(self.spark, snapshots_dir), default="")
        later_batches = [
            (self.root, batch)
            for batch in list_batches(self.spark, self.root)
            if batch > latest_snapshot
        ]
        return (
            [(snapshots_dir, latest_snapshot), *later_batches]
            if latest_snapshot
            else later_batches
        )

    def _folded(
        self,
        batch_dirs: Sequence[tuple[str, str]],
        pre_filter: Transform = lambda df: df,
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH, StringType())])

        def read_batches(base_path: str) -> DataFrame:
            paths = (
                batch_path(base_path, batch)
                for parent, batch in batch_dirs
                if parent == base_path
            )
            return (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )

        df = pre_filter(
            reduce(
                DataFrame.union,
                map(read_batches, dict(batch_dirs)),
                empty_dataframe(self.spark, schema),
            )
        )
        return (self.fold(df) if len(batch_dirs) > 1 else df).select(*self.schema.names)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
