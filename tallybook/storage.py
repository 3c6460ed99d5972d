"""Utilities for the cluster's shared file system: directory listing, scratch space and atomic publishing."""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SUCCESS_MARKER = "_SUCCESS"

# Writes a DataFrame to the shared file system once and returns a DataFrame backed by those files.
Materializer = Callable[[DataFrame], DataFrame]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the listing as a single string to avoid several JVM round trips per entry.
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> int:
    """Set increasing modification times on a scratch table's data files in name order, and return the file count."""
    names = [
        name for name in list_folder(spark, folder) if not name.startswith(("_", "."))
    ]
    for position, name in enumerate(names, 1):
        fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, position * 1000, -1)
    return len(names)


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file to `new_path`, which must not already exist."""
    delete_source = overwrite = False
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, new_path),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or f"{spark.conf.get(WAREHOUSE_DIR_KEY)}/tallybook-scratch"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application exits.

    It is created under the checkpoint directory, or under the warehouse directory if none is configured.
    """
    path = f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to a scratch table so that downstream steps see the same rows even after executor loss."""
    return _write_and_read(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    )


@contextmanager
def block_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer for intermediate results. Only the tables it writes are deleted when the context exits."""
    with block_folder(spark, purpose) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until garbage collection, which can take half an hour. A job that materializes every step
    never rereads them, so it only needs enough local disk for its largest step rather than for all steps combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def register_folder_inputs(spark: SparkSession, folder: str, **inputs: object) -> None:
    """Record input fingerprints for a directory's tables, raising ValueError if they conflict with existing ones.

    DataFrames are fingerprinted by their file names and total size, and other inputs by their repr.
    """
    markers = {
        f"_made_from_{name}_": _fingerprint(value) for name, value in inputs.items()
    }
    existing_entries = list_folder(spark, folder)
    for name, (prefix, digest) in zip(inputs, markers.items()):
        if any(
            entry.startswith(prefix) and entry != prefix + digest
            for entry in existing_entries
        ):
            raise ValueError(
                f"{folder} holds tables made from other {name}; use a new folder"
            )
    for prefix, digest in markers.items():
        touch(spark, f"{folder}/{prefix}{digest}")


def _fingerprint(value: object) -> str:
    if isinstance(value, DataFrame):
        plan_leaves = value._jdf.queryExecution().analyzed().collectLeaves()
        sizes = [
            str(plan_leaves.apply(index).stats().sizeInBytes())
            for index in range(plan_leaves.size())
        ]
        # Strip the UUID suffix from scratch directories because it changes on every run.
        value = (
            sorted(re.sub("-[0-9a-f]{32}/", "/", path) for path in value.inputFiles()),
            sizes,
        )
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a complete table, as indicated by its success marker."""
    return is_file(spark, f"{path}/{SUCCESS_MARKER}")


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to `path` and rename it to `path` when the context exits successfully.

    An interrupted run leaves no partial output at `path`, and existing data is never overwritten.
    """
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    parent = fs.makeQualified(target).getParent().toString()
    staging_path = f"{parent}/_drafts/{target.getName()}-{uuid.uuid4().hex}"
    yield staging_path
    if fs.exists(target) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not publish {staging_path} as {path}")
    logger.info("published %s", path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table atomically and return a DataFrame that reads from it."""
    with draft_of(df.sparkSession, path) as staging_path:
        # The success marker is required even on clusters that disable it.
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_missing(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Return the named tables in a directory, concurrently building and publishing any not yet published."""

    def read_or_publish(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        if not is_published(spark, path):
            return publish(builders[name](), path)
        logger.info("keeping %s, which an earlier run finished", path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(len(builders)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(read_or_publish), name)
            for name in builders
        }
    return {name: future.result() for name, future in futures.items()}
