"""Bag (multiset) comparison of two tables without a row ID: EXCEPT ALL in both directions, and INTERSECT ALL.

Two versions of a large table are mostly equal, yet Spark's set operations shuffle both in full. This module hashes
rows into buckets and first computes a checksum per bucket, summing row hashes with opposite signs for the two sides.
Only buckets with a nonzero checksum are shuffled and counted. A changed bucket is missed with probability 2**-96.

All comparisons are null-safe, and strings are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallybook.operators.rows import COPIES, repeat_rows
from tallybook.storage import materialize

# The bucket count is capped because the IDs of changed buckets are broadcast.
MAX_BUCKETS = 2**22
DEFAULT_BUCKETS = 2**16

# Narrow enough that the sums don't overflow, even for heavily duplicated rows.
_CHECKSUM_BITS = 24


def bag_difference(
    old: DataFrame, new: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return each distinct row whose count differs, with old_copies, new_copies, kept, added and removed counts.

    Both tables must have the same columns, in any order. Bucketing saves work as long as `num_buckets` exceeds the
    number of changed rows.
    """
    old_copies = col("old_copies")
    new_copies = col("new_copies")
    common_copies = least(old_copies, new_copies)
    counts = _counted(
        _with_changed_buckets(old, new, num_buckets).filter("_changed"), old.columns
    )
    return counts.filter(old_copies != new_copies).withColumns(
        {
            "kept": common_copies,
            "added": new_copies - common_copies,
            "removed": old_copies - common_copies,
        }
    )


def bag_except(
    df: DataFrame, other: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return `df` EXCEPT ALL `other`: each row repeated by its count in `df` minus its count in `other`."""
    return repeat_rows(
        bag_difference(df, other, num_buckets).select(
            *df.columns, col("removed").alias(COPIES)
        )
    )


def bag_intersect(
    df: DataFrame, other: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return `df` INTERSECT ALL `other`. Rows in unchanged buckets pass through without a shuffle."""
    rows = _with_changed_buckets(df, other, num_buckets)
    counts = _counted(rows.filter("_changed"), df.columns)
    common_rows = repeat_rows(
        counts.select(*df.columns, least("old_copies", "new_copies").alias(COPIES))
    )
    return (
        rows.filter(col("_changed").isNull() & (col("_sign") < 0))
        .select(*df.columns)
        .union(common_rows)
    )


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Hash all columns. Spark's hash skips nulls, so null flags and the JSON form of nested values are included."""
    hash_inputs = []
    for field in df.schema:
        value = col(field.name)
        if not isinstance(field.dataType, AtomicType):
            hash_inputs.append(to_json(value))
        hash_inputs += [value.isNull(), value]
    return xxhash64(lit(seed), *hash_inputs)


def _with_changed_buckets(
    old: DataFrame, new: DataFrame, num_buckets: int
) -> DataFrame:
    """Union both tables, adding `_sign` (-1 old, 1 new) and `_changed` (true if the bucket differs, else null)."""
    if sorted(old.dtypes) != sorted(new.dtypes):
        raise ValueError(
            f"the tables differ in these columns: {sorted(set(old.dtypes) ^ set(new.dtypes))}"
        )
    if not 0 < num_buckets <= MAX_BUCKETS:
        raise ValueError(f"there may be 1 to {MAX_BUCKETS} buckets, not {num_buckets}")
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    rows = signed.withColumn("_bucket", pmod(_row_hash(old, 0), lit(num_buckets)))
    hashed = rows.select(
        "_bucket",
        "_sign",
        _row_hash(old, 1).alias("first"),
        _row_hash(old, 2).alias("second"),
    )
    hash_chunks = [
        shiftright(name, shift)
        for name in ("first", "second")
        for shift in (0, _CHECKSUM_BITS)
    ]
    checksums = [
        F.abs(F.sum(col("_sign") * chunk.bitwiseAND(2**_CHECKSUM_BITS - 1)))
        for chunk in hash_chunks
    ]
    changed_buckets = (
        hashed.groupBy("_bucket")
        .agg((greatest(*checksums) > 0).alias("_changed"))
        .filter("_changed")
    )
    return rows.join(
        broadcast(materialize(changed_buckets, "changed-buckets")), "_bucket", "left"
    )


def _counted(rows: DataFrame, columns: list[str]) -> DataFrame:
    is_old = col("_sign") < 0
    return rows.groupBy(*columns).agg(
        count_if(is_old).alias("old_copies"), count_if(~is_old).alias("new_copies")
    )
