"""Test that hot keys (a third or more of the rows) are split across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    timestamp_seconds,
    when,
)

from tallybook.functions.dates import utc_minute
from tallybook.operators import joins
from tallybook.operators.cohorts import cohort_index
from tallybook.operators.nesting import nest, collect_sorted_parts
from tallybook.operators.ordering import RANGE, sort_into_ranges
from tallybook.operators.partitioning import fits_broadcast
from tallybook.operators.rows import duplicate_rows, repeat_rows
from tests.support import assert_rows_equal, get_max_partition_share


@pytest.fixture
def facts(as_if_large):
    """Skewed fact table where half of the rows have key 0 and a quarter have a null key."""
    row_id = col("id")
    return as_if_large.range(32_000, numPartitions=64).select(
        row_id, when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id).alias("k")
    )


@pytest.fixture
def lookup(as_if_large):
    records = [
        (0, "x"),
        (0, "y"),
        (None, "never"),
        *((k, "z") for k in range(1, 32_000, 8)),
    ]
    return as_if_large.createDataFrame(records, "k long, label string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(facts, lookup, how):
    unsalted = facts.join(lookup, "k", how)
    salted = joins.salted_join(
        facts, lookup, "k", joins.hot_keys(facts, "k", rows_per_salt=250), how
    )
    assert_rows_equal(salted, unsalted)
    assert get_max_partition_share(unsalted) > 0.6
    assert get_max_partition_share(salted) < 0.25


def test_salted_join_splits_hot_key_from_single_partition(facts, lookup):
    hot_keys_df = joins.hot_keys(facts, "k", rows_per_salt=250)
    assert (
        get_max_partition_share(
            joins.salted_join(facts.repartition(2, "k"), lookup, "k", hot_keys_df)
        )
        < 0.25
    )


def test_only_hot_keys_are_salted(facts):
    [(key, num_salts)] = joins.hot_keys(facts, "k", rows_per_salt=1000).collect()
    assert key == 0 and 14 <= num_salts <= 18
    assert joins.hot_keys(facts, "k").isEmpty()


def test_salted_join_rejects_join_types_unsafe_for_replication(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(facts, lookup, "k", joins.hot_keys(facts, "k"), "full")


def test_fits_broadcast_accepts_only_small_tables(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = spark.createDataFrame(
        [("hot", 10_001), (None, 2), ("none", 0), ("less", -1)], "k string, copies long"
    )
    repeated = repeat_rows(counts, run_length=100)
    assert_rows_equal(repeated.groupBy("k").count(), [("hot", 10_001), (None, 2)])
    assert get_max_partition_share(repeated) < 0.25


def test_union_of_duplicate_and_distinct_rows_equals_input(table, odd_tables):
    transactions = table("store_transactions", odd_tables["store_transactions"])
    assert_rows_equal(
        duplicate_rows(transactions).union(transactions.distinct()), transactions
    )


def test_cohort_index_distributes_single_user_across_partitions(spark):
    activity = spark.range(3_000_000).select(
        lit("kiosk").alias("user"), timestamp_seconds("id").alias("at")
    )
    index = cohort_index(activity, "user", "at", "month")
    assert_rows_equal(
        index.groupBy("month_number").count(),
        [(0, 31 * 86_400), (1, 3_000_000 - 31 * 86_400)],
    )
    assert get_max_partition_share(index) < 0.3


def test_sort_into_ranges_splits_highly_compressible_duplicates(spark):
    duplicates = spark.range(800_000, numPartitions=16).select(
        least("id", lit(1)).alias("v")
    )
    assert (
        sort_into_ranges(duplicates, ["v"])
        .groupBy(RANGE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 200_000
    )


def test_sort_into_ranges_splits_small_parquet_file_with_many_rows(spark, tmp_path):
    path = str(tmp_path / "runs")
    spark.range(1_000_000, numPartitions=1).select(
        floor(col("id") / 10_000).alias("v")
    ).write.parquet(path)
    range_sizes = (
        sort_into_ranges(spark.read.parquet(path), ["v"]).groupBy(RANGE).count()
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
    assert range_sizes.agg(F.max("count")).first()[0] <= 250_000


def test_nest_distributes_hot_key_sort_across_partitions(as_if_large):
    seconds = col("id") * 7 % 86_400
    events = as_if_large.range(86_400).select(
        lit("kiosk").alias("user"), timestamp_seconds(seconds).alias("at")
    )
    assert (
        get_max_partition_share(
            collect_sorted_parts(events, ["user"], ["at"], utc_minute("at")).select(
                explode("entries")
            )
        )
        < 0.2
    )
    [timestamps] = (
        nest(events, ["user"], ["at"], "day", utc_minute("at"))
        .select(col("day.at").cast("array<long>"))
        .first()
    )
    assert timestamps == list(range(86_400))
