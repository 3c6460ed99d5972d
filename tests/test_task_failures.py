"""Test that results are unaffected by mid-task failures or the loss of an executor's shuffle files."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import greatest, lit

from tallybook.functions.columns import ascending
from tallybook.operators.asof import asof_join
from tallybook.operators.joins import full_join, hot_keys, salted_join
from tallybook.operators.ordering import with_running_aggregates, with_position
from tallybook.operators.rows import count_copies, repeat_rows
from tallybook.storage import publish
from tests.support import assert_rows_equal

NUM_ROWS = 60_000


@pytest.fixture
def steady(as_if_large):
    return as_if_large.range(NUM_ROWS, numPartitions=4).select(
        greatest("id", lit(NUM_ROWS // 3)).alias("k")
    )


@pytest.fixture
def flaky(steady):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost on purpose")

    return steady.mapInArrow(fail_first_attempt, steady.schema)


def test_publish_writes_each_row_exactly_once(steady, flaky, tmp_path):
    assert_rows_equal(publish(flaky, str(tmp_path / "table")), steady)


def test_positions_are_contiguous_and_deterministic(flaky):
    numbered = with_position(flaky, ascending("k"), "position")
    for _ in range(2):
        assert_rows_equal(
            numbered, [(max(n, NUM_ROWS // 3), n + 1) for n in range(NUM_ROWS)]
        )


def test_salted_join_matches_each_row_exactly_once(steady, flaky):
    assert_rows_equal(
        salted_join(
            flaky, steady.distinct(), "k", hot_keys(steady, "k", rows_per_salt=1000)
        ),
        steady,
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: salted_join(
            df, df.distinct(), "k", hot_keys(df, "k", rows_per_salt=1000)
        ),
        lambda df: repeat_rows(count_copies(df), run_length=500),
        lambda df: with_running_aggregates(df, ascending("k"), sums=["k"]).select(
            "k", "k_before"
        ),
        lambda df: full_join(
            df, df.filter("k % 2 = 0").distinct(), "k", rows_per_salt=1000
        ),
        lambda df: asof_join(
            df, df.filter("k % 9000 = 0").toDF("earlier"), [], "k", "earlier"
        ),
    ],
    ids=["salted join", "repeated rows", "running total", "full join", "as-of join"],
)
def test_results_are_unchanged_after_losing_all_shuffle_files(spark, steady, operator):
    sc = spark.sparkContext
    result_rdd = operator(steady).rdd
    first_partition, *other_partitions = range(result_rdd.getNumPartitions())
    rows_before_loss = sc.runJob(result_rdd, list, other_partitions)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(result_rdd, list, [first_partition])
    assert rows_before_loss and rows_after_loss
    assert_rows_equal(rows_before_loss + rows_after_loss, operator(steady))
