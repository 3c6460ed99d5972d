"""Tests for temporary bucketed tables and joins that avoid shuffling them."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, when

from tallybook.operators.buckets import bucket_join, bucketed
from tests.support import assert_rows_equal, get_max_partition_share, get_physical_plan


@pytest.fixture
def labels(as_if_large):
    return as_if_large.range(100).selectExpr(
        "nullif(id % 90, 89) AS k", "concat('label', id) AS label"
    )


def test_bucket_join_shuffles_only_unbucketed_side(spark, labels):
    facts = spark.range(300).selectExpr("nullif(id % 120, 7) AS k", "id")
    with bucketed(labels, "k", "trial") as table:
        joined = bucket_join(facts, table, "k")
        assert get_physical_plan(joined).count("Exchange") == 1
        assert_rows_equal(joined, facts.join(labels, "k"))


def test_bucket_join_salts_hot_key_across_partitions(spark, labels):
    facts = spark.range(9_000).select(
        when(col("id") < 6_000, 50).otherwise(col("id") % 120).alias("k"), "id"
    )
    with bucketed(labels, "k", "trial") as table:
        joined = bucket_join(facts, table, "k", rows_per_salt=100)
        assert_rows_equal(joined, facts.join(labels, "k"))
        assert get_max_partition_share(joined) < 0.3


def test_empty_bucketed_table_is_dropped_on_exception(spark, labels):
    initial_table_count = spark.sql("SHOW TABLES").count()
    with pytest.raises(KeyError), bucketed(labels.limit(0), "k", "trial") as table:
        assert table.isEmpty()
        raise KeyError
    assert spark.sql("SHOW TABLES").count() == initial_table_count


def test_bucket_files_are_deleted_on_context_exit(labels):
    with bucketed(labels, "k", "trial") as table:
        files = [Path(urlparse(uri).path) for uri in table.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
