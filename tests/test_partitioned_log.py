"""Test that partitioning the event log by event_date preserves results and enables partition pruning."""

import re

import pytest

from tallybook.plans.catalog import get_all_reports, read_sql_definition
from tallybook.sources.tables import read_table, table_path
from tests.support import assert_matches_sql

REPORTS = get_all_reports()


@pytest.fixture(scope="module")
def plain_and_partitioned(spark, data_root, tmp_path_factory):
    unpartitioned_dir = str(tmp_path_factory.mktemp("plain"))
    partitioned_dir = str(tmp_path_factory.mktemp("partitioned"))
    events_df = read_table(spark, str(data_root / "sf0.01"), "web_events").filter(
        "event_date RLIKE '^(2020123|2021010).$'"
    )
    events_df.write.parquet(table_path(unpartitioned_dir, "web_events"))
    events_df.write.partitionBy("event_date").parquet(
        table_path(partitioned_dir, "web_events")
    )
    return unpartitioned_dir, partitioned_dir


@pytest.mark.parametrize(
    "name",
    [
        "flatten_events",
        "event_shard_load",
        "dashboard_tables_refresh",
        "stream_hourly_funnel",
    ],
)
def test_results_are_independent_of_partition_layout(
    spark, plain_and_partitioned, name
):
    unpartitioned_dir, partitioned_dir = plain_and_partitioned
    assert_matches_sql(
        REPORTS[name](spark, partitioned_dir),
        unpartitioned_dir,
        read_sql_definition(name),
    )


def test_date_filter_prunes_partitions(spark, plain_and_partitioned, capsys):
    REPORTS["channel_conversion_daily"](spark, plain_and_partitioned[1]).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 20210101", capsys.readouterr().out
    )
